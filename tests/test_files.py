"""Tests for jobs that read CSV files and folders from disk, and for their output files."""

from pathlib import Path

import pytest

from tastemill.cli import main
from tastemill.operators.leaderboards import LeaderboardRules
from tastemill.plans import analysis, loading, publishing, upkeep
from tastemill.sources.csv_files import read_csv, read_written_csv, write_csv
from tastemill.sources.inputs import InputError, Inputs, get_table_locations
from tastemill.sources.outputs import Outputs
from tastemill.streaming.dashboards import stream_leaderboards
from tastemill.streaming.ratings import stream_rating_file_ingest
from tests import odd_tables
from tests.support import to_sorted_rows, read_folder_text

# Synthetic data: one record deliberately has too many fields and another has too few.
CATALOG_CSV = (
    "ID,Name,Score,Genres,English name,Type,Studios\n"
    '1,"Say ""hi"", ok",8.1,"Action, Drama",Unknown,TV,Alpha\n'
    '2,"two\nlines",7.0,Drama,Two,Movie,Alpha,extra\n'
    "x,short\n"
)


@pytest.fixture
def csv_inputs(tmp_path):
    contents = {
        "anime_catalog": CATALOG_CSV,
        "ratings": "user_id,anime_id,rating\n1,1,10\n1,2,2\n2,2,2.9\n3,2,2\n4,2,abc\n",
        "personal_ratings": "666666,1,9.0\n",
        "target_users": "user_id\n666666\n",
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.csv").write_text(content)
    locations = {name: str(tmp_path / f"{name}.csv") for name in contents}
    raw_file_tables = ["catalog_files", "rating_files", "personal_files"]
    return {**locations, **dict(zip(raw_file_tables, locations.values()))}


def write_files(folder: Path, files: dict[str, str]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def test_csv_reader_infers_types_and_validates_column_count(spark, csv_inputs):
    path = csv_inputs["personal_ratings"]
    names = ["user_id", "anime_id", "rating"]
    inferred = read_csv(spark, path, header=False, names=names, infer=True)
    assert inferred.dtypes == list(zip(names, ["int", "int", "double"]))
    assert to_sorted_rows(read_csv(spark, path, header=False)) == [
        ("666666", "1", "9.0")
    ]
    with pytest.raises(Exception, match="(?i)number of columns|arity"):
        read_csv(spark, path, header=False, names=names[:2], infer=True)


def test_csv_round_trip_preserves_strings(spark, odd_data, tmp_path):
    names = (
        Inputs(spark, odd_data)
        .read("anime_catalog")
        .select("anime_id", "name", "english_name")
    )
    write_csv(names, str(tmp_path / "names"))
    reloaded = read_written_csv(spark, str(tmp_path / "names"), names.schema.toDDL())
    assert to_sorted_rows(reloaded) == to_sorted_rows(names)


def test_report_from_csv_weights_titles_equally(spark, csv_inputs):
    report = analysis.exploratory_report(
        spark, csv_inputs, rules=LeaderboardRules(3, 2, 1, 2)
    )
    assert to_sorted_rows(report) == [
        ("best_titles", 1, 2, "two\nlines", "Two", "Movie", 2.0, 3),
        ("genres", 1, None, "Action", None, None, 10.0, 1),
        ("genres", 2, None, "Drama", None, None, 6.0, 2),
        ("studios", 1, None, "Alpha", None, None, 6.0, 2),
        ("worst_titles", 1, 2, "two\nlines", "Two", "Movie", 2.0, 3),
    ]


def test_rating_csv_files_can_be_streamed(spark, csv_inputs):
    rules = LeaderboardRules(min_ratings=1, min_studio_titles=1)
    batch_result = analysis.exploratory_report(spark, csv_inputs, rules=rules)
    stream_result = stream_leaderboards(spark, csv_inputs, rules=rules)
    assert to_sorted_rows(stream_result) == to_sorted_rows(
        batch_result.select(stream_result.columns)
    )


def test_load_check_of_csv_files_keeps_unknown_columns(spark, csv_inputs):
    column_stats = to_sorted_rows(loading.load_check(spark, csv_inputs))
    assert ("catalog", 1, "anime_id", "string", 3, 0) in column_stats
    assert ("catalog", 3, "Score", "double", 3, 1) in column_stats
    assert ("personal", 1, "user_id", "int", 1, 0) in column_stats
    assert ("ratings", 3, "rating", "string", 5, 0) in column_stats


def test_loads_report_samples_rejected_files_and_quarantined_records(
    spark, odd_data, tmp_path
):
    outputs = Outputs(spark, tmp_path)
    for job in (
        loading.load_check,
        loading.personal_csv_load,
        loading.ratings_csv_rejects,
    ):
        job(spark, odd_data, tmp_path)

    samples = (
        outputs.folder("load_check")
        .latest.read("samples")
        .groupBy("input_name")
        .count()
    )
    assert to_sorted_rows(samples) == [("catalog", 5), ("personal", 5), ("ratings", 5)]
    for name in ("load_check", "personal_ratings"):
        assert to_sorted_rows(outputs.folder(name).latest.read("refused_files")) == [
            (2, 1),
            (3, 4),
        ]
    assert (1, 6, "bad_anime_id", "5,id6,7") in to_sorted_rows(
        outputs.table("rating_quarantine").read()
    )


def test_rating_files_from_folder_and_table_give_same_results(
    spark, odd_data, tmp_path
):
    files = {
        f"{file_id}.csv": content for file_id, _, content in odd_tables.RATING_FILES
    }
    data = {"rating_files": write_files(tmp_path, files)}
    for job in (loading.ratings_csv_rejects, stream_rating_file_ingest):
        from_folder, from_table = (
            job(spark, source).drop("file_id") for source in (data, odd_data)
        )
        assert set(to_sorted_rows(from_folder)) == set(to_sorted_rows(from_table))


def test_job_output_is_readable_by_downstream_job(spark, csv_inputs, tmp_path):
    loading.ratings_csv_load(spark, csv_inputs, tmp_path)
    loading.personal_csv_load(spark, csv_inputs, tmp_path)
    locations = {name: str(tmp_path / name) for name in ("ratings", "personal_ratings")}
    assert to_sorted_rows(upkeep.ratings_union(spark, locations)) == [
        (1, 1, 10),
        (1, 2, 2),
        (2, 2, 2),
        (3, 2, 2),
        (4, 2, None),
        (666666, 1, 9),
    ]


def test_export_folders_are_read_series_first(spark, tmp_path):
    header = "anime_id,name,english_name,rating\n"
    files = {
        "7/picked_peliculas/part-0.csv": header + "3,film,,9.0\n",
        "7/picked_series/part-1.csv": header + "2,second,,8.0\n",
        "7/picked_series/part-0.csv": chr(0xFEFF) + header + "1,first,,9.5\n1,short\n",
        "7/series.txt": "an old report",
        "8/series/part-0.csv": header + "4,alone,,7.0\n",
    }
    data = {"pick_files": write_files(tmp_path / "exports", files)}
    recommendations = publishing.pick_csv_read(spark, data, tmp_path)
    assert to_sorted_rows(
        recommendations.select("export_id", "pick_no", "folder", "name")
    ) == [
        (7, 1, "series", "first"),
        (7, 2, "series", "second"),
        (7, 3, "peliculas", "film"),
        (8, 1, "series", "alone"),
    ]
    missing = Outputs(spark, tmp_path).table("missing_lists").read()
    assert to_sorted_rows(missing) == [(8, "peliculas", "no_folder")]


def test_leaderboard_files_are_ordered_quoted_and_replaced(spark, odd_data, tmp_path):
    def read_latest_export():
        export = Outputs(spark, tmp_path).folder("leaderboard_export").latest
        return [
            read_folder_text(Path(export.path, folder))
            for folder in ("series", "peliculas")
        ]

    header = "anime_id,name,english_name,rating\n"
    best = '1,"Say ""hi"", ok",Unknown,7.5\n'
    worst = '9,"carriage\r\nreturn\r","""",3.0\n'
    publishing.leaderboard_csv_export(spark, odd_data, tmp_path)
    assert read_latest_export() == [
        header + '2,"two\nlines","",7.5\n' + best + worst,
        header + "4,back\\slash\\,a | b,8.01\n",
    ]
    publishing.leaderboard_csv_export(spark, odd_data, tmp_path, min_ratings=1001)
    assert read_latest_export() == [header + best + worst, header]


def test_written_reports_are_complete_and_ordered(
    spark, odd_data, tmp_path, many_partitions
):
    lines = to_sorted_rows(publishing.text_reports(spark, odd_data, tmp_path))
    reports = Outputs(spark, tmp_path).folder("reports").latest
    for folder in ("series", "peliculas"):
        expected = "".join(f"{line}\n" for _, name, _, line in lines if name == folder)
        assert (
            read_folder_text(Path(reports.path, "text", f"folder={folder}")) == expected
        )
    assert to_sorted_rows(reports.read("missing_lists")) == [
        (2, "peliculas", "no_folder"),
        (3, "series", "no_data_file"),
        (4, "peliculas", "no_folder"),
        (5, "peliculas", "no_folder"),
    ]


def test_inputs_with_schema_mismatch_are_rejected(spark, odd_data):
    tables = get_table_locations(odd_data)
    Inputs(spark, tables).check(*tables)
    with pytest.raises(InputError, match="ratings lacks the column anime_id"):
        Inputs(spark, {"ratings": tables["target_users"]}).check("ratings")
    with pytest.raises(InputError, match="ratings.rating is string"):
        Inputs(spark, {"ratings": tables["personal_ratings"]}).check("ratings")


def test_cli_recommends_from_csv_files(spark, csv_inputs, tmp_path, capsys):
    input_args = [f"--input={name}={location}" for name, location in csv_inputs.items()]
    input_args.append("--input=target_users=666666,5")
    options = ["--output", str(tmp_path), "--rank", "2", "--iterations", "1"]
    main(["personal_recommendations", *input_args, *options], spark)
    assert "666666|Movie|   1|       2|" in capsys.readouterr().out
    assert '2,"two\nlines",Two,' in read_folder_text(
        tmp_path / "export/v00000001/peliculas"
    )


def test_cli_saves_query_result(spark, odd_data, tmp_path, capsys):
    arguments = [
        "studio_ratings",
        "--data",
        odd_data,
        "--output",
        str(tmp_path),
        "--show",
        "0",
    ]
    main([*arguments, "--min-titles", "1"], spark)
    main(arguments, spark)
    assert (
        Outputs(spark, tmp_path).table("studio_ratings").read().first().studio
        == "Alpha"
    )
    main(["superseded", str(tmp_path / "studio_ratings")], spark)
    assert capsys.readouterr().out == f"{tmp_path}/studio_ratings/v00000001\n"


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("title_tags", "no location is given for the table anime_catalog"),
        ("title_tags --data nowhere", "anime_catalog is not found at nowhere/"),
        ("als_train --rank 0", "must be positive"),
        ("recommend_and_publish --stage print", "the stage must be one of train, pick"),
        ("recommend_and_publish --stage report", "export has to finish first"),
    ],
)
def test_cli_exits_with_descriptive_error(spark, capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments.split(), spark)
    assert complaint in capsys.readouterr().err
