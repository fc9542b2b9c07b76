from pathlib import Path

import pytest

from tastemill.model import AlsSettings
from tastemill.plans import end_to_end, publishing
from tastemill.plans.end_to_end import STAGE_OUTPUTS, recommend_and_publish
from tastemill.plans.recommending import personal_recommendations
from tastemill.sources.exports import read_report
from tastemill.sources.inputs import InputError, get_table_locations
from tastemill.sources.outputs import Outputs
from tastemill.sources.schemas import LIST_FOLDERS
from tests import taste_tables
from tests.support import (
    add_file,
    at,
    to_sorted_rows,
    stop_before_commit,
    read_folder_text,
    write_tables,
)


@pytest.fixture(scope="module")
def expected(spark, taste_data):
    def get_expected_enrichment(title, name):
        if title >= 50:
            return None, "no_payload"
        successes = [("Full", None), (name or None, None)]
        return [*successes, (None, "http_404"), (None, "invalid_json")][title % 4]

    recommendations = to_sorted_rows(personal_recommendations(spark, taste_data))
    return [
        (
            *key,
            title,
            rating,
            f"{title} | {name or ''} | {english_name or ''} | {rating}",
        )
        + get_expected_enrichment(title, name)
        for *key, title, name, english_name, rating in recommendations
    ]


def get_latest_versions(spark, output_dir):
    outputs = Outputs(spark, output_dir)
    return [
        int(outputs.folder(name).latest.name[1:]) for name in STAGE_OUTPUTS.values()
    ]


def test_interrupted_run_resumes_and_new_metadata_reruns_one_stage(
    spark, expected, tmp_path
):
    data_dir = write_tables(tmp_path / "data", **taste_tables.TABLES)
    output_dir = tmp_path / "output"
    with stop_before_commit("export"):
        recommend_and_publish(spark, data_dir, output_dir)
    with pytest.raises(FileNotFoundError, match="export has to finish first"):
        recommend_and_publish(spark, data_dir, output_dir, stage="enrich")

    assert (
        to_sorted_rows(recommend_and_publish(spark, data_dir, output_dir)) == expected
    )
    assert get_latest_versions(spark, output_dir) == [1, 1, 2, 1, 1]

    add_file(
        data_dir,
        "api_responses",
        [(1000 + n, n, at(days=2), 500, "") for n in range(1, 100)],
    )
    errors_df = (
        recommend_and_publish(spark, data_dir, output_dir)
        .where("anime_id < 100")
        .select("error")
    )
    assert to_sorted_rows(errors_df.distinct()) == [("http_500",)]
    assert get_latest_versions(spark, output_dir) == [1, 1, 2, 2, 1]


def test_stages_run_individually_and_write_readable_outputs(
    spark, taste_data, expected, tmp_path
):
    for stage in STAGE_OUTPUTS:
        assert (
            recommend_and_publish(spark, taste_data, tmp_path, stage=stage).count() > 0
        )

    series = [row for row in expected if row[1] == "TV"]
    header = "anime_id | name | english_name | rating\n"
    reports_dir = Path(
        Outputs(spark, tmp_path).folder("reports").latest.path, "text/folder=series"
    )
    assert read_folder_text(reports_dir) == "".join(
        header * (row[2] == 1) + row[5] + "\n" for row in series
    )

    published = Outputs(spark, tmp_path).folder("reports").latest
    index_entries = (
        published.read("index").where(f"user_id = {taste_tables.NEWCOMER}").collect()
    )
    assert len(index_entries) == 2
    for entry in index_entries:
        user_rows = [
            row for row in expected if (row[0], LIST_FOLDERS[row[1]]) == entry[:2]
        ]
        report = header + "".join(row[5] + "\n" for row in user_rows)
        assert read_report(published, entry.folder, user_id=entry.user_id) == report
        file_bytes = read_folder_text(Path(published.path, "text"), entry.file).encode()
        assert file_bytes[entry.offset :][: entry.num_bytes].decode() == report

    exported_df = publishing.pick_csv_read(
        spark, {"pick_files": str(tmp_path / "export")}
    )
    assert [row[3] for row in to_sorted_rows(exported_df)][: len(series)] == [
        row[3] for row in series
    ]


def test_same_size_change_to_nested_file_triggers_retraining(
    spark, taste_data, tmp_path
):
    file = tmp_path / "ratings/2025/march.csv"
    file.parent.mkdir(parents=True)
    locations = {
        **get_table_locations(taste_data),
        "ratings": str(tmp_path / "ratings"),
    }
    for rating in (3, 9):
        file.write_text(f"user_id,anime_id,rating\n1,1,{rating}\n")
        for _ in range(2):
            recommend_and_publish(
                spark, locations, tmp_path, als=AlsSettings(1, 1), stage="train"
            )
    assert Outputs(spark, tmp_path).folder("target_model").latest.name == "v00000002"


def test_schemas_are_validated_before_training(spark, taste_data, monkeypatch):
    monkeypatch.setattr(end_to_end, "TargetUsers", None)
    locations = get_table_locations(taste_data)
    with pytest.raises(InputError, match="api_responses lacks"):
        recommend_and_publish(
            spark, {**locations, "api_responses": locations["ratings"]}
        )
