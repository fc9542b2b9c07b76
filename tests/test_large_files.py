"""Test that CSV files yield the same records from disk and from a table, regardless of splits."""

import gzip
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, spark_partition_id

from tastemill.operators.leaderboards import LeaderboardRules
from tastemill.plans import loading, upkeep
from tastemill.sources.csv_files import read_files
from tastemill.sources.inputs import Inputs, get_table_locations
from tastemill.sources.records import parse_csv_records
from tastemill.streaming.dashboards import stream_leaderboards
from tastemill.streaming.ratings import stream_rating_file_ingest
from tests import odd_tables
from tests.support import to_sorted_rows, stop_before_commit, write_tables

# Synthetic edge-case records, including one longer than an input split.
CSV_RECORDS = [
    *[
        "1,2,3",
        "4,5,6",
        "",
        "\r",
        "  ",
        '"7","8","9"',
        '4,5,"6\n7"',
        '5" disc,1,2',
        '"a"b"c,"d\n"',
    ],
    *['"""\n""",é', '"\n\n1,2,3\n",",\r\n""x"', 'a\rb,"' + "long\n" * 300 + '"'],
]


@pytest.fixture
def small_splits(session_setting):
    session_setting("spark.sql.files.maxPartitionBytes", "700")
    session_setting("spark.sql.files.openCostInBytes", "0")
    session_setting("spark.sql.files.maxPartitionNum", "6")
    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "37")


@pytest.mark.parametrize("header", [True, False])
def test_input_splits_preserve_records_and_record_numbers(
    spark, tmp_path, small_splits, header
):
    rng = random.Random(header)
    weights = [20] * (len(CSV_RECORDS) - 1) + [1]
    contents = {
        name: "".join(
            record + line_sep for record in rng.choices(CSV_RECORDS, weights, k=800)
        )
        + "end"
        for name, line_sep in {
            "a b+[1].csv": "\n",
            "crlf.csv": "\r\n",
            "c.csv.gz": "\n",
        }.items()
    }
    contents |= {"empty.csv": "", "unclosed.csv": 'a\n"b\n' + "c\n" * 1000}
    for name, content in contents.items():
        codec = gzip.compress if name.endswith(".gz") else bytes
        (tmp_path / name).write_bytes(codec(content.encode()))
    table = spark.createDataFrame(
        list(contents.items()), "file_name string, content string"
    )

    def collect_records(files):
        return to_sorted_rows(
            parse_csv_records(files, header=header).select(
                "file_name", "record_no", "record"
            )
        )

    on_disk = read_files(spark, str(tmp_path))
    assert collect_records(on_disk) == collect_records(
        table.withColumn("file_id", lit(0))
    )
    assert on_disk.agg(F.max(length("content"))).first()[0] < 2500


def test_large_file_is_read_in_parallel_without_shuffle(spark, tmp_path, small_splits):
    (tmp_path / "ratings.csv").write_text("header\n" + '1,"2",3\n' * 2000)
    records = parse_csv_records(read_files(spark, str(tmp_path / "ratings.csv")))
    partition_ids = records.select(spark_partition_id().alias("task"))
    assert len({row.task for row in partition_ids.collect()}) > 4
    assert (
        "ShuffleQueryStage"
        not in partition_ids._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (loading.ratings_csv_load, "rating_files"),
        (upkeep.title_stats_refresh, "rating_files"),
        (loading.personal_csv_load, "personal_files"),
    ],
)
def test_folder_and_table_inputs_give_same_results(
    spark, odd_data, tmp_path, job, table
):
    for file_id, _, content in odd_tables.TABLES[table]:
        (tmp_path / f"{file_id}.csv").write_bytes(content.encode())
    from_folder = job(spark, {**get_table_locations(odd_data), table: str(tmp_path)})
    assert to_sorted_rows(from_folder.drop("file_id")) == to_sorted_rows(
        job(spark, odd_data).drop("file_id")
    )


def test_multiline_and_whitespace_only_records_each_yield_one_row(spark, tmp_path):
    path = tmp_path / "ratings.csv"
    path.write_text('user_id,anime_id,rating\n4,5,"6\n7"\n  \n')
    expected = [(None, None, None), (4, 5, None)]
    assert (
        to_sorted_rows(loading.ratings_csv_load(spark, {"rating_files": str(path)}))
        == expected
    )
    assert (
        to_sorted_rows(Inputs(spark, {"ratings": str(path)}).read("ratings"))
        == expected
    )


def test_empty_files_are_recorded_once_in_ingestion_log(spark, tmp_path):
    folder = tmp_path / "arrivals"
    folder.mkdir()

    def ingest_files(files):
        for name, content in files.items():
            (folder / name).write_text(content)
        data = {"rating_files": str(folder)}
        return to_sorted_rows(
            stream_rating_file_ingest(spark, data, tmp_path / "output").drop("file_id")
        )

    assert ingest_files({"a [1].csv": "h\n1,2,3\nx\n", "b c.csv": ""}) == [
        (0, 0, 0),
        (1, 1, 3),
    ]
    assert ingest_files({"d.csv": ""}) == [(0, 0, 0), (0, 0, 0), (1, 1, 3)]


def test_large_catalog_file_is_read_in_parallel(spark, tmp_path, small_splits):
    records = "".join(f'{anime_id},"two\nlines",8.1\n' for anime_id in range(500))
    (tmp_path / "catalog.csv").write_text("ID,Name,Score\n" + records)
    catalog = Inputs(spark, {"catalog_files": str(tmp_path)}).catalog_text()
    assert catalog.columns == ["file_id", "anime_id", "name", "Score"]
    rows = to_sorted_rows(
        catalog.drop("file_id").withColumn("task", spark_partition_id())
    )
    assert [row[:3] for row in rows] == sorted(
        (str(n), "two\nlines", "8.1") for n in range(500)
    )
    assert len({row[3] for row in rows}) > 4


def test_streamed_rating_records_are_counted_exactly_once(spark, tmp_path):
    title = (5, "Five", None, "Drama", "Alpha", "TV")
    folder = tmp_path / "ratings"
    output = tmp_path / "output"
    rules = LeaderboardRules(min_ratings=1)
    data = {
        **get_table_locations(write_tables(tmp_path, anime_catalog=[title])),
        "ratings": str(folder),
    }
    folder.mkdir()
    assert stream_leaderboards(spark, data, output, rules=rules).isEmpty()

    (folder / "a.csv").write_text('header\n1,5,10\n4,5,"6\n7"\n"\n9,5,1\n"\n')
    with stop_before_commit("leaderboards"):
        stream_leaderboards(spark, data, output, rules=rules)
    (folder / "b.csv").write_text("header\n2,5,7\n")
    best_titles = stream_leaderboards(spark, data, output, rules=rules).where(
        "section = 'best_titles'"
    )
    assert to_sorted_rows(best_titles.select("anime_id", "mean_rating", "support")) == [
        (5, 8.5, 2)
    ]
