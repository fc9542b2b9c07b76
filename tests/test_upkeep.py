import pytest

from tastemill.plans import upkeep, upkeep_sql
from tastemill.sources.buckets import Buckets
from tastemill.sources.outputs import Outputs
from tests.odd_tables import RATING_FEED, RATING_FILES, RATINGS
from tests.support import (
    assert_matches_sql,
    at,
    to_sorted_rows,
    stop_before_commit,
    write_tables,
)


def test_catalog_upsert_is_idempotent(spark, odd_data, tmp_path):
    outputs = Outputs(spark, tmp_path)
    first_run_df = upkeep.catalog_upsert(spark, odd_data, tmp_path)
    changed_df = first_run_df.where("outcome != 'unchanged'").select(
        "anime_id", "name", "outcome"
    )
    assert to_sorted_rows(changed_df) == [
        (2, "two\nlines", "updated"),
        (3, None, "updated"),
        (20, "second\\", "inserted"),
    ]

    second_run_df = upkeep.catalog_upsert(spark, odd_data, tmp_path)
    assert to_sorted_rows(second_run_df.select("outcome").distinct()) == [
        ("unchanged",)
    ]
    assert to_sorted_rows(outputs.table("anime_catalog").read()) == to_sorted_rows(
        first_run_df.drop("outcome")
    )
    quarantine_df = outputs.table("catalog_quarantine").read()
    assert to_sorted_rows(quarantine_df.groupBy("reason").count()) == [
        ("bad_id", 3),
        ("field_count", 4),
    ]


def test_late_catalog_file_does_not_overwrite_newer_records(spark, tmp_path):
    def upsert_file(file_id, day, *records):
        content = "header\n" + "".join(f"{record},,,,,,\n" for record in records)
        files = [(file_id, at(days=day), content)]
        data = write_tables(tmp_path / str(file_id), catalog_files=files)
        return to_sorted_rows(
            upkeep.catalog_upsert(spark, data, tmp_path).select("name", "outcome")
        )

    assert upsert_file(5, 2, "1,b") == [("b", "inserted")]
    assert upsert_file(9, 1, "1,a", "2,x") == [("b", "unchanged"), ("x", "inserted")]
    assert upsert_file(4, 2, "1,a", "2,y") == [("b", "unchanged"), ("y", "updated")]


@pytest.mark.parametrize("either_join", ["shuffle"], indirect=True)
def test_reading_upserted_ratings_shuffles_only_the_changes(
    spark, odd_data, tmp_path, either_join
):
    upkeep.ratings_upsert(spark, odd_data, tmp_path / "an output")
    ratings_df = Outputs(spark, tmp_path / "an output").table("ratings").read()
    plan = ratings_df._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and "Broadcast" not in plan
    assert plan.count("Exchange") == 1 and plan.index("Bucketed: true") < plan.index(
        "Exchange"
    )
    assert_matches_sql(ratings_df, upkeep_sql.RATINGS_UPSERT, odd_data)
    assert spark.catalog.listTables() == []


@pytest.mark.parametrize(("table", "commits"), [("ratings", 1), ("applied_events", 0)])
def test_interrupted_ratings_upsert_can_be_retried(
    spark, odd_data, tmp_path, table, commits
):
    outputs = Outputs(spark, tmp_path)
    with stop_before_commit(table, after=commits):
        upkeep.ratings_upsert(spark, odd_data, tmp_path)
    assert (outputs.table("ratings").read().count() == len(RATINGS)) == (
        table == "ratings"
    )

    for _ in range(2):
        result_df = upkeep.ratings_upsert(spark, odd_data, tmp_path)
        assert_matches_sql(result_df, upkeep_sql.RATINGS_UPSERT, odd_data)
    assert to_sorted_rows(
        outputs.table("event_quarantine").read().select("event_id")
    ) == [(6,), (7,)]


def test_late_events_do_not_overwrite_newer_changes(spark, odd_data, tmp_path):
    older_events = [event for event in RATING_FEED if event[0] in (1, 4, 12)]
    newer_events = [event for event in RATING_FEED if event not in older_events]
    initial_data = write_tables(
        tmp_path / "first", ratings=RATINGS, rating_feed=newer_events
    )
    upkeep.ratings_upsert(spark, initial_data, tmp_path)
    late_data = write_tables(tmp_path / "late", rating_feed=older_events)
    result_df = upkeep.ratings_upsert(spark, late_data, tmp_path)
    assert_matches_sql(result_df, upkeep_sql.RATINGS_UPSERT, odd_data)


def test_title_stats_refresh_is_incremental_and_applies_each_file_once(
    spark, odd_data, tmp_path
):
    initial_data = write_tables(
        tmp_path / "first", ratings=RATINGS, rating_files=RATING_FILES[:1]
    )
    incremental_data = write_tables(tmp_path / "later", rating_files=RATING_FILES)
    upkeep.title_stats_refresh(spark, initial_data, tmp_path)
    with stop_before_commit("title_stats"):
        upkeep.title_stats_refresh(spark, incremental_data, tmp_path)
    for _ in range(2):
        result_df = upkeep.title_stats_refresh(spark, incremental_data, tmp_path)
        assert_matches_sql(result_df, upkeep_sql.TITLE_STATS_REFRESH, odd_data)


def test_large_table_bucket_can_be_sorted_within_500_mb(spark):
    num_rows = 16_000_000 * spark.sparkContext.defaultParallelism
    bytes_per_sorted_row = 70
    buckets = Buckets.for_rows(spark.range(num_rows), ["id"])
    assert num_rows / buckets.count * bytes_per_sorted_row < 500_000_000
