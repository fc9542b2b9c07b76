"""Test query plans and results under large-scale conditions: no broadcasts and many partitions."""

import re

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tastemill.jobs import JOBS
from tastemill.operators import joins, raters
from tastemill.operators.ranking import number_rows, top_k
from tastemill.operators.title_stats import title_stats
from tests.support import (
    assert_matches_sql,
    get_query_plan,
    to_sorted_rows,
    get_job_sql,
    write_tables,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame with about a third of its rows in group 0."""
    return (
        spark.range(3000)
        .selectExpr("id", "if(id % 3 = 0, 0, id % 500) AS grp")
        .repartition(5)
    )


def test_rows_are_numbered_across_partitions(skewed, many_partitions):
    numbered_df = number_rows(skewed, "number", [desc("id")])
    assert to_sorted_rows(numbered_df.select("id", "number")) == [
        (n, 3000 - n) for n in range(3000)
    ]

    numbered_by_group_df = number_rows(skewed, "number", ["id"], per=["grp"])
    last_number_by_group = {}
    for _, group, row_number in to_sorted_rows(numbered_by_group_df):
        assert row_number == last_number_by_group.get(group, 0) + 1
        last_number_by_group[group] = row_number
    group_partitions_df = numbered_by_group_df.select(
        "grp", spark_partition_id()
    ).distinct()
    assert group_partitions_df.where("grp = 0").count() > 1


def test_top_k_applies_limit_before_shuffle(skewed):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_query_plan(top_k(skewed, 5, ["id"], ["grp"])),
    )
    assert "TakeOrderedAndProject" in get_query_plan(top_k(skewed, 5, ["id"]))


@pytest.mark.parametrize(
    ("limit", "join"), [(20, "BroadcastHashJoin"), (19, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(
    skewed, monkeypatch, session_setting, limit, join
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", limit)
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup_df = joins.prepare_lookup(skewed.where("grp < 10").groupBy("grp").count())
    assert join in get_query_plan(skewed.join(lookup_df, "grp"))


def test_title_stats_use_column_pruning_and_partial_aggregation(spark, small_data):
    plan = get_query_plan(JOBS["best_and_worst_per_type"](spark, small_data))
    assert "ReadSchema: struct<anime_id:bigint,rating:int>" in plan
    assert "partial_count(rating" in plan


@pytest.mark.parametrize("either_join", ["shuffle"], indirect=True)
@pytest.mark.parametrize(
    "name",
    [
        "damped_title_ranking",
        "fallback_recommendations",
        "neighbour_recommendations",
        "personal_vs_community",
        "pick_csv_read",
        "rating_bias_model",
        "ratings_upsert",
        "text_reports",
        "user_favourite_genres",
    ],
)
def test_results_match_sql_without_broadcasts(
    spark, odd_data, either_join, many_partitions, name
):
    result_df = JOBS[name](spark, odd_data)
    assert not re.search("CartesianProduct|NestedLoopJoin", get_query_plan(result_df))
    assert_matches_sql(result_df, get_job_sql(name), odd_data)


def test_user_stats_need_one_shuffle(spark, odd_data):
    stats_df = JOBS["user_rating_stats"](spark, odd_data)
    assert get_query_plan(stats_df).count("Exchange hashpartitioning") == 1
    assert_matches_sql(stats_df, get_job_sql("user_rating_stats"), odd_data)


@pytest.mark.parametrize("name", ["user_rating_stats", "user_favourite_genres"])
def test_skewed_user_is_aggregated_before_shuffle(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(raters, "ROWS_PER_TASK", 50)
    ratings = [(n % 40 if n < 200 else 7, n % 3, n % 11) for n in range(500)]
    catalog = [(title, None, None, "Drama", None, "TV") for title in range(3)]
    data = write_tables(tmp_path, ratings=ratings, anime_catalog=catalog)
    result_df = JOBS[name](spark, data)
    assert "ENSURE_REQUIREMENTS" in get_query_plan(result_df)
    assert_matches_sql(result_df, get_job_sql(name), data)


def test_favourite_genres_need_one_shuffle(spark, odd_data, session_setting):
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    favourites_df = JOBS["user_favourite_genres"](spark, odd_data)
    assert get_query_plan(favourites_df).count("Exchange hashpartitioning") == 1
    assert_matches_sql(favourites_df, get_job_sql("user_favourite_genres"), odd_data)
