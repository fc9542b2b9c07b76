from collections import Counter
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import DataFrame

from tastemill.operators import estimates, overlap_estimates, tiles
from tastemill.plans import estimates as jobs
from tastemill.plans import similarity
from tastemill.plans.estimates_sql import (
    EXACT_SUPPORT,
    EXACT_TAG_AUDIENCES,
    EXACT_TITLE_MEANS,
)
from tastemill.plans.similarity_sql import EXACT_OVERLAPS, SIMILAR_TITLES_BY_AUDIENCE
from tastemill.sources.inputs import Inputs
from tastemill.sources.outputs import Outputs
from tests import odd_tables
from tests.support import assert_matches_sql, to_sorted_rows, run_sql


@pytest.fixture(params=["odd_data", "medium_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_tag_audiences_are_within_five_percent(spark, data):
    actual = to_sorted_rows(jobs.approx_tag_audience(spark, data))
    exact = to_sorted_rows(run_sql(EXACT_TAG_AUDIENCES, data))
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in exact], rel=0.05
    )


def test_tag_audiences_ignore_duplicates_and_row_order(spark, medium_data):
    inputs = Inputs(spark, medium_data)
    ratings_df = inputs.read("ratings")
    catalog_df = inputs.read("anime_catalog")
    baseline, with_duplicates = (
        to_sorted_rows(
            estimates.estimate_tag_audiences(df, catalog_df, 13).drop("num_ratings")
        )
        for df in (ratings_df, ratings_df.union(ratings_df).repartition(5))
    )
    assert baseline == with_duplicates


def test_support_quantiles_are_within_rank_error_bound(spark, data):
    actual = jobs.approx_support_quantiles(spark, data).collect()
    assert len(actual) == 12
    support = to_sorted_rows(run_sql(EXACT_SUPPORT, data))
    for row in actual:
        counts = np.array([count for side, count in support if side == row.side])
        ranks = np.flatnonzero(counts == row.approx_count) + 1
        assert row.num_ids == len(counts)
        assert (
            np.abs(ranks - len(counts) * row.per_mille / 1000).min()
            <= len(counts) / 1000 + 1
        )


def test_sampled_means_are_within_sampling_error(spark, data):
    actual = to_sorted_rows(jobs.sampled_title_means(spark, data))
    exact = to_sorted_rows(run_sql(EXACT_TITLE_MEANS, data))
    for (*counts, estimate), (title, count, mean, stddev) in zip(
        actual, exact, strict=True
    ):
        assert counts == [title, count, min(count, 1000)]
        standard_error = stddev * max(1 / 1000 - 1 / count, 0) ** 0.5
        assert abs(estimate - mean) <= 1e-9 + 4 * standard_error


def test_sample_ignores_partitioning_and_weights_duplicates_by_count(
    spark, monkeypatch
):
    monkeypatch.setattr(estimates, "_COPIES_PER_BLOCK", 10_000)
    # A third of the rows are identical, a third repeat 1000 distinct rows, and the rest are unique.
    ratings_df = spark.range(600_000).selectExpr(
        "element_at(array(NULL, id % 1000, id), int(id % 3) + 1) AS user_id",
        "1L AS anime_id",
        "int(id % 3) AS rating",
    )
    sample, repartitioned_sample = (
        to_sorted_rows(estimates.sample_per_title(df, 900, seed=1))
        for df in (ratings_df, ratings_df.repartition(5))
    )
    assert sample == repartitioned_sample
    assert Counter(row[2] for row in sample) == pytest.approx(
        {0: 300, 1: 300, 2: 300}, abs=55
    )


@pytest.mark.parametrize("margin", [estimates.SAMPLE_MARGIN, 0])
def test_sample_reaches_target_size_when_prefilter_undersamples(
    spark, odd_data, tmp_path, monkeypatch, margin
):
    monkeypatch.setattr(estimates, "SAMPLE_MARGIN", margin)
    means = jobs.sampled_title_means(
        spark, odd_data, tmp_path, sample_size=40
    ).collect()
    assert all(row.num_sampled == min(row.num_ratings, 40) for row in means)
    sample_df = (
        Outputs(spark, tmp_path).table("sampled_ratings").read().drop("num_ratings")
    )
    assert Counter(to_sorted_rows(sample_df)) <= Counter(odd_tables.RATINGS)


def test_rows_are_sampled_uniformly(spark):
    # Each of the 2000 titles is rated 1 by user 0 and 2 by the other nine users.
    ratings_df = spark.range(20_000).selectExpr(
        "id % 10 AS user_id", "id DIV 10 AS anime_id", "if(id % 10 = 0, 1, 2) AS rating"
    )
    sample_counts_df = (
        estimates.sample_per_title(ratings_df, 3, seed=1).groupBy("user_id").count()
    )
    assert [count for _, count in to_sorted_rows(sample_counts_df)] == pytest.approx(
        [600] * 10, abs=80
    )


def test_estimated_overlaps_include_high_similarity_pairs(spark, data, monkeypatch):
    monkeypatch.setattr(overlap_estimates, "BLOCK_TITLES", 100)
    exact = {row[:2]: row[2] for row in to_sorted_rows(run_sql(EXACT_OVERLAPS, data))}
    actual = {
        row[:2]: row[2]
        for row in to_sorted_rows(similarity.approx_audience_overlap(spark, data))
    }
    assert actual and all(0.15 <= overlap <= 1 for overlap in actual.values())
    assert actual.keys() >= {pair for pair, overlap in exact.items() if overlap >= 0.2}
    assert actual == pytest.approx({pair: exact[pair] for pair in actual}, abs=0.05)


def test_overlap_accuracy_when_audiences_far_exceed_sample_size(spark):
    user_id_ranges = {
        1: (0, 60_000),
        2: (0, 60_000),
        3: (30_000, 90_000),
        4: (0, 15_000),
        5: (0, 49),
    }
    ratings_df = reduce(
        DataFrame.union,
        (
            spark.range(*bounds).selectExpr(
                "id AS user_id", f"{title}L AS anime_id", "5 AS rating"
            )
            for title, bounds in user_id_ranges.items()
        ),
    )
    actual = to_sorted_rows(
        overlap_estimates.estimate_overlaps(ratings_df, 0.15, 50, 1024, seed=42)
    )
    expected = {(1, 2): 1, (1, 3): 1 / 3, (2, 3): 1 / 3, (1, 4): 1 / 4, (2, 4): 1 / 4}
    assert {row[:2]: row[2] for row in actual} == pytest.approx(expected, abs=0.05)


def test_min_audience_threshold_is_exact_with_duplicates(spark):
    rows = [(user, size, 5) for size in range(47, 53) for user in range(size)] * 2
    ratings_df = spark.createDataFrame(rows, "user_id long, anime_id long, rating int")
    actual = to_sorted_rows(
        overlap_estimates.estimate_overlaps(ratings_df, 0.15, 50, 1024, seed=42)
    )
    assert actual == [(50, 51, 50 / 51), (50, 52, 50 / 52), (51, 52, 51 / 52)]


def test_exact_overlaps_are_independent_of_tiling(
    spark, small_data, either_join, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_TITLES", 14)
    monkeypatch.setattr(tiles, "MEMBERS_PER_TASK", 500)
    monkeypatch.setattr(tiles, "TILES_PER_MERGE", 2)
    monkeypatch.setattr(tiles, "STEPS_AT_ONCE", 100)
    result_df = similarity.similar_titles_by_audience(spark, small_data)
    assert_matches_sql(result_df, SIMILAR_TITLES_BY_AUDIENCE, small_data)
