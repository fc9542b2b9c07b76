"""Test that pre-partitioned ratings produce the same models without being reshuffled."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tastemill.functions.vectors import seeded_uniform, seeded_uniform_array
from tastemill.model import AlsSettings
from tastemill.operators import user_blocks
from tastemill.operators.factorization import train, materialize_user_factors
from tastemill.operators.rating_matrix import prepare_for_refits
from tastemill.operators.ratings import apply_events, get_latest_events
from tastemill.sources.inputs import Inputs
from tests.brute_force import USER, assert_same_vectors, fit_side, split_factors_by_side
from tests.support import make_arrow_table, at, get_query_plan, to_sorted_rows
from tests.taste_tables import RATINGS_AFTER_FEED

FAST_ALS_SETTINGS = AlsSettings(rank=2, iterations=1)


@pytest.mark.parametrize("seed", [42, -7, 2**40])
def test_seeded_uniform_array_matches_spark_expression(spark, seed):
    ids = [-(2**63), -1, 0, 5, 2**33, 2**63 - 1]
    uniform_cols = [
        seeded_uniform(lit(row_id).cast("bigint"), lit(seed), lit(3)) for row_id in ids
    ]
    expected = list(spark.range(1).select(uniform_cols).first())
    assert seeded_uniform_array(np.array(ids), seed, 3).tolist() == expected


def test_events_are_applied_to_blocks_without_reshuffling_ratings(
    spark, taste_data, monkeypatch
):
    monkeypatch.setattr(user_blocks, "MAX_BLOCK_ROWS", 300)
    monkeypatch.setattr(user_blocks, "MAX_HELD_BYTES", 20_000)
    inputs = Inputs(spark, taste_data)
    settings = AlsSettings(iterations=1)
    ratings_df = inputs.read("ratings")
    events_df = get_latest_events(inputs.read("rating_feed"))
    partitioned_ratings = prepare_for_refits(ratings_df, settings.rank)
    initial_model = materialize_user_factors(train(partitioned_ratings, settings))

    refitted_model = train(
        apply_events(partitioned_ratings, events_df), settings, start=initial_model
    )
    assert "Bucketed: true" in get_query_plan(refitted_model.users)
    factors = split_factors_by_side(refitted_model.factors())
    assert_same_vectors(factors[0], fit_side(RATINGS_AFTER_FEED, USER, factors[1]))
    reference_model = train(
        apply_events(ratings_df, events_df), settings, start=initial_model
    )
    for actual, expected in zip(
        factors, split_factors_by_side(reference_model.factors())
    ):
        assert_same_vectors(actual, expected)


def test_training_handles_events_and_users_exceeding_block_capacity(spark, monkeypatch):
    monkeypatch.setattr(user_blocks, "MAX_BLOCK_ROWS", 4)
    ratings_df = spark.createDataFrame(
        make_arrow_table("ratings", [(0, 1, 5), (1, 2, 6)])
    )
    changes = [(0, 1, None), *((user, 1, 7) for user in range(1, 6))]
    events_df = spark.createDataFrame(make_arrow_table("ratings", changes))
    updated_ratings = apply_events(
        prepare_for_refits(ratings_df, FAST_ALS_SETTINGS.rank), events_df
    )
    model = train(
        updated_ratings,
        FAST_ALS_SETTINGS,
        only_users=spark.range(-50, 3).toDF("user_id"),
    )
    assert to_sorted_rows(model.users.select("user_id", "num_ratings")) == [
        (1, 2),
        (2, 1),
    ]
