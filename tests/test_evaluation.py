import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import array, col, cos, greatest, lit, sin

from tastemill.model import AlsSettings, FactorModel
from tastemill.operators.backtest import get_seen_pairs
from tastemill.operators.factorization import train
from tastemill.operators.segments import segment_users
from tastemill.plans import modelling
from tests import odd_tables
from tests.brute_force import complete, rmse, split_factors_by_side
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    sort_rows,
    to_sorted_rows,
    write_tables,
)
from tests.taste_tables import CATALOG, RATINGS, USERS

TRAINING_RATINGS = [row for row in complete(RATINGS) if (row[0] + row[1]) % 5]
HOLDOUT_RATINGS = [row for row in complete(RATINGS) if (row[0] + row[1]) % 5 == 0]


def compute_training_mean(title):
    return np.mean([row[2] for row in TRAINING_RATINGS if row[1] == title])


@pytest.fixture(scope="module")
def vectors(spark):
    """Return user and title factors trained without the holdout ratings."""
    model = train(
        spark.createDataFrame(make_arrow_table("ratings", TRAINING_RATINGS)),
        AlsSettings(),
    )
    return split_factors_by_side(model.factors())


@pytest.fixture(scope="module")
def predictions(vectors):
    users, titles = vectors
    ratings_by_pair = defaultdict(list)
    for user, title, rating in HOLDOUT_RATINGS:
        if user in users and title in titles:
            ratings_by_pair[user, title].append(rating)
    return sort_rows(
        (
            user,
            title,
            float(np.mean(ratings)),
            float(np.float32(users[user] @ titles[title])),
        )
        for (user, title), ratings in ratings_by_pair.items()
    )


def test_segments_are_compact_ordered_by_size_and_deterministic(
    spark, medium_data, session_setting
):
    rows = to_sorted_rows(modelling.taste_segments(spark, medium_data))
    features = np.array([row[2] for row in rows])
    segments = np.array([row[3] for row in rows]) - 1
    assert min(row[1] for row in rows) == 5
    np.testing.assert_allclose(np.linalg.norm(features, axis=1), 1, atol=1e-6)

    sizes = np.bincount(segments)
    assert len(sizes) == 8 and sizes[-1] > 0 and np.all(np.diff(sizes) <= 0)
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(8)]
    )
    distances = np.sum((features[:, None] - centroids) ** 2, axis=2)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.97
    assert np.sum((features - centroids[segments]) ** 2) < 0.8 * np.sum(
        (features - features.mean(0)) ** 2
    )

    session_setting("spark.sql.shuffle.partitions", "3")
    assert to_sorted_rows(modelling.taste_segments(spark, medium_data)) == rows


def test_two_segments_recover_synthetic_clusters(spark, taste_data):
    rows = modelling.taste_segments(spark, taste_data, num_segments=2).collect()
    assert (
        len({(row.user_id % 2, row.segment) for row in rows if row.user_id in USERS})
        == 2
    )


@pytest.mark.parametrize("num_tastes", [3, 8])
def test_duplicate_user_vectors_produce_no_empty_segments(spark, num_tastes):
    angle = greatest(col("id") - 2000, lit(0)) ** 8 / 1e7
    users = spark.range(2000 + num_tastes).select(
        col("id").alias("user_id"),
        lit(5).alias("num_ratings"),
        array(cos(angle), sin(angle)).alias("features"),
    )
    segmented = segment_users(FactorModel(AlsSettings(rank=2), users, users), 8, 5)
    sizes = to_sorted_rows(segmented.groupBy("segment").count())
    assert sizes == [(1, 2001), *((segment, 1) for segment in range(2, num_tastes + 1))]


def test_forecast_beats_mean_baseline_on_test_titles(spark, medium_data):
    titles = modelling.unrated_title_forecast(spark, medium_data).toPandas()
    train_pdf = titles[titles.usage == "train"]
    test_pdf = titles[titles.usage == "test"]
    assert (
        np.isfinite(titles.predicted_rating).all() and (titles.usage == "unrated").any()
    )
    forecast_rmse = np.sqrt(
        np.mean((test_pdf.predicted_rating - test_pdf.avg_rating) ** 2)
    )
    assert forecast_rmse < 0.98 * np.sqrt(
        np.mean((train_pdf.avg_rating.mean() - test_pdf.avg_rating) ** 2)
    )


def test_forecast_ignores_the_ratings_of_test_titles(spark, odd_data, tmp_path):
    ratings = [
        (user, title, 1 if title and title % 5 == 0 else rating)
        for user, title, rating in odd_tables.RATINGS
    ]
    modified_data = write_tables(
        tmp_path, anime_catalog=odd_tables.CATALOG, ratings=ratings
    )
    before, after = (
        to_sorted_rows(modelling.unrated_title_forecast(spark, data).drop("avg_rating"))
        for data in (odd_data, modified_data)
    )
    assert_same_rows(after, before)
    assert (
        len({prediction for title, _, prediction in before if 100 <= title < 150}) == 1
    )


def test_seen_pairs_are_read_from_model_when_available(spark, either_join):
    rows = [
        (1, 10, 8),
        (1, 11, None),
        (1, None, 3),
        (2, 11, 5),
        (3, 10, None),
        (None, 10, 4),
    ]
    ratings = spark.createDataFrame(make_arrow_table("ratings", rows))
    target_users = ratings.where("user_id != 2")
    model = train(
        ratings, AlsSettings(iterations=1), only_users=target_users, with_seen=True
    )
    fallback_ratings = ratings.limit(0) if "seen" in model.users.columns else ratings
    assert to_sorted_rows(get_seen_pairs(model, fallback_ratings)) == [(1, 10), (1, 11)]
