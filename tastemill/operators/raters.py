"""Per-user statistics. All support map-side aggregation, so skew from bot users is cheap."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
)

from tastemill.functions.text import split_tags
from tastemill.operators.joins import prepare_lookup, text_fits_broadcast
from tastemill.operators.ranking import top_k
from tastemill.operators.ratings import filter_complete_ratings, cast_personal_ratings
from tastemill.operators.title_stats import mean_rating, compute_title_totals

# Target rows per aggregation task, low enough for the groups to fit in memory.
ROWS_PER_TASK = 1_000_000
_USER_BUCKETS = 4096


def _aggregate_within_users(
    rows: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a high-cardinality aggregation whose grouping keys include ``user_id``.

    With nearly as many groups as rows, map-side aggregation only widens rows and causes spills,
    so the input is first repartitioned once by user. Only skewed user hash buckets, those more
    than ``ROWS_PER_TASK`` rows above the mean, are aggregated before the shuffle. This keeps a
    bot's rows from all landing in one task.
    """
    bucket = pmod(xxhash64("user_id"), lit(_USER_BUCKETS))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    num_rows = sum(bucket_sizes.values())
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(num_rows / ROWS_PER_TASK), parallelism)
    skew_threshold = num_rows / _USER_BUCKETS + ROWS_PER_TASK
    skewed_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    unskewed = aggregate(
        rows.where(~bucket.isin(skewed_buckets)).repartition(num_partitions, "user_id")
    )
    return (
        unskewed.union(aggregate(rows.where(bucket.isin(skewed_buckets))))
        if skewed_buckets
        else unskewed
    )


def compute_user_stats(ratings: DataFrame) -> DataFrame:
    """Compute each user's rating and title counts, and rating mean, standard deviation and range."""

    def aggregate(rows: DataFrame) -> DataFrame:
        return rows.groupBy("user_id").agg(
            count("*").alias("num_ratings"),
            count_distinct("anime_id").alias("num_titles"),
            avg("rating").alias("avg_rating"),
            stddev_pop("rating").alias("sd_rating"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )

    return _aggregate_within_users(filter_complete_ratings(ratings), aggregate)


def rank_favourite_genres(
    ratings: DataFrame, catalog: DataFrame, k: int, min_ratings: int
) -> DataFrame:
    """Return each user's ``k`` best-rated genres among those they rated at least ``min_ratings`` times."""
    genre = explode(array_distinct(split_tags(col("genres")))).alias("genre")
    genres = catalog.select("anime_id", genre)
    can_broadcast = text_fits_broadcast(genres)

    def aggregate(rows: DataFrame) -> DataFrame:
        stats = (
            rows.join(broadcast(genres) if can_broadcast else genres, "anime_id")
            .groupBy("user_id", "genre")
            .agg(count("*").alias("num_ratings"), avg("rating").alias("avg_rating"))
            .where(col("num_ratings") >= min_ratings)
        )
        top_genres = top_k(
            stats, k, [desc("avg_rating"), desc("num_ratings"), "genre"], ["user_id"]
        )
        return top_genres.select(
            "user_id", "rank", "genre", "num_ratings", "avg_rating"
        )

    # Repartition by user only for a broadcast join; a shuffle join would discard the partitioning.
    complete_ratings = filter_complete_ratings(ratings)
    return (
        _aggregate_within_users(complete_ratings, aggregate)
        if can_broadcast
        else aggregate(complete_ratings)
    )


def compare_with_community(personal: DataFrame, community: DataFrame) -> DataFrame:
    """Compare each user's personal ratings with the community's mean ratings of the same titles."""
    title_means = prepare_lookup(
        compute_title_totals(community).select("anime_id", mean_rating())
    )
    return (
        filter_complete_ratings(cast_personal_ratings(personal))
        .join(title_means, "anime_id")
        .groupBy("user_id")
        .agg(
            count("*").alias("num_compared"),
            avg("rating").alias("personal_mean"),
            avg("avg_rating").alias("community_mean"),
            avg(F.abs(col("rating") - col("avg_rating"))).alias("mean_abs_gap"),
        )
    )
