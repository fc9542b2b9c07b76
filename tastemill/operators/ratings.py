"""Rating transformations: casting, merging, filtering by user, and applying feed events."""

from functools import singledispatch

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from tastemill.functions.numbers import parse_lenient_integer
from tastemill.operators.joins import splittable

RATING_KEY = ["user_id", "anime_id"]

# Maximum number of user ids to inline in a pushed-down IN predicate.
MAX_PUSHED_USERS = 5000


def has_ids() -> Column:
    """Return a predicate for rows with non-null ``user_id`` and ``anime_id``."""
    return expr("user_id IS NOT NULL AND anime_id IS NOT NULL")


def is_complete() -> Column:
    """Return a predicate for rows with non-null ``user_id``, ``anime_id`` and ``rating``."""
    return has_ids() & col("rating").isNotNull()


def filter_complete_ratings(ratings: DataFrame) -> DataFrame:
    """Return the complete rows, usable for training. Duplicates and out-of-range values are kept."""
    return ratings.where(is_complete())


def cast_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Cast the id and rating columns from strings to integers; invalid values become null."""
    return raw_ratings.withColumns(
        {
            "user_id": parse_lenient_integer(col("user_id")),
            "anime_id": parse_lenient_integer(col("anime_id")),
            "rating": parse_lenient_integer(col("rating"), "int"),
        }
    )


def cast_personal_ratings(personal: DataFrame) -> DataFrame:
    """Cast user-entered ratings to integers; invalid values become null."""
    return personal.withColumn("rating", parse_lenient_integer(col("rating"), "int"))


def merge_ratings(community: DataFrame, personal: DataFrame) -> DataFrame:
    """Union community and personal ratings. A user-title pair rated in both counts twice."""
    return community.unionByName(cast_personal_ratings(personal))


def distinct_users(df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``user_id`` values."""
    return df.select("user_id").where("user_id IS NOT NULL").distinct()


def filter_by_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Filter ``df`` to the given users. Duplicates in ``users`` do not affect the result."""
    return df.join(splittable(distinct_users(users)), "user_id", "left_semi")


def push_down_user_filter(df: DataFrame, users: DataFrame) -> DataFrame:
    """Filter ``df`` with an IN predicate if there are at most ``MAX_PUSHED_USERS`` distinct users.

    Apply this before a join with ``users``; it does not change the join's result. Unlike the join,
    the predicate is pushed down to Parquet, which skips row groups containing none of these users.
    """
    user_ids = [row.user_id for row in distinct_users(users).take(MAX_PUSHED_USERS + 1)]
    if len(user_ids) > MAX_PUSHED_USERS:
        return df
    return df.where(
        f"user_id IN ({', '.join(f'{user_id}L' for user_id in user_ids) or 'NULL'})"
    )


def seen_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-title pairs, regardless of rating."""
    return ratings.where(has_ids()).select(*RATING_KEY).distinct()


def get_latest_events(feed: DataFrame) -> DataFrame:
    """Return the latest event per user-title pair, by ``rated_at`` and then ``event_id``.

    Also supports streaming DataFrames, keeping one event per pair as state.
    """
    latest = F.max(struct("rated_at", "event_id", "rating")).alias("latest")
    return (
        feed.where(has_ids())
        .groupBy(*RATING_KEY)
        .agg(latest)
        .select(*RATING_KEY, "latest.*")
    )


def filter_newer_events(events: DataFrame, applied_events: DataFrame) -> DataFrame:
    """Keep each pair's latest event only if it is newer than any already applied to that pair."""
    version = struct("rated_at", "event_id")
    joined = events.join(
        applied_events.select(*RATING_KEY, version.alias("applied")), RATING_KEY, "left"
    )
    return joined.where(col("applied").isNull() | (version > col("applied"))).drop(
        "applied"
    )


@singledispatch
def apply_events(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert each pair's latest event, replacing all of its rows; a null rating deletes the pair.

    Also accepts a matrix from ``rating_matrix.prepare_for_refits``, which is not reshuffled.
    """
    unchanged = ratings.join(
        splittable(events.select(*RATING_KEY)), RATING_KEY, "left_anti"
    )
    return unchanged.unionByName(
        events.where("rating IS NOT NULL").select(ratings.columns)
    )
