"""Backtest recommendations built from stored ratings against the titles users liked later."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    size,
    sort_array,
    struct,
)

from tastemill.model import FactorModel
from tastemill.operators.ranking import number_rows
from tastemill.operators.ratings import RATING_KEY, filter_by_users, has_ids, seen_pairs
from tastemill.operators.selection import filter_eligible_titles
from tastemill.session import materialize

_LIST_KEYS = ["user_id", "type"]


def build_popularity_baseline(model: FactorModel) -> FactorModel:
    """Build a one-factor model that ranks titles by rating count for every user."""
    ranked = number_rows(model.titles, "place", [desc("num_ratings"), "anime_id"])
    return replace(
        model,
        users=model.users.withColumn("features", array(lit(1.0))),
        titles=ranked.withColumn("features", array(-col("place").cast("double"))),
    )


def get_seen_pairs(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Return the user-title pairs present in the ratings for the model's users.

    Uses the users' ``seen`` column when available to avoid rescanning the ratings.
    """
    if "seen" in model.users.columns:
        return model.users.select("user_id", explode("seen").alias("anime_id"))
    return materialize(
        filter_by_users(ratings.where(has_ids()), model.users).select(RATING_KEY)
    )


def get_eligible_likes(
    likes: DataFrame, model: FactorModel, catalog: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return the liked pairs that were eligible for recommendation, with their list ``type``."""
    titles = (
        filter_eligible_titles(catalog)
        .select("anime_id", "type")
        .join(model.titles, "anime_id", "semi")
    )
    unseen = filter_by_users(likes, model.users).join(
        seen_pairs(ratings), RATING_KEY, "left_anti"
    )
    return unseen.join(titles, "anime_id")


def compute_list_hits(
    likes: DataFrame, lists_by_name: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the like count and each named list's ids and hit count, per user and type with likes."""
    ranked_ids = sort_array(collect_list(struct("rank", "anime_id")))["anime_id"]
    result = likes.groupBy(*_LIST_KEYS).agg(count("*").alias("num_liked"))
    labels = likes.select(*RATING_KEY, lit(True).alias("liked"))
    for name, recommendations in lists_by_name.items():
        ids_col, hits_col = f"{name}_ids", f"{name}_hits"
        per_list = recommendations.join(labels, RATING_KEY, "left").groupBy(*_LIST_KEYS)
        hits = per_list.agg(
            ranked_ids.alias(ids_col), count("liked").cast("int").alias(hits_col)
        )
        # Liked titles are eligible, so every user and type with likes has a non-empty list.
        result = result.join(hits, _LIST_KEYS)
    return result


def aggregate_hits(hits: DataFrame, recommenders: list[str]) -> DataFrame:
    """Count lists, recommendations and hits per type and ``recommender``."""
    metrics = (
        struct(
            lit(name).alias("recommender"),
            size(f"{name}_ids").alias("picks"),
            col(f"{name}_hits").alias("hits"),
        )
        for name in recommenders
    )
    return (
        hits.select("type", inline(array(*metrics)))
        .groupBy("type", "recommender")
        .agg(
            count("*").alias("num_lists"),
            F.sum("picks").alias("num_picks"),
            F.sum("hits").alias("num_hits"),
        )
    )
