"""Build per-type recommendation lists from scored titles, keeping only unseen catalog titles."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tastemill.model import FactorModel
from tastemill.operators.joins import prepare_lookup
from tastemill.operators.ranking import SortOrder, top_k
from tastemill.operators.ratings import RATING_KEY, distinct_users, has_ids, seen_pairs
from tastemill.operators.scoring import top_titles
from tastemill.sources.schemas import LIST_FOLDERS

SERIES, MOVIE = LIST_TYPES = list(LIST_FOLDERS)
POOL_SIZE = 50
LIST_LENGTH = 5

_EXPORT_COLUMNS = ["user_id", "type", "rank", "anime_id", "name", "english_name"]


@dataclass(frozen=True)
class ListSettings:
    """Candidate pool size per user and maximum length of each recommendation list."""

    pool_size: int = POOL_SIZE
    list_length: int = LIST_LENGTH


def filter_eligible_titles(catalog: DataFrame) -> DataFrame:
    """Return the id, names and type of titles whose type exactly matches one of ``LIST_TYPES``."""
    titles = catalog.select("anime_id", "name", "english_name", "type")
    return titles.where(col("type").isin(LIST_TYPES))


def select_top_unseen(
    candidates: DataFrame,
    catalog: DataFrame,
    ratings: DataFrame,
    k: int,
    order_by: SortOrder,
) -> DataFrame:
    """Select each user's top ``k`` candidates per type, excluding pairs present in ``ratings``."""
    eligible = candidates.join(
        filter_eligible_titles(catalog).select("anime_id", "type"), "anime_id"
    )
    unseen = eligible.join(seen_pairs(ratings), RATING_KEY, "left_anti")
    return top_k(unseen, k, order_by, per=["user_id", "type"])


def select_picks_from_pool(
    pool: DataFrame, catalog: DataFrame, ratings: DataFrame, k: int
) -> DataFrame:
    """Select recommendations from a model's candidate pool.

    The pool is already truncated, so lists may have fewer than ``k`` titles.
    """
    return select_top_unseen(
        pool, catalog, ratings, k, [desc("predicted_rating"), "anime_id"]
    )


def format_for_export(
    recommendations: DataFrame, catalog: DataFrame, score_col: str = "predicted_rating"
) -> DataFrame:
    """Add title names and output the unclamped score, rounded half-up, as ``rating``."""
    with_names = recommendations.join(
        filter_eligible_titles(catalog).drop("type"), "anime_id"
    )
    return with_names.select(
        *_EXPORT_COLUMNS, F.round(col(score_col).cast("double"), 2).alias("rating")
    )


def merge_lists_by_priority(
    lists_by_source: Mapping[str, DataFrame], k: int
) -> DataFrame:
    """Return the top ``k`` distinct titles per user and type, with earlier sources taking priority."""
    tagged_lists = (
        df.withColumns({"source": lit(source), "source_no": lit(priority)})
        for priority, (source, df) in enumerate(lists_by_source.items())
    )
    combined = reduce(DataFrame.unionByName, tagged_lists)
    first_source = F.min("source_no").over(Window.partitionBy(*RATING_KEY))
    deduplicated = combined.withColumn("first_no", first_source).where(
        "source_no = first_no"
    )
    ranked = top_k(deduplicated, k, ["source_no", "rank"], per=["user_id", "type"])
    return ranked.drop("source_no", "first_no")


def recommend_from_all_titles(
    model: FactorModel, catalog: DataFrame, ratings: DataFrame, k: int
) -> DataFrame:
    """Return each user's top ``k`` unseen titles per type, scoring all titles instead of a pool."""
    titles = model.titles.join(
        filter_eligible_titles(catalog).select("anime_id", "type"), "anime_id"
    )
    return top_titles(model.users, titles, k, types=LIST_TYPES, exclude=ratings)


def get_rated_candidates(pool: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the candidates already present in ``ratings``, with the user's mean rating of each."""
    mean_ratings = (
        ratings.where(has_ids())
        .groupBy(*RATING_KEY)
        .agg(avg("rating").alias("own_rating"))
    )
    return pool.join(mean_ratings, RATING_KEY).select(
        "user_id",
        col("rank").alias("pool_rank"),
        "anime_id",
        "predicted_rating",
        "own_rating",
    )


def count_candidate_outcomes(
    pool: DataFrame, catalog: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return each user's pool size and candidate counts by outcome."""
    outcome = (
        when(isnull("known"), "uncatalogued")
        .when(col("seen"), "seen")
        .when(col("type") == SERIES, "series")
        .when(col("type") == MOVIE, "movies")
        .otherwise("other")
    )
    outcome_counts = (
        count_if(col("fate") == name).cast("int").alias(f"num_{name}")
        for name in ("uncatalogued", "seen", "series", "movies", "other")
    )
    return (
        pool.join(seen_pairs(ratings).withColumn("seen", lit(True)), RATING_KEY, "left")
        .join(
            catalog.select("anime_id", "type", lit(True).alias("known")),
            "anime_id",
            "left",
        )
        .select("user_id", outcome.alias("fate"))
        .groupBy("user_id")
        .agg(count("*").cast("int").alias("pool_size"), *outcome_counts)
    )


def select_picks_from_shared_pool(
    pool: DataFrame, users: DataFrame, catalog: DataFrame, ratings: DataFrame, k: int
) -> DataFrame:
    """Select recommendations for ``users`` from one small pool of ``rank``, ``anime_id`` and ``score``.

    The pool is attached as a single array, and only pool titles are collected from each user's
    ratings. Each user therefore takes one row until selection, however many ratings they have.
    """
    pool = prepare_lookup(pool.select("rank", "anime_id", "score"))
    candidates = filter_eligible_titles(catalog).join(pool, "anime_id")
    candidate_struct = struct("rank", "type", "anime_id", "score")
    sorted_pool = candidates.select(sort_array(collect_list(candidate_struct))).scalar()
    seen_by_user = (
        ratings.join(pool, "anime_id", "left_semi")
        .groupBy("user_id")
        .agg(collect_set("anime_id").alias("seen"))
    )
    seen_titles = coalesce("seen", array())
    eligible = F.filter(
        "pool",
        lambda candidate: (candidate["type"] == col("type"))
        & ~array_contains(seen_titles, candidate["anime_id"]),
    )
    return (
        distinct_users(users)
        .join(seen_by_user, "user_id", "left")
        .withColumn("type", explode(lit(LIST_TYPES)))
        .withColumn("pool", sorted_pool)
        .select(
            "user_id",
            "type",
            posexplode(F.slice(eligible, 1, k)).alias("place", "pick"),
        )
        .selectExpr(
            "user_id", "type", "place + 1 AS rank", "pick.anime_id", "pick.score"
        )
    )


def score_neighbours(
    ratings: DataFrame, neighbours: DataFrame, min_rating: int
) -> DataFrame:
    """Score the neighbours of titles each user rated at least ``min_rating`` by summed similarity."""
    similarities = prepare_lookup(
        neighbours.select("anime_id", "similar_id", "similarity")
    )
    return (
        seen_pairs(ratings.where(col("rating") >= min_rating))
        .join(similarities, "anime_id")
        .groupBy("user_id", col("similar_id").alias("anime_id"))
        .agg(F.sum("similarity").alias("score"), count("*").alias("num_sources"))
    )
