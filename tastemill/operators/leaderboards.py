"""Rank titles, genres and studios from catalog rows enriched with rating statistics."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    asc,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    grouping,
    lit,
    map_from_arrays,
    posexplode,
    when,
)

from tastemill.functions.text import split_tags
from tastemill.operators.ranking import number_rows, top_k

# The catalog column that holds each kind of tag.
TAG_COLUMNS = {"genre": "genres", "studio": "studios"}

# Minimum support to be ranked: ratings per title and rated titles per studio.
MIN_RATINGS = 1000
MIN_STUDIO_TITLES = 50


@dataclass(frozen=True)
class LeaderboardRules:
    """Eligibility thresholds and size limits for the four leaderboards."""

    min_ratings: int = MIN_RATINGS
    min_studio_titles: int = MIN_STUDIO_TITLES
    num_titles: int = 10
    num_tags: int = 15


def explode_tags(titles: DataFrame, *, distinct: bool = False) -> DataFrame:
    """Explode to one row per title and tag, adding ``kind``, ``tag`` and its position ``tag_no``.

    A tag that a title lists twice produces two rows unless ``distinct`` is set.
    """
    tags_by_kind = map_from_arrays(lit(list(TAG_COLUMNS)), array(*TAG_COLUMNS.values()))
    tags = split_tags(col("tags"))
    return (
        titles.select("*", explode(tags_by_kind).alias("kind", "tags"))
        .select(
            "*",
            posexplode(array_distinct(tags) if distinct else tags).alias("no", "tag"),
        )
        .select(*titles.columns, "kind", (col("no") + 1).alias("tag_no"), "tag")
    )


def filter_by_min_ratings(rated_titles: DataFrame, min_ratings: int) -> DataFrame:
    """Return the titles with at least ``min_ratings`` ratings."""
    return rated_titles.where(col("num_ratings") >= min_ratings)


def tag_stats(rated_titles: DataFrame) -> DataFrame:
    """Compute the title count and unweighted mean of title ratings for each genre and studio."""
    return (
        explode_tags(rated_titles)
        .groupBy("kind", "tag")
        .agg(avg("avg_rating").alias("mean_rating"), count("*").alias("num_animes"))
    )


def _tag_order() -> list[Column]:
    """Order tags by descending mean, rounded so that summation order cannot break ties."""
    return [F.round("mean_rating", 6).desc_nulls_last(), asc("tag")]


def rank_tags(titles: DataFrame, kind: str, min_titles: int = 0) -> DataFrame:
    """Rank all genres or all studios with at least ``min_titles`` titles by mean rating."""
    stats = tag_stats(titles).where(
        (col("kind") == kind) & (col("num_animes") >= min_titles)
    )
    return number_rows(stats, "rank", _tag_order()).select(
        col("tag").alias(kind), "mean_rating", "num_animes", "rank"
    )


def top_and_bottom_k(titles: DataFrame, k: int, *group_cols: str) -> DataFrame:
    """Return the top and bottom ``k`` titles by mean rating, labelled by ``side``."""
    with_side = titles.withColumn("side", explode(lit(["best", "worst"])))
    mean = col("avg_rating")
    rating_order = when(col("side") == "best", -mean).otherwise(mean).asc_nulls_last()
    return top_k(with_side, k, [rating_order, "anime_id"], per=[*group_cols, "side"])


def top_k_per_tag(titles: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` titles by mean rating for each genre and studio."""
    tagged = explode_tags(titles, distinct=True)
    return top_k(tagged, k, [desc("avg_rating"), "anime_id"], per=["kind", "tag"])


def leaderboards(rated_titles: DataFrame, rules: LeaderboardRules) -> DataFrame:
    """Build one table with four sections: best titles, worst titles, genres and studios.

    ``rated_titles`` is read twice, so pass a materialized DataFrame.
    """
    titles = top_and_bottom_k(
        filter_by_min_ratings(rated_titles, rules.min_ratings), rules.num_titles
    ).selectExpr(
        "side || '_titles' AS section",
        "rank",
        "anime_id",
        "name",
        "english_name",
        "type",
        "avg_rating AS mean_rating",
        "num_ratings AS support",
    )
    eligible = (col("kind") == "genre") | (col("num_animes") >= rules.min_studio_titles)
    tags = top_k(
        tag_stats(rated_titles).where(eligible),
        rules.num_tags,
        _tag_order(),
        per=["kind"],
    )
    tags = tags.selectExpr(
        "kind || 's' AS section",
        "rank",
        "tag AS name",
        "mean_rating",
        "num_animes AS support",
    )
    return titles.unionByName(tags, allowMissingColumns=True)


def genre_type_cube(rated_titles: DataFrame) -> DataFrame:
    """Aggregate by genre and type, by each alone and overall, counting a title once per group.

    A plain cube over exploded genres would count a title once per genre in the totals by type.
    Instead, each title gets one row per distinct genre plus one with a null genre, and only that
    extra row contributes to the ``type`` and ``total`` grains.
    """
    genres = array_distinct(coalesce(split_tags(col("genres")), array()))
    by_genre = col("genre").isNotNull()
    by_type = col("by_type")
    grain = (
        when(by_genre & by_type, "genre_type")
        .when(by_genre, "genre")
        .when(by_type, "type")
        .otherwise("total")
    )
    totals = (
        rated_titles.where("num_ratings > 0")
        .withColumn("genre", explode(array_append(genres, lit(None).cast("string"))))
        .groupingSets([["genre", "type"], ["genre"]], "genre", "type")
        .agg(
            count("*").alias("num_animes"),
            F.sum("num_ratings").alias("num_ratings"),
            avg("avg_rating").alias("mean_rating"),
            (F.sum("rating_sum") / F.sum("num_ratings")).alias("pooled_rating"),
            (grouping("type") == 0).alias("by_type"),
        )
    )
    return totals.select(grain.alias("grain"), "*").drop("by_type")
