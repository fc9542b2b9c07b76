"""Jobs that summarize and rank titles, genres and studios by community ratings.

All non-null ratings are included, even duplicates, ratings without a user and out-of-range values;
``audits`` reports their counts. Tags and types are matched exactly, without normalization.
"""

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import leaderboards as boards
from tastemill.operators import title_stats as stats
from tastemill.operators.leaderboards import (
    MIN_RATINGS,
    MIN_STUDIO_TITLES,
    LeaderboardRules,
)
from tastemill.operators.ranking import number_rows
from tastemill.session import materialize
from tastemill.sources.inputs import Inputs, Locations
from tastemill.sources.outputs import Outputs

_RANKED_TITLE = ["rank", "anime_id", "name", "avg_rating", "num_ratings"]


def _load_rated_titles(spark: SparkSession, data: Locations) -> DataFrame:
    inputs = Inputs(spark, data)
    return stats.get_rated_titles(inputs.read("ratings"), inputs.read("anime_catalog"))


def exploratory_report(
    spark: SparkSession,
    data: Locations,
    *,
    rules: LeaderboardRules = LeaderboardRules()
) -> DataFrame:
    """Return the top and bottom titles, top genres and top studios in one pass over ratings."""
    return boards.leaderboards(materialize(_load_rated_titles(spark, data)), rules)


def title_rating_stats(spark: SparkSession, data: Locations) -> DataFrame:
    """Return the rating count and mean per title, including titles missing from the catalog."""
    ratings = Inputs(spark, data).read("ratings")
    return stats.title_stats(ratings).select("anime_id", "num_ratings", "avg_rating")


def rated_catalog(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Write rated titles with their catalog columns, rating count and mean to ``rated_catalog``."""
    rated_titles = _load_rated_titles(spark, data).select(
        "anime_id",
        "name",
        "english_name",
        "genres",
        "studios",
        "type",
        "num_ratings",
        "avg_rating",
    )
    return Outputs(spark, output).table("rated_catalog").replace(rated_titles)


def title_tags(spark: SparkSession, data: Locations) -> DataFrame:
    """Explode each title's genre and studio lists into one row per entry."""
    catalog = Inputs(spark, data).read("anime_catalog")
    return boards.explode_tags(catalog).select("anime_id", "kind", "tag_no", "tag")


def genre_ratings(spark: SparkSession, data: Locations) -> DataFrame:
    """Rank all genres by the average of their per-title mean ratings."""
    return boards.rank_tags(_load_rated_titles(spark, data), "genre")


def studio_ratings(
    spark: SparkSession, data: Locations, *, min_titles: int = MIN_STUDIO_TITLES
) -> DataFrame:
    """Rank studios with at least ``min_titles`` rated titles by the average of per-title means."""
    return boards.rank_tags(_load_rated_titles(spark, data), "studio", min_titles)


def best_and_worst_per_type(
    spark: SparkSession, data: Locations, *, k: int = 10, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return each type's top and bottom ``k`` titles with at least ``min_ratings`` ratings."""
    titles = boards.filter_by_min_ratings(_load_rated_titles(spark, data), min_ratings)
    ranked = boards.top_and_bottom_k(titles.where("type IS NOT NULL"), k, "type")
    return ranked.select("type", "side", *_RANKED_TITLE)


def top_titles_per_tag(
    spark: SparkSession, data: Locations, *, k: int = 10, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return each genre's and studio's top ``k`` titles with at least ``min_ratings`` ratings."""
    titles = boards.filter_by_min_ratings(_load_rated_titles(spark, data), min_ratings)
    return boards.top_k_per_tag(titles, k).select("kind", "tag", *_RANKED_TITLE)


def damped_title_ranking(
    spark: SparkSession, data: Locations, *, prior_weight: float = stats.PRIOR_WEIGHT
) -> DataFrame:
    """Rank all rated titles, shrinking those with few ratings toward the global mean."""
    inputs = Inputs(spark, data)
    titles = (
        stats.compute_damped_stats(inputs.read("ratings"), prior_weight)
        .join(inputs.read("anime_catalog"), "anime_id")
        .select("anime_id", "name", "num_ratings", "avg_rating", "damped_rating")
    )
    return number_rows(titles, "rank", stats.damped_order())


def title_rating_spread(spark: SparkSession, data: Locations) -> DataFrame:
    """Return each title's rating histogram, median and standard deviation.

    These help identify polarizing titles and rating manipulation.
    """
    return stats.compute_rating_distribution(Inputs(spark, data).read("ratings"))


def genre_type_totals(spark: SparkSession, data: Locations) -> DataFrame:
    """Compute title-averaged and pooled ratings by genre and content type, with subtotals."""
    return boards.genre_type_cube(_load_rated_titles(spark, data))
