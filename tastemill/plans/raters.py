"""Jobs that profile users by their rating behaviour."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import raters
from tastemill.operators.ratings import filter_by_users, seen_pairs
from tastemill.plans.steps import merged_ratings
from tastemill.sources.inputs import Inputs, Locations


def seen_titles(spark: SparkSession, data: Locations) -> DataFrame:
    """Return the titles each target user has any rating row for, which recommenders exclude."""
    inputs = Inputs(spark, data)
    return seen_pairs(
        filter_by_users(merged_ratings(inputs), inputs.read("target_users"))
    )


def user_rating_stats(spark: SparkSession, data: Locations) -> DataFrame:
    """Compute per-user statistics to find high-volume, single-rating and zero-variance accounts."""
    return raters.compute_user_stats(Inputs(spark, data).read("ratings"))


def user_favourite_genres(
    spark: SparkSession, data: Locations, *, k: int = 3, min_ratings: int = 3
) -> DataFrame:
    """Return each user's ``k`` highest-rated genres, requiring ``min_ratings`` per genre."""
    inputs = Inputs(spark, data)
    return raters.rank_favourite_genres(
        inputs.read("ratings"), inputs.read("anime_catalog"), k, min_ratings
    )


def personal_vs_community(spark: SparkSession, data: Locations) -> DataFrame:
    """Compare each user's personal ratings with the community means for the same titles."""
    inputs = Inputs(spark, data)
    return raters.compare_with_community(
        inputs.read("personal_ratings"), inputs.read("ratings")
    )
