"""Per-title statistics.

All statistics start from counts and sums that are partially aggregated before the shuffle, so
heavily rated titles cause no skew and later steps operate on one row per title.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, col, sqrt, try_divide, when

from tastemill.session import materialize

# Expected rating range. Out-of-range values are reported, never dropped.
MIN_RATING = 1
MAX_RATING = 10

# Number of pseudo-ratings at the global mean added to each title for the damped (Bayesian) mean.
PRIOR_WEIGHT = 1000


def mean_rating() -> Column:
    """Return ``avg_rating`` as ``rating_sum / num_ratings``, or null if there are no ratings."""
    return try_divide("rating_sum", "num_ratings").alias("avg_rating")


def title_stats(ratings: DataFrame) -> DataFrame:
    """Compute the row count and the count, sum and mean of non-null ratings per ``anime_id``."""
    totals = ratings.groupBy("anime_id").agg(
        F.count("*").alias("num_rows"),
        F.count("rating").alias("num_ratings"),
        F.sum("rating").alias("rating_sum"),
    )
    return totals.select("*", mean_rating())


def compute_title_totals(ratings: DataFrame) -> DataFrame:
    """Compute the count and sum per rated title, which can be stored and merged losslessly."""
    valid_ratings = ratings.where("anime_id IS NOT NULL AND rating IS NOT NULL")
    return title_stats(valid_ratings).select("anime_id", "num_ratings", "rating_sum")


def add_totals(*totals: DataFrame) -> DataFrame:
    """Merge DataFrames of per-title totals by summing each column."""
    sums = [F.sum(name).alias(name) for name in totals[0].columns if name != "anime_id"]
    return reduce(DataFrame.unionByName, totals).groupBy("anime_id").agg(*sums)


def negate_totals(totals: DataFrame) -> DataFrame:
    """Negate the counts and sums so that ``add_totals`` subtracts them."""
    return totals.selectExpr(
        "anime_id", "-num_ratings AS num_ratings", "-rating_sum AS rating_sum"
    )


def get_rated_titles(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the catalog titles that appear in ``ratings``, with their statistics."""
    return title_stats(ratings).join(catalog, "anime_id")


def compute_damped_stats(
    ratings: DataFrame, prior_weight: float = PRIOR_WEIGHT
) -> DataFrame:
    """Return rated titles with ``damped_rating``, their mean shrunk toward the global mean."""
    stats = materialize(title_stats(ratings).where("num_ratings > 0"))
    global_mean = stats.select(F.sum("rating_sum") / F.sum("num_ratings")).scalar()
    damped = (col("rating_sum") + global_mean * prior_weight) / (
        col("num_ratings") + prior_weight
    )
    return stats.where("anime_id IS NOT NULL").withColumn("damped_rating", damped)


def damped_order() -> list[Column]:
    """Return sort keys for descending damped rating, rounded so float error cannot break ties."""
    return [F.round("damped_rating", 9).desc(), asc("anime_id")]


def compute_rating_counts(ratings: DataFrame) -> DataFrame:
    """Count the occurrences of each rating value per title.

    ``count`` is the frequency of the value, ``upto`` is the cumulative count up to and including
    it, and ``num_ratings`` is the title's total.
    """
    title_window = Window.partitionBy("anime_id")
    return (
        ratings.where("anime_id IS NOT NULL AND rating IS NOT NULL")
        .groupBy("anime_id", "rating")
        .count()
        .select(
            "*",
            F.sum("count").over(title_window.orderBy("rating")).alias("upto"),
            F.sum("count").over(title_window).alias("num_ratings"),
        )
    )


def compute_rating_distribution(ratings: DataFrame) -> DataFrame:
    """Compute each title's histogram, exact median and standard deviation from rating counts."""
    count = col("count")
    cumulative_count = col("upto")
    total = col("num_ratings")
    rating = col("rating").cast("double")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    def get_rating_at(position: Column) -> Column:
        return F.min(when(cumulative_count >= position, rating))

    mean = F.sum(rating * count).over(Window.partitionBy("anime_id")) / total
    histogram = array(
        *(count_where(rating == value) for value in range(MIN_RATING, MAX_RATING + 1))
    )
    variance = F.sum(count * (rating - col("mean")) ** 2 / total)
    return (
        compute_rating_counts(ratings)
        .withColumn("mean", mean)
        .groupBy("anime_id", "num_ratings")
        .agg(
            histogram.alias("histogram"),
            count_where(~rating.between(MIN_RATING, MAX_RATING)).alias("num_outside"),
            ((get_rating_at(total / 2) + get_rating_at((total + 1) / 2)) / 2).alias(
                "median_rating"
            ),
            sqrt(variance).alias("sd_rating"),
        )
    )
