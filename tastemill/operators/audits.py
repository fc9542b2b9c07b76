"""Data quality checks for the ratings, including the effects of joins and merges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from tastemill.operators.ratings import (
    RATING_KEY,
    filter_complete_ratings,
    distinct_users,
    filter_by_users,
    has_ids,
    merge_ratings,
)
from tastemill.operators.title_stats import (
    MAX_RATING,
    MIN_RATING,
    add_totals,
    title_stats,
)


def integrity_counts(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the violations of each integrity check.

    One shuffle by user-title pair is enough, because a pair's distinct ratings fit in a bitmask.
    Only ratings outside the bitmask's range, if any, need a separate shuffle to deduplicate.
    """
    rating = col("rating")
    num_rows = col("num_rows")
    is_outlier = ~rating.between(-31, 31)
    rating_bit = F.expr("shiftleft(1L, coalesce(rating + 32, 0))")
    pairs = ratings.groupBy(*RATING_KEY).agg(
        count("*").alias("num_rows"),
        count_if(rating.isNull()).alias("null_rating"),
        count_if(~rating.between(MIN_RATING, MAX_RATING)).alias("out_of_range"),
        bit_count(bit_or(when(is_outlier, 0).otherwise(rating_bit))).alias(
            "num_distinct"
        ),
        (has_ids() & (F.min(rating) < F.max(rating)))
        .cast("int")
        .alias("conflicting_pairs"),
    )
    pairs = pairs.withColumn("null_user", when(isnull("user_id"), num_rows)).drop(
        "user_id"
    )
    catalog_ids = catalog.select("anime_id", lit(True).alias("known"))
    num_distinct_outliers = (
        ratings.where(is_outlier).distinct().select(count("*")).scalar()
    )
    checks = {
        "all_rows": num_rows,
        "null_user": col("null_user"),
        "null_title": when(isnull("anime_id"), num_rows),
        "null_rating": col("null_rating"),
        "out_of_range": col("out_of_range"),
        "uncatalogued": when(isnotnull("anime_id") & isnull("known"), num_rows),
        "surplus_copies": num_rows - col("num_distinct"),
        "conflicting_pairs": col("conflicting_pairs"),
    }
    return (
        add_totals(pairs)
        .join(catalog_ids, "anime_id", "left")
        .agg(*(zeroifnull(F.sum(expr)).alias(name) for name, expr in checks.items()))
        .withColumn("surplus_copies", col("surplus_copies") - num_distinct_outliers)
        .unpivot([], list(checks), "check_name", "num_found")
    )


def training_row_counts(trained_titles: DataFrame, num_dropped: int) -> DataFrame:
    """Return a single row counting the rows used in training and those dropped for nulls."""
    used_count = trained_titles.agg(zeroifnull(F.sum("num_ratings")).alias("num_used"))
    return used_count.withColumn("num_dropped", lit(num_dropped).cast("bigint"))


def _merge_with_source_flag(community: DataFrame, personal: DataFrame) -> DataFrame:
    return merge_ratings(
        community.withColumn("is_personal", lit(False)),
        personal.withColumn("is_personal", lit(True)),
    )


def merge_counts(
    community: DataFrame, personal: DataFrame, users: DataFrame
) -> DataFrame:
    """Count each given user's rows before and after the merge; users without rows get zero."""
    counts = (
        filter_by_users(_merge_with_source_flag(community, personal), users)
        .groupBy("user_id")
        .agg(
            count_if(~col("is_personal")).alias("num_before"),
            count("*").alias("num_after"),
        )
    )
    return distinct_users(users).join(counts, "user_id", "left").fillna(0)


def find_duplicate_pairs(community: DataFrame, personal: DataFrame) -> DataFrame:
    """Return user-title pairs with multiple rows after the merge, with their min and max rating."""
    return (
        _merge_with_source_flag(community, personal)
        .where(has_ids())
        .groupBy(*RATING_KEY)
        .agg(
            count_if(~col("is_personal")).alias("num_community"),
            count_if("is_personal").alias("num_personal"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .where("num_community + num_personal > 1")
    )


def find_coverage_gaps(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return rated titles missing from the catalog and catalog titles with no ratings."""
    stats = title_stats(ratings.where("anime_id IS NOT NULL"))
    catalog_titles = catalog.select("anime_id", "name", lit(True).alias("known"))
    gap = when(isnull("known"), "uncatalogued").when(isnull("avg_rating"), "unrated")
    return (
        stats.join(catalog_titles, "anime_id", "full")
        .select("anime_id", gap.alias("gap"), "name", "num_rows", "avg_rating")
        .where("gap IS NOT NULL")
        .fillna(0, "num_rows")
    )


def measure_single_rating_user_effect(ratings: DataFrame) -> DataFrame:
    """Compare each affected title's mean with and without users who rated only that title."""
    complete_ratings = filter_complete_ratings(ratings)
    single_title_user_totals = (
        complete_ratings.groupBy("user_id")
        .agg(
            F.min("anime_id").alias("anime_id"),
            F.max("anime_id").alias("last_id"),
            count("*").alias("num_ratings"),
            F.sum("rating").alias("rating_sum"),
        )
        .where("anime_id = last_id")
        .groupBy("anime_id")
        .agg(
            F.sum("num_ratings").alias("num_single_use"),
            F.sum("rating_sum").alias("single_sum"),
        )
    )
    others_mean = F.expr(
        "try_divide(rating_sum - single_sum, num_ratings - num_single_use)"
    )
    return (
        title_stats(complete_ratings)
        .join(single_title_user_totals, "anime_id")
        .withColumn("others_rating", others_mean)
        .select(
            "anime_id", "num_ratings", "num_single_use", "avg_rating", "others_rating"
        )
        .withColumn("shift", col("avg_rating") - col("others_rating"))
    )
