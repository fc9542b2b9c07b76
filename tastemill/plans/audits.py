"""Data quality jobs that report records other jobs silently double-count, drop or depend on."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import audits
from tastemill.operators.pick_lists import compute_pick_exposure
from tastemill.sources.inputs import Inputs, Locations


def ratings_integrity_audit(spark: SparkSession, data: Locations) -> DataFrame:
    """Count nulls, out-of-range values, unknown titles, duplicates and conflicts in the ratings."""
    inputs = Inputs(spark, data)
    return audits.integrity_counts(inputs.read("ratings"), inputs.read("anime_catalog"))


def merge_audit(spark: SparkSession, data: Locations) -> DataFrame:
    """Count each target user's rows before and after merging in personal ratings."""
    inputs = Inputs(spark, data)
    return audits.merge_counts(
        inputs.read("ratings"),
        inputs.read("personal_ratings"),
        inputs.read("target_users"),
    )


def repeated_ratings(spark: SparkSession, data: Locations) -> DataFrame:
    """Find duplicate user-title pairs in the merged ratings, which get extra weight in training."""
    inputs = Inputs(spark, data)
    return audits.find_duplicate_pairs(
        inputs.read("ratings"), inputs.read("personal_ratings")
    )


def catalog_coverage_gaps(spark: SparkSession, data: Locations) -> DataFrame:
    """Find rated titles missing from the catalog and catalog titles with no ratings."""
    inputs = Inputs(spark, data)
    return audits.find_coverage_gaps(
        inputs.read("ratings"), inputs.read("anime_catalog")
    )


def single_use_account_effect(spark: SparkSession, data: Locations) -> DataFrame:
    """Measure how far accounts that rate only one title shift its mean, a sign of manipulation."""
    return audits.measure_single_rating_user_effect(Inputs(spark, data).read("ratings"))


def pick_exposure(spark: SparkSession, data: Locations) -> DataFrame:
    """Report how often each title appears in exported recommendations, with its rating count."""
    inputs = Inputs(spark, data)
    return compute_pick_exposure(inputs.read("pick_files"), inputs.read("ratings"))
