"""Approximate aggregation jobs that trade a small, bounded error for faster rating analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from tastemill.model import DEFAULT_SEED
from tastemill.operators import estimates
from tastemill.sources.inputs import Inputs, Locations
from tastemill.sources.outputs import Outputs


def approx_tag_audience(
    spark: SparkSession, data: Locations, *, precision: int = 13
) -> DataFrame:
    """Estimate the distinct user count per genre and studio, with about 1% error by default."""
    inputs = Inputs(spark, data)
    return estimates.estimate_tag_audiences(
        inputs.read("ratings"), inputs.read("anime_catalog"), precision
    )


def approx_support_quantiles(
    spark: SparkSession,
    data: Locations,
    *,
    per_mille: Sequence[int] = (250, 500, 750, 900, 990, 999),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles of the rating count per user and per title, for choosing thresholds."""
    return estimates.support_quantiles(
        Inputs(spark, data).read("ratings"), per_mille, accuracy
    )


def sampled_title_means(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    *,
    sample_size: int = 1000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a sample of each title's ratings to ``sampled_ratings`` and return the sample means."""
    sample = estimates.sample_per_title(
        Inputs(spark, data).read("ratings"), sample_size, seed
    )
    saved_sample = Outputs(spark, output).table("sampled_ratings").replace(sample)
    return saved_sample.groupBy("anime_id", "num_ratings").agg(
        count("*").alias("num_sampled"), avg("rating").alias("approx_rating")
    )
