"""Jobs that find similar titles by latent factors or audience overlap."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.model import DEFAULT_SEED, AlsSettings
from tastemill.operators.audiences import top_k_by_audience_overlap
from tastemill.operators.leaderboards import filter_by_min_ratings
from tastemill.operators.overlap_estimates import estimate_overlaps
from tastemill.operators.scoring import find_similar_titles
from tastemill.plans.steps import load_or_train_model
from tastemill.sources.inputs import Inputs, Locations

NUM_NEIGHBOURS = 10
MIN_AUDIENCE = 50


def als_similar_titles(
    spark: SparkSession,
    data: Locations,
    *,
    als: AlsSettings = AlsSettings(),
    k: int = NUM_NEIGHBOURS,
    min_ratings: int = 50,
) -> DataFrame:
    """Find the ``k`` nearest neighbours in factor space for catalog titles with enough ratings."""
    inputs = Inputs(spark, data)
    model = load_or_train_model(inputs, als)
    title_factors = filter_by_min_ratings(model.titles, min_ratings)
    catalog_factors = title_factors.join(
        inputs.read("anime_catalog"), "anime_id", "left_semi"
    )
    return find_similar_titles(catalog_factors, model.settings.rank, k)


def similar_titles_by_audience(
    spark: SparkSession,
    data: Locations,
    *,
    k: int = NUM_NEIGHBOURS,
    min_audience: int = MIN_AUDIENCE,
) -> DataFrame:
    """Find each title's ``k`` nearest neighbours by exact Jaccard similarity of their audiences."""
    return top_k_by_audience_overlap(
        Inputs(spark, data).read("ratings"), k, min_audience
    )


def approx_audience_overlap(
    spark: SparkSession,
    data: Locations,
    *,
    threshold: float = 0.15,
    min_audience: int = MIN_AUDIENCE,
    sample_size: int = 1024,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Find all title pairs with high audience overlap, estimated from samples of users.

    With the default ``sample_size`` an estimate has a standard error of 0.01 to 0.02.
    """
    ratings = Inputs(spark, data).read("ratings")
    return estimate_overlaps(ratings, threshold, min_audience, sample_size, seed)
