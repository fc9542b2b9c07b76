"""Estimate user and title biases to separate title quality from rater leniency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tastemill.model import union_model_sides
from tastemill.operators.joins import prepare_lookup
from tastemill.operators.rating_matrix import build_profiled_cells
from tastemill.session import cached, materialize


def compute_bias_adjusted_ratings(
    ratings: DataFrame, passes: int, damping: float
) -> DataFrame:
    """Return the global mean plus the bias of each user and title, fitted by alternating updates.

    Each pass sets the title biases, then the user biases, to their damped mean residual. The cells
    stay partitioned and sorted by user, so each pass shuffles only per-title sums.
    """
    if passes < 1:
        raise ValueError("at least one pass is needed")
    cells = build_profiled_cells(ratings).cells
    with cached(cells.repartition("user_id").sortWithinPartitions("user_id")) as cells:
        global_mean = cells.agg(F.sum("total") / F.sum("times")).first()[0] or 0.0
        count = F.sum("times")
        residual = F.sum("total") - F.sum(col("times") * (global_mean + col("bias")))
        bias_aggs = [
            count.alias("num_ratings"),
            (residual / (count + damping)).alias("bias"),
        ]
        with_user_bias = cells.withColumn("bias", lit(0.0))
        for _ in range(passes):
            title_biases = prepare_lookup(
                with_user_bias.groupBy("anime_id").agg(*bias_aggs)
            )
            user_biases = (
                cells.join(title_biases, "anime_id").groupBy("user_id").agg(*bias_aggs)
            )
            with_user_bias = cells.join(user_biases.hint("merge"), "user_id")
        user_biases = materialize(user_biases)
    return union_model_sides(user_biases, title_biases).select(
        "side",
        "id",
        "num_ratings",
        (global_mean + col("bias")).alias("adjusted_rating"),
    )
