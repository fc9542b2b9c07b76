"""Explain a predicted rating as a sum of contributions from the user's own ratings.

A user's vector is ``A^-1 Y'r``, so the score of a title with vector ``y`` is a sum with one term
``r_j * y_j' A^-1 y`` for each title ``j`` that the user rated. See Hu, Koren and Volinsky,
"Collaborative Filtering for Implicit Feedback Datasets" (2008), section 5.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tastemill.functions.vectors import dot
from tastemill.model import FactorModel
from tastemill.operators.arrays import Batches, as_lists, as_matrix
from tastemill.operators.joins import prepare_lookup
from tastemill.operators.least_squares import (
    equations_by_join,
    rating_cells,
    solve,
    sum_equations,
)
from tastemill.operators.ratings import RATING_KEY
from tastemill.session import materialize


def compute_score_contributions(
    recommendations: DataFrame, ratings: DataFrame, model: FactorModel
) -> DataFrame:
    """Return one row per recommendation and title that its user rated.

    A recommendation's ``contribution`` values sum to its score. ``ratings`` holds the training
    rows of the users in ``recommendations``, which should have only a few rows per user. In the
    output, ``reason_id`` is the rated title and ``own_rating`` is the user's mean rating of it.
    """
    settings = model.settings
    titles = prepare_lookup(
        model.titles.select("anime_id", "features"), settings.rank + 1
    )
    # Sort so that each task processes one user at a time instead of holding partial sums for many.
    cells = materialize(rating_cells(ratings).orderBy(*RATING_KEY))
    equations = sum_equations(equations_by_join(cells, titles, "user_id"), "user_id")

    def compute_weights(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = solve(
                as_matrix(batch["terms"]), settings, as_matrix(batch["features"])
            )
            output_batch = batch.drop_columns(["terms", "features"])
            yield output_batch.append_column("weights", as_lists(weights))

    with_weights = (
        recommendations.join(equations, "user_id")
        .join(titles, "anime_id")
        .select(*recommendations.columns, "terms", "features")
        .mapInArrow(
            compute_weights, f"{recommendations.schema.toDDL()}, weights array<double>"
        )
    )
    rated_titles = cells.join(titles, "anime_id").withColumnRenamed(
        "anime_id", "reason_id"
    )
    return with_weights.join(rated_titles, "user_id").select(
        *recommendations.columns,
        "reason_id",
        (col("total") / col("times")).alias("own_rating"),
        (col("total") * dot("weights", "features", settings.rank)).alias(
            "contribution"
        ),
    )
