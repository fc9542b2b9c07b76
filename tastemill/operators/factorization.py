"""Explicit-feedback matrix factorisation by alternating least squares.

The objective matches MLlib's ``ALS``. That estimator is not used because it only supports 32-bit
ids, holds all ratings of a title in one task, and cannot warm-start from stored factors.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tastemill.model import AlsSettings, FactorModel
from tastemill.operators.arrays import Batches, as_matrix
from tastemill.operators.least_squares import (
    equations_by_join,
    rating_cells,
    solve_factors,
    unpack_terms,
)
from tastemill.operators.rating_matrix import RatingMatrix, build_rating_matrix
from tastemill.operators.ratings import filter_complete_ratings
from tastemill.session import materialize


@dataclass(frozen=True)
class FitMetrics:
    """Training metrics; ``objective`` is the loss per row, including the regularisation penalty."""

    num_ratings: int
    objective: float
    rmse: float


def train(
    ratings: DataFrame | RatingMatrix,
    settings: AlsSettings,
    *,
    only_users: DataFrame | None = None,
    start: FactorModel | None = None,
    with_seen: bool = False,
) -> FactorModel:
    """Fit a model to the complete rows; see :func:`build_rating_matrix` and :func:`fit_matrix`.

    A prebuilt ``RatingMatrix`` is used as is.
    """
    if isinstance(ratings, DataFrame):
        ratings = build_rating_matrix(ratings, settings.rank, with_seen)
    return fit_matrix(ratings, settings, only_users=only_users, start=start)


def fit_matrix(
    matrix: RatingMatrix,
    settings: AlsSettings,
    *,
    only_users: DataFrame | None = None,
    start: FactorModel | None = None,
) -> FactorModel:
    """Run the ALS iterations, each solving for title factors and then user factors.

    User factors are initialised from ``start``, falling back to seeded vectors. ``only_users``
    limits which final user factors are computed; all ratings still contribute to title factors.
    """
    equations = matrix.first_equations(settings, start.users if start else None)
    for _ in range(settings.iterations - 1):
        equations = matrix.next_equations(
            solve_factors(equations, "anime_id", settings), settings
        )
    titles = materialize(solve_factors(equations, "anime_id", settings))
    return FactorModel(settings, matrix.fit_users(titles, settings, only_users), titles)


def materialize_user_factors(model: FactorModel) -> FactorModel:
    """Return the model with materialized user factors, for jobs that read them more than once."""
    return replace(model, users=materialize(model.users))


def fold_in(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Fit factors for the users in ``ratings``, holding the model's title factors fixed."""
    equations = equations_by_join(rating_cells(ratings), model.titles, "user_id")
    return solve_factors(equations, "user_id", model.settings)


def iterate_als(
    ratings: DataFrame, settings: AlsSettings, after: DataFrame | None = None
) -> Iterator[tuple[FactorModel, FitMetrics]]:
    """Yield the model and its training metrics after each iteration, indefinitely.

    To resume an earlier run, pass the title factors of its last completed iteration as ``after``.
    Nothing is yielded if there are no complete rows.
    """
    squared = col("rating").cast("double") ** 2
    num_ratings, sum_squares = (
        filter_complete_ratings(ratings).agg(count("*"), F.sum(squared)).first()
    )
    if not num_ratings:
        return
    matrix = build_rating_matrix(ratings, settings.rank)
    if after is None:
        equations = matrix.first_equations(settings)
    else:
        equations = matrix.next_equations(after, settings)
    while True:
        titles = materialize(solve_factors(equations, "anime_id", settings))
        equations = materialize(matrix.next_equations(titles, settings))
        explained, sq_norms = _loss_terms(equations, titles, settings.rank)
        mse = max(sum_squares - explained, 0.0) / num_ratings
        metrics = FitMetrics(
            num_ratings,
            mse + settings.regularisation * sq_norms / num_ratings,
            mse**0.5,
        )
        yield FactorModel(settings, matrix.fit_users(titles, settings), titles), metrics


def _loss_terms(
    equations: DataFrame, titles: DataFrame, rank: int
) -> tuple[float, float]:
    """Return the explained sum of squares and the squared factor norms summed over all ratings.

    Both are linear in the title equations that the next iteration already needs, so computing the
    loss requires no extra scan of the ratings.
    """

    def compute_partial_sums(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gram, moments, counts = unpack_terms(as_matrix(batch["terms"]), rank)
            vectors = as_matrix(batch["features"])
            sq_predictions = np.einsum("ti,tij,tj->", vectors, gram, vectors)
            explained = 2 * np.sum(vectors * moments) - sq_predictions
            sq_norms = counts @ np.sum(vectors**2, axis=1) + np.einsum("tii->", gram)
            yield pa.record_batch({"explained": [explained], "lengths": [sq_norms]})

    partial_sums = equations.join(titles, "anime_id").mapInArrow(
        compute_partial_sums, "explained double, lengths double"
    )
    return tuple(partial_sums.agg(F.sum("explained"), F.sum("lengths")).first())
