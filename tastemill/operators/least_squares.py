"""Regularised least squares per user or title, using additive normal equations.

The vector ``x`` that fits ratings ``r`` given the opposite side's factors ``Y`` solves
``(Y'Y + regularisation * n * I) x = Y'r``. ``Y'Y``, ``Y'r`` and ``n`` are sums over ratings, so
each task pre-aggregates its own ratings and only the partial sums are shuffled. This avoids skew:
a title with a third of all ratings is no more work for a single task than any other title.

The three sums form one symmetric matrix, ``[[Y'Y, Y'r], [r'Y, n]]``, whose upper triangle is
packed into the ``terms`` column. Ratings are aggregated into rating matrix cells, each holding
the rating count (``times``) and rating sum (``total``) of one user-title pair.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tastemill.model import AlsSettings
from tastemill.operators.arrays import Batches, as_lists, as_matrix, as_numpy, runs
from tastemill.operators.ratings import RATING_KEY, filter_complete_ratings

# An (ids, terms) pair, with one row of packed terms per id.
Equations = tuple[np.ndarray, np.ndarray]

# A task flushes its buffered partial sums once they contain this many values.
MAX_HELD_TERMS = 8_000_000

# Bits of precision kept when rounding a vector, relative to its largest factor. This is far coarser
# than the floating-point noise from summation order, so partitioning does not affect the factors.
_KEPT_BITS = 22

# Vectors whose relative residual exceeds this after rounding are redone with error compensation.
_MAX_RESIDUAL = 1e-4

# An extreme rating, such as two billion, can make the ridge term vanish in float64 rounding and
# leave a system singular. A system is at risk when its ridge is below this fraction of the trace.
_FAINT_RIDGE = 1e-13

# Number of cells per batched matrix multiplication, small enough to fit in the CPU cache.
_CELLS_AT_ONCE = 8192


class Cells(NamedTuple):
    """Task-local rating cells. ``partners`` holds each cell's row index into ``vectors``."""

    vectors: np.ndarray
    partners: np.ndarray
    times: np.ndarray
    totals: np.ndarray


def rating_cells(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings to one row per user-title pair. This does not change the fitted vectors."""
    grouped = filter_complete_ratings(ratings).groupBy(*RATING_KEY)
    return grouped.agg(count("*").alias("times"), F.sum("rating").alias("total"))


def equations_by_join(
    cells: DataFrame, partner_factors: DataFrame, key: str
) -> DataFrame:
    """Inner-join cells to the opposite side's factors and compute partial equations per ``key``."""
    (join_key,) = set(RATING_KEY) - {key}

    def compute_partial_equations(batch: pa.RecordBatch) -> Equations:
        counts = as_numpy(batch["times"])
        totals = as_numpy(batch["total"])
        vectors = as_matrix(batch["features"])
        return equations_per_id(
            batch[key], Cells(vectors, np.arange(len(vectors)), counts, totals)
        )

    joined = cells.join(partner_factors.select(join_key, "features"), join_key).drop(
        join_key
    )
    return joined.mapInArrow(
        lambda batches: combine_partial_equations(
            map(compute_partial_equations, batches), key
        ),
        equation_schema(key),
    )


def sum_equations(equations: DataFrame, key: str) -> DataFrame:
    """Sum partial equations into one row per id."""

    def sum_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            _equation_batch(merged, key)
            for merged in _merge_sorted_equations(batches, key)
        )

    return _partition_and_sort(equations, key).mapInArrow(
        sum_partition, equation_schema(key)
    )


def solve_factors(equations: DataFrame, key: str, settings: AlsSettings) -> DataFrame:
    """Sum and solve partial equations, returning ``num_ratings`` and ``features`` per id."""

    def solve_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for ids, terms in _merge_sorted_equations(batches, key):
            gram, moments, counts = unpack_terms(terms, settings.rank)
            vectors = _solve_as_float32(gram, settings.regularisation * counts, moments)
            yield factor_batch(key, ids, counts, vectors)

    return _partition_and_sort(equations, key).mapInArrow(
        solve_partition, factor_schema(key)
    )


def equation_schema(key: str) -> str:
    """Return the DDL schema for partial or fully aggregated equations."""
    return f"{key} bigint, terms array<double>"


def factor_schema(key: str) -> str:
    """Return the DDL schema for user or title factors."""
    return f"{key} bigint, num_ratings bigint, features array<float>"


def _partition_and_sort(equations: DataFrame, key: str) -> DataFrame:
    return equations.repartition(key).sortWithinPartitions(key)


def equations_per_id(ids: pa.Array, cells: Cells) -> Equations:
    """Compute the terms per distinct id. ``ids`` holds each cell's id and need not be sorted."""
    encoded = ids.dictionary_encode()
    codes = as_numpy(encoded.indices).astype(
        np.min_scalar_type(len(encoded.dictionary))
    )
    order = np.argsort(codes, kind="stable")
    cells = Cells(
        cells.vectors, cells.partners[order], cells.times[order], cells.totals[order]
    )

    triu_idx = np.flatnonzero(np.tri(cells.vectors.shape[1] + 1).T)
    terms = np.empty((len(encoded.dictionary), len(triu_idx)))
    for segment_idx, rows, counts in _pad_segments(np.bincount(codes), cells):
        terms[segment_idx] = (
            (rows.swapaxes(1, 2) @ rows)
            .reshape(len(segment_idx), -1)
            .take(triu_idx, axis=1)
        )
        terms[segment_idx, -1] = counts
    return as_numpy(encoded.dictionary), terms


def solve_segments(
    sizes: np.ndarray, cells: Cells, settings: AlsSettings
) -> np.ndarray:
    """Fit one vector per contiguous segment of cells, for ids whose cells are all in one task."""
    fitted = np.empty((len(sizes), settings.rank))
    for segment_idx, rows, counts in _pad_segments(sizes, cells):
        ridge = settings.regularisation * counts
        if rows.shape[1] == 1:
            # Fast path for the many single-rating users: the solution is a scaled title vector.
            partner_vectors = rows[:, 0, :-1]
            ratings = rows[:, 0, -1]
            scale = ratings / (np.sum(partner_vectors**2, axis=1) + ridge)
            fitted[segment_idx] = _round_vectors(partner_vectors * scale[:, None])
        else:
            sums = rows.swapaxes(1, 2) @ rows
            fitted[segment_idx] = _solve_as_float32(
                sums[:, :-1, :-1], ridge, sums[:, :-1, -1]
            )
    return fitted


def _pad_segments(
    sizes: np.ndarray, cells: Cells
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of segment indices, weighted rows ``[y, r]`` and rating counts ``n``.

    Segments are zero-padded to a power-of-two length, so that those of similar size can share one
    batched matrix multiplication.
    """
    augmented = np.pad(cells.vectors, [(0, 0), (0, 1)])
    starts = np.cumsum(sizes) - sizes
    means = cells.totals / cells.times
    padded_sizes = 1 << np.ceil(np.log2(sizes)).astype(np.int64)
    for padded_size in np.unique(padded_sizes):
        bucket = np.flatnonzero(padded_sizes == padded_size)
        offsets = np.arange(padded_size)
        batch_size = max(_CELLS_AT_ONCE // max(padded_size, augmented.shape[1]), 1)
        for segment_idx in np.split(bucket, range(batch_size, len(bucket), batch_size)):
            is_valid = offsets < sizes[segment_idx, None]
            cell_idx = np.where(is_valid, starts[segment_idx, None] + offsets, 0)
            rows = augmented.take(cells.partners[cell_idx], axis=0)
            rows[..., -1] = means[cell_idx]
            weights = cells.times[cell_idx] * is_valid
            rescale_idx = np.nonzero(weights != 1)
            rows[rescale_idx] *= np.sqrt(weights[rescale_idx])[:, None]
            yield segment_idx, rows, weights.sum(axis=1)


def combine_partial_equations(
    parts: Iterable[Equations], key: str
) -> Iterator[pa.RecordBatch]:
    """Sum partial equations by id within a task (map-side combine), using bounded memory.

    When ids arrive in ascending order, the buffer is flushed as soon as the input moves past it.
    """
    buffer = None
    for ids, terms in parts:
        if buffer is not None and buffer[0].min() < buffer[0].max() <= ids.min():
            yield _equation_batch(buffer, key)
            buffer = None
        if buffer is not None:
            all_ids = np.union1d(buffer[0], ids)
            sums = np.zeros((len(all_ids), terms.shape[1]))
            sums[np.searchsorted(all_ids, buffer[0])] = buffer[1]
            sums[np.searchsorted(all_ids, ids)] += terms
            ids, terms = all_ids, sums
        buffer = ids, terms
        if terms.size >= MAX_HELD_TERMS:
            yield _equation_batch(buffer, key)
            buffer = None
    if buffer is not None:
        yield _equation_batch(buffer, key)


def unpack_terms(
    terms: np.ndarray, rank: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack each row of terms into ``Y'Y``, ``Y'r`` and ``n``."""
    term_idx = np.zeros((rank + 1, rank + 1), dtype=np.int64)
    term_idx[np.triu_indices(rank + 1)] = np.arange(terms.shape[1])
    term_idx = np.maximum(term_idx, term_idx.T)
    return (
        terms.take(term_idx[:rank, :rank], axis=1),
        terms[:, term_idx[rank, :rank]],
        terms[:, -1],
    )


def solve(
    terms: np.ndarray, settings: AlsSettings, rhs: np.ndarray | None = None
) -> np.ndarray:
    """Solve each row's regularised system. The right-hand side ``rhs`` defaults to ``Y'r``."""
    gram, moments, counts = unpack_terms(terms, settings.rank)
    ridge = settings.regularisation * counts
    return _solve_with_ridge(gram, ridge, moments if rhs is None else rhs)


def factor_batch(
    key: str, ids: np.ndarray | pa.Array, counts: np.ndarray, vectors: np.ndarray
) -> pa.RecordBatch:
    """Build a record batch matching :func:`factor_schema`."""
    features = as_lists(vectors.astype(np.float32))
    return pa.record_batch(
        {key: ids, "num_ratings": counts.astype(np.int64), "features": features}
    )


def _solve_with_ridge(
    gram: np.ndarray, ridge: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Add the ridge term to the diagonal of ``gram`` in place, then solve each system."""
    diagonal = np.arange(gram.shape[1])
    gram[:, diagonal, diagonal] += ridge[:, None]
    maybe_singular = ridge < _FAINT_RIDGE * np.einsum("nii->n", gram)
    nonsingular = ~maybe_singular if maybe_singular.any() else slice(None)
    solutions = np.empty((*rhs.shape, 1))
    solutions[nonsingular] = np.linalg.solve(
        gram[nonsingular], rhs[nonsingular, :, None]
    )
    if maybe_singular.any():
        solutions[maybe_singular] = _least_squares(
            gram[maybe_singular], rhs[maybe_singular, :, None]
        )
    return solutions[..., 0]


def _least_squares(systems: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve possibly singular systems by truncated SVD, dropping negligible singular values."""
    u, singular_values, vh = np.linalg.svd(systems)
    above_cutoff = singular_values > 1e-15 * singular_values[:, :1]
    coeffs = (
        u.swapaxes(1, 2)
        @ rhs
        / np.where(above_cutoff, singular_values, np.inf)[..., None]
    )
    return vh.swapaxes(1, 2) @ coeffs


def _solve_as_float32(
    gram: np.ndarray, ridge: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Return solutions that are exactly representable in float32 and still have small residuals."""
    vectors = _round_vectors(_solve_with_ridge(gram, ridge, rhs))
    residuals = rhs - np.einsum("nij,nj->ni", gram, vectors)
    exceeds_tol = np.linalg.norm(residuals, axis=1) > _MAX_RESIDUAL * np.linalg.norm(
        rhs, axis=1
    )
    if exceeds_tol.any():
        vectors[exceeds_tol] = _round_with_error_compensation(
            gram[exceeds_tol], rhs[exceeds_tol], vectors[exceeds_tol]
        )
    return vectors


def _round_vectors(vectors: np.ndarray) -> np.ndarray:
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    steps = np.ldexp(1.0, exponents - _KEPT_BITS)
    return np.rint(vectors / steps) * steps


def _round_with_error_compensation(
    systems: np.ndarray, rhs: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Round factors to float32 one at a time, largest first, refitting the rest to compensate.

    A very large title vector amplifies rounding errors in the vectors of users who rated it. With
    compensation, only the rounding error of the last and smallest factor remains.
    """
    row_idx = np.arange(len(vectors))
    is_free = np.ones(vectors.shape, dtype=bool)
    for _ in range(vectors.shape[1]):
        residuals = rhs[..., None] - systems @ vectors[..., None]
        vectors += (
            _least_squares(systems * is_free[:, None], residuals)[..., 0] * is_free
        )
        largest_idx = np.where(is_free, np.abs(vectors), -1).argmax(axis=1)
        vectors[row_idx, largest_idx] = vectors[row_idx, largest_idx].astype(np.float32)
        is_free[row_idx, largest_idx] = False
    return vectors


def _equation_batch(equations: Equations, key: str) -> pa.RecordBatch:
    return pa.record_batch({key: equations[0], "terms": as_lists(equations[1])})


def _merge_sorted_equations(batches: Batches, key: str) -> Iterator[Equations]:
    """Sum partial equations sorted by id, carrying over the last id as it may span batches."""
    carry = None
    for batch in batches:
        ids = as_numpy(batch[key])
        terms = as_matrix(batch["terms"])
        if carry is not None:
            ids = np.concatenate([carry[0], ids])
            terms = np.concatenate([carry[1], terms])
        starts, _ = runs(ids)
        ids = ids[starts]
        terms = np.add.reduceat(terms, starts)
        carry = ids[-1:], terms[-1:]
        if len(ids) > 1:
            yield ids[:-1], terms[:-1]
    if carry is not None:
        yield carry
