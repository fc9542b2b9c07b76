"""Moving vectors between Arrow batches and numpy inside tasks."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]
Rows = pa.RecordBatch | pa.Table

_SMALL_K_THRESHOLD = 12


def as_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of numbers without nulls."""
    return column.to_numpy(zero_copy_only=False)


def as_matrix(column: pa.Array | pa.ChunkedArray, width: int = -1) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles. An empty one needs its ``width``."""
    values = as_numpy(pc.list_flatten(column)).astype(np.float64, copy=False)
    return values.reshape(len(column), width)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def list_sizes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The length of each list of a column; 0 for a null."""
    return as_numpy(pc.list_value_length(column).fill_null(0)).astype(np.int64)


def runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts, and how long it is."""
    is_start = np.ones(len(ordered), dtype=bool)
    is_start[1:] = ordered[1:] != ordered[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(ordered))


def top_k_per_row(
    scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and rank of each row's ``k`` highest scores, ties by lower column.

    A score of minus infinity is never chosen. For short lists, taking the maximum ``k`` times is
    faster than partitioning the rows.
    """
    if _SMALL_K_THRESHOLD < k < scores.shape[1]:
        return _top_k_by_partial_sort(scores, k)
    remaining = scores.copy()
    each_row = np.arange(len(scores))
    columns = np.empty((len(scores), min(k, scores.shape[1])), dtype=np.int64)
    is_real = np.empty(columns.shape, dtype=bool)
    for place in range(columns.shape[1]):
        best = columns[:, place] = remaining.argmax(axis=1)
        is_real[:, place] = remaining[each_row, best] > -np.inf
        remaining[each_row, best] = -np.inf
    rows, places = np.nonzero(is_real)
    return rows, columns[is_real], places.astype(np.int32) + 1


def _top_k_by_partial_sort(
    scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort only what reaches each row's ``k``-th score; a stable sort settles ties at the cut."""
    cuts = np.maximum(
        np.partition(scores, -k, axis=1)[:, [-k]], np.finfo(scores.dtype).min
    )
    places = np.flatnonzero(scores >= cuts)
    rows = places // scores.shape[1]
    columns = _sort_by_score_desc(
        rows, places - rows * scores.shape[1], scores.take(places)
    )
    starts, sizes = runs(rows)
    ranks = np.arange(1, len(rows) + 1) - np.repeat(starts, sizes)
    kept = ranks <= k
    return rows[kept], columns[kept], ranks[kept].astype(np.int32)


def _sort_by_score_desc(
    rows: np.ndarray, columns: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Rising ``columns`` of rising ``rows``, reordered within each row by falling score.

    Where all three fit one 64-bit key, a plain sort of that is far faster than an indirect one.
    """
    row_bits, column_bits = (
        int(each.max(initial=0)).bit_length() for each in (rows, columns)
    )
    if scores.dtype != np.float32 or row_bits + column_bits > 31:
        return columns[np.lexsort((-scores, rows))]
    # Floats order like their bits, but negative ones in reverse. Subtracting leaves no minus zero.
    bits = (np.float32(0) - scores).view(np.int32)
    falling = bits ^ ((bits >> 31) & 0x7FFFFFFF)
    keys = (((rows << 32) + falling) << column_bits) + columns
    return np.sort(keys) & ((1 << column_bits) - 1)
