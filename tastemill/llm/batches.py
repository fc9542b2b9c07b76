"""Flat NumPy representations of Arrow text batches, for vectorized processing inside tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Maximum total length and row count per kernel call. A single row may exceed the length limit.
SLICE_LENGTH = 1_500_000
SLICE_ROWS = 4096

# Matches the seed of Spark's xxhash64, so hashes computed in a task can be reproduced in SQL.
HASH_SEED = 42


def build_byte_mask(pattern: bytes) -> np.ndarray:
    """Return a boolean lookup table of which of the 256 byte values match ``pattern``."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


WORD_BYTES = build_byte_mask(rb"[^\x20\x09-\x0D]")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_utf8_char_start(utf8: np.ndarray) -> np.ndarray:
    return utf8 & 0xC0 != 0x80


def slice_by_budget(
    costs: np.ndarray, budget: int, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield row slices costing at most ``budget``; a row over budget gets its own slice."""
    cumulative_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        budget_end = (
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + budget, "right"
                )
            )
            - 1
        )
        end = min(max(budget_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def split_with_overlap(texts: pa.Array, window_words: int) -> Iterator[pa.Array]:
    """Yield the batch unchanged, or as overlapping chunks if it is a single oversized text.

    Each window of ``window_words`` words falls in exactly one chunk, and every chunk contains at
    least one full window.
    """
    if len(texts) != 1 or texts.nbytes <= SLICE_LENGTH:
        yield texts
        return
    overlap_pattern = re.compile(
        rb"(?<=\S)(?:\s+\S+){%d}(?=\s+\S)" % (window_words - 1)
    )
    text, start = texts[0].as_buffer().to_pybytes(), 0
    while overlap := overlap_pattern.search(text, start + SLICE_LENGTH):
        yield pa.array([text[start : overlap.end()]], pa.string())
        start = overlap.start()
    yield pa.array([text[start:]], pa.string())


def hash_slices(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the XXH64 hash of the bytes of each ``values[start:end]`` as a signed int64."""
    data, itemsize = values.tobytes(), values.itemsize
    byte_slices = map(slice, (starts * itemsize).tolist(), (ends * itemsize).tolist())
    hashes = map(
        xxhash.xxh64_intdigest, map(data.__getitem__, byte_slices), repeat(HASH_SEED)
    )
    return np.fromiter(hashes, np.uint64, len(starts)).view(np.int64)


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, terminator: bytes = b"") -> RaggedArray:
        """Build one row of bytes per text, with ``terminator`` appended to each."""
        raw = texts.cast(pa.large_binary())
        empty, separator = (pa.scalar(value, raw.type) for value in (b"", terminator))
        terminated = pc.binary_join_element_wise(raw.fill_null(empty), empty, separator)
        offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        return cls(
            np.frombuffer(terminated.buffers()[2] or b"", np.uint8)[: offsets[-1]],
            offsets,
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self, dtype: type = np.int64) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self), dtype=dtype), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return per-row sums of ``weights``, which holds one number or boolean per value."""
        totals = np.zeros(len(self), np.result_type(weights, np.int64))
        nonempty = self.lengths > 0
        totals[nonempty] = np.add.reduceat(
            weights, self.bounds[:-1][nonempty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def spell(self, rows: RaggedArray) -> RaggedArray:
        """Expand each index in ``rows`` into the values of the corresponding row of this array."""
        gathered = RaggedArray.of_lists(self.to_lists().take(rows.values))
        return RaggedArray(gathered.values, gathered.bounds[rows.bounds])

    def code_points(self) -> RaggedArray:
        """Decode rows of UTF-8 bytes into rows of code points."""
        utf32 = self.values.tobytes().decode().encode("utf-32-le")
        lengths = self.sums(is_utf8_char_start(self.values))
        return RaggedArray(np.frombuffer(utf32, "<u4"), lengths_to_offsets(lengths))

    def hashes(self) -> np.ndarray:
        return hash_slices(self.values, self.bounds[:-1], self.bounds[1:])

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


@dataclass(frozen=True)
class TokenSpans:
    """Sorted, non-overlapping byte spans ``starts[i]:ends[i]`` within a batch."""

    texts: RaggedArray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def runs(cls, texts: pa.Array, byte_mask: np.ndarray = WORD_BYTES) -> TokenSpans:
        """Find maximal runs of bytes in ``byte_mask``, which must exclude the line feed."""
        text_bytes = RaggedArray.of_texts(texts, b"\n")
        boundaries = np.flatnonzero(
            np.diff(byte_mask.take(text_bytes.values), prepend=False)
        )
        return cls(text_bytes, boundaries[0::2], boundaries[1::2])

    @property
    def bounds(self) -> np.ndarray:
        """The index of each text's first token, followed by the total token count."""
        return np.searchsorted(self.starts, self.texts.bounds)

    def numbered(self) -> tuple[RaggedArray, pa.Array]:
        """Dictionary-encode the tokens, returning token ids per text and the batch vocabulary."""
        offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        gaps_and_tokens = RaggedArray(self.texts.values, offsets).to_binary()
        encoded = gaps_and_tokens.take(
            np.arange(1, len(offsets) - 1, 2)
        ).dictionary_encode()
        return RaggedArray(
            encoded.indices.to_numpy(), self.bounds
        ), encoded.dictionary.cast(pa.string())


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_batched_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that runs ``kernel`` on size-limited slices of a text or list column."""

    def run(batch: pa.Array) -> pa.Array:
        length_fn = (
            pc.list_value_length if pa.types.is_list(batch.type) else pc.binary_length
        )
        lengths = length_fn(batch).fill_null(0).to_numpy()
        return pa.concat_arrays(
            [kernel(batch[rows]) for rows in slice_by_budget(lengths, SLICE_LENGTH)]
        )

    return arrow_udf(run, return_type)
