"""Connect 64-bit fingerprints within a Hamming distance using multi-index hashing.

Based on Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
Fingerprints are split into segments. By the pigeonhole principle, a near-duplicate pair is within
a smaller radius in at least one segment, so each segment's hash table is probed with a small
Hamming ball and the candidates are verified against the full fingerprints.

Tables consist of cells: buckets of fingerprints with the same segment value, salted if oversized.
A join produces candidate cell pairs, and each task emits only a spanning forest of its verified
matches rather than all pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    shiftrightunsigned,
    size,
    sort_array,
    xxhash64,
    zeroifnull,
)

from tastemill.llm.batches import RaggedArray, concat_ranges, slice_by_budget
from tastemill.llm.columns import LookupTable, get_shuffle_partitions
from tastemill.session import materialize

CELL_SIZE = 512
COMPARISONS_AT_ONCE = 1 << 20
# Cost of shuffling and joining one probe, measured in fingerprint comparisons.
PROBE_COST = 50
_MAX_SEGMENTS = 16


@dataclass(frozen=True)
class Segment:
    """A range of ``width`` bits at offset ``shift``, probed within Hamming distance ``radius``."""

    shift: int
    width: int
    radius: int

    def ball(self) -> list[int]:
        bits = [1 << bit for bit in range(self.width)]
        return [
            sum(subset)
            for k in range(self.radius + 1)
            for subset in combinations(bits, k)
        ]

    def cost(self, num_fingerprints: int) -> float:
        num_probes = sum(comb(self.width, k) for k in range(self.radius + 1))
        return num_probes * (PROBE_COST + num_fingerprints / 2**self.width)


def segments(num_segments: int, max_distance: int) -> list[Segment]:
    """Split 64 bits into segments with ``sum(radius + 1) > max_distance``, ensuring full recall."""
    bounds = [64 * i // num_segments for i in range(num_segments + 1)]
    all_segments = [
        Segment(low, high - low, (max_distance - i) // num_segments)
        for i, (low, high) in enumerate(zip(bounds, bounds[1:]))
    ]
    return [segment for segment in all_segments if segment.radius >= 0]


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, num_segments: int | None = None
) -> DataFrame:
    """Return edges ``(a, b)`` spanning the connected components of pairs within ``max_distance``.

    The ``fingerprint`` column must be unique. Fewer segments mean more probes and fewer false
    positives. ``num_segments`` defaults to the lowest estimated cost for the row count and does
    not affect the resulting components.
    """
    if not 0 <= max_distance < 64 or not 2 <= (num_segments or 2) <= _MAX_SEGMENTS:
        raise ValueError(
            f"expected a distance under 64 and 2 to {_MAX_SEGMENTS} segments"
        )
    plans = [segments(count, max_distance) for count in range(2, _MAX_SEGMENTS + 1)]
    if num_segments:
        plan = plans[num_segments - 2]
    else:
        num_rows = fingerprints.count()
        plan = min(
            plans, key=lambda plan: sum(segment.cost(num_rows) for segment in plan)
        )
    cells = materialize(_cells(fingerprints, plan))
    flip_masks = array(
        [lit(np.array(seg.ball(), np.int64) * _MAX_SEGMENTS) for seg in plan]
    )
    exploded = cells.withColumn(
        "flips", explode(flip_masks[col("key") % _MAX_SEGMENTS])
    )
    # Probe only equal or lower keys so that each cell pair is generated once.
    probes = exploded.withColumn("target", col("key").bitwiseXOR(col("flips")))
    probes = probes.where(col("target") <= col("key")).alias("probe")
    is_later_block = col("probe.block") < col("table.block")
    is_self_pair = (col("probe.block") == col("table.block")) & (
        size("table.members") > 1
    )
    join_condition = (
        (col("probe.target") == col("table.key"))
        & ((col("probe.flips") != 0) | is_later_block | is_self_pair)
        & (_distance_lower_bound() <= max_distance)
    )
    candidates = probes.join(cells.alias("table"), join_condition).select(
        col("probe.members").alias("left"), col("table.members").alias("right")
    )
    shuffled = candidates.repartition(
        get_shuffle_partitions(cells.sparkSession), "left", "right"
    )
    return shuffled.mapInArrow(
        partial(_verify_candidates, max_distance), "a long, b long"
    )


def _cells(fingerprints: DataFrame, plan: list[Segment]) -> DataFrame:
    """Group fingerprints into cells, returning the members and their bitwise AND and OR."""
    keys = [
        shiftrightunsigned("fingerprint", segment.shift).bitwiseAND(
            (1 << segment.width) - 1
        )
        * _MAX_SEGMENTS
        + i
        for i, segment in enumerate(plan)
    ]
    entries = fingerprints.select("fingerprint", explode(array(keys)).alias("key"))
    blocks = entries.groupBy("key").agg(ceil(F.count("*") / CELL_SIZE).alias("blocks"))
    joined = LookupTable(blocks.where(col("blocks") > 1)).attach(
        entries, col("key"), "crowd"
    )
    salt = zeroifnull(pmod(xxhash64("fingerprint"), "crowd.blocks")).alias("block")
    return joined.groupBy("key", salt).agg(
        sort_array(collect_list("fingerprint")).alias("members"),
        bit_and("fingerprint").alias("in_all"),
        bit_or("fingerprint").alias("in_any"),
    )


def _distance_lower_bound() -> Column:
    """Count the bits that differ in every fingerprint pair across the probe and table cells."""
    probe_only_bits = col("probe.in_all").bitwiseAND(bitwise_not("table.in_any"))
    table_only_bits = col("table.in_all").bitwiseAND(bitwise_not("probe.in_any"))
    return bit_count(probe_only_bits.bitwiseOR(table_only_bits))


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left = RaggedArray.of_lists(batch["left"])
        right = RaggedArray.of_lists(batch["right"])
        starts = right.bounds[left.owners()]
        counts = right.lengths[left.owners()]
        forest = np.empty((2, 0), np.int64)
        for chunk in slice_by_budget(counts, COMPARISONS_AT_ONCE, COMPARISONS_AT_ONCE):
            src = np.repeat(left.values[chunk], counts[chunk])
            dst = right.values[concat_ranges(starts[chunk], counts[chunk])]
            is_match = np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance
            forest = _spanning_forest(
                np.hstack([forest, [src[is_match], dst[is_match]]])
            )
        yield pa.record_batch({"a": forest[0], "b": forest[1]})


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a ``(2, n)`` edge array to edges from each non-root to its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    return np.array([nodes, nodes[roots]])[:, nodes != nodes[roots]].copy(order="C")
