"""Title co-occurrence counts, computed as a tiled sparse matrix product.

The counts are ``A'A`` for the user-by-title matrix ``A``. A self-join on ratings would produce a
row for every pair of a user's titles. Instead, titles are hash-partitioned into blocks, and a
user's titles within a block are shuffled as one short array (a basket). Each task accumulates a
fixed-size tile for one pair of blocks and one shard of users (the ``share`` column). This limits
skew by spreading popular titles across shards and heavy users across tiles, and never materializes
title pairs as rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, row_number, xxhash64

from tastemill.operators.arrays import Batches, as_numpy, list_sizes, runs
from tastemill.operators.joins import prepare_lookup
from tastemill.session import materialize

# Per-task limits: tile width, basket entries counted, partial tiles merged, and increments
# buffered in memory at a time.
BLOCK_TITLES = 2048
MEMBERS_PER_TASK = 20_000_000
TILES_PER_MERGE = 64
STEPS_AT_ONCE = 50_000

TILE = ["row_block", "column_block"]
_PARTIAL_TILE = "row_block int, column_block int, share int, counts binary"


@dataclass(frozen=True)
class Tiling:
    """Tile layout: the block count, the largest block's title count, and total basket entries."""

    num_blocks: int
    width: int
    num_members: int

    @property
    def num_tiles(self) -> int:
        """Number of tiles on or above the diagonal. The rest are redundant by symmetry."""
        return max(math.comb(self.num_blocks + 1, 2), 1)


def assign_title_blocks(titles: DataFrame) -> DataFrame:
    """Assign each title a ``block`` by hash and a zero-based ``slot`` in it by ascending ID."""
    titles = materialize(titles)
    block = pmod(
        F.hash("anime_id"), lit(max(math.ceil(titles.count() / BLOCK_TITLES), 1))
    )
    slot = row_number().over(Window.partitionBy("block").orderBy("anime_id")) - 1
    return prepare_lookup(titles.withColumn("block", block).withColumn("slot", slot))


def build_user_baskets(interactions: DataFrame) -> DataFrame:
    """Collect the distinct ``slots`` per user and block. Array length is bounded by block size."""
    return interactions.groupBy("user_id", "block").agg(
        collect_set("slot").alias("slots")
    )


def compute_partial_tiles(baskets: DataFrame, tiling: Tiling) -> DataFrame:
    """Compute partial tiles per user shard and merge to at most ``TILES_PER_MERGE`` per tile."""
    width = tiling.width

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(width * width, dtype=np.int64)
        for batch in batches:
            _accumulate_cooccurrences(
                batch["row_slots"], batch["column_slots"], counts, width
            )
        yield _encode_tile(batch, counts)

    def merge_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, key_batch = sum_partial_tiles(batches, width)
        yield _encode_tile(key_batch, counts)

    num_cores = baskets.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        tiling.num_members * tiling.num_blocks / MEMBERS_PER_TASK, num_cores
    )
    num_shards = math.ceil(num_tasks / tiling.num_tiles)
    # Each user contributes at most one row per tile. Repartition explicitly, because Spark would
    # size partitions by their small byte size rather than their compute cost.
    tiles = (
        baskets.toDF("user_id", "row_block", "row_slots")
        .join(baskets.toDF("user_id", "column_block", "column_slots"), "user_id")
        .where(
            "row_block < column_block OR (row_block = column_block AND size(row_slots) > 1)"
        )
        .withColumn("share", pmod(xxhash64("user_id"), lit(num_shards)).cast("int"))
        .drop("user_id")
        .repartition(tiling.num_tiles * num_shards, *TILE, "share")
        .groupBy(*TILE, "share")
        .applyInArrow(count_cooccurrences, _PARTIAL_TILE)
    )
    while num_shards > TILES_PER_MERGE:
        num_shards = math.ceil(num_shards / TILES_PER_MERGE)
        resharded = tiles.withColumn("share", col("share") % num_shards)
        tiles = resharded.groupBy(*TILE, "share").applyInArrow(
            merge_tiles, _PARTIAL_TILE
        )
    return tiles


def sum_partial_tiles(
    batches: Batches, width: int
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return the sum of one tile's partial counts and the last batch, which holds the tile key."""
    counts = np.zeros(width * width, dtype=np.uint64)
    for batch in batches:
        for partial_counts in batch["counts"]:
            packed = partial_counts.as_buffer()
            counts += np.frombuffer(packed, dtype=f"u{len(packed) // len(counts)}")
    return counts.view(np.int64).reshape(width, width), batch


def _encode_tile(batch: pa.RecordBatch, counts: np.ndarray) -> pa.RecordBatch:
    """Serialize a tile to one row, using the smallest unsigned dtype that fits its counts."""
    packed = counts.astype(np.min_scalar_type(counts.max())).tobytes()
    return (
        batch.select([*TILE, "share"])
        .slice(0, 1)
        .append_column("counts", pa.array([packed]))
    )


def _accumulate_cooccurrences(
    rows: pa.Array, columns: pa.Array, counts: np.ndarray, width: int
) -> None:
    """Add a batch of users to a flattened tile using Gustavson's row-wise sparse product (1978)."""
    row_slots = as_numpy(rows.flatten())
    column_slots = as_numpy(columns.flatten())
    row_order = np.argsort(row_slots.astype(np.min_scalar_type(width)), kind="stable")
    user_indices = np.repeat(np.arange(len(rows)), list_sizes(rows))[row_order]
    row_starts = row_slots[row_order].astype(np.int64) * width
    num_columns = list_sizes(columns)

    # Each row entry forms one pair per column slot of the same user. A pair's index plus the
    # entry's offset gives the index of that slot in column_slots.
    num_pairs = num_columns[user_indices]
    pair_starts = np.cumsum(num_pairs) - num_pairs
    offsets = (np.cumsum(num_columns) - num_columns)[user_indices] - pair_starts
    for start, size in zip(*runs(pair_starts // STEPS_AT_ONCE)):
        chunk = slice(start, start + size)
        indices = np.repeat(offsets[chunk], num_pairs[chunk])
        indices += np.arange(pair_starts[start], pair_starts[start] + len(indices))
        np.add.at(
            counts,
            np.repeat(row_starts[chunk], num_pairs[chunk]) + column_slots.take(indices),
            1,
        )
