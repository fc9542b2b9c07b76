"""Estimate audience overlap (Jaccard similarity) between titles using coordinated user samples.

Each user gets a seeded hash between 0 and 1 (the ``lots`` column), and each title samples its users
with the lowest hashes. Below the lower of two titles' cutoffs, both audiences are sampled at the
same rate. After the initial scans, the cost therefore depends only on the number of titles.

Most pairs are never compared. Overlap is bounded by the ratio of the smaller audience to the
larger, so only blocks of titles with similar audience sizes are paired. Within these, candidate
pairs are screened using an eighth of their samples.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tastemill.functions.vectors import seeded_uniform
from tastemill.operators.arrays import as_numpy, list_sizes
from tastemill.operators.joins import fits_broadcast, splittable
from tastemill.operators.ratings import filter_complete_ratings
from tastemill.session import materialize

BLOCK_TITLES = 1024
SCREENING_SHARE = 1 / 8
# A pair is pruned if its screening count is this many standard deviations below the threshold.
SCREENING_MARGIN = 3

# Relative standard deviation of the approximate distinct counts used to size the samples.
_ROUGH_ERROR = 0.07
_TITLES_AT_ONCE = 32
_ESTIMATES = pa.schema(
    {"anime_id": pa.int64(), "other_id": pa.int64(), "approx_overlap": "double"}
)


def estimate_overlaps(
    ratings: DataFrame, threshold: float, min_audience: int, sample_size: int, seed: int
) -> DataFrame:
    """Return pairs whose overlap, estimated from ``sample_size`` users each, reaches ``threshold``.

    A title's sampling cutoff comes from its approximate audience size. Audiences near
    ``min_audience`` are sampled in full, so that filter is exact.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    rows = filter_complete_ratings(ratings)
    approx_audience = approx_count_distinct("user_id", _ROUGH_ERROR).alias("rough")
    sizes = rows.groupBy("anime_id").agg(approx_audience, count("*").alias("num_rows"))
    titles = materialize(sizes.where(col("num_rows") >= min_audience).drop("num_rows"))
    bucket = length(F.bin("rough"))
    bucket_counts = dict(titles.groupBy(bucket).count().collect())
    as_lookup = (
        broadcast if fits_broadcast(sum(bucket_counts.values()), 2) else splittable
    )
    user_hash = seeded_uniform("user_id", lit(seed))
    cutoff = max(sample_size, 2 * min_audience) / col("rough")
    samples = (
        rows.join(as_lookup(titles), "anime_id")
        .where(user_hash < cutoff)
        .groupBy("anime_id", "rough")
        .agg(collect_set(user_hash).alias("lots"))
        .where((size("lots") >= min_audience) | (cutoff < 1))
        .withColumn("limit", cutoff)
    )

    # Each log2 bucket of audience sizes has its own blocks, numbered from the smallest bucket up.
    num_blocks = [math.ceil(bucket_counts.get(i, 0) / BLOCK_TITLES) for i in range(64)]
    offsets = lit(np.cumsum([0, *num_blocks]))
    radius = math.ceil(math.log2((1 + 2 * _ROUGH_ERROR) / threshold))
    block = offsets[bucket] + pmod(
        xxhash64("anime_id"), offsets[bucket + 1] - offsets[bucket]
    )
    start = greatest(bucket - radius, lit(0))
    stop = least(bucket + radius + 1, lit(64))
    other_block = explode(sequence(offsets[start], offsets[stop] - 1))
    tiles = samples.select(
        "*", block.alias("block"), other_block.alias("partner")
    ).withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    # Set the partition count explicitly: Spark would size partitions by bytes, not compute cost.
    num_tasks = max(
        sum(num_blocks) ** 2 // 16, rows.sparkSession.sparkContext.defaultParallelism
    )

    def compare_blocks(tile: pa.Table) -> pa.Table:
        estimates = pa.array(
            _estimate_tile_overlaps(tile, threshold), pa.struct(_ESTIMATES)
        )
        return pa.Table.from_struct_array(estimates)

    grouped = tiles.repartition(num_tasks, "low", "high").groupBy("low", "high")
    return grouped.applyInArrow(
        compare_blocks, "anime_id bigint, other_id bigint, approx_overlap double"
    )


def _estimate_tile_overlaps(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[int, int, float]]:
    """Compare titles between a tile's low and high blocks, which may be the same block."""
    ids, cutoffs, blocks = (
        as_numpy(tile[name]) for name in ("anime_id", "limit", "block")
    )
    in_low, in_high = (blocks == tile[name][0].as_py() for name in ("low", "high"))
    sizes = list_sizes(tile["lots"])
    hashes = as_numpy(tile["lots"].combine_chunks().flatten())
    samples = np.split(hashes, np.cumsum(sizes)[:-1])
    audiences = sizes / np.minimum(cutoffs, 1)
    title_idx = np.repeat(np.arange(len(ids)), sizes)
    in_subsample = hashes < SCREENING_SHARE * cutoffs[title_idx]

    for left, right, shared in _count_shared_users(
        hashes[in_subsample], title_idx[in_subsample], in_low, in_high
    ):
        rate = np.minimum(
            SCREENING_SHARE * np.minimum(cutoffs[left], cutoffs[right]), 1
        )
        min_shared = (
            rate * (audiences[left] + audiences[right]) * threshold / (1 + threshold)
        )
        margin = SCREENING_MARGIN * np.sqrt(min_shared * (1 - rate)) + 0.5
        is_candidate = (shared >= min_shared - margin) & (
            ~in_low[right] | (right > left)
        )
        for i, j in zip(left[is_candidate], right[is_candidate]):
            cutoff = min(cutoffs[i], cutoffs[j])
            sample_i, sample_j = (
                sample[sample < cutoff] for sample in (samples[i], samples[j])
            )
            num_common = len(np.intersect1d(sample_i, sample_j, assume_unique=True))
            if (
                overlap := num_common / (len(sample_i) + len(sample_j) - num_common)
            ) >= threshold:
                yield *sorted(ids[[i, j]].tolist()), overlap


def _count_shared_users(
    hashes: np.ndarray, title_idx: np.ndarray, in_low: np.ndarray, in_high: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of low-block indices, high-block indices and nonzero shared-user counts."""
    num_titles = len(in_low)
    is_probe = in_low[title_idx]
    entries = np.flatnonzero(in_high[title_idx])
    entries = entries[np.argsort(hashes[entries])]
    starts, ends = (
        np.searchsorted(hashes[entries], hashes[is_probe], side)
        for side in ("left", "right")
    )
    low_titles = title_idx[is_probe]
    high_titles = title_idx[entries]
    for offset in range(0, num_titles, _TITLES_AT_ONCE):
        batch = slice(*np.searchsorted(low_titles, [offset, offset + _TITLES_AT_ONCE]))
        counts = ends[batch] - starts[batch]
        matches = np.repeat(ends[batch] - np.cumsum(counts), counts) + np.arange(
            counts.sum()
        )
        shared = np.bincount(
            np.repeat(low_titles[batch] - offset, counts) * num_titles
            + high_titles[matches]
        )
        pairs = np.flatnonzero(shared)
        yield offset + pairs // num_titles, pairs % num_titles, shared[pairs]
