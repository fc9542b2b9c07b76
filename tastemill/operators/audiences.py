"""Audience overlap between titles, measured as the Jaccard similarity of their users.

Co-occurrence counts are computed in ``tiles``. The task that aggregates a tile also computes its
overlaps and selects the top pairs, so only those pairs are emitted as rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    size,
    sort_array,
    struct,
)

from tastemill.operators.arrays import as_numpy, top_k_per_row
from tastemill.operators.ranking import top_k
from tastemill.operators.ratings import filter_complete_ratings
from tastemill.operators.tiles import (
    TILE,
    Tiling,
    assign_title_blocks,
    compute_partial_tiles,
    sum_partial_tiles,
    build_user_baskets,
)
from tastemill.session import materialize

_BAND_ROWS = 32
_OVERLAP_SCHEMA = "anime_id bigint, other_id bigint, num_common bigint, overlap double"


def top_k_by_audience_overlap(
    ratings: DataFrame, k: int, min_audience: int
) -> DataFrame:
    """Return each title's top ``k`` other titles by exact audience overlap (``similarity``)."""
    complete_ratings = filter_complete_ratings(ratings)
    candidates = (
        complete_ratings.groupBy("anime_id").count().where(col("count") >= min_audience)
    )
    titles = assign_title_blocks(candidates.select("anime_id"))
    baskets = materialize(build_user_baskets(complete_ratings.join(titles, "anime_id")))
    pairs = _compute_overlaps(
        baskets, _with_audience_size(titles, baskets), min_audience, k
    )
    return top_k(pairs, k, [desc("overlap"), "other_id"], per=["anime_id"]).selectExpr(
        "anime_id",
        "rank",
        "other_id AS similar_id",
        "num_common",
        "overlap AS similarity",
    )


def _with_audience_size(titles: DataFrame, baskets: DataFrame) -> DataFrame:
    """Add an ``audience`` column with the number of baskets containing each title."""
    slots = baskets.select("block", explode("slots").alias("slot"))
    counts = slots.groupBy("block", "slot").agg(count("*").alias("audience"))
    return titles.join(counts, ["block", "slot"], "left").fillna(0)


def _compute_overlaps(
    baskets: DataFrame, titles: DataFrame, min_audience: int, k: int
) -> DataFrame:
    """Return each title's top ``k`` pairs per tile, for both the row and the column titles."""
    titles_by_slot = sort_array(collect_list(struct("anime_id", "audience")))
    blocks = materialize(
        titles.groupBy("block").agg(
            titles_by_slot.alias("titles"), F.sum("audience").alias("n")
        )
    )
    shape = blocks.agg(count("*"), F.max(size("titles")), F.sum("n")).fillna(0).first()
    tiling, blocks = Tiling(*shape), blocks.drop("n")

    def reduce_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, tile = sum_partial_tiles(batches, tiling.width)
        row_titles = tile["row_titles"][0].values
        column_titles = tile["column_titles"][0].values
        yield from _select_top_pairs(counts, row_titles, column_titles, min_audience, k)
        if tile["row_block"][0] != tile["column_block"][0]:
            yield from _select_top_pairs(
                counts.T, column_titles, row_titles, min_audience, k
            )

    return (
        compute_partial_tiles(baskets, tiling)
        .join(blocks.toDF("row_block", "row_titles"), "row_block")
        .join(blocks.toDF("column_block", "column_titles"), "column_block")
        .repartition(tiling.num_tiles, *TILE)
        .groupBy(*TILE)
        .applyInArrow(reduce_tile, _OVERLAP_SCHEMA)
    )


def _select_top_pairs(
    counts: np.ndarray,
    titles: pa.StructArray,
    other_titles: pa.StructArray,
    min_audience: int,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Compute an aggregated tile's overlaps in row bands and yield each title's top ``k`` pairs."""
    other_ids, other_audiences = map(as_numpy, other_titles.flatten())
    for start in range(0, len(titles), _BAND_ROWS):
        band = titles.slice(start, _BAND_ROWS)
        ids, audiences = (as_numpy(column)[:, None] for column in band.flatten())
        num_common = np.ascontiguousarray(
            counts[start : start + len(band), : len(other_titles)]
        )
        overlaps = num_common / (audiences + other_audiences - num_common)
        has_min_audience = np.minimum(audiences, other_audiences) >= min_audience
        is_valid_pair = (num_common > 0) & (ids != other_ids) & has_min_audience
        rows, columns, _ = top_k_per_row(np.where(is_valid_pair, overlaps, -np.inf), k)
        yield pa.record_batch(
            {
                "anime_id": ids[rows, 0],
                "other_id": other_ids[columns],
                "num_common": num_common[rows, columns],
                "overlap": overlaps[rows, columns],
            }
        )
