"""Find each user's top-scoring titles without materializing the user-title cross join.

Each task multiplies a batch of user vectors by a block of title vectors and emits only the top k.
Title vectors are broadcast if they are small enough. Otherwise user blocks are cogrouped with
title blocks in a shuffle, and the per-block results are merged.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    element_at,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tastemill.functions.vectors import dot, unit_vector
from tastemill.model import FactorModel
from tastemill.operators.arrays import (
    Batches,
    Rows,
    as_matrix,
    as_numpy,
    top_k_per_row,
    list_sizes,
)
from tastemill.operators.joins import fits_broadcast, prepare_lookup
from tastemill.operators.ranking import top_k
from tastemill.operators.ratings import has_ids
from tastemill.session import materialize

# Target number of users and titles that a task holds when blocks are cogrouped.
BLOCK_USERS = 100_000
BLOCK_TITLES = 200_000

# Number of scores computed per chunk, small enough to fit in the CPU cache.
_SCORES_AT_ONCE = 150_000

SCORED = (
    "user_id bigint, list_no int, rank int, anime_id bigint, predicted_rating float"
)
_SCORED_COLUMNS = pa.schema(
    {
        "user_id": pa.int64(),
        "list_no": pa.int32(),
        "rank": pa.int32(),
        "anime_id": pa.int64(),
        "predicted_rating": pa.float32(),
    }
)

# (list number, ascending candidate title ids, matrix with one title vector per column).
# It is a plain tuple because executors must unpickle broadcasts without this package.
TitleList = tuple[int, np.ndarray, np.ndarray]


def top_titles(
    users: DataFrame,
    titles: DataFrame,
    k: int,
    *,
    types: Sequence[str] | None = None,
    exclude: DataFrame | None = None,
) -> DataFrame:
    """Return each user's top ``k`` titles by dot product of ``features``, breaking ties by lower id.

    If ``types`` is given, ``titles`` needs a ``type`` column and each type gets its own list.
    Pairs in ``exclude`` are filtered out before taking the top ``k``, so they do not use up slots.
    If ``users`` already has those titles in a ``seen`` column, ``exclude`` is not read again.
    """
    list_no = array_position(lit(list(types)), col("type")) if types else lit(1)
    titles = titles.select("anime_id", "features", list_no.alias("list_no")).where(
        "list_no > 0"
    )
    if exclude is not None and "seen" in users.columns:
        users = users.select("user_id", "features", "seen")
        exclude = None
    else:
        users = users.select("user_id", "features")
    num_titles, rank = titles.agg(count("*"), F.max(size("features"))).fillna(0).first()
    if fits_broadcast(num_titles, rank + 2):
        scored = _score_with_broadcast(users, titles, k, exclude)
    else:
        scored = _score_in_blocks(
            users, titles, k, exclude, math.ceil(num_titles / BLOCK_TITLES)
        )
    type_cols = (
        [element_at(lit(list(types)), col("list_no")).alias("type")] if types else []
    )
    return scored.select("user_id", *type_cols, "rank", "anime_id", "predicted_rating")


def _score_with_broadcast(
    users: DataFrame, titles: DataFrame, k: int, exclude: DataFrame | None
) -> DataFrame:
    broadcast_titles = users.sparkSession.sparkContext.broadcast(
        build_title_lists(titles.toArrow())
    )
    if exclude is not None:
        # Collect only candidate titles per user; the broadcast size check bounds their number.
        excluded_pairs = exclude.where(has_ids()).join(
            broadcast(titles), "anime_id", "left_semi"
        )
        users = _with_seen(users, excluded_pairs, ["user_id"])

    def score_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for title_list in broadcast_titles.value:
                yield best_titles(batch, title_list, k)

    return users.mapInArrow(score_partition, SCORED)


def _score_in_blocks(
    users: DataFrame,
    titles: DataFrame,
    k: int,
    exclude: DataFrame | None,
    num_title_blocks: int,
) -> DataFrame:
    def hash_to_block(key: str, num_blocks: int) -> Column:
        return pmod(xxhash64(key), lit(num_blocks)).cast("int")

    def explode_block_ids(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    def score_block_pair(user_rows: pa.Table, title_rows: pa.Table) -> pa.Table:
        title_lists = build_title_lists(title_rows) if user_rows.num_rows else []
        batches = [best_titles(user_rows, title_list, k) for title_list in title_lists]
        return pa.Table.from_batches(batches, _SCORED_COLUMNS)

    users = materialize(users)
    num_user_blocks = max(math.ceil(users.count() / BLOCK_USERS), 1)
    title_block = hash_to_block("anime_id", num_title_blocks)
    titles = titles.withColumn("title_block", title_block)
    titles = titles.withColumn("user_block", explode_block_ids(num_user_blocks))
    users = users.withColumn("user_block", hash_to_block("user_id", num_user_blocks))
    users = users.withColumn("title_block", explode_block_ids(num_title_blocks))
    if exclude is not None:
        excluded_pairs = exclude.where(has_ids()).withColumn("title_block", title_block)
        users = _with_seen(users, excluded_pairs, ["user_id", "title_block"])
    block_keys = ["user_block", "title_block"]
    block_top_k = (
        users.groupBy(*block_keys)
        .cogroup(titles.groupBy(*block_keys))
        .applyInArrow(score_block_pair, SCORED)
    )
    return top_k(
        block_top_k,
        k,
        [desc("predicted_rating"), "anime_id"],
        per=["user_id", "list_no"],
    )


def _with_seen(users: DataFrame, pairs: DataFrame, key: list[str]) -> DataFrame:
    return users.join(
        pairs.groupBy(*key).agg(collect_set("anime_id").alias("seen")), key, "left"
    )


def build_title_lists(titles: pa.Table) -> list[TitleList]:
    """Group ``anime_id`` and ``features`` into one ``TitleList`` per ``list_no`` for scoring."""
    titles = titles.sort_by("anime_id")
    title_lists = []
    for list_no in sorted(pc.unique(titles["list_no"]).to_pylist()):
        rows = titles.filter(pc.equal(titles["list_no"], list_no))
        vectors = np.ascontiguousarray(as_matrix(rows["features"]).T)
        title_lists.append((list_no, as_numpy(rows["anime_id"]), vectors))
    return title_lists


def best_titles(users: Rows, titles: TitleList, k: int) -> pa.RecordBatch:
    """Return each user's top ``k`` titles as ``SCORED`` rows, excluding those in ``seen``.

    Scores are ranked at the float32 precision of the output, so ties are always broken by id.
    """
    list_no, title_ids, title_vectors = titles
    user_ids = as_numpy(users["user_id"])
    user_vectors = as_matrix(users["features"])
    seen_rows, seen_columns = _seen_indices(users, title_ids)
    chunk_size = max(_SCORES_AT_ONCE // len(title_ids), 1)
    chunks = []
    for start in range(0, len(user_ids), chunk_size):
        scores = (user_vectors[start : start + chunk_size] @ title_vectors).astype(
            np.float32
        )
        seen_slice = slice(*np.searchsorted(seen_rows, [start, start + chunk_size]))
        scores[seen_rows[seen_slice] - start, seen_columns[seen_slice]] = -np.inf
        rows, columns, ranks = top_k_per_row(scores, k)
        chunks.append(
            (user_ids[start + rows], ranks, title_ids[columns], scores[rows, columns])
        )
    scored_user_ids, *other_columns = (
        np.concatenate(column) for column in zip(*chunks)
    )
    return pa.record_batch(
        [
            scored_user_ids,
            np.full(len(scored_user_ids), list_no, dtype=np.int32),
            *other_columns,
        ],
        schema=_SCORED_COLUMNS,
    )


def _seen_indices(users: Rows, title_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the scores to mask, sorted by row."""
    if "seen" not in users.column_names:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    rows = np.repeat(np.arange(users.num_rows), list_sizes(users["seen"]))
    title_indices = pc.index_in(pc.list_flatten(users["seen"]), pa.array(title_ids))
    columns = as_numpy(title_indices.fill_null(-1))
    return rows[columns >= 0], columns[columns >= 0]


def predict(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """Add ``predicted_rating`` to user-title pairs; null if either is missing from the model."""
    rank = model.settings.rank
    users = model.users.select("user_id", col("features").alias("user_vector"))
    titles = model.titles.select("anime_id", col("features").alias("title_vector"))
    prediction = (
        dot("user_vector", "title_vector", rank).cast("float").alias("predicted_rating")
    )
    return (
        pairs.join(users, "user_id", "left")
        .join(prepare_lookup(titles, rank + 1), "anime_id", "left")
        .select(*pairs.columns, prediction)
    )


def find_similar_titles(titles: DataFrame, rank: int, k: int) -> DataFrame:
    """Add each title's ``k`` nearest neighbours by cosine as ``similar_ids`` and ``similarities``."""
    unit_vectors = titles.select(
        "anime_id", unit_vector("features", rank).alias("features")
    )
    queries = unit_vectors.withColumnRenamed("anime_id", "user_id")
    self_pairs = titles.select(col("anime_id").alias("user_id"), "anime_id")
    neighbour = struct("rank", "anime_id", col("predicted_rating").alias("cosine"))
    nearest_neighbours = (
        top_titles(queries, unit_vectors, k, exclude=self_pairs)
        .groupBy("user_id")
        .agg(sort_array(collect_list(neighbour)).alias("nearest"))
        .withColumnRenamed("user_id", "anime_id")
    )
    return titles.join(nearest_neighbours, "anime_id", "left").select(
        *titles.columns,
        coalesce("nearest.anime_id", array()).alias("similar_ids"),
        coalesce("nearest.cosine", array()).cast("array<double>").alias("similarities"),
    )
