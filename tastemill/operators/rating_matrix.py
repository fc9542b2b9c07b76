"""Rating matrix layouts, built once and reused across training iterations.

The number of users is unbounded, while the number of titles grows slowly. If the title vectors
are small enough to broadcast, ratings are grouped by user and never shuffled again: one pass solves
for the user vectors and accumulates the title normal equations in the same task. Otherwise ratings
are joined to one side's vectors at a time, which costs two shuffles per iteration but scales to
any number of titles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from tastemill.functions.vectors import seeded_uniform, seeded_uniform_array
from tastemill.model import AlsSettings
from tastemill.operators.arrays import Batches, as_matrix, as_numpy, runs
from tastemill.operators.joins import fits_broadcast, splittable
from tastemill.operators.least_squares import (
    Cells,
    Equations,
    combine_partial_equations,
    equation_schema,
    equations_by_join,
    equations_per_id,
    factor_batch,
    factor_schema,
    solve_segments,
    solve_factors,
)
from tastemill.operators.ratings import (
    RATING_KEY,
    apply_events,
    distinct_users,
    filter_by_users,
    has_ids,
    is_complete,
)
from tastemill.operators.user_blocks import UserBlocks, iter_blocks, to_record_dtype
from tastemill.session import materialize
from tastemill.sources.buckets import Buckets

# If a user has more rows than this, duplicate user-title pairs are aggregated before grouping by user.
MAX_ROWS_PER_USER = 100_000
_USER_BUCKETS = 4096

# Initial value of every user's first factor, close to the square root of a typical rating; the
# other factors are random. The first iteration then learns title quality right away and training
# can move on to user preferences, which matters when there are only a few iterations.
_START_LEVEL = 2.5


class RatingMatrix(Protocol):
    """Interface for the passes that alternating least squares (ALS) makes over the ratings."""

    num_dropped: int

    def first_equations(
        self, settings: AlsSettings, users: DataFrame | None = None
    ) -> DataFrame:
        """Compute partial title equations from ``users``, with seeded vectors for missing users."""

    def next_equations(self, titles: DataFrame, settings: AlsSettings) -> DataFrame:
        """Fit user vectors to ``titles`` and compute partial title equations from them."""

    def fit_users(
        self, titles: DataFrame, settings: AlsSettings, only: DataFrame | None = None
    ) -> DataFrame:
        """Fit user vectors to ``titles``, restricted to the users in ``only`` if given."""


def build_rating_matrix(
    ratings: DataFrame, rank: int, with_seen: bool = False, *, many_fits: bool = False
) -> RatingMatrix:
    """Build a matrix from the complete rows of ``ratings`` for models of up to ``rank`` factors.

    If ``with_seen`` is set and the user-block layout is chosen, fitted users also get a ``seen``
    column listing every title they have a row for, rated or not. If ``many_fits`` is set, the
    blocks are bucketed so that each fit can join them to users or events without shuffling them.
    """
    profile, num_rows = _profile_ratings(ratings, with_seen)
    if not fits_broadcast(profile.num_titles, rank + 1):
        return _CoordinateMatrix(ratings, profile.cells.dropna(), profile.num_dropped)
    blocks = UserBlocks.for_rows(ratings.sparkSession, num_rows)
    cells = _fill_null_cells(profile.cells)
    materialize_fn = (
        Buckets(["block"], blocks.num_tasks).materialize if many_fits else materialize
    )
    return _UserBlockMatrix(
        ratings=ratings,
        blocks=blocks,
        rows=materialize_fn(blocks.gather(cells, "cells")),
        types={"cells": to_record_dtype(cells)},
        rank=rank,
        num_titles=profile.num_titles,
        num_dropped=profile.num_dropped,
        with_seen=with_seen,
    )


def prepare_for_refits(ratings: DataFrame, rank: int) -> RatingMatrix:
    """Build a rating matrix for repeated training runs with different events applied."""
    return build_rating_matrix(ratings, rank, many_fits=True)


class ProfiledCells(NamedTuple):
    """Matrix cells, their distinct title count, and the count of rows excluded from training by nulls."""

    cells: DataFrame
    num_titles: int
    num_dropped: int


def build_profiled_cells(
    ratings: DataFrame, with_unrated: bool = False
) -> ProfiledCells:
    """Convert complete rating rows to matrix cells that are safe to group by user.

    A single scan counts rows per title and per user hash bucket. A skewed bucket indicates a user
    with very many rows, in which case duplicates are aggregated to at most one cell per user and
    title. Otherwise each row becomes a cell, avoiding that shuffle.
    If ``with_unrated`` is set, rows without a rating produce cells with a null ``total``.
    """
    return _profile_ratings(ratings, with_unrated)[0]


def _profile_ratings(
    ratings: DataFrame, with_unrated: bool
) -> tuple[ProfiledCells, int]:
    """Return the profiled cells and the number of rows they were built from."""
    is_included = has_ids() if with_unrated else is_complete()
    keyed = ratings.select(
        when(is_included, col("anime_id")).alias("anime_id"),
        pmod(xxhash64("user_id"), lit(_USER_BUCKETS)).alias("bucket"),
        is_included.alias("wanted"),
        (~is_complete()).alias("dropped"),
    )
    included_count, dropped_count = (
        when(isnotnull("bucket"), col(name)) for name in ("wanted", "dropped")
    )
    num_titles, max_bucket_size, num_rows, num_dropped = (
        keyed.groupingSets([["anime_id"], ["bucket"]], "anime_id", "bucket")
        .agg(count_if("wanted").alias("wanted"), count_if("dropped").alias("dropped"))
        .agg(
            count("anime_id"),
            F.max(included_count),
            F.sum(included_count),
            F.sum(dropped_count),
        )
        .first()
    )
    rows = ratings.where(is_included)
    if num_titles and max_bucket_size - num_rows / _USER_BUCKETS > MAX_ROWS_PER_USER:
        agg_exprs = [count("rating").alias("times"), F.sum("rating").alias("total")]
        cells = rows.groupBy(*RATING_KEY).agg(*agg_exprs)
    else:
        cells = _to_unaggregated_cells(rows)
    return ProfiledCells(cells, num_titles, num_dropped or 0), num_rows or 0


def _to_unaggregated_cells(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(*RATING_KEY, "1 AS times", "rating AS total")


def _with_initial_features(
    rows: DataFrame, users: DataFrame | None, settings: AlsSettings
) -> DataFrame:
    """Add initial ``features`` to per-user rows, taken from ``users`` if present and seeded otherwise."""
    noise = (
        seeded_uniform("user_id", lit(settings.seed), lit(factor)) - 0.5
        for factor in range(1, settings.rank)
    )
    seeded_features = array(lit(_START_LEVEL), *noise).cast("array<float>")
    if users is None:
        return rows.withColumn("features", seeded_features)
    joined = rows.join(users.select("user_id", "features"), "user_id", "left")
    return joined.withColumn("features", coalesce("features", seeded_features))


class _Histories(NamedTuple):
    """Ascending user ids and their cells in the same order; user ``i`` has ``sizes[i]`` cells."""

    users: np.ndarray
    sizes: np.ndarray
    cells: np.ndarray


# The records of one user block, keyed by source column name.
Block = dict[str, np.ndarray]

# Returns the vectors for a subset of a block's users.
UserVectorsFn = Callable[[_Histories, Block], np.ndarray]


@dataclass(frozen=True)
class _UserBlockMatrix:
    """Rating matrix with one row per user block, holding its cells and any joined data.

    ``ratings`` is the same table as unpacked rows; ``num_titles`` is an upper bound on its title count.
    """

    ratings: DataFrame
    blocks: UserBlocks
    rows: DataFrame
    types: dict[str, np.dtype]
    rank: int
    num_titles: int
    num_dropped: int
    with_seen: bool

    def first_equations(
        self, settings: AlsSettings, users: DataFrame | None = None
    ) -> DataFrame:
        factor_names = [f"factor_{index}" for index in range(settings.rank)]
        matrix = self
        if users is not None:
            factor_cols = (
                col("features")[index].alias(name)
                for index, name in enumerate(factor_names)
            )
            matrix = self._beside_users("start", users.select("user_id", *factor_cols))

        def get_initial_vectors(histories: _Histories, block: Block) -> np.ndarray:
            vectors = _init_user_vectors(histories.users, settings)
            if "start" in block:
                warm_start = block["start"][
                    np.isin(block["start"]["user_id"], histories.users)
                ]
                indices = np.searchsorted(histories.users, warm_start["user_id"])
                vectors[indices] = np.column_stack(
                    [warm_start[name] for name in factor_names]
                )
            return vectors

        return matrix._title_equations(get_initial_vectors)

    def next_equations(self, titles: DataFrame, settings: AlsSettings) -> DataFrame:
        return self._title_equations(_make_user_solver(titles, settings))

    def fit_users(
        self, titles: DataFrame, settings: AlsSettings, only: DataFrame | None = None
    ) -> DataFrame:
        matrix = (
            self if only is None else self._beside_users("only", distinct_users(only))
        )
        solve_users = _make_user_solver(titles, settings)
        types = matrix.types
        with_seen = self.with_seen

        def fit_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            for histories, block in _iter_histories(batches, types):
                counts = np.bincount(
                    _cell_user_indices(histories), weights=histories.cells["times"]
                )
                vectors = solve_users(histories, block)
                factors = factor_batch("user_id", histories.users, counts, vectors)
                if with_seen:
                    factors = factors.append_column(
                        "seen", _collect_seen_titles(histories.users, block["cells"])
                    )
                yield factors

        schema = factor_schema("user_id") + (
            ", seen array<bigint>" if with_seen else ""
        )
        return matrix.rows.mapInArrow(fit_partition, schema)

    def with_events(self, events: DataFrame) -> RatingMatrix | DataFrame:
        """Join events to their user blocks.

        Return the updated ratings as a DataFrame instead if events are already attached, or if
        these would exceed the block capacity or the broadcast limit.
        """
        updated_ratings = apply_events(self.ratings, events)
        num_events, num_titles = events.agg(
            count("*"), count_distinct("anime_id")
        ).first()
        num_titles += self.num_titles
        has_capacity = "events" not in self.types and num_events <= self.blocks.capacity
        if not (has_capacity and fits_broadcast(num_titles, self.rank + 1)):
            return updated_ratings
        matrix = self._beside(
            "events", _fill_null_cells(_to_unaggregated_cells(events.where(has_ids())))
        )
        return replace(matrix, ratings=updated_ratings, num_titles=num_titles)

    def _beside_users(self, name: str, users: DataFrame) -> _UserBlockMatrix:
        """Join ``users`` to the blocks, first dropping those without ratings if over capacity."""
        if users.count() > self.blocks.capacity:
            users = filter_by_users(users, self.ratings)
        return self._beside(
            name, users.withColumn("user_id", col("user_id").cast("bigint"))
        )

    def _beside(self, name: str, df: DataFrame) -> _UserBlockMatrix:
        rows = self.rows.join(
            self.blocks.gather(df, name).hint("merge"), "block", "left"
        )
        return replace(self, rows=rows, types={**self.types, name: to_record_dtype(df)})

    def _title_equations(self, get_user_vectors: UserVectorsFn) -> DataFrame:
        types = self.types

        def iter_partial_equations(batches: Batches) -> Iterator[Equations]:
            for histories, block in _iter_histories(batches, types):
                user_cells = histories.cells
                vectors = get_user_vectors(histories, block)
                cells = Cells(
                    vectors,
                    _cell_user_indices(histories),
                    user_cells["times"],
                    user_cells["total"],
                )
                yield equations_per_id(pa.array(user_cells["anime_id"].copy()), cells)

        return self.rows.mapInArrow(
            lambda batches: combine_partial_equations(
                iter_partial_equations(batches), "anime_id"
            ),
            equation_schema("anime_id"),
        )


def _fill_null_cells(cells: DataFrame) -> DataFrame:
    """Prepare cells for packing: cast the keys, and zero ``times`` and ``total`` for unrated cells."""
    return cells.select(
        *(col(key).cast("bigint") for key in RATING_KEY),
        when(isnull("total"), 0).otherwise(col("times")).alias("times"),
        coalesce("total", lit(0)).alias("total"),
    )


def _iter_histories(
    batches: Batches, types: dict[str, np.dtype]
) -> Iterator[tuple[_Histories, Block]]:
    """Yield each block with its rated cells, after applying any events and user filter."""
    for block in iter_blocks(batches, types):
        cells = block["cells"]
        if "events" in block:
            cells = _apply_events(cells, block["events"])
        if "only" in block:
            cells = cells.compress(_is_in(cells["user_id"], block["only"]["user_id"]))
        cells = block["cells"] = cells.take(np.argsort(cells["user_id"], kind="stable"))
        rated_cells = (
            cells if cells["times"].all() else cells.compress(cells["times"] > 0)
        )
        if len(rated_cells):
            starts, sizes = runs(rated_cells["user_id"])
            yield _Histories(rated_cells["user_id"][starts], sizes, rated_cells), block


def _apply_events(cells: np.ndarray, events: np.ndarray) -> np.ndarray:
    def encode_pair_keys(rows: np.ndarray) -> np.ndarray:
        user_idx, title_idx = (
            _find_indices(rows[key], events[key]) for key in RATING_KEY
        )
        return np.where(
            (user_idx >= 0) & (title_idx >= 0), user_idx * len(events) + title_idx, -1
        )

    unchanged_cells = cells.compress(
        ~_is_in(encode_pair_keys(cells), encode_pair_keys(events))
    )
    return np.concatenate([unchanged_cells, events.compress(events["times"] > 0)])


def _find_indices(ids: np.ndarray, lookup_ids: np.ndarray) -> np.ndarray:
    """Return the index of each id's first occurrence in ``lookup_ids``, or -1 if absent."""
    indices = pc.index_in(pa.array(ids.copy()), pa.array(lookup_ids.copy()))
    return as_numpy(indices.fill_null(-1)).astype(np.int64)


def _is_in(ids: np.ndarray, lookup_ids: np.ndarray) -> np.ndarray:
    return _find_indices(ids, lookup_ids) >= 0


def _collect_seen_titles(users: np.ndarray, cells: np.ndarray) -> pa.Array:
    """Return a list of title ids per user. ``cells`` must be sorted by user."""
    user_cells = cells.compress(_is_in(cells["user_id"], users))
    offsets = np.append(runs(user_cells["user_id"])[0], len(user_cells)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, user_cells["anime_id"].copy())


def _init_user_vectors(users: np.ndarray, settings: AlsSettings) -> np.ndarray:
    """Return the same seeded vectors that :func:`_with_initial_features` assigns to new users."""
    vectors = np.full((len(users), settings.rank), _START_LEVEL, np.float32)
    for factor in range(1, settings.rank):
        vectors[:, factor] = seeded_uniform_array(users, settings.seed, factor) - 0.5
    return vectors.astype(np.float64)


def _make_user_solver(titles: DataFrame, settings: AlsSettings) -> UserVectorsFn:
    """Broadcast the title vectors and return a function that fits user vectors to them."""
    table = titles.select("anime_id", "features").toArrow()
    broadcast_titles = titles.sparkSession.sparkContext.broadcast(
        (as_numpy(table["anime_id"]), as_matrix(table["features"], settings.rank))
    )

    def solve_users(histories: _Histories, _: Block) -> np.ndarray:
        (title_ids, vectors), user_cells = broadcast_titles.value, histories.cells
        cells = Cells(
            vectors,
            _find_indices(user_cells["anime_id"], title_ids),
            user_cells["times"],
            user_cells["total"],
        )
        return solve_segments(histories.sizes, cells, settings)

    return solve_users


def _cell_user_indices(histories: _Histories) -> np.ndarray:
    """Return the index into ``histories.users`` of each cell's user."""
    return np.repeat(np.arange(len(histories.users)), histories.sizes)


class _CoordinateMatrix:
    """Rating matrix in coordinate (COO) format, with one row per cell.

    Nothing is broadcast or packed into blocks, so it scales to any number of users and titles.
    """

    def __init__(self, ratings: DataFrame, cells: DataFrame, num_dropped: int):
        self.num_dropped = num_dropped
        self._ratings = ratings
        self._cells = materialize(cells)

    def first_equations(
        self, settings: AlsSettings, users: DataFrame | None = None
    ) -> DataFrame:
        initial_factors = _with_initial_features(
            distinct_users(self._cells), users, settings
        )
        return equations_by_join(self._cells, splittable(initial_factors), "anime_id")

    def next_equations(self, titles: DataFrame, settings: AlsSettings) -> DataFrame:
        users = materialize(self.fit_users(titles, settings))
        return equations_by_join(self._cells, users, "anime_id")

    def fit_users(
        self, titles: DataFrame, settings: AlsSettings, only: DataFrame | None = None
    ) -> DataFrame:
        cells = self._cells if only is None else filter_by_users(self._cells, only)
        return solve_factors(
            equations_by_join(cells, titles, "user_id"), "user_id", settings
        )

    def with_events(self, events: DataFrame) -> DataFrame:
        return apply_events(self._ratings, events)


apply_events.register(_UserBlockMatrix, _UserBlockMatrix.with_events)
apply_events.register(_CoordinateMatrix, _CoordinateMatrix.with_events)
