"""Approximate top-k recommendations using candidate shortlists shared by similar users.

A user's ranking depends only on the direction of their factor vector, and similar directions
produce similar rankings. A sample of normalized user vectors (probes) is scored exactly. A subset
of them act as cluster centers (anchors), and each cluster's shortlist is built by reciprocal rank
voting among its probes. Each user is then scored against only the anchors and one shortlist, so
the per-user cost is independent of catalog size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    count_if,
    desc,
    lit,
    rint,
    sqrt,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tastemill.functions.vectors import dot
from tastemill.model import FactorModel
from tastemill.operators.arrays import Batches, as_matrix
from tastemill.operators.joins import fits_broadcast
from tastemill.operators.ranking import top_k
from tastemill.operators.ratings import RATING_KEY
from tastemill.operators.scoring import (
    SCORED,
    best_titles,
    build_title_lists,
    top_titles,
)
from tastemill.session import materialize

_PROBES_PER_TASK = 256


@dataclass(frozen=True)
class ShortlistSettings:
    """Shortlist index parameters. Increasing any of them improves recall at a higher cost."""

    num_probes: int = 2048
    num_anchors: int = 64
    shortlist_size: int = 400


class Shortlists:
    """Broadcast index of a model's anchors and shortlists, with size bounded by the settings."""

    def __init__(self, model: FactorModel, settings: ShortlistSettings):
        rank = model.settings.rank
        if not fits_broadcast(settings.num_anchors * settings.shortlist_size, rank + 2):
            raise ValueError(f"these shortlists are too large to broadcast: {settings}")
        probes = _sample_probes(model, settings.num_probes)
        anchor_probes = probes.where(F.col("user_id") <= settings.num_anchors).toArrow()
        anchors = as_matrix(anchor_probes.sort_by("user_id")["features"], rank)

        @arrow_udf("int")
        def assign_anchor(features: pa.Array) -> pa.Array:
            return pa.array(
                _find_nearest_anchors(as_matrix(features), anchors), pa.int32()
            )

        votes = (
            top_titles(probes, model.titles, settings.shortlist_size)
            .join(
                probes.select("user_id", assign_anchor("features").alias("list_no")),
                "user_id",
            )
            .groupBy("list_no", "anime_id")
            .agg(F.sum((1 / F.col("rank")).cast("decimal(7,6)")).alias("votes"))
        )
        selected = top_k(
            votes, settings.shortlist_size, [desc("votes"), "anime_id"], ["list_no"]
        )
        shortlists = build_title_lists(
            selected.join(model.titles, "anime_id").toArrow()
        )
        anchors = anchors[[list_no for list_no, _, _ in shortlists]]
        self._shared = probes.sparkSession.sparkContext.broadcast((anchors, shortlists))
        self._titles = model.titles

    def top_titles(self, users: DataFrame, k: int) -> DataFrame:
        """Return each user's top ``k`` titles from their anchor's shortlist, with exact scores."""
        broadcast_index = self._shared

        def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            anchors, shortlists = broadcast_index.value
            for batch in batches:
                anchor_ids = _find_nearest_anchors(
                    as_matrix(batch["features"]), anchors
                )
                for anchor_id in np.unique(anchor_ids):
                    yield best_titles(
                        batch.filter(anchor_ids == anchor_id), shortlists[anchor_id], k
                    )

        return (
            users.select("user_id", "features")
            .mapInArrow(score_batches, SCORED)
            .drop("list_no")
        )

    def recall(self, users: DataFrame, k: int) -> DataFrame:
        """Return one row with the user count and recall@k relative to exact scoring."""
        approximate = self.top_titles(users, k).select(
            *RATING_KEY, lit(1).alias("found")
        )
        joined = top_titles(users, self._titles, k).join(
            approximate, RATING_KEY, "left"
        )
        return joined.agg(
            count_if(F.col("rank") == 1).alias("num_users"),
            avg(zeroifnull("found")).alias("recall"),
        )


def _sample_probes(model: FactorModel, size: int) -> DataFrame:
    """Return a seeded sample of distinct normalized user vectors, numbered from 1 in ``user_id``.

    Vectors are rounded before deduplication so that identical accounts yield a single probe.
    """
    rank = model.settings.rank
    users = model.users.select(
        "features", sqrt(dot("features", "features", rank)).alias("norm")
    )
    # This runs for every user, so use one scalar column per factor to benefit from Spark codegen.
    normalized = (
        zeroifnull(try_divide(F.col("features")[i], "norm")) for i in range(rank)
    )
    rounded = [
        (rint(col * 100) / 100).alias(f"part_{i}") for i, col in enumerate(normalized)
    ]
    unit_vectors = users.select(rounded).distinct().select(array("*").alias("features"))
    sample = top_k(unit_vectors, size, [xxhash64("features", lit(model.settings.seed))])
    probes = sample.selectExpr("bigint(rank) AS user_id", "features")
    return materialize(
        probes.repartition(math.ceil(size / _PROBES_PER_TASK), "user_id")
    )


def _find_nearest_anchors(vectors: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ anchors.T, axis=1)
