"""Dividing users into audiences by the direction of their factor vectors."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit, when

from tastemill.functions.vectors import unit_vector
from tastemill.model import FactorModel
from tastemill.session import materialize

_USERS_PER_TASK = 2_000_000
_MIN_TASKS = 8
_MAX_ITERATIONS = 50
_TOLERANCE = 0.002


def segment_users(model: FactorModel, num_segments: int, min_ratings: int) -> DataFrame:
    """Users with their unit ``taste`` vector and k-means ``segment``, the largest being 1."""
    taste = (
        unit_vector("features", model.settings.rank).cast("array<float>").alias("taste")
    )
    active = model.users.where(col("num_ratings") >= min_ratings)
    users = materialize(active.select("user_id", "num_ratings", taste))
    num_users = users.count()
    if num_users == 0 or num_segments == 1:
        return users.withColumn("segment", lit(1))

    # k-means draws its first centres partition by partition. A layout that follows from the
    # users alone makes the result the same on any cluster.
    tasks = max(math.ceil(num_users / _USERS_PER_TASK), _MIN_TASKS)
    points = users.withColumn("point", array_to_vector("taste"))
    laid_out = points.repartition(tasks, "user_id").sortWithinPartitions("user_id")
    k_means = KMeans(
        featuresCol="point",
        predictionCol="cluster",
        k=num_segments,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        seed=model.settings.seed,
    )
    clustered = k_means.fit(laid_out).transform(points)
    clusters = _sort_clusters_by_size(clustered)
    while len(clusters) < num_segments and (
        outlier := _find_empty_cluster_seed(clustered)
    ):
        moved = col("taste") == lit(outlier.taste).cast("array<float>")
        cluster = when(moved, max(clusters) + 1).otherwise(col("cluster"))
        clustered = clustered.withColumn("cluster", cluster)
        clusters = _sort_clusters_by_size(clustered)
    segment = array_position(lit(clusters), col("cluster")).cast("int")
    return clustered.select(*users.columns, segment.alias("segment"))


def _sort_clusters_by_size(clustered: DataFrame) -> list[int]:
    sizes = clustered.groupBy("cluster").agg(-count("*"), F.min("user_id")).collect()
    return [row.cluster for row in sorted(sizes, key=lambda row: row[1:])]


def _find_empty_cluster_seed(clustered: DataFrame) -> Row | None:
    """A taste that shares its cluster with another, to fill a cluster that k-means left empty."""
    ends = clustered.groupBy("cluster").agg(
        F.max("taste").alias("taste"), F.min("taste").alias("other")
    )
    return ends.where("taste != other").orderBy("cluster").first()
