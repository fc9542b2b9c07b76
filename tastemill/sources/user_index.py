"""A partitioned copy of the ratings that supports user lookups without a full table scan."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
)

from tastemill.operators.ratings import RATING_KEY, has_ids, push_down_user_filter
from tastemill.sources.outputs import VersionedFolder

ROWS_PER_FILE = 4_000_000
ROW_GROUP_BYTES = 256 * 1024


class RatingsByUser:
    """An index of the ratings that have both ids, sorted and range-partitioned by user.

    The index is built once, the first time its directory is used. Lookups filter on the requested
    users' buckets, so partition pruning skips all other files regardless of table size.
    """

    def __init__(self, folder: VersionedFolder, ratings: DataFrame):
        spark = ratings.sparkSession
        version = folder.latest
        if version is None:
            _publish_index(folder, ratings.where(has_ids()))
        elif "bounds" not in version.notes:
            # Rebuild an unbucketed index from its own rows, as the source may have changed.
            rows = spark.read.schema(ratings.schema).parquet(
                f"{version.path}/sorted/rows"
            )
            _publish_index(folder, rows)
        self._bounds = folder.latest.notes["bounds"]
        schema = ratings.withColumn("bucket", lit(0)).schema
        self._rows = spark.read.schema(schema).parquet(f"{folder.latest.path}/rows")

    def near(self, users: DataFrame) -> DataFrame:
        """Return all ratings for ``users``. May include other users from the same buckets."""
        ranges = (
            users.select("user_id")
            .dropna()
            .select(_bucket_range(self._bounds).alias("span"))
        )
        buckets = ranges.select(explode(sequence("span.first", "span.last"))).distinct()
        bucket_filter = col("bucket").isin([bucket for (bucket,) in buckets.collect()])
        return push_down_user_filter(
            self._rows.where(bucket_filter).drop("bucket"), users
        )


def _publish_index(folder: VersionedFolder, ratings: DataFrame) -> None:
    num_cores = ratings.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(math.ceil(ratings.count() / ROWS_PER_FILE), num_cores, 2)
    quantiles = [index / num_buckets for index in range(1, num_buckets)]
    bounds = (
        ratings.select(
            percentile_approx("user_id", quantiles, 100 * num_buckets)
        ).first()[0]
        or []
    )
    folder.publish(
        {"rows": partial(_write_partitioned, ratings, bounds)}, {"bounds": bounds}
    )


def _write_partitioned(ratings: DataFrame, bounds: list[int], path: str) -> None:
    first = col("span.first")
    last = col("span.last")
    # Salt with the source partition id so that even a heavily duplicated row spans buckets.
    salt = F.hash("anime_id").cast("long") + spark_partition_id()
    bucket = (first + pmod(salt, last - first + 1)).cast("int")
    rows = (
        ratings.withColumn("span", _bucket_range(bounds))
        .withColumn("bucket", bucket)
        .drop("span")
    )
    sorted_rows = rows.repartitionById(len(bounds) + 1, "bucket").sortWithinPartitions(
        "bucket", *RATING_KEY
    )
    sorted_rows.write.partitionBy("bucket").option(
        "parquet.block.size", ROW_GROUP_BYTES
    ).parquet(path)


def _bucket_range(bounds: list[int]) -> Column:
    """Return each user's ``first`` and ``last`` bucket, which differ for ids on a boundary."""
    boundaries = np.array(bounds, np.int64)

    @arrow_udf("first long, last long")
    def find_bucket_range(users: pa.Array) -> pa.Array:
        indices = [
            np.searchsorted(boundaries, np.asarray(users), side)
            for side in ("left", "right")
        ]
        return pa.StructArray.from_arrays(indices, ["first", "last"])

    return find_bucket_range("user_id")
