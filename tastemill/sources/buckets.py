"""Bucketed Parquet folders that can be joined without a shuffle.

Spark only tracks bucketing metadata in its catalog, so each folder is temporarily registered as
an external table with a random name while it is written or while a read is planned.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastemill.session import new_scratch_path
from tastemill.sources.paths import ClusterPath

# Writes and joins sort each bucket in a single task, using about 70 bytes per narrow numeric row.
ROWS_PER_BUCKET = 6_000_000


@dataclass(frozen=True)
class Buckets:
    """Bucketing spec: the columns to hash and the number of buckets, one file each."""

    columns: Sequence[str]
    count: int

    @classmethod
    def for_rows(cls, df: DataFrame, columns: Sequence[str]) -> "Buckets":
        spark = df.sparkSession
        parallelism = spark.sparkContext.defaultParallelism
        target_buckets = max(math.ceil(df.count() / ROWS_PER_BUCKET), parallelism)
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return cls(list(columns), min(target_buckets, max_buckets))

    def write(self, df: DataFrame, path: str) -> None:
        writer = df.repartition(self.count, *self.columns).write.format("parquet")
        location = ClusterPath(df.sparkSession, path).qualified()
        with _temporary_table_name(df.sparkSession) as name:
            writer.bucketBy(self.count, *self.columns).saveAsTable(name, path=location)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        with _temporary_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet LOCATION :path "
                f"CLUSTERED BY ({', '.join(self.columns)}) INTO {self.count} BUCKETS",
                {"path": ClusterPath(spark, path).qualified()},
            )
            return spark.table(name)

    def materialize(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in the shared folder for repeated joins on the bucket columns."""
        path = new_scratch_path(df.sparkSession)
        self.write(df, path)
        return self.read(df.sparkSession, path, df.schema.toNullable())


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"tastemill_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
