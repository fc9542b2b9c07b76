"""Rank and number rows without sorting an entire table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tastemill.session import materialize

SortOrder = Sequence[Column | str]


def top_k(
    df: DataFrame, k: int, order: SortOrder, per: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows, overall or ``per`` group, with a 1-based ``rank``.

    Each task keeps only its local top ``k`` before the shuffle. For groups, Spark applies this
    only when ``k`` is at most ``spark.sql.optimizer.windowGroupLimitThreshold`` (default 1000).
    """
    if not per:
        df = df.orderBy(*order).limit(k)
    rank = row_number().over(Window.partitionBy(*per).orderBy(*order))
    return df.withColumn("rank", rank).where(col("rank") <= k)


def number_rows(
    df: DataFrame, output_col: str, order: SortOrder, per: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers, overall or ``per`` group of any size. Group keys must be non-null.

    Rows are range-partitioned and numbered within each partition. A group that spans partitions
    is then offset by its row count in earlier ones. Only the first group in a partition can have
    started earlier, so the broadcast offset table has at most one row per partition.
    """
    partition_keys = [*per, "_range"]
    if per:
        partitioned = df.repartitionByRange(*per, *order)
        local_row_no = row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order)
        )
    else:
        # The id's low 33 bits are the row index within the partition, which saves a second shuffle.
        partitioned = df.orderBy(*order).withColumn(
            "_id", monotonically_increasing_id()
        )
        local_row_no = col("_id").bitwiseAND(2**33 - 1) + 1
    partitioned = materialize(partitioned.withColumn("_range", spark_partition_id()))
    preceding = (
        Window.partitionBy(*per)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*partition_keys)
        .count()
        .select(*partition_keys, F.sum("count").over(preceding).alias("_shift"))
        .where("_shift > 0")
    )
    return partitioned.join(broadcast(offsets), partition_keys, "left").select(
        *df.columns,
        (local_row_no + coalesce("_shift", lit(0))).cast("int").alias(output_col)
    )
