"""Number duplicate rows so that hash-based operators can distribute them evenly."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from tastemill.llm.columns import LookupTable
from tastemill.session import materialize


def number_duplicates(df: DataFrame, id_col: str, *other_cols: str) -> DataFrame:
    """Add ``repeat``, a zero-based index among rows with equal values in the given columns.

    ``df`` is an operator's intermediate DataFrame, with the caller's columns packed into a struct.
    Nulls compare equal. Unique rows only go through a lookup, and if there are no duplicate ids,
    the check reads only the id column.
    """
    zero = lit(0).cast("long")
    if _find_duplicate_keys(df, xxhash64(id_col)).isEmpty():
        return df.withColumn("repeat", zero)
    key = xxhash64(id_col, *other_cols)
    flagged_df = LookupTable(_find_duplicate_keys(df, key)).attach(df, key, "repeated")
    unique_df = flagged_df.where(isnull("repeated")).withColumn("repeat", zero)
    return unique_df.unionByName(
        _number_with_partition_offsets(flagged_df.where(isnotnull("repeated")))
    ).drop("repeated")


def _find_duplicate_keys(df: DataFrame, key: Column) -> DataFrame:
    return df.groupBy(key.alias("key")).count().where(col("count") > 1).select("key")


def _number_with_partition_offsets(df: DataFrame) -> DataFrame:
    """Number duplicates within each partition, offset by their count in earlier partitions.

    This avoids skew: no window holds more duplicates of a row than one input partition did. The
    checkpoint fixes each row's position, so it gets the same number on a retry.
    """
    group_key = struct("repeated.key", spark_partition_id().alias("partition"))
    indexed_df = materialize(
        df.withColumns({"run": group_key, "place": monotonically_increasing_id()})
    )
    running_count = F.sum("count").over(
        Window.partitionBy("run.key").orderBy("run.partition")
    )
    counts_df = indexed_df.groupBy("run").count()
    offsets_df = counts_df.select(
        col("run").alias("key"), (running_count - col("count")).alias("number")
    )
    local_index = row_number().over(Window.partitionBy("run").orderBy("place")) - 1
    with_offset_df = LookupTable(offsets_df, 3).attach(indexed_df, col("run"), "start")
    return with_offset_df.select(
        *df.columns, (col("start.number") + local_index).alias("repeat")
    )
