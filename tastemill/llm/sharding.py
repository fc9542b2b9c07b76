"""Split a table into contiguous shards of similar byte size using only DataFrame operations.

Rows are range-partitioned by key. Per-range totals give each range its global byte offset, and a
running sum within each partition gives each row its offset. The total size is then divided into
equal byte intervals, one per shard.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_set,
    count,
    floor,
    from_json,
    get,
    lit,
    octet_length,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from tastemill.llm.columns import (
    LookupTable,
    get_shuffle_partitions,
    hash_uniform,
    unpack_row,
)
from tastemill.llm.repeats import number_duplicates
from tastemill.session import materialize

SAMPLES_PER_RANGE = 30


def assign_shards(
    docs: DataFrame, num_shards: int, *, order_by: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add ``size``, a zero-based ``shard``, and ``slot``, the row's zero-based index in its shard.

    A row's size is the UTF-8 byte length of its text plus one, so a null or empty text has size 1.
    Rows are ordered by ``order_by``, nulls first, with ties broken by text hash. Each row goes to
    the shard containing its middle byte, so a shard deviates from its target size by at most one
    row's size, and a text larger than the target can leave shards empty. Slots have no gaps, and
    duplicate rows get consecutive slots. Empty input gives empty output, and existing columns with
    these names are replaced.

    Texts are read twice and shuffled once. Duplicate texts or ids do not cause skew. Neither do
    fully duplicated rows, at the cost of numbering them first.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    sort_cols = [col(order_by).alias("id"), xxhash64(text).alias("tie")]
    size = zeroifnull(octet_length(text)).cast("long") + 1
    packed = docs.select(*sort_cols, size.alias("size"), struct("*").alias("row"))
    key = struct("id", "tie", "repeat").alias("key")
    keyed = number_duplicates(packed, "id", "tie").select(key, "size", "row")
    sizes = materialize(keyed.select("key", "size"))
    total_size = sizes.agg(F.sum("size")).first()[0] or 1
    num_ranges = get_shuffle_partitions(docs.sparkSession)
    get_range_id = build_range_partitioner(sizes, total_size, num_ranges)
    offsets = LookupTable(
        _range_offsets(sizes.withColumn("range", get_range_id(col("key"))))
    )

    def with_shard_and_position(df: DataFrame) -> DataFrame:
        with_ranges = df.withColumn("range", get_range_id(col("key")))
        with_ranges = offsets.attach(with_ranges, col("range"), "before")
        range_window = Window.partitionBy("range").orderBy(
            "key.id", "key.tie", "key.repeat"
        )
        running_window = range_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        end_offset = col("before.size") + F.sum("size").over(running_window)
        twice_midpoint = (2 * end_offset - col("size")).cast("decimal(20,0)")
        shard = call_function(
            "div", twice_midpoint * num_shards, lit(2 * total_size)
        ).cast("int")
        position = col("before.rows") + row_number().over(running_window)
        new_cols = {"shard": shard, "position": position}
        return with_ranges.repartitionById(num_ranges, "range").withColumns(new_cols)

    shard_starts = (
        with_shard_and_position(sizes)
        .groupBy(col("shard").alias("key"))
        .agg(F.min("position").alias("at"))
    )
    sharded = LookupTable(shard_starts).attach(
        with_shard_and_position(keyed), col("shard"), "first"
    )
    slot = col("position") - col("first.at")
    return unpack_row(sharded, docs, size=col("size"), shard=col("shard"), slot=slot)


def write_shards(sharded: DataFrame, folder: str) -> DataFrame:
    """Write the result of :func:`assign_shards` to a new ``folder`` and read it back.

    Each shard is a Parquet partition directory ``shard=<n>``. Reading its files in filename order
    yields its rows in slot order.
    """
    ordered = sharded.sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(folder, compression="zstd")
    return sharded.sparkSession.read.schema(sharded.schema).parquet(folder)


def build_range_partitioner(
    sizes: DataFrame, total_size: int, num_ranges: int
) -> Callable[[Column], Column]:
    """Return a function that maps a key to its range id, with ranges balanced by ``size``.

    Spark's built-in range partitioning resamples its boundaries in every query. These are sampled
    once, so they stay consistent across passes. Only the boundaries, fewer than ``num_ranges``
    keys, are collected to the driver.
    """
    sample_probability = col("size") * (num_ranges * SAMPLES_PER_RANGE / total_size)
    sample = sizes.where(hash_uniform("key") < sample_probability)
    sampled_keys = sample.agg(sort_array(collect_set("key")).alias("all"))
    stride = floor(F.size("all") / num_ranges) + 1
    boundary_keys = F.filter("all", lambda _, i: (i + 1) % stride == 0)
    boundaries_json = sampled_keys.select(to_json(boundary_keys)).first()[0]
    boundaries = from_json(
        lit(boundaries_json), ArrayType(sizes.schema["key"].dataType)
    )
    steps = lit([1 << power for power in reversed(range(num_ranges.bit_length()))])

    def get_range_id(key: Column) -> Column:
        def binary_search_step(low: Column, step: Column) -> Column:
            return when(key > get(boundaries, low + step - 1), low + step).otherwise(
                low
            )

        return aggregate(steps, lit(0), binary_search_step)

    return get_range_id


def _range_offsets(df: DataFrame) -> DataFrame:
    """Return one row per range partition with the total bytes and rows of all preceding ranges."""
    totals = df.groupBy("range").agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_sums = [
        zeroifnull(F.sum(name).over(preceding_window)).alias(name)
        for name in ("size", "rows")
    ]
    return totals.select(col("range").alias("key"), *prefix_sums)
