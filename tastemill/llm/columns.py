"""Column helpers shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    translate,
    xxhash64,
)

from tastemill.functions.barriers import evaluate_once
from tastemill.operators.joins import prepare_lookup
from tastemill.session import QUERY_DEFAULTS, apply_default_settings

# Document rows are large, so limit Arrow batches by byte size as well as row count. Each batch's
# output should also fit in the socket send buffer, so the worker can always continue reading.
CORPUS_DEFAULTS = {**QUERY_DEFAULTS, "spark.sql.execution.arrow.maxBytesPerBatch": "1m"}


def apply_corpus_defaults(spark: SparkSession) -> None:
    """Apply config defaults for long texts and skewed keys, unless already set on the session."""
    apply_default_settings(spark, CORPUS_DEFAULTS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def sanitize_text(col_name: str) -> Column:
    """Convert a column to valid UTF-8 text, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def hash_uniform(*keys: Column | str) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) by hashing ``keys``."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of a struct as columns, computing the struct once per row."""
    apply_corpus_defaults(df.sparkSession)
    temp_col = unique_column_name(df, "fields")
    return _flatten_struct(
        df.withColumn(temp_col, evaluate_once(struct_expr)), temp_col
    )


def unpack_row(
    packed_df: DataFrame, original_df: DataFrame, **new_cols: Column
) -> DataFrame:
    """Restore the columns of ``original_df`` from the ``row`` struct and add ``new_cols``.

    Operators pack their input into ``row`` to avoid name collisions between the caller's columns
    and their own intermediate columns.
    """
    temp_col = unique_column_name(original_df, "added")
    fields = struct([value.alias(name) for name, value in new_cols.items()])
    return _flatten_struct(packed_df.select("row.*", fields.alias(temp_col)), temp_col)


def with_generator_column(
    df: DataFrame, output_col: str, generator: Column
) -> DataFrame:
    """Add a generator column, such as :func:`evaluate_once`, moving any ``row`` struct last first.

    Spark tracks the inputs a generator drops by position, and does not update those positions when
    nested column pruning replaces a struct with its fields. So ``row`` must be the last input.
    """
    ordered_cols = sorted(df.columns, key=lambda column: column == "row")
    return df.select(ordered_cols).withColumn(output_col, generator)


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({name: col(struct_col)[name] for name in fields}).drop(
        struct_col
    )


class LookupTable:
    """A lookup table with fixed-width rows and a unique ``key``, for joining to much larger tables.

    The table is materialized once and counted. Small tables are broadcast; large ones use a shuffle
    join planned so that Spark can split skewed partitions.
    """

    def __init__(self, df: DataFrame, values_per_row: int | None = None):
        apply_corpus_defaults(df.sparkSession)
        self._table = prepare_lookup(df, values_per_row)

    def attach(self, df: DataFrame, join_key: Column, output_col: str) -> DataFrame:
        """Left join on ``join_key``, adding the match as struct ``output_col`` (null if none)."""
        left_key = unique_column_name(df, "wanted")
        right_key = unique_column_name(df, "offered")
        lookup_df = self._table.select(
            col("key").alias(right_key), struct("*").alias(output_col)
        )
        keyed_df = df.withColumn(left_key, join_key).drop(output_col)
        return keyed_df.join(lookup_df, col(left_key) == col(right_key), "left").drop(
            left_key, right_key
        )
