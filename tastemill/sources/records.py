"""Parse DataFrames of CSV files into DataFrames of records.

The input holds each file's text in ``content``. Files on disk may be too large for a single row,
so they are split on record boundaries: one row per part, with its record offset in
``records_before``, plus one metadata row per file that has neither content nor an offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, isnull, lit, posexplode

from tastemill.functions.barriers import evaluate_once
from tastemill.functions.csv_text import field_at, split_fields, split_records
from tastemill.operators.joins import prepare_lookup

_TASKS_PER_CORE = 4
_RECORDS_PER_CHUNK = 1000


def is_split_into_parts(files: DataFrame) -> bool:
    return "records_before" in files.columns


def distinct_files(files: DataFrame) -> DataFrame:
    """Return one row per file, including empty files, without reading their content."""
    entries = (
        files.where(isnull("records_before")) if is_split_into_parts(files) else files
    )
    return entries.drop("content", "records_before")


def exclude_files(files: DataFrame, excluded_files: DataFrame) -> DataFrame:
    """Return the files whose ``file_id`` is not in ``excluded_files``."""
    return files.join(
        prepare_lookup(excluded_files.select("file_id")), "file_id", "left_anti"
    )


def parse_csv_records(files: DataFrame, *, header: bool = True) -> DataFrame:
    """Parse each file's ``content`` into one row per record, skipping the header if there is one.

    The file's other columns are preserved. ``record_no`` starts at 1 for each file, ``record`` is
    the raw text and ``fields`` is the array of unquoted fields.

    If the input has so few partitions that one large file could cause a straggler task, records
    are repartitioned across all cores before field parsing. Larger inputs are not shuffled.
    """
    metadata_cols = [
        name for name in files.columns if name not in ("content", "records_before")
    ]
    offset = (col("records_before") if is_split_into_parts(files) else lit(0)) + int(
        not header
    )
    records = files.select(
        "*", posexplode(split_records(col("content"))).alias("at", "record")
    )
    records = records.select(
        *metadata_cols, (offset + col("at")).alias("record_no"), "record"
    )
    records = records.where("record_no > 0").withColumn(
        "record_no", col("record_no").cast("int")
    )
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    if (
        not is_split_into_parts(files)
        and files.rdd.getNumPartitions() < _TASKS_PER_CORE * num_cores
    ):
        chunk_id = floor(col("record_no") / _RECORDS_PER_CHUNK)
        records = records.repartition(num_cores, "file_id", chunk_id)
    return records.withColumn("fields", evaluate_once(split_fields(col("record"))))


def named_fields(names: Sequence[str]) -> list[Column]:
    """Return the leading ``fields`` as named string columns; empty or missing fields are null."""
    fields = col("fields")
    return [field_at(fields, index).alias(name) for index, name in enumerate(names)]
