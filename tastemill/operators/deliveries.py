"""Parse and validate incoming catalog, rating and personal CSV files."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    max_by,
    posexplode,
    struct,
    to_json,
    when,
)

from tastemill.functions.csv_text import first_record, split_fields
from tastemill.functions.numbers import digits_id, parse_lenient_integer, strict_integer
from tastemill.operators.ratings import is_complete, cast_ratings
from tastemill.operators.title_stats import MAX_RATING, MIN_RATING
from tastemill.sources.records import (
    parse_csv_records,
    distinct_files,
    is_split_into_parts,
    named_fields,
    exclude_files,
)
from tastemill.sources.schemas import (
    CATALOG_HEADER,
    CATALOG_COLUMN_MAPPING,
    RATING_COLUMNS,
)

CATALOG_COLUMNS = list(CATALOG_COLUMN_MAPPING.values())

# Types that can be inferred for a string column, narrowest first.
_INFERRED_TYPES = ["int", "bigint", "double", "string"]
_WHOLE_NUMBER = r"\A[+-]?[0-9]++\z"
_ANY_NUMBER = r"\A[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def normalize_catalog(raw_catalog: DataFrame) -> DataFrame:
    """Convert column names to snake case and parse the id, leaving other values unchanged."""
    renamed = raw_catalog.toDF(
        *(name.lower().replace(" ", "_") for name in raw_catalog.columns)
    )
    return renamed.withColumn("anime_id", parse_lenient_integer(col("anime_id")))


def parse_personal_uploads(files: DataFrame) -> DataFrame:
    """Parse headerless uploads whose first record has three fields into string columns."""
    if is_split_into_parts(files):
        accepted = exclude_files(files, find_rejected_uploads(files))
    else:
        accepted = files.where(_num_columns() == len(RATING_COLUMNS))
    return parse_csv_records(accepted, header=False).select(
        "file_id", *named_fields(RATING_COLUMNS)
    )


def find_rejected_uploads(files: DataFrame) -> DataFrame:
    """Return uploads whose first record does not have three fields, with the actual field count."""
    first_parts = (
        files.where("records_before = 0") if is_split_into_parts(files) else files
    )
    field_counts = first_parts.select("file_id", _num_columns().alias("num_columns"))
    return field_counts.where(col("num_columns") != len(RATING_COLUMNS))


def _num_columns() -> Column:
    return array_size(split_fields(first_record(col("content"))))


def parse_rating_records(files: DataFrame) -> DataFrame:
    """Parse rating files into records with their position, raw text and leniently cast values."""
    records = parse_csv_records(files)
    return cast_ratings(
        records.select("file_id", "record_no", "record", *named_fields(RATING_COLUMNS))
    )


def summarize_deliveries(files: DataFrame, records: DataFrame) -> DataFrame:
    """Count loaded and rejected records and sum loaded ratings per file, including empty files."""
    totals = records.groupBy("file_id").agg(
        count_if(is_complete()).alias("num_loaded"),
        count_if(~is_complete()).alias("num_rejected"),
        F.sum(when(is_complete(), col("rating"))).alias("rating_sum"),
    )
    return (
        distinct_files(files)
        .select("file_id")
        .join(totals, "file_id", "left")
        .fillna(0)
    )


def find_invalid_ratings(files: DataFrame) -> DataFrame:
    """Return rating records that are not three valid integers, with the first failed check."""
    fields = col("fields")
    rating = strict_integer(get(fields, 2), "int")
    reason = (
        when(F.size(fields) != len(RATING_COLUMNS), "field_count")
        .when(strict_integer(get(fields, 0)).isNull(), "bad_user_id")
        .when(strict_integer(get(fields, 1)).isNull(), "bad_anime_id")
        .when(rating.isNull(), "bad_rating")
        .when(~rating.between(MIN_RATING, MAX_RATING), "out_of_range")
    )
    validated = parse_csv_records(files).select(
        "file_id", "record_no", reason.alias("reason"), "record"
    )
    return validated.where("reason IS NOT NULL")


def validate_catalog_records(files: DataFrame) -> DataFrame:
    """Parse catalog records and set a rejection ``reason`` on the invalid ones."""
    records = parse_csv_records(files).select("*", *named_fields(CATALOG_COLUMNS))
    reason = when(F.size("fields") != len(CATALOG_HEADER), "field_count").when(
        col("anime_id").isNull(), "bad_id"
    )
    typed = records.withColumn("anime_id", digits_id(col("anime_id")))
    return typed.withColumn("reason", reason).drop("fields")


def get_latest_records(
    records: DataFrame, applied: DataFrame | None = None
) -> DataFrame:
    """Return each title's latest record as ``new`` and its position across deliveries as ``place``.

    Titles are excluded if a later record has already been ``applied``.
    """
    order_key = struct("written_at", "file_id", "record_no")
    latest = records.groupBy("anime_id").agg(
        max_by(struct(*CATALOG_COLUMNS[1:]), order_key).alias("new"),
        F.max(order_key).alias("place"),
    )
    if applied is None:
        return latest
    joined = latest.join(
        applied.withColumnRenamed("place", "applied"), "anime_id", "left"
    )
    return joined.where("applied IS NULL OR place >= applied").drop("applied")


def merge_catalog(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert :func:`get_latest_records` output into the catalog, with each title's ``outcome``."""
    values = struct(*CATALOG_COLUMNS[1:])
    old, new = col("old"), col("new")
    outcome = (
        when(old.isNull(), "inserted")
        .when(new != old, "updated")
        .otherwise("unchanged")
    )
    return (
        catalog.select("anime_id", values.alias("old"))
        .join(updates, "anime_id", "full")
        .select(
            "anime_id", coalesce(new, old).alias("merged"), outcome.alias("outcome")
        )
        .select("anime_id", "merged.*", "outcome")
    )


def profile_columns(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, null count and narrowest inferred type of each string input column."""
    column_dfs, value_dfs = [], []
    for name, df in inputs.items():
        label = lit(name).alias("input_name")
        names = posexplode(lit(df.columns)).alias("place", "column_name")
        values = posexplode(array("*")).alias("place", "value")
        column_dfs.append(
            df.sparkSession.range(1, numPartitions=1).select(label, names)
        )
        value_dfs.append(df.select(label, values))
    column_stats = (
        reduce(DataFrame.unionByName, value_dfs)
        .groupBy("input_name", "place")
        .agg(
            count("*").alias("num_rows"),
            count_if(isnull("value")).alias("num_nulls"),
            F.max(_narrowest_type(col("value"))).alias("type_no"),
        )
    )
    inferred_type = coalesce(get(lit(_INFERRED_TYPES), "type_no"), lit("string"))
    return (
        reduce(DataFrame.unionByName, column_dfs)
        .join(column_stats, ["input_name", "place"], "left")
        .select(
            "input_name",
            (col("place") + 1).alias("column_no"),
            "column_name",
            inferred_type.alias("inferred_type"),
            "num_rows",
            "num_nulls",
        )
        .fillna(0)
    )


def _narrowest_type(value: Column) -> Column:
    """Return the index in ``_INFERRED_TYPES`` of the first type that can represent the value."""
    bigint = value.try_cast("bigint")
    int_type = (
        when(bigint.between(-(2**31), 2**31 - 1), 0)
        .when(bigint.isNotNull(), 1)
        .otherwise(2)
    )
    return (
        when(value.rlike(_WHOLE_NUMBER), int_type)
        .when(value.rlike(_ANY_NUMBER), 2)
        .when(value.isNotNull(), 3)
    )


def sample_rows(inputs: Mapping[str, DataFrame], size: int) -> DataFrame:
    """Return up to ``size`` rows of each input as JSON objects for preview."""
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"}).alias("row")
    samples = (
        df.limit(size).select(lit(name).alias("input_name"), row_json)
        for name, df in inputs.items()
    )
    return reduce(DataFrame.unionByName, samples)
