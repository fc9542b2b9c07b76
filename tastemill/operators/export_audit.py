"""Validate exported series and film lists against the catalog and the export rules."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    element_at,
    explode,
    floor,
    lag,
    length,
    lit,
    map_from_arrays,
    regexp_extract,
    rtrim,
    sort_array,
    struct,
    translate,
    when,
)

from tastemill.functions.numbers import digits_id
from tastemill.operators.pick_lists import is_data_file, filter_list_files
from tastemill.session import materialize
from tastemill.sources.records import parse_csv_records, distinct_files, named_fields
from tastemill.sources.schemas import LIST_FOLDERS, PICK_COLUMNS

_LIST = ["export_id", "folder"]
_FILE = ["file_name", "file_id"]
_DECIMAL = r"\A-?(?=[0-9])0*+([0-9]*+)(?:[.]([0-9]++))?\z"

# Sort order is checked in chunks of this many records, so no task collects an entire large list.
RECORDS_PER_RUN = 1000


def validate_exported_lists(
    files: DataFrame, catalog: DataFrame, max_length: int
) -> DataFrame:
    """Return the record count and failed checks (``faults``) for both lists of every export.

    List-level faults are ``missing``, ``too_long``, ``out_of_order`` and ``repeated_title``.
    Record-level faults are ``field_count``, ``unknown_title``, ``bad_rating``, ``wrong_type`` and
    ``changed_name``. A record that fails ``field_count`` skips the other checks.
    """
    records = materialize(
        _validate_records(filter_list_files(files).where(is_data_file()), catalog)
    )
    record_checks = [
        "bad_rating",
        "changed_name",
        "field_count",
        "unknown_title",
        "wrong_type",
    ]
    list_stats = records.groupBy(*_LIST).agg(
        count("*").alias("num_records"),
        (count("anime_id") > count_distinct("anime_id")).alias("repeated_title"),
        *(bool_or(name).alias(name) for name in record_checks),
    )
    is_present = is_data_file() & (col("folder") == col("expected"))
    lists = (
        distinct_files(files)
        .withColumn("expected", explode(lit(list(LIST_FOLDERS.values()))))
        .groupBy("export_id", col("expected").alias("folder"))
        .agg((~bool_or(is_present)).alias("missing"))
        .join(list_stats, _LIST, "left")
        .join(_check_sort_order(records), _LIST, "left")
        .fillna(0, "num_records")
        .withColumn("too_long", col("num_records") > max_length)
    )
    all_checks = sorted(
        [*record_checks, "missing", "out_of_order", "repeated_title", "too_long"]
    )
    faults = array_compact(array([when(col(name), name) for name in all_checks]))
    return lists.select(*_LIST, "num_records", faults.alias("faults"))


def _validate_records(files: DataFrame, catalog: DataFrame) -> DataFrame:
    def mismatches(name: str) -> Column:
        return coalesce(name, lit("")) != coalesce(f"title.{name}", lit(""))

    field_count_matches = F.size("fields") == len(PICK_COLUMNS)
    records = parse_csv_records(files).select(
        *_LIST,
        *_FILE,
        "record_no",
        field_count_matches.alias("whole"),
        *named_fields(PICK_COLUMNS),
    )
    titles = catalog.select(
        struct("anime_id", "name", "english_name", "type").alias("title")
    )
    well_formed = col("whole")
    in_catalog = col("title").isNotNull()
    parsed_id = when(well_formed, digits_id(col("anime_id")))
    types = map_from_arrays(lit(list(LIST_FOLDERS.values())), lit(list(LIST_FOLDERS)))
    rating = when(well_formed, _decimal_sort_key(col("rating")))
    return records.join(titles, parsed_id == col("title.anime_id"), "left").select(
        *_LIST,
        *_FILE,
        "record_no",
        "title.anime_id",
        rating.alias("rating"),
        (~well_formed).alias("field_count"),
        (well_formed & ~in_catalog).alias("unknown_title"),
        (well_formed & rating.isNull()).alias("bad_rating"),
        (in_catalog & ~col("title.type").eqNullSafe(types[col("folder")])).alias(
            "wrong_type"
        ),
        (in_catalog & (mismatches("name") | mismatches("english_name"))).alias(
            "changed_name"
        ),
    )


def _decimal_sort_key(text: Column) -> Column:
    """Build a key that sorts plain decimal strings of any length numerically; null if invalid."""
    integer_part = regexp_extract(text, _DECIMAL, 1)
    digits = concat(integer_part, rtrim(regexp_extract(text, _DECIMAL, 2), lit("0")))
    complement = concat(translate(digits, "0123456789", "9876543210"), lit("~"))
    is_negative = text.startswith("-") & (digits != "")
    size = when(is_negative, -1 - length(integer_part)).otherwise(length(integer_part))
    sort_digits = when(is_negative, complement).otherwise(digits)
    return when(
        text.rlike(_DECIMAL), struct(size.alias("size"), sort_digits.alias("digits"))
    )


def _check_sort_order(records: DataFrame) -> DataFrame:
    """Flag each list whose ratings are not in descending order."""
    ordered_ratings = sort_array(collect_list(struct("record_no", "rating")))["rating"]
    chunks = (
        records.where(col("rating").isNotNull())
        .groupBy(*_LIST, *_FILE, floor(col("record_no") / RECORDS_PER_RUN).alias("run"))
        .agg(ordered_ratings.alias("ratings"))
        .withColumn("rises", col("ratings") != sort_array("ratings", asc=False))
        .withColumns(
            {"first": element_at("ratings", 1), "last": element_at("ratings", -1)}
        )
    )
    previous_rating = lag("last").over(
        Window.partitionBy(*_LIST).orderBy(*_FILE, "run")
    )
    flagged = chunks.withColumn(
        "rises", col("rises") | (col("first") > previous_rating)
    )
    return flagged.groupBy(*_LIST).agg(bool_or("rises").alias("out_of_order"))
