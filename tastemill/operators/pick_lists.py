"""Parse picks from exported result folders, detect missing lists and build text reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    nullif,
    size,
    when,
)

from tastemill.functions.numbers import digits_id
from tastemill.functions.text import REPORT_SEPARATOR, format_report_line
from tastemill.operators.ranking import number_rows
from tastemill.operators.title_stats import title_stats
from tastemill.sources.records import parse_csv_records, distinct_files, named_fields
from tastemill.sources.schemas import LIST_FOLDERS, PICK_COLUMNS

_FOLDERS = list(LIST_FOLDERS.values())
_RECORD_POSITION_COLUMNS = ["file_name", "file_id", "record_no"]


def is_data_file() -> Column:
    return col("file_name").like("part-%.csv")


def filter_list_files(files: DataFrame) -> DataFrame:
    """Return the files in the series and film folders."""
    return files.where(col("folder").isin(_FOLDERS))


def parse_exported_picks(files: DataFrame) -> DataFrame:
    """Parse the data files, returning each record with at least four fields and its position.

    ``rating`` is kept as the exported string; ``anime_id`` is null unless it is all digits.
    """
    return (
        parse_csv_records(files.where(is_data_file()))
        .where(size("fields") >= len(PICK_COLUMNS))
        .select(
            "export_id",
            "folder",
            *_RECORD_POSITION_COLUMNS,
            *named_fields(PICK_COLUMNS)
        )
        .withColumn("anime_id", digits_id(col("anime_id")))
    )


def number_picks(picks: DataFrame) -> DataFrame:
    """Number each export's picks as ``pick_no``, series first, preserving each list's order."""
    list_no = nullif(array_position(lit(_FOLDERS), col("folder")), lit(0))
    order = [list_no.asc_nulls_last(), "folder", *_RECORD_POSITION_COLUMNS]
    return number_rows(picks, "pick_no", order, per=["export_id"]).drop(
        *_RECORD_POSITION_COLUMNS
    )


def missing_lists(files: DataFrame) -> DataFrame:
    """Find export folders that are missing (``no_folder``) or lack data (``no_data_file``)."""
    files = distinct_files(files)
    actual = files.groupBy("export_id", "folder").agg(
        bool_or(is_data_file()).alias("has_data")
    )
    expected = (
        files.select("export_id")
        .distinct()
        .withColumn("folder", explode(lit(_FOLDERS)))
    )
    problem = when(isnull("has_data"), "no_folder").when(
        ~col("has_data"), "no_data_file"
    )
    return (
        actual.join(expected, ["export_id", "folder"], "full")
        .select("export_id", "folder", problem.alias("problem"))
        .where("problem IS NOT NULL")
    )


def build_report_lines(files: DataFrame) -> DataFrame:
    """Build numbered report lines per export and folder, from records with any field count."""
    data_files = files.where(is_data_file())
    records = parse_csv_records(data_files).select(
        "export_id",
        "folder",
        *_RECORD_POSITION_COLUMNS,
        format_report_line(col("fields")).alias("line")
    )
    body = number_rows(
        records, "place", _RECORD_POSITION_COLUMNS, per=["export_id", "folder"]
    )
    return with_report_headers(
        body, distinct_files(data_files).select("export_id", "folder")
    )


def with_report_headers(body: DataFrame, reports: DataFrame) -> DataFrame:
    """Add a header as line 1 of each report and number the ``body`` lines after it by ``place``."""
    header = lit(REPORT_SEPARATOR.join(PICK_COLUMNS))
    headers = reports.distinct().withColumns({"line_no": lit(1), "line": header})
    lines = body.withColumn("line_no", col("place") + 1)
    return headers.unionByName(lines.select(headers.columns))


def count_picks_by_title(files: DataFrame) -> DataFrame:
    """Count picks and distinct exports for each picked title."""
    return (
        parse_exported_picks(files)
        .where("anime_id IS NOT NULL")
        .groupBy("anime_id")
        .agg(
            count("*").alias("num_picks"),
            count_distinct("export_id").alias("num_exports"),
        )
    )


def compute_pick_exposure(files: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute each picked title's share of all exports and join its rating statistics."""
    total_exports = distinct_files(files).select(count_distinct("export_id")).scalar()
    rating_stats = title_stats(ratings).select("anime_id", "num_ratings", "avg_rating")
    return (
        count_picks_by_title(files)
        .withColumn("export_share", col("num_exports") / total_exports)
        .join(rating_stats, "anime_id", "left")
        .fillna(0, "num_ratings")
    )
