"""Writers and readers for exported files: CSV lists of series and films, and text reports."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    format_string,
    lit,
    map_from_arrays,
    octet_length,
    spark_partition_id,
)

from tastemill.functions.text import rating_text
from tastemill.session import materialize
from tastemill.sources.csv_files import read_files, read_written_csv, write_csv
from tastemill.sources.outputs import Dataset, Version
from tastemill.sources.records import parse_csv_records, named_fields
from tastemill.sources.schemas import LIST_FOLDERS, PICK_COLUMNS

_PERSONAL_LIST_SCHEMA = "anime_id bigint, name string, english_name string, rating string, user_id bigint, rank int"

# Longer reports may be split across files, so that no single task has to write a huge report.
_LINES_PER_CHUNK = 1_000_000


def build_personal_list_datasets(recommendations: DataFrame) -> dict[str, Dataset]:
    """Build one CSV dataset per list, sorted by user and rank when read in file name order.

    ``user_id`` and ``rank`` come after the four standard columns, which keeps the output
    compatible with any reader of ``pick_files``.
    """
    formatted = recommendations.withColumn("rating", rating_text(col("rating")))
    return {
        folder: partial(
            write_csv,
            formatted.where(col("type") == content_type)
            .select(*PICK_COLUMNS, "user_id", "rank")
            .repartitionByRange("user_id")
            .sortWithinPartitions("user_id", "rank"),
        )
        for content_type, folder in LIST_FOLDERS.items()
    }


def read_personal_lists(export: Version) -> DataFrame:
    """Read the recommendations in a committed export, keeping ``rating`` as the written string."""
    list_dfs = (
        read_written_csv(
            export.spark, f"{export.path}/{folder}", _PERSONAL_LIST_SCHEMA
        ).withColumn("type", lit(content_type))
        for content_type, folder in LIST_FOLDERS.items()
    )
    return reduce(DataFrame.unionByName, list_dfs)


def build_leaderboard_datasets(titles: DataFrame) -> dict[str, Dataset]:
    """Build one CSV file per list, by descending ``avg_rating``, with at most one row per title."""
    formatted = titles.withColumn("rating", rating_text(col("rating")))
    return {
        folder: partial(
            write_csv,
            formatted.where(col("type") == content_type)
            .repartition(1)
            .sortWithinPartitions(desc("avg_rating"), "anime_id")
            .select(*PICK_COLUMNS),
        )
        for content_type, folder in LIST_FOLDERS.items()
    }


def read_leaderboards(export: Version) -> DataFrame:
    """Read committed leaderboard files, ranking each record by its position in the file."""
    type_by_folder = map_from_arrays(
        lit(list(LIST_FOLDERS.values())), lit(list(LIST_FOLDERS))
    )
    records = parse_csv_records(read_files(export.spark, export.path)).select(
        type_by_folder[col("folder")].alias("type"),
        col("record_no").alias("rank"),
        *named_fields(PICK_COLUMNS),
    )
    return records.withColumns(
        {
            "anime_id": col("anime_id").cast("bigint"),
            "rating": col("rating").cast("double"),
        }
    )


def build_report_datasets(lines: DataFrame, report_key: str) -> dict[str, Dataset]:
    """Build reports as UTF-8 ``text`` under ``folder=<list>``, keyed ``lines`` and an ``index``.

    ``lines`` must have ``folder``, ``line_no``, ``line`` and the column named by ``report_key``.
    Each report's lines are written contiguously and in order. The index gives each report's
    ``file`` pattern, byte ``offset`` and ``num_bytes``. A report that spans several files has one
    index row per file, where ``line_no`` is the first report line stored in that file.
    """
    chunk_id = floor(col("line_no") / _LINES_PER_CHUNK)
    sorted_lines = materialize(
        lines.repartitionByRange("folder", report_key, chunk_id)
        .sortWithinPartitions("folder", report_key, "line_no")
        .withColumn("part", spark_partition_id())
    )
    segments = sorted_lines.groupBy("part", "folder", report_key).agg(
        F.min("line_no").alias("line_no"),
        F.sum(octet_length("line") + 1).alias("num_bytes"),
    )
    end_offset = F.sum("num_bytes").over(
        Window.partitionBy("part", "folder").orderBy(report_key)
    )
    index = segments.select(
        report_key,
        "folder",
        "line_no",
        format_string("folder=%s/part-%05d-*", "folder", "part").alias("file"),
        (end_offset - col("num_bytes")).alias("offset"),
        "num_bytes",
    )
    text = sorted_lines.sortWithinPartitions("folder", report_key, "line_no").select(
        "folder", "line"
    )
    writer = text.write.option("maxRecordsPerFile", 0).partitionBy("folder")
    return {"text": writer.text, "lines": sorted_lines.drop("part"), "index": index}


def read_report(reports: Version, folder: str, **filters: int) -> str:
    """Return the text of a published report, e.g. ``read_report(reports, "series", user_id=7)``."""
    lines = reports.read("lines").where(col("folder") == folder)
    for name, value in filters.items():
        lines = lines.where(col(name) == value)
    return "".join(f"{row.line}\n" for row in lines.orderBy("line_no").collect())
