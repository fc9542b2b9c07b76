"""Read and write CSV and text files in a single dialect: UTF-8, with quotes escaped by doubling."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
    xxhash64,
)

from tastemill.operators.joins import broadcast_if_small
from tastemill.session import materialize, create_local_dataframe
from tastemill.sources.csv_parts import build_record_parts
from tastemill.sources.schemas import LIST_FOLDERS

_DIALECT = {"encoding": "UTF-8", "quote": '"', "escape": '"'}

# A Unicode noncharacter, which does not occur in real data. Using it as nullValue stops the
# reader from parsing quoted empty strings as null.
_SENTINEL_CHAR = chr(0xFFFF)

# Estimated size of a listing row, in numeric values: three numbers and two names of up to 255 bytes.
_NUMBERS_PER_LISTED_FILE = 70
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    header: bool = True,
    names: Sequence[str] | None = None,
    multiline: bool = False,
    infer: bool = False,
) -> DataFrame:
    """Read CSV files, padding short records with nulls and truncating long ones.

    Column names come from ``names`` (by position) or else the header. All columns are strings
    unless ``infer`` is set, which takes an extra pass and requires exactly one name per column.
    ``multiline`` allows line breaks in quoted fields but limits parallelism to one task per file;
    leave it off for large numeric files.
    """
    reader = spark.read.options(
        **_DIALECT, header=header, multiLine=multiline, inferSchema=infer
    )
    if names and not infer:
        return reader.csv(path, _string_schema(names))
    df = reader.csv(path)
    return df.toDF(*names) if names else df


def read_header_names(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of the CSV files under ``path``, using only one file's header."""
    reader = spark.read.options(
        **_DIALECT, header=True, multiLine=True, recursiveFileLookup=True
    )
    has_files = spark.read.text(path, recursiveFileLookup=True).inputFiles()
    return reader.csv(path).columns if has_files else []


def _string_schema(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}` string" for name in names)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write one CSV file with a header per partition, or a header-only file if there are no rows.

    Padded, quoted, empty and null values all round-trip through :func:`read_written_csv`.
    """
    rows.write.options(**_DIALECT, header=True, lineSep="\n").csv(
        path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def read_written_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on any record that does not match ``schema``."""
    reader = spark.read.options(**_DIALECT, header=True, lineSep="\n", multiLine=True)
    return reader.csv(path, schema, nullValue=_SENTINEL_CHAR, mode="FAILFAST")


def source_file_id() -> Column:
    """Return a stable id for each row's source file."""
    return xxhash64("_metadata.file_path").alias("file_id")


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the CSV files under ``path``, in the format of :func:`with_contents`."""
    reader = spark.read.option("recursiveFileLookup", True)
    return _with_parts(list_files(spark, path), reader.text(path, lineSep="\n"))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the files under ``path``, returning one metadata row per file.

    ``folder`` is the parent folder's name, or just the list name if it ends in one. ``export_id``
    identifies the grandparent folder: its name if numeric, otherwise a hash of its path.
    Spark scans skip empty files, so those come from its file listing and have no ``written_at``.
    """
    scanned = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    uri_rows = [{"uri": uri.replace(":///", ":/", 1)} for uri in scanned.inputFiles()]
    all_files = create_local_dataframe(spark, uri_rows, "uri string").join(
        _with_uri(scanned), "uri", "left"
    )
    return _select_file_metadata(all_files)


def watch_files(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Stream the :func:`list_files` metadata of non-empty files as they arrive."""
    reader = spark.readStream.options(**options, recursiveFileLookup=True)
    return _select_file_metadata(
        _with_uri(reader.load(path, "binaryFile", _BINARY_FILE_SCHEMA))
    )


def is_file_listing(rows: DataFrame) -> bool:
    """Return whether ``rows`` is a metadata-only listing, as returned by :func:`list_files`."""
    return "path" in rows.columns


def with_contents(listing: DataFrame) -> DataFrame:
    """Load the listed files' contents, split into parts; see :mod:`tastemill.sources.records`."""
    paths = [row.path for row in listing.select("path").dropna().collect()]
    escaped_paths = [re.sub(r"[][*?{}\\]", r"\\\g<0>", path) for path in paths]
    return _with_parts(
        listing, listing.sparkSession.read.text(escaped_paths, lineSep="\n")
    )


def _with_parts(listing: DataFrame, lines: DataFrame) -> DataFrame:
    files = materialize(listing.drop("path"))
    parts = build_record_parts(lines, source_file_id()).fillna(0, "records_before")
    enriched = parts.join(
        broadcast_if_small(files, _NUMBERS_PER_LISTED_FILE), "file_id"
    )
    return files.withColumn("content", lit("")).unionByName(
        enriched, allowMissingColumns=True
    )


def _with_uri(files: DataFrame) -> DataFrame:
    return files.select(
        col("_metadata.file_path").alias("uri"), "path", "modificationTime"
    )


def _select_file_metadata(files: DataFrame) -> DataFrame:
    path = url_decode(replace("uri", lit("+"), lit("%2B")))
    export_path, export_name, folder, file_name = (
        regexp_extract(path, "^(.*/([^/]*))/([^/]*)/([^/]*)$", group)
        for group in (1, 2, 3, 4)
    )
    list_pattern = "|".join(LIST_FOLDERS.values())
    return files.select(
        xxhash64("uri").alias("file_id"),
        col("modificationTime").alias("written_at"),
        coalesce(export_name.try_cast("bigint"), xxhash64(export_path)).alias(
            "export_id"
        ),
        regexp_replace(folder, f"^.*({list_pattern})$", "$1").alias("folder"),
        file_name.alias("file_name"),
        "path",
    )
