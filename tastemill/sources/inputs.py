"""Locate a job's input tables and read them with their declared schemas."""

import os
import re
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.types import IntegralType, StructType

from tastemill.functions.numbers import parse_lenient_integer
from tastemill.model import FactorModel
from tastemill.session import (
    QUERY_DEFAULTS,
    apply_default_settings,
    new_scratch_path,
    create_local_dataframe,
)
from tastemill.sources import csv_files
from tastemill.sources.model_store import ModelStore
from tastemill.sources.outputs import StoredTable, VersionedFolder
from tastemill.sources.paths import ClusterPath
from tastemill.sources.records import (
    parse_csv_records,
    is_split_into_parts,
    named_fields,
)
from tastemill.sources.schemas import (
    CATALOG_HEADER,
    CATALOG_COLUMN_MAPPING,
    LIST_FOLDERS,
    RATING_COLUMNS,
    SCHEMAS,
)

Locations = str | os.PathLike | Mapping[str, str]

MODEL = "model"

# Layouts of the tables that can be supplied as plain CSV.
_CSV_LAYOUTS = {
    "anime_catalog": {"multiline": True},
    "ratings": {"names": RATING_COLUMNS, "header": True},
    "personal_ratings": {"names": RATING_COLUMNS, "header": False},
    "target_users": {"names": ("user_id",), "header": True},
}
_CSV_EXTENSIONS = (".csv", ".csv.gz", ".csv.bz2")


class InputError(ValueError):
    """Raised when a job input is missing or invalid."""


def get_table_locations(folder: str | os.PathLike) -> dict[str, str]:
    """Map each table name to its ``<name>.parquet`` path under ``folder``."""
    return {name: f"{str(folder).rstrip('/')}/{name}.parquet" for name in SCHEMAS}


class Inputs:
    """Reader for a job's input tables.

    ``data`` is a folder of ``<name>.parquet`` tables, or a mapping from table name to location.
    A location is a Parquet file or folder, a CSV file or folder, or the output of another job.
    ``target_users`` also accepts comma-separated ids, and ``model`` may point to a saved model.
    """

    def __init__(self, spark: SparkSession, data: Locations):
        apply_default_settings(spark, QUERY_DEFAULTS)
        self._spark = spark
        self._locations = (
            data if isinstance(data, Mapping) else get_table_locations(data)
        )

    def read(self, name: str) -> DataFrame:
        """Read a table with exactly the columns and types of its declared schema."""
        location = self._location(name)
        if location.endswith(".parquet"):
            return self._spark.read.schema(SCHEMAS[name]).parquet(location)
        if name == "ratings" and self._format(name) == "csv":
            return self._parsed_ratings
        return _conform_to_schema(self._read_as_found(name), name)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of existing and newly arriving files.

        CSV files are only listed, since Spark cannot safely split files with quoted line breaks.
        Load a micro-batch's contents with :meth:`arrived_files` or :meth:`arrived_rows`.
        """
        spark = self._spark
        location = self._location(name)
        input_format = self._format(name)
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        # By default, Spark skips files more than a week older than the newest one it has seen.
        options["maxFileAge"] = "36500d"
        if ClusterPath(spark, location).is_file():
            # File streams require a folder or a glob, so express a single file as a glob.
            location = f"{location[:-1]}[{location[-1]}]"
        if input_format == "parquet":
            return (
                spark.readStream.schema(SCHEMAS[name])
                .options(**options)
                .parquet(location)
            )
        if input_format == "csv":
            return csv_files.watch_files(spark, location, **options)
        raise InputError(
            f"{name} cannot be watched at {location}, which is a versioned output"
        )

    def arrived_files(
        self, name: str, batch: DataFrame, seen_files: DataFrame | None
    ) -> DataFrame:
        """Load a micro-batch's files, plus any empty files on disk not in ``seen_files``."""
        if not csv_files.is_file_listing(batch):
            return batch
        listing = csv_files.list_files(batch.sparkSession, self._location(name))
        empty_files = listing.where(isnull("path"))
        if seen_files is not None:
            empty_files = empty_files.join(seen_files, "file_id", "left_anti")
        return _conform_to_schema(
            csv_files.with_contents(batch.unionByName(empty_files)), name
        )

    def arrived_rows(self, name: str, listing: DataFrame) -> DataFrame:
        """Parse the rows of a plain CSV table from the files listed in a micro-batch."""
        return _conform_to_schema(
            _parse_positional_csv(csv_files.with_contents(listing), name), name
        )

    def is_published(self, name: str) -> bool:
        """Return whether a table is another job's output, which is read by part, not streamed."""
        return self._format(name) == "published"

    def published_parts(self, name: str) -> dict[str, DataFrame]:
        """Return the :meth:`StoredTable.parts` of another job's output, as of its latest commit."""
        parts = StoredTable(self._spark, self._location(name)).parts()
        return {path: _conform_to_schema(df, name) for path, df in parts.items()}

    def saved_model(self) -> FactorModel | None:
        """Load the pretrained model specified by the caller, or return None if there is none."""
        if MODEL not in self._locations:
            return None
        store = ModelStore(VersionedFolder(self._spark, self._location(MODEL)))
        if not store.exists:
            raise InputError(f"no model has been saved at {self._location(MODEL)}")
        return store.load()

    def catalog_text(self) -> DataFrame:
        """Read raw catalog records as strings, renaming six columns and keeping the rest."""
        header = CATALOG_HEADER
        if self._format("catalog_files") == "csv":
            header = (
                csv_files.read_header_names(
                    self._spark, self._location("catalog_files")
                )
                or header
            )
        records = parse_csv_records(self.read("catalog_files"))
        return records.select("file_id", *named_fields(header)).withColumnsRenamed(
            CATALOG_COLUMN_MAPPING
        )

    def rating_text(self) -> DataFrame:
        """Read raw community ratings as strings. Large files on disk are split across tasks."""
        return parse_csv_records(self.read("rating_files")).select(
            *named_fields(RATING_COLUMNS)
        )

    def check(self, *names: str) -> None:
        """Validate input schemas, failing fast on missing columns or type mismatches."""
        for name in names:
            df = self._read_as_found(name)
            expected = dict(_conform_to_schema(df, name).dtypes)
            if not self._location(name).endswith(".parquet"):
                continue
            for column, actual in df.select(*expected).dtypes:
                if actual != expected[column] and (actual, expected[column]) != (
                    "int",
                    "bigint",
                ):
                    raise InputError(
                        f"{name}.{column} is {actual}, not {expected[column]}"
                    )

    def fingerprint(self, *names: str) -> list[str]:
        """Return fingerprints that let a restarted job detect whether its inputs have changed."""
        locations = [self._location(name) for name in names if name in self._locations]
        return [
            ClusterPath(self._spark, location).fingerprint() for location in locations
        ]

    @cached_property
    def _parsed_ratings(self) -> DataFrame:
        """CSV ratings staged as Parquet in the shared folder, since jobs scan them repeatedly."""
        table = StoredTable(self._spark, new_scratch_path(self._spark))
        return table.replace(
            _conform_to_schema(self._read_as_found("ratings"), "ratings")
        )

    def _location(self, name: str) -> str:
        if name not in self._locations:
            raise InputError(f"no location is given for the table {name}")
        location = str(self._locations[name]).rstrip("/")
        if (
            not _is_id_list(name, location)
            and not ClusterPath(self._spark, location).matches()
        ):
            raise InputError(f"{name} is not found at {location}")
        return location

    def _format(self, name: str) -> str:
        """Detect ``parquet``, ``csv`` or ``published`` from the extension or folder contents."""
        location = self._location(name)
        if location.endswith(".parquet"):
            return "parquet"
        if location.endswith(_CSV_EXTENSIONS):
            return "csv"
        if VersionedFolder(self._spark, location).latest:
            return "published"
        file_names = ClusterPath(self._spark, location).file_names()
        first_file = next(
            (file for file in file_names if not file.startswith(("_", "."))), ""
        )
        supports_csv = name in _CSV_LAYOUTS or name.endswith("_files")
        return (
            "csv" if supports_csv and not first_file.endswith(".parquet") else "parquet"
        )

    def _read_as_found(self, name: str) -> DataFrame:
        spark, location = self._spark, self._location(name)
        if _is_id_list(name, location):
            users = [{"user_id": int(user_id)} for user_id in location.split(",")]
            return create_local_dataframe(spark, users, SCHEMAS[name])
        input_format = self._format(name)
        if input_format == "parquet":
            return spark.read.parquet(location)
        if name.endswith("_files"):
            if input_format == "published":
                location = VersionedFolder(spark, location).latest.path
            files = csv_files.read_files(spark, location)
            in_list_folder = col("folder").isin(*LIST_FOLDERS.values())
            return files.where(in_list_folder) if name == "pick_files" else files
        if input_format == "published":
            return StoredTable(spark, location).read()
        layout = _CSV_LAYOUTS[name]
        if "names" not in layout:
            return csv_files.read_csv(spark, location, **layout).withColumnsRenamed(
                CATALOG_COLUMN_MAPPING
            )
        return _parse_positional_csv(csv_files.read_files(spark, location), name)


def _parse_positional_csv(files: DataFrame, name: str) -> DataFrame:
    layout = _CSV_LAYOUTS[name]
    return parse_csv_records(files, header=layout["header"]).select(
        named_fields(layout["names"])
    )


def _is_id_list(name: str, location: str) -> bool:
    return (
        name == "target_users"
        and re.fullmatch("[0-9]+(,[0-9]+)*", location) is not None
    )


def _conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the columns in a table's schema. Unparseable integers become null."""
    actual_types = dict(df.dtypes)
    columns = []
    for field in StructType.fromDDL(SCHEMAS[name]):
        if field.name not in actual_types:
            raise InputError(f"{name} lacks the column {field.name}")
        column = col(field.name)
        if actual_types[field.name] == "string" and isinstance(
            field.dataType, IntegralType
        ):
            column = parse_lenient_integer(column, field.dataType.simpleString())
        columns.append(column.cast(field.dataType).alias(field.name))
    return (
        df.select(*columns, "records_before")
        if is_split_into_parts(df)
        else df.select(*columns)
    )
