"""Jobs that ingest and validate raw CSV files."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import deliveries
from tastemill.operators.ratings import cast_ratings
from tastemill.sources.inputs import Inputs, Locations
from tastemill.sources.outputs import Outputs


def load_check(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    *,
    sample_size: int = 5
) -> DataFrame:
    """Profile the catalog, rating and personal CSV files before downstream processing.

    Returns the row count, null count and inferred type of every column. Publishes this profile as
    ``columns``, with ``samples`` of each input and the rejected uploads in ``refused_files``.
    """
    inputs = Inputs(spark, data)
    uploads = inputs.read("personal_files")
    raw_tables = {
        "catalog": inputs.catalog_text().drop("file_id"),
        "ratings": inputs.rating_text(),
        "personal": deliveries.parse_personal_uploads(uploads).drop("file_id"),
    }
    report = {
        "columns": deliveries.profile_columns(raw_tables),
        "samples": deliveries.sample_rows(raw_tables, sample_size),
        "refused_files": deliveries.find_rejected_uploads(uploads),
    }
    return Outputs(spark, output).folder("load_check").publish(report).read("columns")


def catalog_csv_load(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Load catalog CSV files into the table ``catalog_records``, one row per record.

    Only the ID is cast. Other columns remain raw strings, and titles are not deduplicated.
    """
    records = deliveries.normalize_catalog(Inputs(spark, data).catalog_text())
    return Outputs(spark, output).table("catalog_records").replace(records)


def ratings_csv_load(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Load community rating CSV files into the table ``ratings``; malformed values become null."""
    ratings = cast_ratings(Inputs(spark, data).rating_text())
    return Outputs(spark, output).table("ratings").replace(ratings)


def personal_csv_load(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Load users' headerless uploads into the table ``personal_ratings``.

    If an upload's first record does not have exactly three fields, the entire file is rejected
    and listed in ``refused_files``, which is published alongside ``rows``.
    """
    uploads = Inputs(spark, data).read("personal_files")
    datasets = {
        "rows": cast_ratings(deliveries.parse_personal_uploads(uploads)),
        "refused_files": deliveries.find_rejected_uploads(uploads),
    }
    return (
        Outputs(spark, output).folder("personal_ratings").publish(datasets).read("rows")
    )


def ratings_csv_rejects(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Quarantine raw rating records that do not consist of two IDs and a rating from 1 to 10.

    The table ``rating_quarantine`` stores each record's location, rejection reason and raw text.
    """
    invalid_records = deliveries.find_invalid_ratings(
        Inputs(spark, data).read("rating_files")
    )
    return (
        Outputs(spark, output)
        .table("rating_quarantine")
        .replace(invalid_records)
        .drop("record")
    )
