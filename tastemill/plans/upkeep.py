"""Maintenance jobs that incrementally update the stored catalog, ratings and statistics.

Jobs that modify a table initialize it from the given input on their first run against an
``output``, and update the stored table on later runs. Reruns with the same input are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from tastemill.operators.deliveries import (
    validate_catalog_records,
    get_latest_records,
    merge_catalog,
    parse_rating_records,
)
from tastemill.operators.ratings import (
    RATING_KEY,
    has_ids,
    get_latest_events,
    filter_newer_events,
)
from tastemill.operators.title_stats import (
    add_totals,
    mean_rating,
    compute_title_totals,
)
from tastemill.plans.steps import merged_ratings
from tastemill.session import materialize
from tastemill.sources.inputs import Inputs, Locations
from tastemill.sources.outputs import Outputs
from tastemill.sources.records import distinct_files, exclude_files


def ratings_union(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Combine community and personal ratings and write them to ``merged_ratings``."""
    merged = merged_ratings(Inputs(spark, data))
    return Outputs(spark, output).table("merged_ratings").replace(merged)


def catalog_upsert(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Upsert the latest record per title from incoming catalog files into ``anime_catalog``.

    Returns the full catalog with each title's ``outcome``. Records with the wrong field count or
    an invalid id go to ``catalog_quarantine``. ``applied_records`` tracks the source position of
    each applied record, so a late-arriving file cannot overwrite newer data.
    """
    inputs = Inputs(spark, data)
    outputs = Outputs(spark, output)
    catalog = outputs.table("anime_catalog")
    applied = outputs.table("applied_records")
    existing = (
        catalog.read()
        if catalog.exists
        else catalog.replace(inputs.read("anime_catalog"))
    )

    records = materialize(validate_catalog_records(inputs.read("catalog_files")))
    invalid = records.select("file_id", "record_no", "reason", "record").dropna(
        subset="reason"
    )
    outputs.table("catalog_quarantine").upsert(invalid, ["file_id", "record_no"])

    previously_applied = applied.read() if applied.exists else None
    latest = materialize(
        get_latest_records(records.where("reason IS NULL"), previously_applied)
    )
    # Write positions first: if the job fails between the upserts, a rerun picks the same records.
    applied.upsert(latest.drop("new"), ["anime_id"])
    merged = materialize(merge_catalog(existing, latest))
    catalog.upsert(merged.where("outcome != 'unchanged'").drop("outcome"), ["anime_id"])
    return merged


def ratings_upsert(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Apply a batch of inserts, updates and deletes to the ``ratings`` table.

    ``applied_events`` tracks the last event applied per (user, title) key, so a late-arriving
    event cannot overwrite a newer one. Events with a missing id go to ``event_quarantine``.
    ``ratings`` and ``applied_events`` are bucketed, so reads and upserts never shuffle stored rows.
    """
    inputs = Inputs(spark, data)
    outputs = Outputs(spark, output)
    ratings = outputs.table("ratings", RATING_KEY)
    applied = outputs.table("applied_events", RATING_KEY)
    if not ratings.exists:
        ratings.replace(inputs.read("ratings"))

    feed = inputs.read("rating_feed")
    outputs.table("event_quarantine").upsert(
        feed.where(~has_ids()).distinct(), ["event_id"]
    )

    events = get_latest_events(feed)
    events = materialize(
        filter_newer_events(events, applied.read()) if applied.exists else events
    )
    # Write ratings first: if the job fails between the upserts, a rerun reapplies the events.
    ratings.upsert(
        events.select(*RATING_KEY, "rating"), RATING_KEY, deleted=isnull("rating")
    )
    applied.upsert(events, RATING_KEY)
    return ratings.read()


def title_stats_refresh(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Incrementally update ``title_stats`` from unprocessed rating files.

    The totals and the processed file list are committed atomically, so no file is counted twice.
    ``num_added`` is the portion of ``num_ratings`` that came from rating files.
    """
    inputs = Inputs(spark, data)
    folder = Outputs(spark, output).folder("title_stats")
    files = inputs.read("rating_files")
    if folder.latest:
        totals = folder.latest.read("rows")
        processed_files = folder.latest.read("counted_files")
        files = exclude_files(files, processed_files)
        processed_files = processed_files.unionByName(
            distinct_files(files).select("file_id")
        )
    else:
        totals = compute_title_totals(inputs.read("ratings")).withColumn(
            "num_added", lit(0)
        )
        processed_files = distinct_files(files).select("file_id")

    delta = compute_title_totals(parse_rating_records(files)).withColumn(
        "num_added", col("num_ratings")
    )
    stats = folder.publish(
        {"rows": add_totals(totals, delta), "counted_files": processed_files}
    )
    return stats.read("rows").select(
        "anime_id", "num_ratings", "num_added", mean_rating()
    )
