"""Streaming jobs that incrementally update the ratings and their per-title statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tastemill.operators.deliveries import summarize_deliveries, parse_rating_records
from tastemill.operators.joins import broadcast_if_small
from tastemill.operators.ratings import (
    RATING_KEY,
    apply_events,
    has_ids,
    is_complete,
    get_latest_events,
    push_down_user_filter,
)
from tastemill.operators.title_stats import (
    add_totals,
    mean_rating,
    negate_totals,
    compute_title_totals,
)
from tastemill.session import cached
from tastemill.sources.inputs import Inputs, Locations
from tastemill.sources.outputs import Outputs
from tastemill.sources.user_index import RatingsByUser
from tastemill.streaming.runner import MicroBatch, TriggerSettings, run_stream


def stream_rating_file_ingest(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    *,
    pace: TriggerSettings = TriggerSettings()
) -> DataFrame:
    """Append records from new rating files to ``ingested_ratings``, exactly once per file.

    Records without a numeric user id, anime id and rating go to ``ingest_quarantine``. Returns
    ``file_ledger``, which has an ingestion summary for every file.
    """
    inputs = Inputs(spark, data)
    outputs = Outputs(spark, output)
    ratings = outputs.table("ingested_ratings")
    quarantine = outputs.table("ingest_quarantine")
    ledger = outputs.table("file_ledger")

    def ingest_files(batch: MicroBatch) -> None:
        processed_files = ledger.read() if ledger.exists else None
        files = inputs.arrived_files("rating_files", batch.rows, processed_files)
        with cached(parse_rating_records(files)) as records:
            batch.append(
                ratings,
                records.where(is_complete()).select(*RATING_KEY, "rating", "file_id"),
            )
            batch.append(quarantine, records.where(~is_complete()))
            batch.append(ledger, summarize_deliveries(files, records))

    file_stream = inputs.stream("rating_files", pace.files_per_batch)
    run_stream(file_stream, ingest_files, outputs.checkpoint("ingested_ratings"), pace)
    return ledger.read()


def stream_current_ratings(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    *,
    pace: TriggerSettings = TriggerSettings()
) -> DataFrame:
    """Maintain each user's latest rating of each title in ``current_ratings``.

    The streaming state holds the latest event per (user, title) pair, including withdrawals, so
    older events that arrive out of order have no effect. Events with a missing user or anime id
    go to ``feed_quarantine``.
    """
    outputs = Outputs(spark, output)
    current_ratings = outputs.table("current_ratings", RATING_KEY)
    quarantine = outputs.table("feed_quarantine")

    def upsert_ratings(batch: MicroBatch) -> None:
        latest_ratings = batch.rows.where(has_ids()).select(
            *RATING_KEY, "rating", "event_id"
        )
        batch.upsert(
            current_ratings, latest_ratings, RATING_KEY, deleted=isnull("rating")
        )
        batch.upsert(quarantine, batch.rows.where(~has_ids()).distinct(), ["event_id"])

    feed = Inputs(spark, data).stream("rating_feed", pace.files_per_batch)
    events = feed.where(~has_ids()).unionByName(
        get_latest_events(feed), allowMissingColumns=True
    )
    run_stream(
        events, upsert_ratings, outputs.checkpoint("current_ratings"), pace, "update"
    )
    return current_ratings.read()


def stream_title_stats(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    *,
    pace: TriggerSettings = TriggerSettings()
) -> DataFrame:
    """Maintain each title's count and mean in ``live_title_stats``, seeded from stored ratings.

    For each (user, title) pair in a batch, the previous contribution is retracted and the latest
    event is added. Applied events are saved in ``counted_events`` for later batches. Each batch
    looks up its users' stored ratings in ``ratings_by_user`` to avoid a full scan.
    """
    inputs = Inputs(spark, data)
    outputs = Outputs(spark, output)
    ratings = inputs.read("ratings")
    stats = outputs.table("live_title_stats")
    applied_events = outputs.table("counted_events", RATING_KEY)
    if not stats.exists:
        stats.replace(compute_title_totals(ratings))
    user_index = RatingsByUser(outputs.folder("ratings_by_user"), ratings)

    def update_title_stats(batch: MicroBatch) -> None:
        events = batch.rows
        batch_keys = broadcast_if_small(events.select(*RATING_KEY))
        previous_ratings = user_index.near(events).join(
            batch_keys, RATING_KEY, "left_semi"
        )
        if applied_events.exists:
            previous_events = push_down_user_filter(applied_events.read(), events).join(
                batch_keys, RATING_KEY, "left_semi"
            )
            previous_ratings = apply_events(previous_ratings, previous_events)
        affected_stats = stats.read().join(
            events.select("anime_id").distinct(), "anime_id"
        )
        totals = add_totals(
            affected_stats,
            negate_totals(compute_title_totals(previous_ratings)),
            compute_title_totals(events),
        )
        # Write the statistics first: until they are committed, a retry needs the previous events.
        batch.upsert(stats, totals, ["anime_id"], deleted=col("num_ratings") == 0)
        batch.upsert(applied_events, events, RATING_KEY)

    feed = inputs.stream("rating_feed", pace.files_per_batch)
    run_stream(
        get_latest_events(feed),
        update_title_stats,
        outputs.checkpoint("live_title_stats"),
        pace,
        "update",
    )
    return stats.read().select("anime_id", "num_ratings", mean_rating())
