"""Streaming jobs for live leaderboards, activity metrics and title pages."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tastemill.operators import activity, metadata
from tastemill.operators.leaderboards import LeaderboardRules, leaderboards
from tastemill.operators.title_stats import add_totals, mean_rating, title_stats
from tastemill.sources.csv_files import is_file_listing
from tastemill.sources.inputs import Inputs, Locations
from tastemill.sources.outputs import Outputs, StoredTable
from tastemill.streaming.runner import (
    MicroBatch,
    TriggerSettings,
    run_stream,
    create_tick_stream,
)


def stream_leaderboards(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    *,
    rules: LeaderboardRules = LeaderboardRules(),
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Overwrite the title, genre and studio ``leaderboards`` whenever ratings arrive.

    The streaming state is a count and a sum per title, so no rating is read twice. For a directory
    of CSV files, which are parsed per micro-batch, the state is stored in ``leaderboard_totals``.

    ``ratings`` may also be a table maintained by another job, such as ``ingested_ratings``. Totals
    are then stored per table part, so only newly appended or compacted parts are read.
    """
    inputs = Inputs(spark, data)
    outputs = Outputs(spark, output)
    catalog = inputs.read("anime_catalog")
    leaderboard_table = outputs.table("leaderboards")
    totals = outputs.table("leaderboard_totals")
    checkpoint = outputs.checkpoint("leaderboards")

    def build_leaderboards(stats: DataFrame) -> DataFrame:
        return leaderboards(stats.join(catalog, "anime_id"), rules)

    def publish_leaderboards(batch: MicroBatch) -> None:
        batch.replace(leaderboard_table, build_leaderboards(batch.rows))

    def update_from_files(batch: MicroBatch) -> None:
        batch_totals = title_stats(inputs.arrived_rows("ratings", batch.rows)).drop(
            "avg_rating"
        )
        batch.replace(
            totals,
            add_totals(totals.read(), batch_totals) if totals.exists else batch_totals,
        )
        batch.replace(
            leaderboard_table,
            build_leaderboards(totals.read().select("*", mean_rating())),
        )

    def update_from_table(_: MicroBatch) -> None:
        parts = inputs.published_parts("ratings")
        if leaderboard_table.notes.get("parts") != list(parts):
            stats = add_totals(_store_part_totals(totals, parts).drop("part"))
            leaderboard_table.replace(
                build_leaderboards(stats.select("*", mean_rating())), parts=list(parts)
            )

    if inputs.is_published("ratings"):
        run_stream(create_tick_stream(spark), update_from_table, checkpoint, pace)
    elif is_file_listing(
        input_stream := inputs.stream("ratings", pace.files_per_batch)
    ):
        run_stream(input_stream, update_from_files, checkpoint, pace)
    else:
        run_stream(
            title_stats(input_stream),
            publish_leaderboards,
            checkpoint,
            pace,
            "complete",
        )
    return leaderboard_table.read().drop("english_name", "type")


def stream_daily_activity(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    *,
    late_after_seconds: int = activity.LATE_AFTER_SECONDS,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Track events, withdrawals, lateness and mean rating per day and type in ``daily_activity``.

    Event counts per day and title are stored in ``activity_counts``. Only the days affected by a
    batch are re-aggregated.
    """
    inputs = Inputs(spark, data)
    outputs = Outputs(spark, output)
    catalog = inputs.read("anime_catalog")
    counts = outputs.table("activity_counts")
    daily_activity = outputs.table("daily_activity")

    def update_daily_activity(batch: MicroBatch) -> None:
        _upsert_event_counts(batch, counts)
        batch.upsert(
            daily_activity,
            activity.by_type(counts.read(), batch.rows, catalog),
            ["rated_on"],
        )

    feed = inputs.stream("rating_feed", pace.files_per_batch)
    events = activity.dated_events(feed, late_after_seconds)
    run_stream(
        events,
        update_daily_activity,
        outputs.checkpoint("daily_activity"),
        pace,
        "update",
    )
    return daily_activity.read()


def stream_trending_titles(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    *,
    k: int = 10,
    window_days: int = 7,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Maintain the most rated titles for each sliding window of days in ``trending_titles``.

    Event counts are stored in ``trending_counts`` per day and title rather than per window. Only
    the windows that contain an updated day are re-ranked.
    """
    inputs = Inputs(spark, data)
    outputs = Outputs(spark, output)
    catalog = inputs.read("anime_catalog")
    counts = outputs.table("trending_counts")
    trending = outputs.table("trending_titles")

    def update_trending_titles(batch: MicroBatch) -> None:
        _upsert_event_counts(batch, counts)
        top_titles = activity.most_rated(
            counts.read(), batch.rows, catalog, window_days, k
        )
        batch.upsert(trending, top_titles, ["window_start"])

    events = activity.dated_events(inputs.stream("rating_feed", pace.files_per_batch))
    run_stream(
        events,
        update_trending_titles,
        outputs.checkpoint("trending_titles"),
        pace,
        "update",
    )
    return trending.read()


def stream_title_details(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    *,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Maintain each title's latest valid metadata and API call counts in ``title_details``."""
    outputs = Outputs(spark, output)
    table = outputs.table("title_details")

    def upsert_title_details(batch: MicroBatch) -> None:
        batch.upsert(table, batch.rows, ["anime_id"])

    responses = Inputs(spark, data).stream("api_responses", pace.files_per_batch)
    summaries = metadata.title_summaries(responses)
    run_stream(
        summaries,
        upsert_title_details,
        outputs.checkpoint("title_details"),
        pace,
        "update",
    )
    return table.read()


def _store_part_totals(
    totals: StoredTable, parts: Mapping[str, DataFrame]
) -> DataFrame:
    """Overwrite ``totals`` with the totals per ``part``, reading only parts not yet aggregated."""
    processed_paths = [path for path in totals.notes.get("parts", []) if path in parts]
    part_totals = [
        title_stats(df).drop("avg_rating").withColumn("part", lit(path))
        for path, df in parts.items()
        if path not in processed_paths
    ]
    if processed_paths:
        part_totals.append(totals.read().where(col("part").isin(processed_paths)))
    return totals.replace(reduce(DataFrame.unionByName, part_totals), parts=list(parts))


def _upsert_event_counts(batch: MicroBatch, counts: StoredTable) -> None:
    updated_counts = activity.daily_title_counts(
        batch.rows, counts.read() if counts.exists else None
    )
    batch.upsert(counts, updated_counts, activity.DAY_AND_TITLE)
