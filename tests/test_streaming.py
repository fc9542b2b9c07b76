"""Test that streaming jobs write the same tables regardless of row order, batching and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tastemill.jobs import JOBS
from tastemill.operators.leaderboards import LeaderboardRules
from tastemill.sources import user_index
from tastemill.sources.inputs import Inputs, get_table_locations
from tastemill.sources.model_store import ModelStore
from tastemill.sources.outputs import Outputs
from tastemill.streaming import dashboards, recommendations
from tastemill.streaming.ratings import (
    stream_current_ratings,
    stream_rating_file_ingest,
)
from tastemill.streaming.runner import MicroBatch, TriggerSettings
from tests import odd_tables, taste_tables
from tests.brute_force import (
    USER,
    fit_side,
    build_expected_lists,
    rank_titles,
    split_factors_by_side,
)
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    at,
    sort_rows,
    to_sorted_rows,
    get_job_sql,
    stop_before_commit,
    write_tables,
)

ONE_FILE_PER_BATCH = TriggerSettings(files_per_batch=1)


@pytest.fixture(autouse=True)
def few_state_stores(session_setting):
    session_setting("spark.sql.shuffle.partitions", "2")


@pytest.mark.parametrize(
    ("name", "source", "stopped_table"),
    [
        ("stream_rating_file_ingest", "rating_files", "file_ledger"),
        ("stream_current_ratings", "rating_feed", "feed_quarantine"),
        ("stream_title_stats", "rating_feed", "counted_events"),
        ("stream_leaderboards", "ratings", "leaderboards"),
        ("stream_daily_activity", "rating_feed", "daily_activity"),
        ("stream_trending_titles", "rating_feed", "trending_titles"),
        ("stream_title_details", "api_responses", "title_details"),
    ],
)
def test_stream_matches_sql_after_out_of_order_input_and_restart(
    spark, odd_data, tmp_path, name, source, stopped_table
):
    rows = odd_tables.TABLES[source]
    output_dir = tmp_path / "output"
    data = write_tables(tmp_path / "data", **{**odd_tables.TABLES, source: rows[2::3]})
    add_file(data, source, rows[0::3])
    with stop_before_commit(stopped_table, after=1):
        JOBS[name](spark, data, output_dir, pace=ONE_FILE_PER_BATCH)

    add_file(data, source, rows[1::3])
    assert_matches_sql(
        JOBS[name](spark, data, output_dir, pace=ONE_FILE_PER_BATCH),
        get_job_sql(name),
        odd_data,
    )


def test_ledger_matches_stored_rows_after_restart(spark, odd_data, tmp_path):
    with stop_before_commit("ingest_quarantine"):
        stream_rating_file_ingest(spark, odd_data, tmp_path)
    stream_rating_file_ingest(spark, odd_data, tmp_path)
    ledger_df = stream_rating_file_ingest(spark, odd_data, tmp_path)

    outputs = Outputs(spark, tmp_path)
    ingested_ratings = [
        row.rating for row in outputs.table("ingested_ratings").read().collect()
    ]
    num_rejected = outputs.table("ingest_quarantine").read().count()
    assert to_sorted_rows(ledger_df.drop("file_id").groupBy().sum()) == [
        (len(ingested_ratings), num_rejected, sum(ingested_ratings))
    ]


def test_leaderboards_update_from_ingested_ratings(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tastemill.sources.outputs.APPENDS_PER_MERGE", 3)
    data = write_tables(tmp_path / "data", anime_catalog=odd_tables.CATALOG)
    ingest_outputs = Outputs(spark, tmp_path / "ingest")
    row_counts = []
    original_title_stats = dashboards.title_stats
    table_locations = {
        **get_table_locations(data),
        "ratings": f"{ingest_outputs.root}/ingested_ratings",
    }

    def spy_title_stats(df):
        row_counts.append(df.count())
        return original_title_stats(df)

    def ingest_file(file_id, *ratings):
        content = "user_id,anime_id,rating\n" + "".join(
            f"1,1,{rating}\n" for rating in ratings
        )
        add_file(data, "rating_files", [(file_id, at(days=file_id), content)])
        stream_rating_file_ingest(spark, data, ingest_outputs.root)

    def refresh_best_titles():
        rules = LeaderboardRules(min_ratings=1)
        leaderboards_df = dashboards.stream_leaderboards(
            spark, table_locations, tmp_path / "boards", rules=rules
        )
        return to_sorted_rows(
            leaderboards_df.where("section = 'best_titles'").select(
                "mean_rating", "support"
            )
        )

    monkeypatch.setattr(dashboards, "title_stats", spy_title_stats)
    ingest_file(1, 2, 4)
    assert refresh_best_titles() == refresh_best_titles() == [(3.0, 2)]
    ingest_file(2, 9)
    with stop_before_commit("leaderboards"):
        refresh_best_titles()
    assert refresh_best_titles() == [(5.0, 3)] and row_counts == [2, 1]
    # The third append triggers compaction with the first two.
    ingest_file(3, 1)
    assert refresh_best_titles() == [(4.0, 4)]
    ratings_table = ingest_outputs.table("ingested_ratings")
    ratings_table.upsert(
        ratings_table.read().where("rating = 9"), ["user_id", "anime_id"]
    )
    assert refresh_best_titles() == [(9.0, 1)]


def test_stale_checkpoint_raises_instead_of_skipping_batches(spark, tmp_path):
    table = Outputs(spark, tmp_path).table("numbers")
    df = spark.range(3, numPartitions=1)
    for batch_id in (0, 1, 1):
        MicroBatch(df, batch_id, "stream").append(table, df)
    assert table.read().count() == 6
    with pytest.raises(RuntimeError, match="checkpoint is behind"):
        MicroBatch(df, 0, "stream").append(table, df)


def test_checkpoint_lost_after_first_batch_raises(spark, tmp_path, monkeypatch):
    data = write_tables(tmp_path / "data", rating_files=odd_tables.RATING_FILES[:1])
    stream_rating_file_ingest(spark, data, tmp_path / "output")
    add_file(data, "rating_files", odd_tables.RATING_FILES[1:])
    monkeypatch.setattr(
        Outputs, "checkpoint", lambda *_: str(tmp_path / "new checkpoint")
    )
    for _ in range(2):
        with pytest.raises(Exception, match="another checkpoint"):
            stream_rating_file_ingest(spark, data, tmp_path / "output")


def count_scanned_files(df):
    """Return the number of files read when scanning ``df``, after partition pruning."""
    query_df = df.select("*")
    query_df.collect()
    scan = query_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numFiles").value()


def test_batch_with_many_users_scans_only_matching_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(user_index, "ROWS_PER_FILE", 1000)
    monkeypatch.setattr("tastemill.operators.ratings.MAX_PUSHED_USERS", 0)
    users = [*range(3000, 3400), *range(7000, 7300), 50_000]
    stored_ratings = [
        (user, title, 1 + user % 9) for title in (1, 2) for user in range(10_000)
    ]
    events = [(user, user, 1, 10, at(days=1), at(days=1)) for user in users]
    data = write_tables(tmp_path, ratings=stored_ratings, rating_feed=events)
    lookups = []
    original_near = user_index.RatingsByUser.near

    def spy_near(*args):
        lookups.append(original_near(*args))
        return lookups[-1]

    monkeypatch.setattr(user_index.RatingsByUser, "near", spy_near)
    name = "stream_title_stats"
    assert_matches_sql(JOBS[name](spark, data), get_job_sql(name), data)
    (lookup_df,) = lookups
    assert (
        0 < count_scanned_files(lookup_df) <= 5
        and 1400 <= lookup_df.count() < len(stored_ratings) / 3
    )


def test_lookups_prune_partitions_and_return_all_rows_for_skewed_user(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(user_index, "ROWS_PER_FILE", 500)
    skewed_user_rows = [(2**40, title, 5) for title in range(3000)]
    data = write_tables(
        tmp_path / "data",
        ratings=skewed_user_rows + [(user, 1, 7) for user in range(3000)],
    )
    outputs = Outputs(spark, tmp_path / "output")
    ratings_df = Inputs(spark, data).read("ratings")
    user_index.RatingsByUser(outputs.folder("copy"), ratings_df)
    outputs.folder("flat").publish(
        {"sorted": lambda path: ratings_df.write.parquet(f"{path}/rows")}
    )

    for name in ("copy", "flat"):
        index = user_index.RatingsByUser(outputs.folder(name), ratings_df.limit(0))
        regular_user_df, skewed_user_df = (
            index.near(ratings_df.where(ratings_df.user_id == user))
            for user in (7, 2**40)
        )
        assert (
            to_sorted_rows(regular_user_df) == [(7, 1, 7)]
            and to_sorted_rows(skewed_user_df) == skewed_user_rows
        )
        assert (
            1
            == count_scanned_files(regular_user_df)
            < count_scanned_files(skewed_user_df)
            < len(skewed_user_df.inputFiles())
        )


def test_running_stream_processes_files_as_they_arrive(spark, tmp_path):
    (tmp_path / "rating_feed.parquet").mkdir()
    outputs = Outputs(spark, tmp_path / "output")
    assert stream_current_ratings(spark, tmp_path, outputs.root).count() == 0

    with ThreadPoolExecutor() as pool:
        trigger = TriggerSettings(interval="200 milliseconds")
        future = pool.submit(
            stream_current_ratings, spark, tmp_path, outputs.root, pace=trigger
        )
        add_file(tmp_path, "rating_feed", odd_tables.RATING_FEED)
        deadline = time.monotonic() + 60
        while outputs.table("feed_quarantine").notes["batch_id"] < 0:
            time.sleep(0.2)
            if future.done() or time.monotonic() > deadline:
                break
        (query,) = spark.streams.active
        query.processAllAvailable()
        query.stop()
    assert (1, 1, 6, 2) in to_sorted_rows(future.result())
    assert to_sorted_rows(
        outputs.table("feed_quarantine").read().select("event_id")
    ) == [(6,), (7,)]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_recommendations_refresh_from_personal_ratings_without_retraining(
    spark, tmp_path, monkeypatch
):
    rows = taste_tables.PERSONAL_RATINGS
    output_dir = tmp_path / "output"
    # This user first receives recommendations, then marks every title as seen.
    seen_all_rows = [(9000, title[0], "seen") for title in taste_tables.CATALOG]
    tables = {**taste_tables.TABLES, "personal_ratings": [*rows[::2], (9000, 1, "9")]}
    data = write_tables(tmp_path / "data", **tables)
    refresh = recommendations.stream_recommendation_refresh
    assert refresh(spark, data, output_dir).where("user_id = 9000").count() == 10

    monkeypatch.setattr(recommendations, "train", None)
    add_file(data, "personal_ratings", rows[1::2] + seen_all_rows)
    with stop_before_commit("user_lists"):
        refresh(spark, data, output_dir)
    actual = to_sorted_rows(refresh(spark, data, output_dir))

    model = ModelStore(Outputs(spark, output_dir).folder("standing_model")).load()
    _, title_factors = split_factors_by_side(model.factors())
    user_ratings = [
        row
        for row in taste_tables.MERGED_RATINGS
        if row[0] in {user for user, _, _ in rows}
    ]
    type_by_title_id = {row[0]: row[5] for row in taste_tables.CATALOG}
    seen_pairs = {row[:2] for row in user_ratings}
    expected_lists = [
        build_expected_lists(
            user, rank_titles(vector, title_factors), type_by_title_id, seen_pairs
        )
        for user, vector in fit_side(user_ratings, USER, title_factors).items()
    ]
    assert_same_rows(actual, sort_rows(sum(expected_lists, [])), 1e-5)
