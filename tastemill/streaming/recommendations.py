"""A streaming job that refreshes users' recommendations as their ratings arrive."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from tastemill.model import AlsSettings
from tastemill.operators.factorization import fold_in, train
from tastemill.operators.ratings import (
    distinct_users,
    filter_by_users,
    merge_ratings,
    push_down_user_filter,
)
from tastemill.operators.selection import LIST_LENGTH, recommend_from_all_titles
from tastemill.session import cached
from tastemill.sources.inputs import Inputs, Locations
from tastemill.sources.model_store import ModelStore
from tastemill.sources.outputs import Outputs
from tastemill.sources.user_index import RatingsByUser
from tastemill.streaming.runner import MicroBatch, TriggerSettings, run_stream


def stream_recommendation_refresh(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    *,
    als: AlsSettings = AlsSettings(),
    list_length: int = LIST_LENGTH,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Refresh a user's series and movie lists in ``user_lists`` when personal ratings arrive.

    The ``standing_model`` is trained on the community ratings on the first run only. Each batch's
    users are folded in using their community ratings from ``ratings_by_user`` and all their
    personal ratings from ``personal_history``.
    """
    inputs = Inputs(spark, data)
    outputs = Outputs(spark, output)
    community_ratings = inputs.read("ratings")
    catalog = inputs.read("anime_catalog")
    store = ModelStore(outputs.folder("standing_model"))
    model = store.load() if store.exists else store.save(train(community_ratings, als))
    history = outputs.table("personal_history")
    user_lists = outputs.table("user_lists")
    user_index = RatingsByUser(outputs.folder("ratings_by_user"), community_ratings)

    def refresh_recommendations(batch: MicroBatch) -> None:
        batch.append(history, batch.rows.sortWithinPartitions("user_id"))
        merged_ratings = merge_ratings(
            user_index.near(batch.rows),
            push_down_user_filter(history.read(), batch.rows),
        )
        with cached(filter_by_users(merged_ratings, batch.rows)) as user_ratings:
            recommendations = recommend_from_all_titles(
                replace(model, users=fold_in(user_ratings, model)),
                catalog,
                user_ratings,
                list_length,
            )
            # A user with no recommendations gets a tombstone row that deletes their old lists.
            changes = distinct_users(batch.rows).join(
                recommendations, "user_id", "left"
            )
            batch.upsert(user_lists, changes, ["user_id"], deleted=isnull("rank"))

    personal_ratings = inputs.stream("personal_ratings", pace.files_per_batch)
    run_stream(
        personal_ratings,
        refresh_recommendations,
        outputs.checkpoint("user_lists"),
        pace,
    )
    return user_lists.read()
