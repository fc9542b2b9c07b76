"""Jobs that train, save and refresh rating models."""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from tastemill.model import AlsSettings, union_model_sides
from tastemill.operators.audits import training_row_counts
from tastemill.operators.biases import compute_bias_adjusted_ratings
from tastemill.operators.factorization import fit_matrix, fold_in, iterate_als, train
from tastemill.operators.forecast import forecast_means
from tastemill.operators.holdout import HOLD_OUT_ONE_IN
from tastemill.operators.rating_matrix import prepare_for_refits, build_rating_matrix
from tastemill.operators.ratings import (
    apply_events,
    filter_by_users,
    get_latest_events,
    merge_ratings,
)
from tastemill.operators.segments import segment_users
from tastemill.operators.title_stats import title_stats
from tastemill.plans.steps import merged_ratings, load_or_train_model
from tastemill.session import materialize, create_local_dataframe
from tastemill.sources.inputs import Inputs, Locations
from tastemill.sources.model_store import ModelStore
from tastemill.sources.outputs import Outputs

_ITERATION_LOG = "iteration int, num_ratings bigint, objective double, rmse double, converged boolean"


def als_train(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    *,
    als: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Fit user and title factors to all community and personal ratings, and save the ``model``.

    The table ``training_rows`` reports how many rows were dropped because of null values.
    """
    inputs = Inputs(spark, data)
    outputs = Outputs(spark, output)
    matrix = build_rating_matrix(merged_ratings(inputs), als.rank)
    model = ModelStore(outputs.folder("model")).save(fit_matrix(matrix, als))
    outputs.table("training_rows").replace(
        training_row_counts(model.titles, matrix.num_dropped)
    )
    return model.factors()


def als_fold_in(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    *,
    als: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Upsert factors for users with personal ratings into the saved ``model`` without retraining.

    If ``output`` has no model yet, one is trained on the community ratings. Returns the new
    user factors and the title factors they were fitted against.
    """
    inputs = Inputs(spark, data)
    community = inputs.read("ratings")
    personal = inputs.read("personal_ratings")
    store = ModelStore(Outputs(spark, output).folder("model"))
    model = store.load() if store.exists else store.save(train(community, als))

    user_factors = materialize(
        fold_in(merge_ratings(filter_by_users(community, personal), personal), model)
    )
    store.upsert_users(user_factors)
    return union_model_sides(user_factors, model.titles)


def als_warm_refresh(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    *,
    als: AlsSettings = AlsSettings(),
    refresh_iterations: int = 2,
) -> DataFrame:
    """Apply the change feed to the ratings and warm-start training from the saved ``model``.

    The result is saved as a new version. If ``output`` has no model yet, one is first trained
    on the unchanged ratings.
    """
    inputs = Inputs(spark, data)
    store = ModelStore(Outputs(spark, output).folder("model"))
    rank = store.load().settings.rank if store.exists else als.rank
    ratings = prepare_for_refits(inputs.read("ratings"), rank)
    model = store.load() if store.exists else store.save(train(ratings, als))

    updated_ratings = apply_events(
        ratings, materialize(get_latest_events(inputs.read("rating_feed")))
    )
    refreshed_model = train(
        updated_ratings,
        replace(model.settings, iterations=refresh_iterations),
        start=model,
    )
    return store.save(refreshed_model).factors()


def als_convergence(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    *,
    als: AlsSettings = AlsSettings(iterations=20),
    tolerance: float = 0.01,
) -> DataFrame:
    """Train until the relative improvement in the objective falls below ``tolerance``.

    Runs at most ``als.iterations`` iterations. Each is checkpointed to ``iterations``, so an
    interrupted run can resume with the same inputs and settings. Saves the final ``model`` and
    returns the iteration log.
    """
    inputs = Inputs(spark, data)
    outputs = Outputs(spark, output)
    ratings = merged_ratings(inputs)
    checkpoints = outputs.folder("iterations")
    run_key = [als.rank, als.regularisation, als.seed, tolerance]
    run_key += inputs.fingerprint("ratings", "personal_ratings")
    log, title_factors = [], None
    if checkpoints.latest and checkpoints.latest.notes["run"] == run_key:
        log, title_factors = checkpoints.latest.notes["log"], checkpoints.latest.read(
            "titles"
        )

    def is_finished() -> bool:
        return bool(log) and (log[-1]["converged"] or len(log) >= als.iterations)

    iterations = iterate_als(ratings, als, after=title_factors)
    while not is_finished() and (step := next(iterations, None)):
        model, metrics = step
        converged = bool(log) and metrics.objective > log[-1]["objective"] * (
            1 - tolerance
        )
        log = [
            *log,
            {"iteration": len(log) + 1, **asdict(metrics), "converged": converged},
        ]
        if is_finished():
            final_model = replace(model, settings=replace(als, iterations=len(log)))
            ModelStore(outputs.folder("model")).save(final_model)
        checkpoints.publish({"titles": model.titles}, {"run": run_key, "log": log})
    return create_local_dataframe(spark, log, _ITERATION_LOG)


def taste_segments(
    spark: SparkSession,
    data: Locations,
    *,
    als: AlsSettings = AlsSettings(),
    num_segments: int = 8,
    min_ratings: int = 5,
) -> DataFrame:
    """Cluster users with at least ``min_ratings`` ratings into segments by preference."""
    return segment_users(
        load_or_train_model(Inputs(spark, data), als), num_segments, min_ratings
    )


def rating_bias_model(
    spark: SparkSession, data: Locations, *, passes: int = 5, damping: float = 10.0
) -> DataFrame:
    """Fit user and title biases and return a bias-adjusted rating for each user and title."""
    return compute_bias_adjusted_ratings(
        Inputs(spark, data).read("ratings"), passes, damping
    )


def unrated_title_forecast(
    spark: SparkSession, data: Locations, *, test_one_in: int = HOLD_OUT_ONE_IN
) -> DataFrame:
    """Predict every title's mean rating from its genres, studios and type.

    This provides scores for cold-start titles with no ratings. The ``usage`` column labels each
    title as ``unrated``, ``train`` or ``test`` (held out for evaluation).
    """
    inputs = Inputs(spark, data)
    split_label = (
        when(isnull("avg_rating"), "unrated")
        .when(col("anime_id") % test_one_in == 0, "test")
        .otherwise("train")
    )
    titles = materialize(
        inputs.read("anime_catalog")
        .join(title_stats(inputs.read("ratings")), "anime_id", "left")
        .withColumn("usage", split_label)
    )
    predictions = forecast_means(titles.where("usage = 'train'"), titles)
    return predictions.select("anime_id", "usage", "avg_rating", "predicted_rating")
