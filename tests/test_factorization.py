from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql.functions import greatest

from tastemill.model import AlsSettings, FactorModel
from tastemill.operators import least_squares, rating_matrix
from tastemill.operators.factorization import fold_in, train
from tastemill.plans import modelling
from tastemill.sources import model_store
from tastemill.sources.inputs import Inputs
from tastemill.sources.model_store import ModelStore
from tastemill.sources.outputs import Outputs
from tests.brute_force import (
    TITLE,
    USER,
    assert_same_vectors,
    complete,
    fit_side,
    rmse,
    split_factors_by_side,
)
from tests.support import (
    make_arrow_table,
    get_query_plan,
    to_sorted_rows,
    stop_before_commit,
    write_tables,
)
from tests.taste_tables import (
    RATINGS_AFTER_FEED,
    BIG_USER,
    HOT_TITLE,
    MERGED_RATINGS,
    NEWCOMER,
    RATINGS,
    TABLES,
)


def load_model(spark, output) -> FactorModel:
    return ModelStore(Outputs(spark, output).folder("model")).load()


def run_reference_als(rows, users, iterations):
    for _ in range(iterations):
        titles = fit_side(rows, TITLE, users)
        users = fit_side(rows, USER, titles)
    return users, titles


@pytest.fixture(scope="module")
def after_one_iteration(spark, taste_data):
    return split_factors_by_side(
        modelling.als_train(spark, taste_data, als=AlsSettings(iterations=1))
    )


def test_training_matches_reference_als(
    spark, taste_data, after_one_iteration, either_join, many_partitions, monkeypatch
):
    monkeypatch.setattr(least_squares, "MAX_HELD_TERMS", 2000)
    users, titles = split_factors_by_side(modelling.als_train(spark, taste_data))
    expected_users, expected_titles = run_reference_als(
        MERGED_RATINGS, after_one_iteration[USER], 2
    )
    assert_same_vectors(users, expected_users)
    assert_same_vectors(titles, expected_titles)


def test_saved_model_preserves_factors_counts_and_settings(spark, taste_data, tmp_path):
    settings = AlsSettings(rank=3, iterations=1, regularisation=0.5, seed=1)
    factors = modelling.als_train(spark, taste_data, tmp_path, als=settings)

    loaded = load_model(spark, tmp_path)
    assert loaded.settings == settings
    assert to_sorted_rows(loaded.factors()) == to_sorted_rows(factors)
    rows = complete(MERGED_RATINGS)
    counts = Counter(
        [("user", row[0]) for row in rows] + [("title", row[1]) for row in rows]
    )
    assert {
        (side, key): count for side, key, count, _ in to_sorted_rows(factors)
    } == counts
    report = Outputs(spark, tmp_path).table("training_rows").read()
    assert to_sorted_rows(report) == [(len(rows), len(MERGED_RATINGS) - len(rows))]


def test_factors_depend_on_seed_but_not_partitioning(
    spark, medium_data, session_setting, many_partitions
):
    def fit(num_partitions, seed):
        session_setting("spark.sql.shuffle.partitions", num_partitions)
        ratings = Inputs(spark, medium_data).read("ratings").repartition(num_partitions)
        return to_sorted_rows(train(ratings, AlsSettings(seed=seed)).factors())

    assert fit(1, seed=5) == fit(7, seed=5) != fit(1, seed=6)


def test_objective_matches_mllib(spark, taste_data):
    ratings = Inputs(spark, taste_data).read("ratings").dropna()
    ratings = ratings.where(greatest("user_id", "anime_id") < 2**31)
    estimator = ALS(
        userCol="user_id", itemCol="anime_id", rank=8, maxIter=3, regParam=0.15
    )
    mllib_model = estimator.fit(ratings)

    titles = mllib_model.itemFactors.toDF("anime_id", "features")
    users = fold_in(
        ratings, FactorModel(AlsSettings(), mllib_model.userFactors, titles)
    )
    assert_same_vectors(
        {row.user_id: row.features for row in users.collect()},
        dict(mllib_model.userFactors.collect()),
    )


def test_duplicate_ratings_of_skewed_user_are_preaggregated(spark, monkeypatch):
    monkeypatch.setattr(rating_matrix, "MAX_ROWS_PER_USER", 1000)
    rows = complete(RATINGS) + [(7777, 1 + i % 5, 1 + i % 7) for i in range(3000)]
    ratings = spark.createDataFrame(make_arrow_table("ratings", rows))

    cells, num_titles, _ = rating_matrix.build_profiled_cells(ratings)
    assert (cells.where("user_id = 7777").count(), num_titles) == (
        5,
        len({row[1] for row in rows}),
    )
    unskewed_cells = rating_matrix.build_profiled_cells(
        ratings.where("user_id != 7777")
    ).cells
    assert "Exchange" not in get_query_plan(unskewed_cells)

    users, titles = split_factors_by_side(
        train(ratings, AlsSettings(iterations=1)).factors()
    )
    assert_same_vectors(users, fit_side(rows, USER, titles))


def test_extreme_ratings_produce_finite_factors(spark):
    outliers = [(7000 + n % 7, 7000 + n, 2**31 - 1 - n % 2 * 2**30) for n in range(20)]
    ratings = spark.createDataFrame(
        make_arrow_table("ratings", [*RATINGS, *outliers, (1, 7000, 5)])
    )
    factors = train(ratings, AlsSettings()).factors().collect()
    assert np.isfinite([row.features for row in factors]).all()


@pytest.mark.parametrize("job", ["als_train", "als_fold_in", "als_warm_refresh"])
def test_user_factors_satisfy_normal_equations_with_hot_title_outlier(
    spark, tmp_path, job
):
    outlier = (3, HOT_TITLE, 10_000_000)
    data = write_tables(tmp_path, **{**TABLES, "ratings": [*RATINGS, outlier]})
    users, titles = split_factors_by_side(getattr(modelling, job)(spark, data))
    observations_by_user = defaultdict(list)
    for user, title, rating in complete(
        [*(RATINGS_AFTER_FEED if "warm" in job else MERGED_RATINGS), outlier]
    ):
        if title in titles:
            observations_by_user[user].append((titles[title], rating))
    for user, vector in users.items():
        title_factors, ratings = map(np.array, zip(*observations_by_user[user]))
        residual = (
            title_factors.T @ (title_factors @ vector - ratings)
            + 0.15 * len(ratings) * vector
        )
        assert np.linalg.norm(residual) <= 0.001 * np.linalg.norm(
            title_factors.T @ ratings
        )


def test_fold_in_adds_users_to_the_stored_model(
    spark, taste_data, tmp_path, monkeypatch
):
    users, titles = split_factors_by_side(
        modelling.als_fold_in(spark, taste_data, tmp_path)
    )

    assert titles.keys() == {row[1] for row in complete(RATINGS)}
    fold_in_rows = [row for row in MERGED_RATINGS if row[0] in (NEWCOMER, 1, BIG_USER)]
    assert_same_vectors(users, fit_side(fold_in_rows, USER, titles))
    all_users = {**fit_side(RATINGS, USER, titles), **users}
    assert_same_vectors(
        split_factors_by_side(load_model(spark, tmp_path).factors())[USER], all_users
    )

    monkeypatch.setattr(modelling, "train", None)
    monkeypatch.setattr(model_store, "MAX_CHANGE_SETS", 1)
    modelling.als_fold_in(spark, taste_data, tmp_path)
    assert_same_vectors(
        split_factors_by_side(load_model(spark, tmp_path).factors())[USER], all_users
    )


def test_warm_start_continues_from_initial_factors(spark, taste_data, either_join):
    ratings = Inputs(spark, taste_data).read("ratings")
    initial_model = train(ratings, AlsSettings(iterations=1))
    warm_model = train(ratings, AlsSettings(iterations=1, seed=99), start=initial_model)
    _, expected_titles = run_reference_als(
        RATINGS, split_factors_by_side(initial_model.factors())[USER], 1
    )
    assert_same_vectors(
        split_factors_by_side(warm_model.factors())[TITLE], expected_titles
    )


def test_warm_refresh_applies_change_feed_after_interruption(
    spark, taste_data, tmp_path
):
    with stop_before_commit("model", after=1):
        modelling.als_warm_refresh(spark, taste_data, tmp_path)
    old_users, old_titles = split_factors_by_side(load_model(spark, tmp_path).factors())
    assert_same_vectors(old_users, fit_side(RATINGS, USER, old_titles))

    users, titles = split_factors_by_side(
        modelling.als_warm_refresh(spark, taste_data, tmp_path)
    )
    assert titles.keys() == {row[1] for row in complete(RATINGS_AFTER_FEED)}
    assert_same_vectors(users, fit_side(RATINGS_AFTER_FEED, USER, titles))


def test_convergence_log_matches_reference_after_restart(
    spark, taste_data, after_one_iteration, tmp_path
):
    with stop_before_commit("iterations", after=2):
        modelling.als_convergence(spark, taste_data, tmp_path)
    log = to_sorted_rows(modelling.als_convergence(spark, taste_data, tmp_path))

    rows, (users, titles), previous_objective = (
        complete(MERGED_RATINGS),
        after_one_iteration,
        np.inf,
    )
    for iteration, entry in enumerate(log, 1):
        if iteration > 1:
            users, titles = run_reference_als(rows, users, 1)
        train_rmse = rmse(rows, users, titles)
        l2_penalty = np.mean(
            [users[u] @ users[u] + titles[t] @ titles[t] for u, t, _ in rows]
        )
        objective = train_rmse**2 + 0.15 * l2_penalty
        assert entry[:4] == pytest.approx(
            (iteration, len(rows), objective, train_rmse), rel=1e-5
        )
        assert (
            entry[4]
            == (objective > 0.99 * previous_objective)
            == (iteration == len(log))
        )
        previous_objective = objective
    assert_same_vectors(
        split_factors_by_side(load_model(spark, tmp_path).factors())[USER], users
    )

    # One version per iteration plus the interrupted write shows no completed iteration was rerun.
    assert to_sorted_rows(modelling.als_convergence(spark, taste_data, tmp_path)) == log
    assert (
        Outputs(spark, tmp_path).folder("iterations").latest.name
        == f"v{len(log) + 1:08d}"
    )


def test_convergence_stops_at_max_iterations(spark, taste_data):
    log = modelling.als_convergence(
        spark, taste_data, als=AlsSettings(iterations=2), tolerance=0.0
    )
    assert to_sorted_rows(log.select("iteration", "converged")) == [
        (1, False),
        (2, False),
    ]


@pytest.mark.parametrize(
    "wrong", [{"rank": 0}, {"iterations": 0}, {"regularisation": 0.0}]
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        AlsSettings(**wrong)


def test_warm_refresh_materializes_stored_ratings_once(spark, taste_data, gathered):
    modelling.als_warm_refresh(spark, taste_data, als=AlsSettings(iterations=1))
    assert gathered == ["cells", "events", "start"]


def test_partial_sums_are_not_buffered_for_ascending_ids():
    partial_sums = [
        (np.arange(start, start + 11), np.ones((11, 3))) for start in range(0, 100, 10)
    ]
    batches = list(least_squares.combine_partial_equations(partial_sums, "user_id"))
    assert max(batch.num_rows for batch in batches) == 11
    totals = Counter()
    for row in (row for batch in batches for row in batch.to_pylist()):
        totals[row["user_id"]] += row["terms"][0]
    assert totals == Counter(np.concatenate([ids for ids, _ in partial_sums]).tolist())
