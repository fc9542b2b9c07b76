import csv
import io
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tastemill.operators import scoring
from tastemill.operators.arrays import top_k_per_row
from tastemill.operators.selection import ListSettings
from tastemill.plans import modelling, recommending, similarity
from tastemill.sources.inputs import Inputs, get_table_locations
from tastemill.sources.outputs import Outputs
from tests.brute_force import (
    complete,
    build_expected_lists,
    rank_titles,
    split_factors_by_side,
)
from tests.support import assert_same_rows, sort_rows, to_sorted_rows
from tests.taste_tables import (
    CATALOG,
    MERGED_RATINGS,
    NEWCOMER,
    RATINGS,
    SEEN_ALL,
    STRANGER,
    TARGET_USER_IDS,
)

TYPE_BY_TITLE_ID = {row[0]: row[5] for row in CATALOG}
NAMES_BY_TITLE_ID = {row[0]: row[1:3] for row in CATALOG}
SEEN_PAIRS = {row[:2] for row in MERGED_RATINGS}


@pytest.fixture(scope="module")
def with_model(spark, taste_data, tmp_path_factory):
    """Return the locations of the input tables and a saved model, so tests can skip training."""
    output_dir = tmp_path_factory.mktemp("trained")
    modelling.als_train(spark, taste_data, output_dir)
    return {**get_table_locations(taste_data), "model": str(output_dir / "model")}


@pytest.fixture(scope="module")
def vectors(spark, with_model):
    return split_factors_by_side(Inputs(spark, with_model).saved_model().factors())


@pytest.fixture(scope="module")
def pools(vectors):
    user_factors, title_factors = vectors
    return {
        user: rank_titles(user_factors[user], title_factors)[:50]
        for user in TARGET_USER_IDS
        if user in user_factors
    }


def build_expected_export(pools, pool_size=50):
    user_lists = (
        build_expected_lists(user, pool[:pool_size], TYPE_BY_TITLE_ID, SEEN_PAIRS)
        for user, pool in pools.items()
    )
    return sort_rows(
        (
            *fields,
            *NAMES_BY_TITLE_ID[fields[3]],
            float(Decimal(score).quantize(Decimal("0.01"), ROUND_HALF_UP)),
        )
        for *fields, score in sum(user_lists, [])
    )


@settings(deadline=None, database=None)
@given(
    arrays(
        np.float32,
        st.tuples(st.integers(1, 4), st.integers(1, 300)),
        elements=st.sampled_from([-np.inf, -1.0, 0.0, 0.5, 2.0, 9.0]),
    ),
    st.integers(1, 60),
)
def test_top_k_per_row_matches_full_sort(scores, k):
    expected = [
        (row, column, rank)
        for row, values in enumerate(scores)
        for rank, column in enumerate(np.argsort(-values, kind="stable")[:k], 1)
        if values[column] > -np.inf
    ]
    assert list(zip(*top_k_per_row(scores, k))) == expected


def test_candidates_have_highest_dot_products(spark, taste_data, pools):
    expected = [
        (user, rank, *candidate)
        for user, pool in pools.items()
        for rank, candidate in enumerate(pool, 1)
    ]
    assert to_sorted_rows(recommending.als_candidates(spark, taste_data)) == sort_rows(
        expected
    )


def test_recommendation_export_preserves_order_and_values(
    spark, taste_data, pools, tmp_path, many_partitions
):
    recommendations = to_sorted_rows(
        recommending.personal_recommendations(spark, taste_data, tmp_path)
    )
    assert recommendations == build_expected_export(pools)
    assert len([row for row in recommendations if row[0] == SEEN_ALL]) < 10
    assert all(
        row[3] % 2 == 0
        for row in recommendations
        if row[0] == NEWCOMER and row[3] <= 60
    )

    export = Outputs(spark, tmp_path).folder("export").latest
    for content_type, folder in {"TV": "series", "Movie": "peliculas"}.items():
        records = []
        for file in sorted(Path(export.path, folder).glob("part-*.csv")):
            header, *data_rows = csv.reader(
                io.StringIO(file.read_bytes().decode(), newline="")
            )
            assert header == [
                "anime_id",
                "name",
                "english_name",
                "rating",
                "user_id",
                "rank",
            ]
            records += data_rows
        assert records == [
            [
                str(title),
                name or "",
                english_name or "",
                str(rating),
                str(user),
                str(rank),
            ]
            for user, title_type, rank, title, name, english_name, rating in recommendations
            if title_type == content_type
        ]
    counts_before, counts_after = (
        Counter(row[0] for row in rows) for rows in (RATINGS, MERGED_RATINGS)
    )
    expected = sort_rows(
        (user, counts_before[user], counts_after[user]) for user in TARGET_USER_IDS
    )
    assert to_sorted_rows(export.read("merge_counts")) == expected


def test_candidate_pool_is_truncated_before_filtering(spark, with_model, pools):
    recommendations_df = recommending.personal_recommendations(
        spark, with_model, rules=ListSettings(pool_size=4)
    )
    assert (
        to_sorted_rows(recommendations_df)
        == build_expected_export(pools, pool_size=4)
        != build_expected_export(pools)
    )


def test_short_lists_are_filled_from_fallback_without_duplicates(
    spark, with_model, pools
):
    list_settings = ListSettings(pool_size=20)
    candidates_by_list = defaultdict(dict)
    fallback_rows = to_sorted_rows(
        recommending.fallback_recommendations(spark, with_model, rules=list_settings)
    )
    for source, candidates in {
        "model": build_expected_export(pools, pool_size=20),
        "community": fallback_rows,
    }.items():
        for user, content_type, _, title, *rest in candidates:
            candidates_by_list[user, content_type].setdefault(
                title, (title, *rest, source)
            )
    expected = [
        (*key, rank, *candidate)
        for key, candidates in candidates_by_list.items()
        for rank, candidate in enumerate(list(candidates.values())[:5], 1)
    ]
    actual = to_sorted_rows(
        recommending.topped_up_recommendations(spark, with_model, rules=list_settings)
    )
    assert actual == sort_rows(expected)
    assert {row[-1] for row in actual if row[0] == STRANGER} == {"community"}


def test_already_rated_candidates_include_user_rating(spark, with_model, pools):
    ratings_by_pair = defaultdict(list)
    for user, title, rating in complete(MERGED_RATINGS):
        ratings_by_pair[user, title].append(rating)
    mean_ratings = {
        pair: float(np.mean(ratings)) for pair, ratings in ratings_by_pair.items()
    }
    expected = [
        (user, rank, title, score, mean_ratings.get((user, title)))
        for user, pool in pools.items()
        for rank, (title, score) in enumerate(pool, 1)
        if (user, title) in SEEN_PAIRS
    ]
    assert None in [row[-1] for row in expected]
    assert to_sorted_rows(
        recommending.candidates_already_rated(spark, with_model)
    ) == sort_rows(expected)


def test_funnel_accounts_for_every_candidate(spark, with_model, pools):
    def classify_candidate(user, title):
        if title not in TYPE_BY_TITLE_ID:
            return "uncatalogued"
        if (user, title) in SEEN_PAIRS:
            return "seen"
        return (
            TYPE_BY_TITLE_ID[title]
            if TYPE_BY_TITLE_ID[title] in ("TV", "Movie")
            else "other"
        )

    training_counts = Counter(row[0] for row in complete(MERGED_RATINGS))
    expected = []
    for user in TARGET_USER_IDS:
        category_counts = Counter(
            classify_candidate(user, title) for title, _ in pools.get(user, [])
        )
        counts = [
            category_counts[category]
            for category in ("uncatalogued", "seen", "TV", "Movie", "other")
        ]
        expected.append(
            (user, training_counts[user], sum(counts), *counts, min(counts[2:4]) < 5)
        )
    assert to_sorted_rows(
        recommending.candidate_funnel(spark, with_model)
    ) == sort_rows(expected)


def test_all_users_get_top_unseen_titles(
    spark, with_model, vectors, either_join, monkeypatch
):
    monkeypatch.setattr(scoring, "BLOCK_USERS", 600)
    monkeypatch.setattr(scoring, "BLOCK_TITLES", 10)
    user_factors, title_factors = vectors
    expected_lists = (
        build_expected_lists(
            user,
            rank_titles(user_factors[user], title_factors),
            TYPE_BY_TITLE_ID,
            SEEN_PAIRS,
        )
        for user in user_factors
    )
    actual = to_sorted_rows(recommending.all_user_recommendations(spark, with_model))
    assert_same_rows(
        actual, sort_rows(row for rows in expected_lists for row in rows), 1e-6
    )


def test_newly_trained_model_reuses_seen_titles_from_training(
    spark, taste_data, vectors, monkeypatch
):
    monkeypatch.setattr(scoring, "_with_seen", None)
    actual = to_sorted_rows(recommending.all_user_recommendations(spark, taste_data))
    user_factors, title_factors = vectors
    expected_lists = (
        build_expected_lists(
            user,
            rank_titles(user_factors[user], title_factors),
            TYPE_BY_TITLE_ID,
            SEEN_PAIRS,
        )
        for user in user_factors
    )
    assert_same_rows(
        actual, sort_rows(row for rows in expected_lists for row in rows), 1e-6
    )


def test_reason_contributions_sum_to_score_and_are_sorted_descending(
    spark, with_model, vectors, pools
):
    reasons = defaultdict(list)
    for row in recommending.recommendation_reasons(
        spark, with_model, num_reasons=100
    ).collect():
        reasons[row[:4], row.predicted_rating].append(row)
    assert sorted(key for key, _ in reasons) == [
        recommendation[:4] for recommendation in build_expected_export(pools)
    ]

    _, title_factors = vectors
    for ((user, _, _, title), score), rows in reasons.items():
        user_ratings = [row for row in complete(MERGED_RATINGS) if row[0] == user]
        rated_factors = np.array([title_factors[row[1]] for row in user_ratings])
        weights = np.linalg.solve(
            rated_factors.T @ rated_factors + 0.15 * len(user_ratings) * np.eye(8),
            title_factors[title],
        )
        expected = defaultdict(float)
        for _, rated_title, rating in user_ratings:
            expected[rated_title] += rating * title_factors[rated_title] @ weights
        contributions = [
            row.contribution for row in sorted(rows, key=lambda row: row.reason_rank)
        ]
        assert {row.reason_id: row.contribution for row in rows} == pytest.approx(
            expected
        )
        assert sum(contributions) == pytest.approx(score, abs=1e-4)
        assert contributions == sorted(contributions, reverse=True)


def test_similar_titles_have_highest_cosine_similarity(spark, with_model, vectors):
    rating_counts = Counter(row[1] for row in complete(MERGED_RATINGS))
    unit_vectors = {
        title: vector / np.linalg.norm(vector)
        for title, vector in vectors[1].items()
        if rating_counts[title] >= 50 and title in TYPE_BY_TITLE_ID
    }
    actual = similarity.als_similar_titles(spark, with_model).collect()
    assert sorted(row.anime_id for row in actual) == sorted(unit_vectors)
    for row in actual:
        neighbours = [
            pair
            for pair in rank_titles(unit_vectors[row.anime_id], unit_vectors)
            if pair[0] != row.anime_id
        ]
        assert row.similar_ids == [title for title, _ in neighbours[:10]]
        assert row.similarities == pytest.approx(
            [cosine for _, cosine in neighbours[:10]]
        )


def test_similar_titles_handle_zero_vectors_and_single_title(spark):
    rows = [(1, [0.0, 0.0]), (2, [3.0, 0.0]), (3, [-1.0, 0.0])]
    titles_df = spark.createDataFrame(rows, "anime_id bigint, features array<float>")
    assert to_sorted_rows(
        scoring.find_similar_titles(titles_df, 2, 10).drop("features")
    ) == [
        (1, [2, 3], [0.0, 0.0]),
        (2, [1, 3], [0.0, -1.0]),
        (3, [1, 2], [0.0, -1.0]),
    ]
    single_title_df = scoring.find_similar_titles(
        titles_df.where("anime_id = 2"), 2, 10
    )
    assert to_sorted_rows(single_title_df.drop("features")) == [(2, [], [])]


def test_approximate_candidates_have_high_recall(spark, small_data, tmp_path):
    user_factors, title_factors = split_factors_by_side(
        modelling.als_train(spark, small_data)
    )
    title_ids = np.array(sorted(title_factors))
    title_matrix = np.array([title_factors[title] for title in sorted(title_factors)])
    scores_by_user = defaultdict(dict)
    candidates_df = recommending.approx_all_user_candidates(spark, small_data, tmp_path)
    for user, _, title, score in to_sorted_rows(candidates_df):
        scores_by_user[user][title] = score

    recalls = []
    for user, vector in user_factors.items():
        exact_scores = (title_matrix @ vector).astype(np.float32)
        candidate_scores = exact_scores[
            np.searchsorted(title_ids, list(scores_by_user[user]))
        ]
        assert len(candidate_scores) == 50 and np.all(np.diff(candidate_scores) <= 0)
        np.testing.assert_allclose(
            list(scores_by_user[user].values()), candidate_scores, rtol=1e-6
        )
        recalls.append(np.mean(candidate_scores >= np.sort(exact_scores)[-50]))
    assert np.mean(recalls) > 0.98
    recall_row = Outputs(spark, tmp_path).table("shortlist_recall").read().first()
    assert tuple(recall_row) == pytest.approx((1000, np.mean(recalls)), abs=0.01)


def test_top_k_per_row_avoids_lexsort_for_long_float_lists(monkeypatch):
    scores = np.array(
        [[-0.0, 0.0, -2.5, 3.0, -1e-30, -np.inf, 1e30] * 3] * 2, np.float32
    )
    scores[1] = scores[1, ::-1]
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :17]
    monkeypatch.setattr(np, "lexsort", None)
    assert top_k_per_row(scores, 17)[1].tolist() == expected.ravel().tolist()
