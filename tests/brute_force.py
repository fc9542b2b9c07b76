"""Naive reference implementations used to verify the distributed model computations."""

from collections import defaultdict

import numpy as np

USER, TITLE = 0, 1


def complete(rows):
    return [row for row in rows if None not in row]


def split_factors_by_side(factors_df):
    """Split a factors DataFrame into user vectors and title vectors, each keyed by id."""
    factors_by_side = {"user": {}, "title": {}}
    for row in factors_df.collect():
        assert row.id not in factors_by_side[row.side]
        factors_by_side[row.side][row.id] = np.array(row.features)
    return factors_by_side["user"], factors_by_side["title"]


def fit_side(rows, side, fixed_factors, regularisation=0.15):
    """Solve a ridge regression per id on one side, skipping ratings with no fixed factor."""
    ratings_by_id = defaultdict(list)
    for row in complete(rows):
        if row[1 - side] in fixed_factors:
            ratings_by_id[row[side]].append((fixed_factors[row[1 - side]], row[2]))
    factors = {}
    for key, pairs in ratings_by_id.items():
        vectors, ratings = map(np.array, zip(*pairs))
        ridge = regularisation * len(pairs) * np.eye(vectors.shape[1])
        factors[key] = np.linalg.solve(vectors.T @ vectors + ridge, vectors.T @ ratings)
    return factors


def rank_titles(user_vector, titles):
    """Return (title, score) pairs sorted by descending score, breaking ties by lower id."""
    scores = [
        (title, float(np.float32(vector @ user_vector)))
        for title, vector in titles.items()
    ]
    return sorted(scores, key=lambda pair: (-pair[1], pair[0]))


def build_expected_lists(user, candidates, title_types, seen, top_k=5):
    """Return (user, type, rank, title, score) rows for the top unseen TV series and movies."""
    rows = []
    for title_type in ("TV", "Movie"):
        eligible = [
            (title, score)
            for title, score in candidates
            if title_types.get(title) == title_type and (user, title) not in seen
        ]
        rows += [
            (user, title_type, rank, *pair)
            for rank, pair in enumerate(eligible[:top_k], 1)
        ]
    return rows


def rmse(rows, users, titles):
    errors = [
        users[user] @ titles[title] - rating for user, title, rating in complete(rows)
    ]
    return float(np.sqrt(np.mean(np.square(errors))))


def assert_same_vectors(actual, expected, tolerance=1e-4):
    assert actual.keys() == expected.keys()
    for key, vector in actual.items():
        np.testing.assert_allclose(vector, expected[key], rtol=0, atol=tolerance)
