"""Test jobs against hand-calculated results on a small synthetic dataset."""

import json
from math import sqrt

import pytest

from tastemill.jobs import JOBS
from tastemill.operators import export_audit
from tests.support import assert_same_rows, at, sort_rows, to_sorted_rows, write_tables

CATALOG = [
    (1, "One", "Uno", "Action, Drama", "Alpha", "TV"),
    (2, "Two", None, "Drama, Drama", "Alpha, Beta", "TV"),
    (3, "Three", "Unknown", None, "A,B", "Movie"),
    (4, "Four", "", "", None, None),
    (5, "Five", None, "Drama, ", "Beta", "tv"),
]
# Ten non-null ratings with a mean of 6. Titles 1, 2, 3 and 9 have means of 7, 4, 11 and 8.
RATINGS = [
    *[(10, 1, 10), (10, 1, 10), (11, 1, 7), (None, 1, 1)],
    *[(10, 2, 4), (11, 2, 2), (11, 2, 6)],
    *[(11, 3, 11), (12, 9, 8), (13, None, 1)],
    *[(12, 4, None)] * 3,
    *[(None, None, None), (None, 9, None)],
]
PERSONAL_RATINGS = [
    *[(10, 1, "8.7"), (10, 3, "x")],
    *[(20, 2, " 9 "), (20, 2, "3"), (20, 5, "5"), (None, 1, "5")],
]
FULL_DETAILS = {
    "title_english": "First",
    "synopsis": " Good. [Written by MAL Rewrite]\n",
    "episodes": 12,
    "status": "Done",
    "score": 9.5,
    "duration": "24 min",
    "genres": [{"name": "Drama"}, {"name": "Comedy"}, {}],
    "studios": [],
    "images": {"jpg": {"large_image_url": "image"}},
    "trailer": {"url": "", "embed_url": "embed"},
}
API_RESPONSES = [
    (1, 1, at(days=1), 200, json.dumps({"data": FULL_DETAILS})),
    (2, 1, at(days=2), 500, '{"data": {"score": 1}}'),
    (3, 2, at(days=1), 200, '{"data": {"score": 5}}'),
    (
        4,
        2,
        at(days=2),
        304,
        '{"data": {"title_english": "", "score": null, "trailer": null}}',
    ),
    (5, 3, at(days=1), 200, "[1]"),
]
RECOMMENDATION_FILES = [
    (
        1,
        1,
        "series",
        "part-0.csv",
        "header\n1,a,b,9\n1,a,b,9\n7,a,b,8\n2,short\nx,a,b,1\n",
    ),
    (2, 2, "peliculas", "part-0.csv", "header\n01,a,b,5,extra"),
    (3, 3, "series", "_SUCCESS", ""),
    (4, 4, "series", "part-0.csv.tmp", "header\n1,a,b,9\n"),
]
CATALOG_FILES = [
    (7, at(days=1), 'header\r\n 9.9 ,"a, ""b""\nc","", x\n\nid,1,2,3,4,5,6,7,8')
]

MISSING_PLACEHOLDER = "Información no disponible"
MISSING_DETAILS = (
    MISSING_PLACEHOLDER,
    MISSING_PLACEHOLDER,
    MISSING_PLACEHOLDER,
    MISSING_PLACEHOLDER,
    "",
    "",
    MISSING_PLACEHOLDER,
    MISSING_PLACEHOLDER,
)
ALWAYS_POPULATED_FIELDS = (
    "synopsis episodes status duration genres images.jpg.large_image_url".split()
)

OPTIONS = {
    "best_and_worst_per_type": {"min_ratings": 3},
    "top_titles_per_tag": {"min_ratings": 3},
    "similar_titles_by_audience": {"min_audience": 1},
    "neighbour_recommendations": {"min_audience": 1},
}
EXPECTED = {
    "catalog_csv_load": [
        (7, 9, 'a, "b"\nc', None, " x", None, None, None, None),
        (7, None, "1", "2", "3", "4", "5", "6", "7"),
    ],
    "merge_audit": [(10, 3, 5), (20, 0, 3), (30, 0, 0)],
    "title_rating_stats": [
        *[(1, 4, 7.0), (2, 3, 4.0), (3, 1, 11.0)],
        *[(4, 0, None), (9, 1, 8.0), (None, 1, 1.0)],
    ],
    "rated_catalog": [
        (*CATALOG[0], 4, 7.0),
        (*CATALOG[1], 3, 4.0),
        (*CATALOG[2], 1, 11.0),
        (*CATALOG[3], 0, None),
    ],
    "title_tags": [
        *[
            (1, "genre", 1, "Action"),
            (1, "genre", 2, "Drama"),
            (1, "studio", 1, "Alpha"),
        ],
        *[(2, "genre", 1, "Drama"), (2, "genre", 2, "Drama")],
        *[(2, "studio", 1, "Alpha"), (2, "studio", 2, "Beta")],
        *[(3, "studio", 1, "A,B"), (4, "genre", 1, "")],
        *[(5, "genre", 1, "Drama"), (5, "genre", 2, ""), (5, "studio", 1, "Beta")],
    ],
    "genre_ratings": [
        ("Action", 7.0, 1, 1),
        ("Drama", (7 + 4 + 4) / 3, 3, 2),
        ("", None, 1, 3),
    ],
    "best_and_worst_per_type": [
        ("TV", "best", 1, 1, "One", 7.0, 4),
        ("TV", "best", 2, 2, "Two", 4.0, 3),
        ("TV", "worst", 1, 2, "Two", 4.0, 3),
        ("TV", "worst", 2, 1, "One", 7.0, 4),
    ],
    "top_titles_per_tag": [
        ("genre", "Action", 1, 1, "One", 7.0, 4),
        ("genre", "Drama", 1, 1, "One", 7.0, 4),
        ("genre", "Drama", 2, 2, "Two", 4.0, 3),
        ("studio", "Alpha", 1, 1, "One", 7.0, 4),
        ("studio", "Alpha", 2, 2, "Two", 4.0, 3),
        ("studio", "Beta", 1, 2, "Two", 4.0, 3),
    ],
    "damped_title_ranking": [
        (3, "Three", 1, 11.0, 6011 / 1001, 1),
        (1, "One", 4, 7.0, 6028 / 1004, 2),
        (2, "Two", 3, 4.0, 6012 / 1003, 3),
    ],
    "title_rating_spread": [
        (1, 4, [1, 0, 0, 0, 0, 0, 1, 0, 0, 2], 0, 8.5, sqrt(54 / 4)),
        (2, 3, [0, 1, 0, 1, 0, 1, 0, 0, 0, 0], 0, 4.0, sqrt(8 / 3)),
        (3, 1, [0, 0, 0, 0, 0, 0, 0, 0, 0, 0], 1, 11.0, 0.0),
        (9, 1, [0, 0, 0, 0, 0, 0, 0, 1, 0, 0], 0, 8.0, 0.0),
    ],
    "genre_type_totals": [
        ("genre_type", "Action", "TV", 1, 4, 7.0, 7.0),
        ("genre_type", "Drama", "TV", 2, 7, 5.5, 40 / 7),
        ("genre", "Action", None, 1, 4, 7.0, 7.0),
        ("genre", "Drama", None, 2, 7, 5.5, 40 / 7),
        ("type", None, "Movie", 1, 1, 11.0, 11.0),
        ("type", None, "TV", 2, 7, 5.5, 40 / 7),
        ("total", None, None, 3, 8, 22 / 3, 51 / 8),
    ],
    "ratings_integrity_audit": [
        *[("all_rows", 15), ("null_user", 3), ("null_title", 2), ("null_rating", 5)],
        *[("out_of_range", 1), ("uncatalogued", 2)],
        *[("surplus_copies", 3), ("conflicting_pairs", 1)],
    ],
    "repeated_ratings": [
        (10, 1, 2, 1, 8, 10),
        (11, 2, 2, 0, 2, 6),
        (12, 4, 3, 0, None, None),
        (20, 2, 0, 2, 3, 9),
    ],
    "catalog_coverage_gaps": [
        (4, "unrated", "Four", 3, None),
        (5, "unrated", "Five", 0, None),
        (9, "uncatalogued", None, 2, 8.0),
    ],
    "seen_titles": [(10, 1), (10, 2), (10, 3), (20, 2), (20, 5)],
    "user_rating_stats": [
        (10, 3, 2, 8.0, sqrt(24 / 3), 4, 10),
        (11, 4, 3, 6.5, sqrt(41 / 4), 2, 11),
        (12, 1, 1, 8.0, 0.0, 8, 8),
    ],
    "user_favourite_genres": [(10, 1, "Drama", 3, 8.0), (11, 1, "Drama", 3, 5.0)],
    "personal_vs_community": [(10, 1, 8.0, 7.0, 1.0), (20, 2, 6.0, 4.0, 3.0)],
    "single_use_account_effect": [(9, 1, 1, 8.0, None, None)],
    "pick_exposure": [(1, 3, 2, 0.5, 4, 7.0), (7, 1, 1, 0.25, 0, None)],
    "similar_titles_by_audience": [
        *[(1, 1, 2, 2, 1.0), (1, 2, 3, 1, 0.5)],
        *[(2, 1, 1, 2, 1.0), (2, 2, 3, 1, 0.5)],
        *[(3, 1, 1, 1, 0.5), (3, 2, 2, 1, 0.5)],
    ],
    "neighbour_recommendations": [
        (20, "Movie", 1, 3, 0.5, 1),
        (20, "TV", 1, 1, 1.0, 1),
    ],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        anime_catalog=CATALOG,
        ratings=RATINGS,
        personal_ratings=PERSONAL_RATINGS,
        target_users=[(10,), (10,), (20,), (30,), (None,)],
        api_responses=API_RESPONSES,
        pick_files=RECOMMENDATION_FILES,
        catalog_files=CATALOG_FILES,
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, data, name):
    actual = to_sorted_rows(JOBS[name](spark, data, **OPTIONS.get(name, {})))
    assert_same_rows(actual, sort_rows(EXPECTED[name]))


def test_biases_converge_to_one_quarter_by_factor_of_eleven_per_step(spark, tmp_path):
    data = write_tables(tmp_path, ratings=[(1, 7, 8), (2, 8, 2), (None, 7, 1)])
    title_bias = 0.25 + 0.25 / 11**9
    user_bias = 0.25 - 0.25 / 11**10
    expected = [("title", 7, 1, 5 + title_bias), ("title", 8, 1, 5 - title_bias)]
    expected += [("user", 1, 1, 5 + user_bias), ("user", 2, 1, 5 - user_bias)]
    assert_same_rows(
        to_sorted_rows(JOBS["rating_bias_model"](spark, data)), expected, 1e-13
    )


def test_export_audit_detects_each_violation(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(export_audit, "RECORDS_PER_RUN", 2)
    title1_prefix = "1,One,Uno,"
    title2_prefix = '2,"Two","",'
    # One case per export: series file contents in descending filename order, expected record
    # count and expected violations.
    cases = [
        ([""], 0, []),
        ([f"{title2_prefix}9.50", f"0{title1_prefix}10"], 2, []),
        ([f"{title1_prefix}-0.0\n\n{title2_prefix}00"], 2, []),
        ([f"{title1_prefix}-1.2\n{title2_prefix}-1.25"], 2, []),
        ([f"{title2_prefix}10", f"{title1_prefix}9.5"], 2, ["out_of_order"]),
        ([f"{title1_prefix}-10\n{title2_prefix}-9"], 2, ["out_of_order"]),
        ([f"{title1_prefix}1\n{title2_prefix}1.{'0' * 40}1"], 2, ["out_of_order"]),
        (
            [f"{title1_prefix}1\n{title2_prefix}+9\n9,x,x,2"],
            3,
            ["bad_rating", "out_of_order", "unknown_title"],
        ),
        ([f"{title1_prefix}\n{title2_prefix}9."], 2, ["bad_rating"]),
        ([f"{title1_prefix}1\n{title1_prefix}2,extra\n1,short"], 3, ["field_count"]),
        ([f"{title1_prefix}5\n" * 6], 6, ["repeated_title", "too_long"]),
        ([" 1,One,Uno,5\n 1,One,Uno,5"], 2, ["unknown_title"]),
        (["4,Four,,5\n5,Five,,5"], 2, ["wrong_type"]),
        (["1,one,Uno,5"], 1, ["changed_name"]),
    ]
    files = [
        (
            10 * export_id + file_index,
            export_id,
            "series",
            f"part-{9 - file_index}.csv",
            f"header\n{content}",
        )
        for export_id, (contents, _, _) in enumerate(cases)
        for file_index, content in enumerate(contents)
    ]
    files += [
        (998, 0, "peliculas", "_SUCCESS", ""),
        (999, 99, "other", "part-0.csv", "h\n1"),
    ]
    expected = [
        (export_id, "series", *case[1:]) for export_id, case in enumerate(cases)
    ]
    expected += [
        (export_id, "peliculas", 0, ["missing"])
        for export_id in [*range(len(cases)), 99]
    ]
    data = write_tables(tmp_path, anime_catalog=CATALOG, pick_files=files)
    actual = to_sorted_rows(JOBS["pick_export_audit"](spark, data))
    assert actual == sort_rows([*expected, (99, "series", 0, ["missing"])])
