"""Synthetic ratings with known user preferences, small enough to verify models by brute force.

Users rate a title highly when its ID has the same parity as their user ID, and low otherwise.
"""

import random

from tests.odd_tables import RESPONSE_BODIES
from tests.support import at

_random = random.Random(7)

BIG_USER, BIG_TITLE = 2**40, 2**41
UNCATALOGUED, HOT_TITLE, TWINS = 62, 2, (70, 71)
NEWCOMER = 666666
SEEN_ALL = 500
ZERO_RATER = 501
UNREADABLE = 502
STRANGER = 503

_TYPES = ["TV", "TV", "Movie", "Movie", "TV", "TV", "OVA", "tv", "Movie", "Movie", None]
_NAMES = [
    'Say "hi", ok',
    "two\nlines",
    "  padded ",
    "back\\slash\\",
    "",
    None,
    "かな|🎬",
    "a\r\nb",
]
TITLES = [*range(1, 61), UNCATALOGUED, BIG_TITLE]
USERS = [*range(1, 121), BIG_USER]

CATALOG = [
    (title, _NAMES[title % 8], _NAMES[title % 7], "Drama", "Alpha", _TYPES[title % 11])
    for title in [*TITLES, *TWINS, 80]
    if title != UNCATALOGUED
]


def synthetic_rating(user: int, title: int, rng: random.Random = _random) -> int:
    return (8 if user % 2 == title % 2 else 2) + rng.randint(0, 2)


RATINGS = [
    *(
        (user, title, synthetic_rating(user, title))
        for user in USERS
        for title in _random.sample(TITLES, 25)
    ),
    *((user, HOT_TITLE, 10) for user in range(1000, 2500)),
    *((SEEN_ALL, title, synthetic_rating(SEEN_ALL, title)) for title in TITLES[3:]),
    *((4, title, 10) for title in TWINS),
    *((6, 10, 9) for _ in range(4)),
    (6, 10, 1),
    (ZERO_RATER, 1, 0),
    (8, 12, 11),
    (9, 12, -1),
    *((2, title, None) for title in range(2, 20, 2)),
    (None, 1, 5),
    (1, None, 5),
]

_NEWCOMER_RATINGS = {title: synthetic_rating(NEWCOMER, title) for title in range(1, 15)}
_TYPED_PERSONAL = [
    *(
        (NEWCOMER, title, f"{rating}.0", rating)
        for title, rating in _NEWCOMER_RATINGS.items()
    ),
    (NEWCOMER, 16, "abc", None),
    (NEWCOMER, 4, " 9.9 ", 9),
    (NEWCOMER, 90, "7", 7),
    (1, 3, "+9", 9),
    (1, 5, None, None),
    (UNREADABLE, 1, "1e1", None),
    (None, 1, "5", 5),
    (BIG_USER, None, "5", 5),
]
PERSONAL_RATINGS = [(user, title, text) for user, title, text, _ in _TYPED_PERSONAL]
MERGED_RATINGS = RATINGS + [
    (user, title, rating) for user, title, _, rating in _TYPED_PERSONAL
]

TARGET_USER_IDS = [
    1,
    2,
    3,
    BIG_USER,
    NEWCOMER,
    SEEN_ALL,
    ZERO_RATER,
    UNREADABLE,
    STRANGER,
    1000,
]

RATING_CHANGE_FEED = [
    (1, 6, 10, 3, at(days=2), at(days=2)),
    (2, 6, 10, 7, at(days=1), at(days=3)),
    (3, 1000, HOT_TITLE, None, at(days=1), at(days=1)),
    (4, 4, TWINS[0], None, at(days=1), at(days=1)),
    (5, 3000, 91, 8, at(days=1), at(days=1)),
    (6, 3000, 2, 9, at(days=1), at(days=1)),
    (7, None, 2, 9, at(days=1), at(days=1)),
]
_CHANGED_KEYS = {(6, 10), (1000, HOT_TITLE), (4, TWINS[0])}
RATINGS_AFTER_FEED = [row for row in RATINGS if row[:2] not in _CHANGED_KEYS]
RATINGS_AFTER_FEED += [(6, 10, 3), (3000, 91, 8), (3000, 2, 9)]

_SAMPLE_RESPONSES = [
    (200, RESPONSE_BODIES["full"]),
    (200, RESPONSE_BODIES["nulls"]),
    (404, "{}"),
    (200, RESPONSE_BODIES["cut off"]),
]
API_RESPONSES = [
    (title, title, at(days=1), *_SAMPLE_RESPONSES[title % 4]) for title in range(1, 50)
]

TABLES = {
    "anime_catalog": CATALOG,
    "ratings": RATINGS,
    "personal_ratings": PERSONAL_RATINGS,
    "target_users": [(user,) for user in [*TARGET_USER_IDS, NEWCOMER, None]],
    "rating_feed": RATING_CHANGE_FEED,
    "api_responses": API_RESPONSES,
}
