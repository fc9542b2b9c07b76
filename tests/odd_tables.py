"""Small tables of edge-case rows. All data is synthetic, including the malformed text."""

import json

from tests.support import at

LARGEST_ID = 2**63 - 1
NO_BREAK_SPACE = chr(0xA0)
IDEOGRAPHIC_SPACE = chr(0x3000)

CATALOG = [
    (1, 'Say "hi", ok', "Unknown", "Action, Drama", "Alpha", "TV"),
    (2, "two\nlines", "", "Action, Action", "Alpha, Beta Co., Ltd.", "TV"),
    (3, "  padded ", None, "Drama,Comedy", "", "Movie"),
    (4, "back\\slash\\", "a | b", "", None, "Movie"),
    (5, "", "かな 🎬", None, "Unknown", "tv"),
    (6, None, "#6", "Drama, ", " Alpha", None),
    (7, "only null ratings", "Unknown", "Lonely", "Alpha", "OVA"),
    (8, "never rated", "Unknown", "Action, 🎬, ｚ", "Alpha", "Unknown"),
    (9, "carriage\r\nreturn\r", '"', "action, 🎬, ｚ", "Beta Co., Ltd.", "TV"),
    (LARGEST_ID, "largest", "Unknown", "Drama", "Alpha", "Movie"),
    *((100 + n, f"filler {n}", "Unknown", "Drama", "Alpha", "TV") for n in range(50)),
]

RATINGS = [
    # Titles 1 and 2 tie at the minimum rating count, 3 is one short, and 4 averages exactly 8.005.
    *((user, 1, 7 + user % 2) for user in range(1000)),
    *((user, 2, 8 - user % 2) for user in range(500, 1500)),
    *((user, 3, 10) for user in range(999)),
    *((None, 4, 9 if i < 5 else 8) for i in range(1000)),
    *((user, 6, 1 + user % 10) for user in range(0, 3000, 3)),
    *((user, 9, 3) for user in range(1200)),
    *((user, 99, 9) for user in range(940, 1000)),
    *((7, 100 + n, 1 + n % 10) for n in range(50)),
    *((8, 5, 4) for _ in range(300)),
    (1, 1, 8),
    (1, 1, 2),
    (1, 7, None),
    (2, 5, -1),
    (2, 5, 11),
    *((3, 96, rating) for rating in [-32, -31, 31, 32, 32, 95, 1000, 1000, None]),
    (9001, 95, 2**31 - 1),
    (9001, 95, -(2**31)),
    (3, None, 0),
    (None, None, None),
    (None, None, None),
    (-4, 98, None),
    (LARGEST_ID, LARGEST_ID, 10),
]

RATING_TEXTS = [
    "9",
    "9.0",
    " 7 ",
    "+8",
    "08",
    "8.7",
    "-8.7",
    "-0.5",
    "8,5",
    "1e1",
    "NaN",
    "abc",
]
RATING_TEXTS += ["", None, "９", "9.", ".5", "9\n", "\t9", "2147483648", "0" * 30 + "7"]

PERSONAL_RATINGS = [
    *((666666, 100 + n, text) for n, text in enumerate(RATING_TEXTS)),
    (666666, 1, "10"),
    (666666, 1, "10"),
    (1, 1, "3"),
    (1, 4, "abc"),
    (5000, 2, None),
    (None, 1, "5"),
    (2**40, None, "5"),
    (2**40, 99, "9"),
]

TARGET_USERS = [
    (666666,),
    (666666,),
    (1,),
    (7,),
    (None,),
    (5000,),
    (2**40,),
    (424242,),
    (1499,),
]

RATING_FEED = [
    (1, 1, 1, 5, at(hours=1), at(hours=2)),
    (1, 1, 1, 5, at(hours=1), at(hours=2)),
    (2, 1, 1, 6, at(hours=1), at(hours=2, microseconds=1)),
    (3, 2, 5, None, at(days=1, microseconds=-1), at(days=1)),
    (4, 2, 5, 9, at(hours=5), at(days=20)),
    (5, 8, 5, 11, at(days=1), at(hours=23)),
    (6, None, 1, 3, at(days=2), at(days=2)),
    (7, 9000, None, 3, at(days=2), at(days=2)),
    (8, 9000, 6, 2, at(days=9), at(days=9)),
    (9, 9000, 8, None, at(days=9), at(days=9)),
    (10, 7, 100, None, at(days=10), at(days=10)),
    (11, 9000, 97, 4, at(days=10), at(days=10)),
    (12, 7, 101, None, at(days=11), at(days=11)),
    (13, 7, 101, 10, at(days=12), at(days=12)),
    (6, None, 1, 3, at(days=2), at(days=2)),
    (4, 2, 5, 9, at(hours=5), at(days=20)),
]

FULL_DATA = {
    "title_english": "Full",
    "synopsis": f"{IDEOGRAPHIC_SPACE}A tale.\n\n[Written by MAL Rewrite]{NO_BREAK_SPACE}",
    "episodes": 12,
    "status": "Finished",
    "score": 8.5,
    "duration": "24 min",
    "genres": [
        {"name": "Drama"},
        {"id": 1},
        {"name": 5},
        None,
        "x",
        {"name": ""},
        {"name": "New"},
    ],
    "studios": [{"name": "Alpha"}, {"name": "Alpha"}],
    "images": {"jpg": {"large_image_url": "https://example.org/100%.jpg"}},
    "trailer": {"url": "", "embed_url": "https://example.org/embed"},
}
MISTYPED_DATA = {
    "title_english": 7,
    "synopsis": ["text"],
    "episodes": "12",
    "status": True,
    "score": "8.5",
    "duration": {},
    "genres": {"name": "Drama"},
    "studios": "[]",
    "images": [],
    "trailer": "https://example.org/trailer",
}
RESPONSE_BODIES = {
    "full": json.dumps({"data": FULL_DATA}, indent=2),
    "mistyped": json.dumps({"data": MISTYPED_DATA}),
    "nulls": json.dumps({"data": dict.fromkeys(FULL_DATA)}),
    "empties": '{"data":{"title_english":"","synopsis":"","duration":"","genres":[],"score":8}}',
    "fraction": '{"data":{"episodes":12.0,"score":1e1}}',
    "overflow": '{"data":{"episodes":3000000000,"Score":3}}',
    "no data": ' {"Data":{"score":1}}\n',
    "text data": '{"data":"{}"}',
    "cut off": '{"data":{"title_english":"Cu',
    "trailing text": '{"data":{}} <html>',
    "two objects": '{"data":{}},{"data":{}}',
    "stray bracket": '{"data":{}}]',
    "array": "[{}]",
    "quoted": '"{}"',
    "null": "null",
    "empty": "",
    "absent": None,
}

API_RESPONSES = [
    *(
        (100 + n, 100 + n, at(days=1), 200, body)
        for n, body in enumerate(RESPONSE_BODIES.values())
    ),
    (1, 1, at(days=1), 429, RESPONSE_BODIES["full"]),
    (2, 1, at(days=1), 200, RESPONSE_BODIES["full"]),
    (3, 2, at(days=2), 503, "<html>"),
    (4, 2, at(days=1), 200, RESPONSE_BODIES["empties"]),
    (5, 3, at(days=1), None, RESPONSE_BODIES["full"]),
    (6, 4, at(days=1), 304, None),
    (7, 5, at(days=1), 200, RESPONSE_BODIES["full"]),
    (8, 5, at(days=2), 399, RESPONSE_BODIES["nulls"]),
    (9, 99, at(days=2), 200, RESPONSE_BODIES["full"]),
    (10, 6, at(days=2), 400, "{}"),
]

_CATALOG_HEADER = "ID,Name,English name,Genres,Studios,Type,Episodes,Aired"
CATALOG_FILES = [
    (
        1,
        at(days=2),
        f'{_CATALOG_HEADER}\r\n1,"Say ""hi"", ok",Unknown,"Action, Drama",Alpha,TV,1,\r\n\r\n'
        '2,"two\nlines","","Action, Action","Alpha, Beta Co., Ltd.",TV,2,x\r\n'
        "20,first,,,,,,\r\n020,second\\,#,,,,3,\r\n21,short\r\n22,a,b,c,d,e,4,g,long",
    ),
    (
        2,
        at(days=1),
        f"\n{_CATALOG_HEADER}\n20,older,,,,,,\n,no id,,,,,,\n 23.9 ,padded,,,,,,\n",
    ),
    (
        3,
        at(days=2),
        f'{_CATALOG_HEADER}\n9223372036854775808,huge,,,,,,\n3,,,,,,,\n""\n \n',
    ),
    (4, at(days=3), _CATALOG_HEADER),
    (5, at(days=3), ""),
]

_EDGE_CASE_RECORDS = (
    '1,1,8\n1,1,8\n\n"2","2","9"\r\n3, 3 , 4\n4,5.0,6\n5,id6,7\n,,\n6\n6,7\n7,8,9,x\n'
)
_EDGE_CASE_RECORDS += "".join(
    f'8,{n},"{text}"\n' for n, text in enumerate(filter(None, RATING_TEXTS))
)
_EDGE_CASE_RECORDS += (
    f"{LARGEST_ID},1,0\n{LARGEST_ID + 1},1,11\n-{LARGEST_ID + 1},500,11"
)

RATING_FILES = [
    (1, at(days=1), f"user_id,anime_id,rating\n{_EDGE_CASE_RECORDS}"),
    (2, at(days=1), "user_id,anime_id,rating\r\n"),
    (3, at(days=2), ""),
    (4, at(days=2), "9,9,9\n10,1,10\n"),
]

PERSONAL_FILES = [
    (1, at(days=1), _EDGE_CASE_RECORDS),
    (2, at(days=1), "1;2;3\n1,2,3\n"),
    (3, at(days=1), "\n\n1,2,3,\n1,2,3\n"),
    (4, at(days=1), 'user,title,"score, 1 to 10"\n666666,1,9.0\n'),
    (5, at(days=1), ""),
    (6, at(days=1), "\r\n\n"),
]

_PICK_HEADER = "anime_id,name,english_name,rating\n"
PICK_FILES = [
    (
        1,
        1,
        "peliculas",
        "part-00000.csv",
        _PICK_HEADER + '3,"  padded ",,10.06\n4,a | b,"",\n',
    ),
    (
        2,
        1,
        "series",
        "part-00001.csv",
        _PICK_HEADER + "5,,Five,10.03,extra\n\n6,short,row\n",
    ),
    (
        3,
        1,
        "series",
        "part-00000.csv",
        _PICK_HEADER + '1,"Say ""hi""",x,9.5\r\n01,"a\nb",x,9.5',
    ),
    (4, 1, "series", "_SUCCESS", ""),
    (5, 1, "series", "part-00002.csv.tmp", _PICK_HEADER + "2,leftover,x,1.0\n"),
    (
        6,
        2,
        "series",
        "part-00000.csv",
        _PICK_HEADER + ",no id,x,1\n+2,signed,x,1\n2,b,x,1\n" * 2,
    ),
    (7, 3, "series", "PART-00000.csv", _PICK_HEADER + "1,upper case,x,1\n"),
    (8, 3, "peliculas", "part-00000.csv", _PICK_HEADER),
    (9, 4, "series", "part-00000.csv", ""),
    (10, 4, "extras", "part-00000.csv", _PICK_HEADER + "99,elsewhere,x,7.0\n"),
    (
        11,
        5,
        "series",
        "part-0.csv",
        _PICK_HEADER + "".join(f"{n},n,e,5\n" for n in range(99, 120)),
    ),
    (
        12,
        5,
        "series",
        "part-0.csv",
        _PICK_HEADER + f"{LARGEST_ID + 1},same file name,x,2\n",
    ),
]

TABLES = {
    "anime_catalog": CATALOG,
    "ratings": RATINGS,
    "personal_ratings": PERSONAL_RATINGS,
    "target_users": TARGET_USERS,
    "rating_feed": RATING_FEED,
    "api_responses": API_RESPONSES,
    "catalog_files": CATALOG_FILES,
    "rating_files": RATING_FILES,
    "personal_files": PERSONAL_FILES,
    "pick_files": PICK_FILES,
}
