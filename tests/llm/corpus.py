"""Small test corpora. All text is synthetic."""

import random
import re
from itertools import product

from pyspark.sql.functions import create_map, lit

from tastemill.session import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGE_SCHEMA = "page_id long, url string, html string"

SYLLABLES = "ka lo mi ré ta shu ven dor ül pa ni os".split()
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]
FREQUENCIES = [1 / rank for rank in range(5, len(VOCABULARY) + 5)]

# Names that operators use for intermediate columns, plus some that need quoting.
COLLIDING_COLUMN_NAMES = (
    "row key range identity first count fate site page label features prediction "
    "_fields _added _row _wanted _offered _decoded _length a.b"
).split()


def prose(seed, num_words=120):
    """Generate lines of synthetic words with a Zipf-like frequency distribution."""
    words = random.Random(seed).choices(VOCABULARY, FREQUENCIES, k=num_words)
    lines = (" ".join(words[start : start + 15]) for start in range(0, num_words, 15))
    return "\n".join(f"{line.capitalize()}." for line in lines)


def make_junk_text(seed, num_words=60):
    """Generate low-quality text by corrupting prose in one of three ways."""
    words = split_words(prose(seed, num_words))
    return [" | ".join(words), "!! ".join(words).upper(), "### ".join(words)][seed % 3]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  Words",
    "three little\nwords ",
    "\x00nul\x00 and no\xa0break\u2028here\x85or\x1fthere",
    "日本語のテキスト 😀😀 İstanbul ſtraße KELVIN\u212a e\u0301",
    "same line\nsame line\n\n \nsame line\r\n \nsame line",
    "a b c d e f a b c d e f a b c d e",
    "x" * 5000,
    prose("long", 200_000),
]


def documents(spark, texts, ids=None, sources=None):
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": source,
            "n_chars": text and len(text) or None,
        }
        for doc_id, text, source in zip(
            ids or range(len(texts)), texts, sources or [None] * len(texts)
        )
    ]
    return create_local_dataframe(spark, rows, DOCUMENT_SCHEMA).coalesce(3)


def make_edge_case_documents(spark):
    """Return all edge-case texts plus a duplicate row, an id with two texts and two null ids."""
    texts = [*EDGE_CASE_TEXTS, prose(1), prose(1), prose(2), prose(3), prose(4), None]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, 51, 51, None, None]
    return with_colliding_columns(documents(spark, texts, ids))


def pages(spark, rows):
    records = [dict(zip(("page_id", "url", "html"), row)) for row in rows]
    return create_local_dataframe(spark, records, PAGE_SCHEMA).coalesce(3)


def with_colliding_columns(df):
    extra_columns = {name: lit("mine") for name in COLLIDING_COLUMN_NAMES}
    return df.withColumns({**extra_columns, "tags": create_map(lit("k"), lit(1))})


def preserves_colliding_columns(rows):
    return all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMN_NAMES)
