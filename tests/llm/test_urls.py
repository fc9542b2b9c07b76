import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, sort_array, split

from tastemill.llm import urls
from tastemill.session import create_local_dataframe
from tests.llm.corpus import (
    VOCABULARY,
    preserves_colliding_columns,
    pages,
    with_colliding_columns,
)

RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "a.org/": "allow",
    "org/ab": "block",
}


def make_labelled_urls(spark, seed, count):
    """Generate labelled URLs. Blocked ones have random hosts, many parameters, or a .bad TLD."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        name, page = rng.choices(VOCABULARY, k=2)
        tracking_params = "&".join(f"{key}={rng.randrange(99)}" for key in "abcde")
        allowed_url = f"https://www.{name}.{rng.choice(['com', 'org'])}/{page}/{rng.randrange(999)}"
        blocked_urls = [
            f"http://{rng.getrandbits(48):x}-{name}.com/{page}",
            f"{allowed_url}?{tracking_params}",
        ]
        blocked_urls.append(f"https://www.{name}.bad/{page}/{rng.randrange(999)}")
        blocked = rng.random() < 0.4
        rows.append(
            {
                "url": rng.choice(blocked_urls) if blocked else allowed_url,
                "blocked": blocked,
            }
        )
    return create_local_dataframe(spark, rows, "url string, blocked boolean")


def make_rule_table(spark, rules):
    rows = [{"rule": rule, "verdict": verdict} for rule, verdict in rules]
    return create_local_dataframe(spark, rows, "rule string, verdict string").coalesce(
        2
    )


@pytest.fixture(scope="module")
def model(spark):
    return urls.train_url_model(make_labelled_urls(spark, 1, 1500), max_examples=600)


def test_model_accuracy_on_held_out_urls(spark, model):
    rows = urls.classify_urls(make_labelled_urls(spark, 2, 500), {}, model).collect()
    assert sum((row.verdict == "block") == row.blocked for row in rows) >= 490


@pytest.mark.parametrize("as_table", [False, True])
def test_parses_urls_and_applies_longest_matching_rule(spark, model, as_table):
    rules = make_rule_table(spark, RULES.items()) if as_table else RULES
    long_path = "/en/" + "x/" * 50_000
    cases = {
        "http://Shop.COM/a?b#c": ("shop.com", "/a", "com/"),
        "http://com/": ("com", "/", "com/"),
        "http://shop.com": ("shop.com", "", None),
        "http://shop.com?/": ("shop.com", "", None),
        "http://telecom/": ("telecom", "/", None),
        "http://m.example.com/en/1": ("m.example.com", "/en/1", "example.com/en/"),
        "http://m.example.com/EN/1": ("m.example.com", "/EN/1", "com/"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/"),
        "https://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "x://É.net/es/\n?u=http://b.com/": ("É.net", "/es/\n", "net/es/"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None),
        "http://a.org/abc": ("a.org", "/abc", "a.org/"),
        f"http://example.com{long_path}": ("example.com", long_path, "example.com/en/"),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages_df = with_colliding_columns(
        pages(spark, [(None, url, None) for url in [*cases] * 2])
    )
    rows = urls.classify_urls(
        pages_df.withColumn("host", lit(1)), rules, model
    ).collect()
    assert len(rows) == 2 * len(cases) and preserves_colliding_columns(rows)
    for row in rows:
        assert (row.host, row.path, row.rule) == cases[row.url]
        model_verdict = "block" if row.block_probability >= 0.5 else "allow"
        assert row.verdict == RULES.get(row.rule, model_verdict)


def test_large_rule_table_with_skewed_domain_conflicts_and_nulls(spark, model):
    rules = [(f"big.org/{number}/", "block") for number in range(0, 20_000, 2)]
    rules += [
        ("BIG.org", "allow"),
        ("big.org/4/", "allow"),
        (None, "block"),
        ("big.org/1", None),
    ]
    pages_df = pages(
        spark, [(n, f"http://w.big.org/{n}/page", None) for n in range(200)]
    )
    rows = urls.classify_urls(pages_df, make_rule_table(spark, rules), model).collect()
    assert sorted((row.page_id, row.rule, row.verdict) for row in rows) == [
        (n, "BIG.org", "allow") if n % 2 else (n, f"big.org/{n}/", "block")
        for n in range(200)
    ]
    with pytest.raises(ValueError, match="allow or block"):
        urls.classify_urls(pages_df, make_rule_table(spark, [("com/", "maybe")]), model)


def test_entropy(spark):
    texts = ["", "aaaa", "abab", "http://é.example/😀😀"]
    characters = sort_array(split("url", ""))
    entropy_df = pages(spark, [(0, text, None) for text in texts]).select(
        urls._entropy(characters)
    )
    distributions = [
        [count / len(text) for count in Counter(text).values()] for text in texts
    ]
    expected = [
        -sum(p * math.log2(p) for p in distribution) for distribution in distributions
    ]
    assert [row[0] for row in entropy_df.collect()] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), ([True, None], "block")]
)
def test_empty_or_single_class_labels_give_constant_verdict(spark, labels, verdict):
    training_df = create_local_dataframe(
        spark, [{"blocked": x} for x in labels], "url string, blocked boolean"
    )
    classified_df = urls.classify_urls(
        make_labelled_urls(spark, 3, 5), {}, urls.train_url_model(training_df)
    )
    assert {row.verdict for row in classified_df.collect()} == {verdict}


def test_empty_table_and_unknown_verdict(spark, model):
    assert urls.classify_urls(pages(spark, []), RULES, model).collect() == []
    with pytest.raises(ValueError, match="allow or block"):
        urls.classify_urls(pages(spark, []), {"com/": "maybe"}, model)
