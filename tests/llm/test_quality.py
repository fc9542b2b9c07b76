from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tastemill.llm import jobs, quality
from tastemill.session import create_local_dataframe
from tests.llm.corpus import (
    documents,
    make_junk_text,
    preserves_colliding_columns,
    make_edge_case_documents,
    prose,
    split_words,
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeat_indices = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeat_indices),
    }


def assert_matches_quality_rules(row):
    expected = reference_counts(row.text)
    assert {name: row[name] for name in expected} == expected
    assert row.base_failed == (
        row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
    )
    assert row.kept == (not row.base_failed and row.probability >= 0.5)
    assert row.kept == (row.tier != "rejected")


def make_mixed_texts(seeds):
    return [
        prose(n, 20 + n % 90) if n % 4 else make_junk_text(n, 20 + n % 90)
        for n in seeds
    ]


def labels(spark, pairs):
    rows = [{"doc_id": doc_id, "quality": label} for doc_id, label in pairs]
    return create_local_dataframe(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def training(spark):
    label_rows = [(n, int(n % 4 > 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (0, 1),
        (9999, 0),
    ]
    return documents(spark, make_mixed_texts(range(400))), labels(spark, label_rows)


@pytest.fixture(scope="module")
def model(training):
    return quality.train_quality_model(*training, max_examples=200)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("ab é|\n\t\r", max_size=80) | st.text(), min_size=1))
def test_metrics_do_not_depend_on_batching(model, texts):
    rows = quality._compute_metrics(model, 5, pa.array(texts)).to_pylist()
    single_row_result = quality._compute_metrics(
        model, 5, pa.array(texts[-1:])
    ).to_pylist()
    assert rows[-1:] == single_row_result
    assert all(
        reference_counts(text).items() <= row.items() for text, row in zip(texts, rows)
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("ab é \n", max_size=80), min_size=1, max_size=3),
    st.integers(1, 12),
)
def test_metrics_do_not_depend_on_chunk_size(model, texts, chunk_size):
    batch = pa.array([f"{text} {prose(text, 6)} {text}" for text in texts] + texts)
    expected = quality._compute_metrics(model, 5, batch)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality, "NGRAMS_AT_ONCE", chunk_size)
        patch.setattr(quality, "WINDOWS_AT_ONCE", chunk_size)
        assert quality._compute_metrics(model, 5, batch) == expected


def test_filter_drops_held_out_junk_and_keeps_prose(spark, model):
    seeds = list(range(1000, 1300))
    filtered_df = quality.filter_by_quality(
        documents(spark, make_mixed_texts(seeds), seeds), model
    )
    assert {row.doc_id for row in filtered_df.collect()} == {n for n in seeds if n % 4}


def test_probabilities_are_calibrated_under_noisy_labels():
    noisy_labels = (np.arange(1200) % 4 > 0) ^ (
        np.random.default_rng(0).random(1200) < 0.2
    )
    noisy_model = quality._fit(
        pa.array(make_mixed_texts(range(1200))), noisy_labels, penalty=1.0
    )
    metrics = quality._compute_metrics(
        noisy_model, 5, pa.array(make_mixed_texts(range(2000, 2400)))
    )
    probabilities = metrics.field("probability").to_numpy()
    is_prose = np.arange(400) % 4 > 0
    assert probabilities[is_prose].mean() == pytest.approx(0.8, abs=0.06)
    assert probabilities[~is_prose].mean() == pytest.approx(0.2, abs=0.08)


def test_model_does_not_depend_on_partitioning(training, model):
    docs, labels_df = (df.repartition(5) for df in training)
    retrained_model = quality.train_quality_model(docs, labels_df, max_examples=200)
    assert np.array_equal(retrained_model.weights, model.weights)


def test_scores_and_filters_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark).withColumn("kept", lit("mine"))
    rows = quality.score_quality(docs, model).collect()
    assert len(rows) == docs.count() and preserves_colliding_columns(rows)
    for row in rows:
        assert_matches_quality_rules(row)
    filtered_df = quality.filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert [(r.doc_id, r.kept) for r in filtered_df.collect()] == [
        (doc_id, "mine") for doc_id in (11, 50, 50, 51, 51, None)
    ]


def test_falls_back_to_heuristics_without_labels(spark):
    neutral_model = quality.train_quality_model(documents(spark, []), labels(spark, []))
    rows = quality.score_quality(
        documents(spark, [prose(0), "short"]), neutral_model
    ).collect()
    assert [(row.probability, row.kept) for row in rows] == [(0.5, True), (0.5, False)]
    assert quality.score_quality(documents(spark, []), neutral_model).collect() == []


def test_job_matches_quality_rules(spark, small_data):
    texts_df = jobs.read_table(spark, small_data, "documents").select("doc_id", "text")
    rows = jobs.quality_report(spark, small_data).join(texts_df, "doc_id").collect()
    assert len(rows) == texts_df.count()
    for row in rows:
        assert_matches_quality_rules(row)
