"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import crf, jobs, secret_scan
from tastemill.llm.secret_examples import generate_synthetic_examples
from tastemill.session import create_local_dataframe
from tests.llm.corpus import (
    documents,
    preserves_colliding_columns,
    make_edge_case_documents,
    prose,
)

FRAGMENTS = (
    "token Api_Key PASSWD ſecret toKen = : ' AKIA AB12CD 0123456789abcdef é".split()
)
ACCESS_KEY = "AKIA" + "MADEUP0123456789"
SERVICE_KEY = "ghp_" + "x7Kq2LmN9pRs4TuV6wYz1AbC3dEf5GhJ8kLm"


def reference_pattern_scan(text, assign_group=2):
    """Find secret spans using unoptimised versions of the fixed regex patterns."""
    pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = re.finditer(pattern, text, re.ASCII | re.IGNORECASE)
    spans = [("assign", *m.span(assign_group), 8) for m in matches if len(m[2]) >= 8]
    spans += [("access", *m.span(), 16) for m in re.finditer("AKIA[A-Z0-9]+", text)]
    spans += [("hex", *m.span(), 32) for m in re.finditer("[0-9a-f]+", text)]
    valid_spans = [
        (kind, start, end)
        for kind, start, end, min_len in spans
        if end - start >= min_len
    ]
    return sorted(valid_spans, key=lambda span: span[1])


def enumerate_path_scores(emissions, transitions, outside_mask):
    """Score every allowed tag sequence, assuming an OUTSIDE tag before and after it."""
    allowed_tags = [
        [crf.OUTSIDE] if masked else range(crf.NUM_TAGS) for masked in outside_mask
    ]
    return {
        tags: emissions[range(len(tags)), tags].sum()
        + transitions[(0, *tags), (*tags, 0)].sum()
        for tags in product(*allowed_tags)
    }


@pytest.fixture(scope="module")
def tagger(spark):
    return secret_scan.bootstrap_secret_tagger(
        documents(spark, list(map(prose, range(200))))
    )


@pytest.mark.parametrize("seed", range(40))
def test_viterbi_finds_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=(7, 3)) + [seed % 4, 0, 0]
    transitions = rng.normal(size=(3, 3))
    outside_mask = rng.random(7) < 0.25
    scores = enumerate_path_scores(emissions, transitions, outside_mask)
    assert tuple(crf.viterbi(emissions, transitions, outside_mask)) == max(
        scores, key=scores.get
    )


def test_fit_maximises_regularised_likelihood():
    rng = np.random.default_rng(0)
    features = rng.integers(4, size=(2, 6))
    tags = np.array([0, 1, 2, 0, 1, 0])
    outside_mask = np.arange(6) == 3
    model = crf.fit(features, tags, outside_mask, 4, penalty=0.5)

    def loss(params):
        scores = enumerate_path_scores(
            params[3:][features].sum(axis=0), params[:3], outside_mask
        )
        log_partition = np.logaddexp.reduce(list(scores.values()))
        return log_partition - scores[tuple(tags)] + 0.25 * np.sum(params**2)

    fitted_params = np.vstack([model.transitions, model.weights])
    deltas = 0.03 * np.eye(fitted_params.size).reshape(-1, *fitted_params.shape)
    assert all(
        loss(fitted_params) < loss(fitted_params + delta)
        for delta in [*deltas, *-deltas]
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, " ", "\n"])).map("".join), min_size=1
    )
)
def test_spans_include_all_pattern_matches_and_do_not_depend_on_batching(tagger, texts):
    batch_spans = secret_scan._find_all_spans(tagger, pa.array(texts))
    for text, spans in zip(texts, batch_spans):
        assert [
            span for span in spans if span[0] != "tagged"
        ] == reference_pattern_scan(text)
    assert secret_scan._find_all_spans(tagger, pa.array(texts[-1:])) == batch_spans[-1:]


def test_tagger_finds_held_out_secrets(tagger):
    examples = list(
        generate_synthetic_examples(list(map(prose, range(300, 400))), 800, seed=7)
    )
    actual = set(
        secret_scan._find_tagger_spans(tagger, pa.array([text for text, _ in examples]))
    )
    expected = {
        (index, *span) for index, (_, spans) in enumerate(examples) for span in spans
    }
    assert len(actual & expected) >= 0.95 * max(len(actual), len(expected))


def test_spans_use_code_point_offsets_and_include_tagger_only_matches(spark, tagger):
    text = f'é😀 token = "{"ab12" * 10}" ka {SERVICE_KEY} lo\npwd: Xk29!mQ7pL\n{ACCESS_KEY} mi'
    spans = secret_scan.find_secrets(documents(spark, [text]), tagger).first().secrets
    assert [(span.kind, text[span.start : span.end]) for span in spans] == [
        ("assign", "ab12" * 10),
        ("hex", "ab12" * 10),
        ("tagged", SERVICE_KEY),
        ("tagged", "Xk29!mQ7pL"),
        ("access", ACCESS_KEY),
    ]
    redacted = secret_scan.redact_secrets(
        documents(spark, [text]), tagger, placeholder="#"
    ).first()
    assert redacted.text == 'é😀 token = "#" ka # lo\npwd: #\n# mi'


def test_finds_secret_at_end_of_long_text(spark, tagger):
    text = f"{prose(0, 200_000)} {SERVICE_KEY}"
    spans = secret_scan.find_secrets(documents(spark, [text]), tagger).first().secrets
    assert spans == [("tagged", len(text) - len(SERVICE_KEY), len(text))]


def test_edge_case_rows_without_secrets_are_unchanged(spark, tagger):
    docs = make_edge_case_documents(spark)
    assert secret_scan.redact_secrets(docs, tagger).collect() == docs.collect()
    rows = secret_scan.find_secrets(docs, tagger).collect()
    assert preserves_colliding_columns(rows) and all(row.secrets == [] for row in rows)


def test_tagger_learns_from_labelled_spans(spark):
    schema = "text string, spans array<struct<start:long,end:long>>"
    examples = [
        {
            "text": f"é pin {1000 + 7 * n} and room {2000 + n}",
            "spans": [{"start": 6, "end": 10}],
        }
        for n in range(50)
    ]
    tagger = secret_scan.train_secret_tagger(
        create_local_dataframe(spark, [*examples, {}], schema)
    )
    docs = documents(spark, ["a pin 9876 and room 5432"])
    assert secret_scan.find_secrets(docs, tagger).first().secrets == [("tagged", 6, 10)]
    untrained_tagger = secret_scan.train_secret_tagger(
        create_local_dataframe(spark, [], schema)
    )
    assert secret_scan.find_secrets(docs, untrained_tagger).first().secrets == []


def test_empty_input(spark):
    empty_df = documents(spark, [])
    tagger = secret_scan.bootstrap_secret_tagger(empty_df, num_examples=50)
    assert secret_scan.find_secrets(empty_df, tagger).collect() == []


def test_job_reports_pattern_span_counts_and_hashes(spark, medium_data):
    texts_df = jobs.read_table(spark, medium_data, "documents").select("doc_id", "text")
    rows = jobs.secret_report(spark, medium_data).join(texts_df, "doc_id").collect()
    for row in rows:
        spans = reference_pattern_scan(row.text, assign_group=0)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert row.spans == serialised_spans or row.n_tagged
    assert any(row.n_assign for row in rows) and sum(row.n_tagged for row in rows) <= 2


def test_job_starts_assignment_spans_at_keyword(spark, tmp_path):
    expected = {
        f"é😀 Token = '{'ab12' * 8}'": (1, 0, 1, "assign:3:44,hex:12:44"),
        f"\0apikey:{ACCESS_KEY}": (1, 1, 0, "assign:1:28,access:8:28"),
        "password = 1234567": (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    documents(spark, list(expected)).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(jobs.secret_report(spark, str(tmp_path)).collect())
    for row, (*counts, serialised_spans) in zip(rows, expected.values(), strict=True):
        assert [row.n_assign, row.n_access, row.n_hex] == counts
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
