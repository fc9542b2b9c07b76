"""Secret detection using three fixed regexes, plus a conditional random field for what they miss."""

import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from tastemill.llm import crf
from tastemill.llm.batches import (
    RaggedArray,
    make_batched_udf,
    concat_ranges,
    is_utf8_char_start,
)
from tastemill.llm.columns import sanitize_text, with_struct_fields
from tastemill.llm.fitting import bounded_sample, collect_texts
from tastemill.llm.secret_examples import Example, generate_synthetic_examples
from tastemill.llm.secret_features import FEATURE_BITS, TokenBatch

Span = tuple[str, int, int]

# Maps each kind to (regex, capture group holding the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
TAGGED = "tagged"
PLACEHOLDER = "[SECRET]"

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def train_secret_tagger(
    labelled: DataFrame, *, max_examples: int = 5000, max_example_bytes: int = 1_000_000
) -> crf.Crf:
    """Fit the tagger on rows of ``text`` and ``spans`` (structs of ``start`` and ``end``).

    Training uses a hash-based sample of whole texts, capped by ``max_examples`` and
    ``max_example_bytes``. Null texts and null spans are treated as empty. A tagger trained on no
    examples detects nothing.
    """
    examples = labelled.select(sanitize_text("text").alias("text"), "spans")
    sample = collect_texts(
        bounded_sample(examples, max_examples), max_example_bytes
    ).to_pylist()
    return _fit(
        (row["text"], [(span["start"], span["end"]) for span in row["spans"] or []])
        for row in sample
    )


def bootstrap_secret_tagger(
    docs: DataFrame,
    *,
    text: str = "text",
    max_documents: int = 500,
    max_document_bytes: int = 2_000_000,
    num_examples: int = 2000,
    seed: int = 42,
) -> crf.Crf:
    """Fit the tagger without labels by injecting synthetic secrets into corpus passages.

    Passages come from a hash-based sample of documents, capped by ``max_documents`` and
    ``max_document_bytes``. Existing regex matches in them are also labelled as secrets. An empty
    corpus still produces a tagger.
    """
    texts = docs.select(sanitize_text(text).alias("text"))
    sample = collect_texts(bounded_sample(texts, max_documents), max_document_bytes)
    examples = generate_synthetic_examples(
        sample["text"].to_pylist(), num_examples, seed
    )
    return _fit(
        (passage, spans + _find_preexisting_secrets(passage, spans))
        for passage, spans in examples
    )


def find_secrets(
    docs: DataFrame,
    tagger: crf.Crf,
    text: str = "text",
    output: str = "secrets",
    *,
    whole_matches: bool = False,
) -> DataFrame:
    """Scan each full text and add ``output``, an array of (``kind``, ``start``, ``end``) structs.

    Offsets are in code points and ``end`` is exclusive. Each kind in ``PATTERNS`` yields its
    leftmost non-overlapping matches, though different kinds may overlap. The tagger adds spans of
    kind ``tagged`` unless a regex span covers them. Spans are sorted by start, then by kind
    (``PATTERNS`` order, ``tagged`` last). Null or empty texts have no spans, duplicate rows get
    identical spans, empty input gives empty output, and an existing ``output`` column is replaced.

    An assignment's span covers only its value. With ``whole_matches`` it starts at the keyword.
    """
    kernel = partial(_scan_batch, tagger, whole_matches)
    scan_udf = make_batched_udf(
        kernel, "array<struct<kind:string,start:long,end:long>>"
    )
    return with_struct_fields(docs, struct(scan_udf(sanitize_text(text)).alias(output)))


def redact_secrets(
    docs: DataFrame, tagger: crf.Crf, text: str = "text", placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each span from :func:`find_secrets` with ``placeholder``, merging overlapping spans.

    Texts without secrets (including nulls) and all other columns are unchanged.
    """
    redacted = make_batched_udf(partial(_redact_batch, tagger, placeholder), "string")(
        sanitize_text(text)
    )
    return with_struct_fields(docs, struct(coalesce(redacted, col(text)).alias(text)))


def find_pattern_spans(text: str, whole_matches: bool = False) -> Iterator[Span]:
    for kind, (pattern, group, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[group]) >= min_length:
                yield kind, *match.span(0 if whole_matches else group)


def _scan_batch(tagger: crf.Crf, whole_matches: bool, texts: pa.Array) -> pa.Array:
    return pa.array(_find_all_spans(tagger, texts, whole_matches), _SPANS_TYPE)


def _redact_batch(tagger: crf.Crf, placeholder: str, texts: pa.Array) -> pa.Array:
    """Return the redacted texts, with null where there is nothing to redact."""
    results = []
    for row, spans in enumerate(_find_all_spans(tagger, texts)):
        text = texts[row].as_py() if spans else ""
        segments = []
        cursor = 0
        for _, start, end in spans:
            if start >= cursor:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        results.append(placeholder.join([*segments, text[cursor:]]) if spans else None)
    return pa.array(results, pa.string())


def _find_all_spans(
    tagger: crf.Crf, texts: pa.Array, whole_matches: bool = False
) -> list[list[Span]]:
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    combined_pattern = "|".join(f"(?:{pattern})" for pattern, _, _ in PATTERNS.values())
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, combined_pattern)
    ).tolist():
        spans_by_row[row] += find_pattern_spans(texts[row].as_py(), whole_matches)
    for row, start, end in _find_tagger_spans(tagger, texts):
        spans_by_row[row].append((TAGGED, start, end))
    return [
        list(_drop_covered_tagger_spans(sorted(spans, key=lambda span: span[1])))
        for spans in spans_by_row
    ]


def _drop_covered_tagger_spans(spans: Iterable[Span]) -> Iterator[Span]:
    max_end = 0
    for kind, start, end in spans:
        if kind != TAGGED or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)


def _find_tagger_spans(
    tagger: crf.Crf, texts: pa.Array
) -> Iterator[tuple[int, int, int]]:
    """Run Viterbi decoding on each line and return (row, start, end) for every tagged span."""
    batch = TokenBatch(texts)
    scores = sum(
        tagger.weights.take(feature_ids, axis=0) for feature_ids in batch.features()
    )
    tags = crf.viterbi(scores, tagger.transitions, batch.line_ends)
    is_secret = tags != crf.OUTSIDE
    is_continuation = (tags == crf.INSIDE) & np.roll(is_secret, 1)
    starts = batch.tokens.starts[is_secret & ~is_continuation]
    ends = batch.tokens.ends[is_secret & ~np.roll(is_continuation, -1)]
    text_bytes = batch.tokens.texts
    rows = np.searchsorted(text_bytes.bounds, starts, "right") - 1
    text_offsets, starts, ends = _to_code_point_offsets(
        text_bytes, np.array([text_bytes.bounds[rows], starts, ends])
    )
    return zip(
        rows.tolist(), (starts - text_offsets).tolist(), (ends - text_offsets).tolist()
    )


def _to_code_point_offsets(
    text_bytes: RaggedArray, byte_offsets: np.ndarray
) -> np.ndarray:
    continuation_offsets = np.flatnonzero(~is_utf8_char_start(text_bytes.values))
    return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)


def _find_preexisting_secrets(
    text: str, synthetic_spans: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Return the regex spans that do not overlap any synthetic secret."""
    return [
        (start, end)
        for _, start, end in find_pattern_spans(text)
        if not any(
            start < other_end and other_start < end
            for other_start, other_end in synthetic_spans
        )
    ]


def _fit(examples: Iterable[Example]) -> crf.Crf:
    examples = list(examples) or [("", [])]
    batch = TokenBatch(pa.array([text for text, _ in examples], pa.string()))
    text_bytes = batch.tokens.texts
    text_offsets = _to_code_point_offsets(text_bytes, text_bytes.bounds)
    spans = [
        text_offsets[row] + np.array(span)
        for row, example in enumerate(examples)
        for span in example[1]
    ]
    starts, ends = np.reshape(spans, (-1, 2)).T
    first_tokens = np.searchsorted(
        _to_code_point_offsets(text_bytes, batch.tokens.ends), starts, "right"
    )
    token_counts = (
        np.searchsorted(_to_code_point_offsets(text_bytes, batch.tokens.starts), ends)
        - first_tokens
    )
    tags = np.full(len(batch.line_ends), crf.OUTSIDE)
    tags[concat_ranges(first_tokens, token_counts.clip(0))] = crf.INSIDE
    tags[first_tokens[token_counts > 0]] = crf.BEGIN
    return crf.fit(
        np.array(list(batch.features())), tags, batch.line_ends, 1 << FEATURE_BITS
    )
