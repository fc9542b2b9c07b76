"""Quality filtering with length and repetition heuristics and a calibrated n-gram classifier."""

from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, when

from tastemill.llm.batches import (
    SLICE_LENGTH,
    RaggedArray,
    TokenSpans,
    make_batched_udf,
    build_byte_mask,
    slice_by_budget,
    struct_array,
)
from tastemill.llm.columns import unique_column_name, sanitize_text, with_struct_fields
from tastemill.llm.fitting import bounded_sample, collect_texts, minimize

Counts = TypeVar("Counts", Column, np.ndarray)
# Distinct keys in ascending order, and their counts.
NgramCounts = tuple[np.ndarray, np.ndarray]

BUCKET_BITS = 18
WORD_NGRAMS = (1, 2)
CHARACTER_NGRAMS = (2, 3, 4)
CALIBRATION_FOLDS = 3

# Approximate chunk sizes for processing the n-grams and word windows of very long texts.
NGRAMS_AT_ONCE = 1_600_000
WINDOWS_AT_ONCE = 400_000

_SYMBOL_BYTES = build_byte_mask(rb"[#*$%&|<>]")
_WORD_CHARACTER_STARTS = build_byte_mask(rb"[^\x20\x09-\x0D\x80-\xBF]")
_MULTIPLIER = np.uint32(0x9E3779B1)
_MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "probability double"
)


@dataclass(frozen=True)
class QualityRules:
    """Fixed thresholds for document quality checks."""

    min_words: int = 10
    window_words: int = 5
    max_repeat_percent: int = 20
    min_probability: float = 0.5
    high_probability: float = 0.9

    def fail(self, num_words: Counts, repeated: Counts) -> Counts:
        """Return whether a document has too few words or too high a share of repeated words."""
        return (num_words < self.min_words) | (
            100 * repeated > self.max_repeat_percent * num_words
        )


@dataclass(frozen=True)
class QualityModel:
    """A weight for each hash bucket and an intercept, scaled to give calibrated log-odds."""

    weights: np.ndarray
    intercept: float


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = 2000,
    max_example_bytes: int = 6_000_000,
    penalty: float = 0.02,
) -> QualityModel:
    """Fit logistic regression on hashed word and character n-grams, then calibrate it.

    ``labels`` marks documents as good (1) or bad (0). Null labels and ids are ignored, and
    conflicting labels resolve to bad. Training uses a hash-based sample of untruncated texts,
    bounded by ``max_examples`` and ``max_example_bytes``. Texts that fail the heuristics in
    ``rules`` are excluded: they are rejected regardless of score, and would bias the model against
    all short texts.

    Platt scaling is fitted on out-of-fold scores. If either class has fewer than two examples, or
    those scores are not predictive, every text gets the smoothed share of good examples (0.5 for an
    empty sample).
    """
    labels_df = (
        labels.select(
            col(doc_id).alias("id"), (col(label).cast("int") > 0).alias("good")
        )
        .dropna()
        .groupBy("id")
        .agg(F.min("good").alias("good"))
    )
    sampled_labels_df = broadcast(bounded_sample(labels_df, max_examples))
    texts_df = docs.select(col(doc_id).alias("id"), sanitize_text(text).alias("text"))
    examples_df = texts_df.join(sampled_labels_df, "id").select("text", "good")
    sample = collect_texts(
        bounded_sample(examples_df, max_examples, max_examples), max_example_bytes
    )
    words, _ = TokenSpans.runs(sample["text"].combine_chunks()).numbered()
    sample = sample.filter(
        ~rules.fail(
            words.lengths, _count_repeated_ngram_words(words, rules.window_words)
        )
    )
    return _fit(sample["text"].combine_chunks(), sample["good"].to_numpy(), penalty)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    rules: QualityRules = QualityRules(),
    text: str = "text",
) -> DataFrame:
    """Add each document's quality metrics and filter result. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars``: the number of words and of code points in them.
    - ``n_symbols``: the number of characters among ``#*$%&|<>``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by a word window that occurs more than once.
    - ``base_failed``: whether there are too few words or too many of them are repeated.
    - ``probability``: the probability that the document is good.
    - ``kept``: whether ``probability`` meets the threshold and ``base_failed`` is false.
    - ``tier``: ``high``, ``fair`` or ``rejected``.

    A null or empty text has no words and so fails. Long texts are not truncated, duplicate rows get
    identical results, empty input gives empty output, and columns with these names are replaced.
    """
    metrics_udf = make_batched_udf(
        partial(_compute_metrics, model, rules.window_words), _MEASURES
    )
    base_failed = rules.fail(col("n_words"), col("n_repeat_words"))
    probability = col("probability")
    passed = ~base_failed & (probability >= rules.min_probability)
    tier = when(~passed, "rejected").when(probability >= rules.high_probability, "high")
    result_columns = {
        "base_failed": base_failed,
        "kept": passed,
        "tier": tier.otherwise("fair"),
    }
    return with_struct_fields(docs, metrics_udf(sanitize_text(text))).withColumns(
        result_columns
    )


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    rules: QualityRules = QualityRules(),
    text: str = "text",
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as ``kept``, with their original columns."""
    row_col = unique_column_name(docs, "row")
    # The struct must come last; see columns.with_generator_column for the reason.
    packed_df = docs.select(col(text).alias("text"), struct("*").alias(row_col))
    return score_quality(packed_df, model, rules).where("kept").select(f"{row_col}.*")


def _compute_metrics(
    model: QualityModel, window_words: int, texts: pa.Array
) -> pa.Array:
    tokens = TokenSpans.runs(texts)
    text_bytes, (words, vocabulary) = tokens.texts, tokens.numbered()
    buckets, feature_values = _extract_features(text_bytes, words, vocabulary)
    log_odds = (
        buckets.sums(model.weights.take(buckets.values) * feature_values)
        + model.intercept
    )
    return struct_array(
        n_words=words.lengths,
        word_chars=text_bytes.sums(_WORD_CHARACTER_STARTS.take(text_bytes.values)),
        n_symbols=text_bytes.sums(_SYMBOL_BYTES.take(text_bytes.values)),
        n_dup_lines=_count_duplicate_lines(tokens),
        n_repeat_words=_count_repeated_ngram_words(words, window_words),
        probability=_sigmoid(log_odds),
    )


def _count_duplicate_lines(words: TokenSpans) -> np.ndarray:
    ends = np.flatnonzero(words.texts.values == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_words = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
    lines, _ = TokenSpans(words.texts, starts[has_words], ends[has_words]).numbered()
    distinct_keys = np.unique(lines.owners() << 32 | lines.values)
    return lines.lengths - np.bincount(distinct_keys >> 32, minlength=len(lines))


def _count_repeated_ngram_words(words: RaggedArray, size: int) -> np.ndarray:
    row_ids = words.owners(np.int32)
    starts = np.flatnonzero(np.arange(len(row_ids)) + size <= words.bounds[1:][row_ids])
    # Identical windows share their first and last words, so they fall in the same chunk.
    num_chunks = len(starts) // WINDOWS_AT_ONCE + 1
    chunk_ids = (words.values[starts] + words.values[starts + size - 1]) % num_chunks
    is_repeated = np.zeros(len(row_ids), bool)
    for chunk_id in range(num_chunks):
        window_starts = starts[chunk_ids == chunk_id]
        windows = np.column_stack(
            [
                row_ids[window_starts],
                *(words.values[window_starts + n] for n in range(size)),
            ]
        )
        duplicate_starts = window_starts[_is_duplicate_row(windows)]
        for offset in range(size):
            is_repeated[duplicate_starts + offset] = True
    return words.sums(is_repeated)


def _is_duplicate_row(matrix: np.ndarray) -> np.ndarray:
    offsets = np.arange(len(matrix) + 1) * matrix.itemsize * matrix.shape[1]
    row_bytes = RaggedArray(matrix.ravel().view(np.uint8), offsets)
    codes = row_bytes.to_binary().dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes] > 1


def _extract_features(
    text_bytes: RaggedArray, words: RaggedArray, vocabulary: pa.Array
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's n-gram hash buckets and the square roots of their relative frequencies."""
    word_hashes = RaggedArray.of_texts(vocabulary).hashes().astype(np.uint32)
    hashed_words = RaggedArray(word_hashes[words.values], words.bounds)
    characters = text_bytes.code_points()

    def count_ngrams(start: int) -> NgramCounts:
        keys = _ngram_keys(hashed_words, WORD_NGRAMS, start)
        keys += _ngram_keys(characters, CHARACTER_NGRAMS, start)
        return np.unique(np.concatenate(keys), return_counts=True)

    distinct_keys, counts = reduce(
        _merge_counts,
        map(count_ngrams, range(0, len(characters.values), NGRAMS_AT_ONCE)),
    )
    offsets = np.searchsorted(
        distinct_keys, np.arange(len(text_bytes) + 1, dtype=np.uint32) << BUCKET_BITS
    )
    buckets = RaggedArray(
        (distinct_keys & (1 << BUCKET_BITS) - 1).astype(np.int32), offsets
    )
    totals = np.repeat(buckets.sums(counts), buckets.lengths)
    return buckets, np.sqrt(counts / totals, dtype=np.float32)


def _merge_counts(one: NgramCounts, other: NgramCounts) -> NgramCounts:
    merged_keys = np.union1d(one[0], other[0])
    merged_counts = np.zeros(len(merged_keys), np.int64)
    for keys, counts in (one, other):
        merged_counts[np.searchsorted(merged_keys, keys)] += counts
    return merged_keys, merged_counts


def _ngram_keys(
    symbols: RaggedArray, sizes: tuple[int, ...], start: int
) -> list[np.ndarray]:
    """Return ``row << BUCKET_BITS | bucket`` keys per n-gram size for the chunk at ``start``."""
    values = symbols.values[start : start + NGRAMS_AT_ONCE + max(sizes) - 1]
    chunk = RaggedArray(values, (symbols.bounds - start).clip(0, len(values)))
    rows = chunk.owners(np.uint32) << BUCKET_BITS
    hashes = np.ones(len(rows) + 1, np.uint32)
    keys = []
    for size in range(1, max(sizes) + 1):
        hashes = ((hashes ^ hashes >> 15)[:-1] + values[size - 1 :]) * _MULTIPLIER
        if size in sizes:
            start_rows = rows[: len(hashes)]
            is_valid = start_rows == rows[size - 1 :]
            is_valid[NGRAMS_AT_ONCE:] = False
            keys.append((start_rows | hashes >> 32 - BUCKET_BITS)[is_valid])
    return keys


def _fit(texts: pa.Array, good: np.ndarray, penalty: float) -> QualityModel:
    num_good = int(good.sum())
    num_bad = int(len(good) - good.sum())
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    prior = QualityModel(weights, float(np.log((num_good + 1) / (num_bad + 1))))
    if min(num_good, num_bad) < 2:
        return prior
    # Stratify folds round-robin within each class, so every training split contains both classes.
    fold_ids = np.where(good, np.cumsum(good), np.cumsum(~good)) % CALIBRATION_FOLDS
    folds = [
        _build_training_blocks(texts.filter(fold_ids == n), good[fold_ids == n])
        for n in range(CALIBRATION_FOLDS)
    ]
    calibration_blocks = []
    for fold in folds:
        train_blocks = [
            block for other in folds if other is not fold for block in other
        ]
        params = _fit_logistic_regression(train_blocks, len(weights), penalty)
        for block in fold:
            size = len(block.targets)
            soft_targets = np.where(
                block.targets, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2)
            )
            score_feature = RaggedArray(np.zeros(size, np.int32), np.arange(size + 1))
            calibration_blocks.append(
                _TrainingBlock(score_feature, block.scores(params), soft_targets)
            )
    slope, intercept = _fit_logistic_regression(calibration_blocks, 1, 0.0)
    if slope <= 0:
        return prior
    params = slope * _fit_logistic_regression(
        [block for fold in folds for block in fold], len(weights), penalty
    )
    return QualityModel(params[:-1].astype(np.float32), float(params[-1] + intercept))


class _TrainingBlock(NamedTuple):
    """A batch of sparse feature rows and their targets, kept small to limit memory use."""

    features: RaggedArray
    amounts: np.ndarray
    targets: np.ndarray

    def scores(self, params: np.ndarray) -> np.ndarray:
        return (
            self.features.sums(params.take(self.features.values) * self.amounts)
            + params[-1]
        )


def _build_training_blocks(texts: pa.Array, good: np.ndarray) -> list[_TrainingBlock]:
    blocks = []
    for rows in slice_by_budget(RaggedArray.of_texts(texts).lengths, SLICE_LENGTH // 4):
        tokens = TokenSpans.runs(texts[rows])
        blocks.append(
            _TrainingBlock(
                *_extract_features(tokens.texts, *tokens.numbered()), good[rows]
            )
        )
    return blocks


def _fit_logistic_regression(
    blocks: list[_TrainingBlock], num_features: int, penalty: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression and return the weights followed by the intercept."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss = penalty / 2 * np.sum(params[:-1] ** 2)
        gradient = np.append(penalty * params[:-1], 0)
        for block in blocks:
            scores = block.scores(params)
            loss += np.sum(np.logaddexp(0, scores) - block.targets * scores)
            errors = _sigmoid(scores) - block.targets
            gradient_terms = np.repeat(errors, block.features.lengths) * block.amounts
            np.add.at(gradient, block.features.values, gradient_terms)
            gradient[-1] += errors.sum()
        return loss, gradient

    return minimize(
        objective, np.zeros(num_features + 1), iterations=30, tolerance=1e-3
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
