"""I-Match fingerprints: hashes of a document's terms with mid-range document frequency.

Based on Chowdhury et al., "Collection Statistics for Fast Duplicate Document Detection" (2002), and
Kolcz, Chowdhury and Alspector, "Improved Robustness of Signature-Based Near-Replica Detection via
Lexicon Randomization" (2004). A signature hashes the document's sorted distinct terms within one
subset of the lexicon. The first subset is the full lexicon and the rest are random samples of
decreasing size, so the more two texts differ, the fewer signatures they share.

Lexicon coverage can be very low for short or unusual texts, or for texts with so many
near-duplicates that their terms become common. Each text therefore gets a second set of
signatures, computed over subsets of all terms.

Terms are lowercased runs of ASCII letters, digits and non-ASCII characters.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode_outer,
    greatest,
    length,
    lit,
    md5,
    rint,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    try_divide,
    unhex,
    when,
)

from tastemill.functions.barriers import evaluate_once
from tastemill.llm.batches import (
    SLICE_LENGTH,
    RaggedArray,
    TokenSpans,
    make_batched_udf,
    build_byte_mask,
    slice_by_budget,
)
from tastemill.llm.columns import (
    LookupTable,
    apply_corpus_defaults,
    unpack_row,
    sanitize_text,
    with_struct_fields,
)
from tastemill.operators.joins import fits_broadcast, splittable
from tastemill.session import materialize

_TERM_BYTES = build_byte_mask(rb"[A-Za-z0-9\x80-\xFF]")
_HEX_DIGITS = 16


@dataclass(frozen=True)
class SubsetSettings:
    """Term sampling settings. Subset ``k`` includes each term with probability ``shrink ** k``.

    A text with fewer than ``min_terms`` lexicon terms gets only the all-terms signatures, to avoid
    false matches between short or unusual texts.
    """

    count: int = 32
    shrink: float = 0.8
    min_terms: int = 5
    seed: int = 42


class Lexicon:
    """The hashed corpus terms whose normalized inverse document frequency (IDF) is within ``band``.

    ``band`` is an inclusive range of ``log(N / frequency) / log(N)``, computed over the ``N``
    distinct texts so that duplicates do not inflate document frequency. Null text is treated as
    empty. A corpus with fewer than two distinct texts has an empty lexicon. Texts are shuffled
    only if there are too many duplicate-text digests to broadcast.
    """

    def __init__(
        self,
        docs: DataFrame,
        band: tuple[float, float] = (0.2, 0.8),
        text: str = "text",
    ):
        apply_corpus_defaults(docs.sparkSession)
        texts = docs.select(sanitize_text(text).alias("text"))
        key = unhex(md5("text"))
        distinct = materialize(
            texts.groupBy(key.alias("key")).agg(F.count("*").alias("copies"))
        )
        num_texts = distinct.count()
        joined = LookupTable(distinct.where(col("copies") > 1), 4).attach(
            texts, key, "repeated"
        )
        # The weights of duplicates sum to 1, so each text counts once without a dedup shuffle.
        weight = 1 / coalesce("repeated.copies", lit(1))
        weighted = joined.select("text", weight.alias("weight"))
        partial_counts = weighted.mapInArrow(_term_counts, "term long, docs double")
        doc_freqs = partial_counts.groupBy("term").agg(
            rint(F.sum("docs")).alias("docs")
        )
        min_docs, max_docs = (num_texts ** (1 - idf) for idf in reversed(band))
        in_band = col("docs").between(
            min_docs * (1 - 1e-12), max_docs * (1 + 1e-12)
        ) & lit(num_texts > 1)
        self.terms = materialize(doc_freqs.where(in_band).select("term"))
        can_broadcast = fits_broadcast(self.terms.count(), 1)
        self.sorted_terms = (
            np.sort(self.terms.toArrow()["term"]) if can_broadcast else None
        )


def with_fingerprints(
    docs: DataFrame,
    lexicon: Lexicon,
    subsets: SubsetSettings = SubsetSettings(),
    *,
    text: str = "text",
    output: str = "fingerprint",
) -> DataFrame:
    """Add fingerprint column ``output``: 16 hex digits per subset, all zero if no term is in it.

    The first half covers the text's lexicon terms and the second half covers all its terms.
    Texts with the same term set have equal fingerprints, and null text is treated as empty. Long
    texts are not truncated, empty input gives empty output, and an existing ``output`` column is
    overwritten. No shuffle is needed unless the lexicon is too large to broadcast.
    """
    if lexicon.sorted_terms is not None:
        fingerprint_udf = make_batched_udf(
            partial(_fingerprint_texts, lexicon.sorted_terms, subsets), "string"
        )
        return with_struct_fields(
            docs, struct(fingerprint_udf(sanitize_text(text)).alias(output))
        )
    keyed = docs.select(struct("*").alias("row"), md5(sanitize_text(text)).alias("key"))
    terms = explode_outer(
        make_batched_udf(_term_lists, "array<long>")(sanitize_text(text))
    ).alias("term")
    lexicon_terms = splittable(lexicon.terms.withColumn("listed", lit(True)))
    doc_terms = (
        docs.select(md5(sanitize_text(text)).alias("key"), terms)
        .join(lexicon_terms, "term", "left")
        .groupBy("key")
        .agg(sort_array(collect_set(struct("term", "listed"))).alias("entries"))
    )
    fingerprint_udf = make_batched_udf(
        partial(_fingerprint_term_lists, subsets), "string"
    )
    non_null_entries = F.filter("entries", lambda entry: entry["term"].isNotNull())
    fingerprints = splittable(
        doc_terms.select(
            "key", evaluate_once(fingerprint_udf(non_null_entries)).alias("signed")
        )
    )
    return unpack_row(keyed.join(fingerprints, "key"), docs, **{output: col("signed")})


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures in the higher-scoring half of the fingerprints.

    Signatures that are empty on both sides are ignored, and identical fingerprints score 1. A match
    on any of the first few signatures of a half is the classic near-duplicate criterion.
    """
    # Cast to binary for random access; a string is scanned from the start for every substring.
    left, right, empty = left.cast("binary"), right.cast("binary"), b"0" * _HEX_DIGITS
    half_length = shiftright(length(left), 1)

    def score_half(offset: Column) -> Column:
        positions = sequence(offset + 1, offset + half_length, lit(_HEX_DIGITS))

        def count_where(predicate: Callable[[Column, Column], Column]) -> Column:
            def matches_at(pos: Column) -> Column:
                return predicate(
                    *(substring(side, pos, _HEX_DIGITS) for side in (left, right))
                )

            return size(F.filter(positions, matches_at))

        num_matching = count_where(lambda a, b: (a == b) & (a != empty))
        num_non_empty = count_where(lambda a, b: (a != empty) | (b != empty))
        return try_divide(num_matching, num_non_empty)

    return when(left == right, 1.0).otherwise(
        greatest(score_half(lit(0)), score_half(half_length))
    )


def _distinct_terms(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct terms as ascending indices, and the sorted hashes they index."""
    tokens, vocabulary = TokenSpans.runs(texts, _TERM_BYTES).numbered()
    lowercased = RaggedArray.of_texts(pc.utf8_lower(vocabulary))
    hashes, ranks = np.unique(lowercased.hashes(), return_inverse=True)
    pairs = np.sort(tokens.owners() << 32 | ranks[tokens.values])
    distinct = RaggedArray(pairs & 0xFFFFFFFF, tokens.bounds).where(
        np.diff(pairs, prepend=-1) != 0
    )
    return distinct, hashes


def _term_lists(texts: pa.Array) -> pa.Array:
    terms, hashes = _distinct_terms(texts)
    return RaggedArray(hashes[terms.values], terms.bounds).to_lists()


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial weighted document frequencies for the terms in each batch."""
    for batch in batches:
        texts = batch["text"]
        weights = batch["weight"].to_numpy()
        for chunk in slice_by_budget(pc.binary_length(texts).to_numpy(), SLICE_LENGTH):
            terms, hashes = _distinct_terms(texts[chunk])
            doc_freqs = np.bincount(
                terms.values, np.repeat(weights[chunk], terms.lengths)
            )
            yield pa.record_batch(
                {"term": hashes, "docs": pa.array(doc_freqs, pa.float64())}
            )


def _fingerprint_texts(
    lexicon: np.ndarray, subsets: SubsetSettings, texts: pa.Array
) -> pa.Array:
    terms, hashes = _distinct_terms(texts)
    in_lexicon = np.searchsorted(lexicon, hashes) < np.searchsorted(
        lexicon, hashes, "right"
    )
    return _compute_signatures(terms, hashes, in_lexicon[terms.values], subsets)


def _fingerprint_term_lists(subsets: SubsetSettings, lists: pa.Array) -> pa.Array:
    entries = lists.flatten()
    offsets = lists.offsets.to_numpy()
    hashes, ranks = np.unique(entries.field("term").to_numpy(), return_inverse=True)
    in_lexicon = np.asarray(entries.field("listed").is_valid())
    return _compute_signatures(
        RaggedArray(ranks, offsets - offsets[0]), hashes, in_lexicon, subsets
    )


def _compute_signatures(
    terms: RaggedArray,
    hashes: np.ndarray,
    in_lexicon: np.ndarray,
    subsets: SubsetSettings,
) -> pa.Array:
    has_min_terms = terms.sums(in_lexicon) >= subsets.min_terms
    term_sets = terms.where(in_lexicon & np.repeat(has_min_terms, terms.lengths)), terms
    # Rehash the terms for each subset by multiplying by a random odd number.
    multipliers = np.random.PCG64(subsets.seed).random_raw(subsets.count) | 1
    signatures = np.zeros((len(terms), len(term_sets), subsets.count), ">i8")
    for k, multiplier in enumerate(multipliers):
        in_subset = hashes.view(np.uint64) * multiplier >> 32 < int(
            subsets.shrink**k * 2**32
        )
        for half, term_set in enumerate(term_sets):
            sampled = term_set.where(in_subset[term_set.values])
            digests = RaggedArray(
                hashes[sampled.values].astype("<i8"), sampled.bounds
            ).hashes()
            signatures[:, half, k] = np.where(sampled.lengths > 0, digests, 0)
    return pa.array([row.tobytes().hex() for row in signatures], pa.string())
