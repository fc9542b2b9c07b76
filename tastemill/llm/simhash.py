"""SimHash near-deduplication: group documents by the Hamming distance between fingerprints."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, xxhash64

from tastemill.llm.batches import (
    WORD_BYTES,
    RaggedArray,
    TokenSpans,
    make_batched_udf,
    lengths_to_offsets,
    hash_slices,
    split_with_overlap,
)
from tastemill.llm.columns import LookupTable, apply_corpus_defaults, sanitize_text
from tastemill.llm.components import connected_components
from tastemill.llm.hamming import find_hamming_edges
from tastemill.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Per-byte lookup tables: the normalized byte (A-Z lowercased, whitespace as a space) and the bits.
_NORMALIZED_BYTES = np.where(
    WORD_BYTES, np.frombuffer(bytes(range(256)).lower(), np.uint8), ord(" ")
)
_BITS = np.arange(256)[:, None] >> np.arange(8) & 1


def simhash(text: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of a text column as a signed long.

    Text is split on ASCII whitespace and A-Z is lowercased. Each shingle of ``shingle_words`` words
    (or all words of a shorter text) is joined with spaces and hashed with XXH64. A bit is set if it
    is set in more than half of the hashes, so ties give 0. Null, empty and blank texts have
    fingerprint 0. Very long texts are processed in chunks, which does not affect the result.
    """
    return make_batched_udf(partial(_compute_fingerprints, shingle_words), "long")(
        sanitize_text(text)
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` for each input row.

    Fingerprints are connected when their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Texts without words have
    fingerprint 0 and are matched like any other. Each row is grouped by its own text, so duplicate
    rows get identical results. ``component_id`` is null only if every id in the group is null.
    Empty input gives empty output, and no other input columns are read.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance, doc_id, text)
    component_id = col("first.doc_id").alias("component_id")
    return grouped.select("doc_id", "fingerprint", component_id, "group_size")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group of :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with ties broken by text hash. If both are equal, the
    choice is arbitrary.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance, doc_id, text)
    is_canonical = (col("identity") == col("first.identity")).alias("stays")
    decisions = grouped.where(col("group_size") > 1).groupBy(
        col("identity").alias("key"), is_canonical
    )
    decisions = materialize(decisions.count())
    keyed = docs.select(
        struct("*").alias("row"), _row_hash(doc_id, text).alias("identity")
    )
    duplicate_keys = decisions.where(~col("stays") | (col("count") > 1))
    joined = LookupTable(duplicate_keys, 5).attach(keyed, col("identity"), "fate")
    deduplicated = joined.where(col("fate").isNull())
    if not duplicate_keys.where("stays").isEmpty():
        deduplicated = deduplicated.union(
            joined.where("fate.stays").dropDuplicates(["identity"])
        )
    return deduplicated.select("row.*")


def _row_hash(doc_id: str, text: str) -> Column:
    """Return a 128-bit hash that identifies a row by its id and text."""
    return struct(xxhash64(text).alias("text"), xxhash64(doc_id).alias("id"))


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, doc_id: str, text: str
) -> DataFrame:
    """Return each row's id, hash and fingerprint, with its group's size and canonical ``first`` row."""
    apply_corpus_defaults(docs.sparkSession)
    fingerprints = materialize(
        docs.select(
            col(doc_id).alias("doc_id"),
            _row_hash(doc_id, text).alias("identity"),
            simhash(text, shingle_words).alias("fingerprint"),
        )
    )
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "identity")
    # Collapse identical fingerprints before the Hamming search and connected components.
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("size")
        )
    )
    roots = connected_components(
        find_hamming_edges(distinct.select("fingerprint"), max_distance)
    )
    root_lookup = LookupTable(roots.withColumnRenamed("node", "key"))

    def with_root(df: DataFrame) -> DataFrame:
        df = root_lookup.attach(df, col("fingerprint"), "link")
        return df.withColumn("root", coalesce("link.root", "fingerprint"))

    duplicates = with_root(distinct).where(col("link").isNotNull() | (col("size") > 1))
    groups = duplicates.groupBy(col("root").alias("key")).agg(
        F.min("first").alias("first"), F.sum("size").alias("size")
    )
    return (
        LookupTable(groups, 10)
        .attach(with_root(fingerprints), col("root"), "group")
        .withColumn("first", coalesce("group.first", sort_key))
        .withColumn("group_size", coalesce("group.size", lit(1)))
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    votes = sum(
        _count_bit_votes(shingle_words, chunk)
        for chunk in split_with_overlap(texts, shingle_words)
    )
    return pa.array(
        np.packbits(votes > 0, axis=1, bitorder="little").view("<i8").ravel()
    )


def _count_bit_votes(shingle_words: int, texts: pa.Array) -> np.ndarray:
    """For each text and bit, count the shingle hashes with the bit set minus those without it."""
    hashes = _shingle_hashes(TokenSpans.runs(texts), shingle_words)
    bin_offsets = hashes.owners() * 256
    bit_counts = [
        np.bincount(
            bin_offsets + (hashes.values >> shift & 255), minlength=len(texts) * 256
        )
        .reshape(-1, 256)
        .dot(_BITS)
        for shift in range(0, 64, 8)
    ]
    return 2 * np.hstack(bit_counts) - hashes.lengths[:, None]


def _shingle_hashes(words: TokenSpans, shingle_words: int) -> RaggedArray:
    """Hash each shingle as a contiguous slice of a buffer with one space after every word."""
    keep_mask = WORD_BYTES.take(words.texts.values)
    keep_mask[words.ends] = True
    normalized = _NORMALIZED_BYTES.take(words.texts.values[keep_mask])
    offsets = lengths_to_offsets(words.ends - words.starts + 1)
    word_indices = RaggedArray(np.arange(len(words.starts)), words.bounds)
    text_indices = word_indices.owners()
    text_start = word_indices.bounds[text_indices]
    text_end = word_indices.bounds[text_indices + 1]
    starts = word_indices.where(
        (word_indices.values + shingle_words <= text_end)
        | (word_indices.values == text_start)
    )
    ends = np.minimum(starts.values + shingle_words, text_end[starts.values])
    return RaggedArray(
        hash_slices(normalized, offsets[starts.values], offsets[ends] - 1),
        starts.bounds,
    )
