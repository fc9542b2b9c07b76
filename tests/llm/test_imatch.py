import math
import re
import struct
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import avg, col, lit

from tastemill.llm import imatch, jobs
from tests.llm.corpus import (
    documents,
    preserves_colliding_columns,
    make_edge_case_documents,
    prose,
    split_words,
)


def extract_terms(text):
    terms = re.findall("[A-Za-z0-9\x80-\U0010ffff]+", text or "")
    return {"".join(character.lower()[0] for character in term) for term in terms}


def reference_fingerprints(texts):
    """Compute the expected I-Match fingerprint of each text without Spark."""
    distinct_texts = {text or "" for text in texts}
    doc_freqs = Counter(term for text in distinct_texts for term in extract_terms(text))
    idf = {
        term: 1 - math.log(count, len(distinct_texts))
        for term, count in doc_freqs.items()
    }
    multipliers = [int(value) | 1 for value in np.random.PCG64(42).random_raw(32)]

    def generate_fingerprint(text):
        lexicon_terms = {
            term for term in extract_terms(text) if 0.2 <= idf[term] <= 0.8
        }
        yield from generate_signatures(lexicon_terms if len(lexicon_terms) >= 5 else ())
        yield from generate_signatures(extract_terms(text))

    def generate_signatures(terms):
        hashes = sorted(
            (xxhash.xxh64_intdigest(t, 42) for t in terms), key=lambda h: h ^ 2**63
        )
        for i, multiplier in enumerate(multipliers):
            sampled = [
                h for h in hashes if h * multiplier % 2**64 >> 32 < int(0.8**i * 2**32)
            ]
            packed = struct.pack(f"<{len(sampled)}Q", *sampled)
            yield xxhash.xxh64_hexdigest(packed, 42) if sampled else "0" * 16

    return ["".join(generate_fingerprint(text)) for text in texts]


def test_edge_case_fingerprints_match_reference(spark, either_join):
    docs = make_edge_case_documents(spark).withColumn("fingerprint", lit("replaced"))
    rows = imatch.with_fingerprints(docs, imatch.Lexicon(docs)).collect()
    assert len(rows) == docs.count() and preserves_colliding_columns(rows)
    assert [row.fingerprint for row in rows] == reference_fingerprints(
        [row.text for row in rows]
    )


def test_similarity_decreases_with_larger_edits(spark):
    texts = [prose(seed, 300) for seed in range(150)]
    lexicon = imatch.Lexicon(documents(spark, texts))

    def mutate(text, other):
        yield "noise", " ".join(reversed(split_words(text))).upper() + " ka unheardof"
        for name, prefix_len in (("slight", 290), ("third", 200), ("all", 0)):
            yield name, " ".join(
                split_words(text)[:prefix_len] + split_words(other)[prefix_len:]
            )

    rows = [
        (text, *edit)
        for text, other in zip(texts, texts[1:])
        for edit in mutate(text, other)
    ]
    rows += [(None, "blank", " "), ("unheardof", "rare", "neverseen")]
    pairs_df = spark.createDataFrame(
        rows, "text string, edit string, edited string"
    ).coalesce(2)
    pairs_df = imatch.with_fingerprints(pairs_df, lexicon)
    pairs_df = imatch.with_fingerprints(
        pairs_df, lexicon, text="edited", output="other"
    )
    similarity = imatch.fingerprint_similarity(col("fingerprint"), col("other"))
    mean_by_edit = dict(pairs_df.groupBy("edit").agg(avg(similarity)).collect())
    assert (mean_by_edit["noise"], mean_by_edit["blank"], mean_by_edit["rare"]) == (
        1,
        1,
        0,
    )
    assert (
        mean_by_edit["slight"]
        > 0.4
        > mean_by_edit["third"]
        > 0.05
        > mean_by_edit["all"]
    )


def compute_similarities(spark, lexicon, pairs):
    pairs_df = spark.createDataFrame(pairs, "text string, edited string").coalesce(2)
    pairs_df = imatch.with_fingerprints(pairs_df, lexicon)
    pairs_df = imatch.with_fingerprints(
        pairs_df, lexicon, text="edited", output="other"
    )
    scores_df = pairs_df.select(
        imatch.fingerprint_similarity(col("fingerprint"), col("other"))
    )
    return [similarity for (similarity,) in scores_df.collect()]


def test_duplicate_texts_do_not_change_lexicon(spark, either_join):
    texts = [prose(seed, 300) for seed in range(100)]
    baseline, skewed = (
        imatch.Lexicon(documents(spark, texts + texts[:1] * n)) for n in (0, 49)
    )
    assert sorted(skewed.terms.collect()) == sorted(baseline.terms.collect())


@pytest.mark.parametrize("ending", ["", " copy{}"], ids=["exact", "near"])
def test_detects_near_duplicates_in_skewed_corpus(spark, ending):
    hot = prose("hot", 400)
    texts = [prose(seed, 300) for seed in range(200)] + [
        hot + ending.format(n) for n in range(100)
    ]
    lexicon = imatch.Lexicon(documents(spark, texts))
    variants = [f"{hot} {prose(f'more {n}', 20)}" for n in range(30)]
    pairs = [(hot, text) for text in variants] + list(zip(variants, variants[1:]))
    assert min(compute_similarities(spark, lexicon, pairs)) > 0.2
    assert (
        np.mean(
            compute_similarities(spark, lexicon, [(hot, text) for text in texts[:200]])
        )
        < 0.05
    )


@pytest.mark.parametrize("texts", [[], [None], ["a lone document"]])
def test_tiny_corpus_has_empty_lexicon(spark, texts):
    docs = documents(spark, texts)
    lexicon = imatch.Lexicon(docs)
    assert lexicon.terms.count() == 0
    assert len(imatch.with_fingerprints(docs, lexicon).collect()) == len(texts)


def test_job_matches_reference_fingerprints(spark, small_data):
    rows = jobs.read_table(spark, small_data, "documents").collect()
    expected = zip(
        (row.doc_id for row in rows), reference_fingerprints([row.text for row in rows])
    )
    assert dict(jobs.document_fingerprints(spark, small_data).collect()) == dict(
        expected
    )
