import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import batches, hamming, jobs, simhash
from tastemill.llm.components import connected_components
from tastemill.session import create_local_dataframe
from tests.llm.corpus import (
    documents,
    preserves_colliding_columns,
    make_edge_case_documents,
    prose,
    split_words,
)


def fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def brute_force_components(fingerprints, max_distance=4):
    """Return the lowest index in each fingerprint's connected component, comparing all pairs."""
    values = np.array([fp % 2**64 for fp in fingerprints], np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while not np.array_equal(
        updated := np.where(adjacency, labels, len(values)).min(axis=1), labels
    ):
        labels = updated
    return labels.tolist()


def clustered_fingerprints():
    """Generate chains of nearby fingerprints and a dense cluster differing only in its low bits."""
    rng, fingerprints = random.Random(0), set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 5)))
            fingerprints.add(value)
    fingerprints |= {value ^ rng.getrandbits(20) for _ in range(250)}
    return sorted(fp - 2**63 for fp in fingerprints)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text("aAbÉé \t\n", max_size=30) | st.text(), min_size=1))
def test_fingerprints_match_reference(texts):
    actual = simhash._compute_fingerprints(4, pa.array(texts)).to_pylist()
    assert [fp % 2**64 for fp in actual] == list(map(fingerprint, texts))


@settings(max_examples=200, deadline=None)
@given(st.text("aAbÉé \t\n\x1f\xa0", max_size=120), st.integers(1, 20))
def test_fingerprint_is_independent_of_slice_length(text, slice_length):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(batches, "SLICE_LENGTH", slice_length)
        for full_text in (text, f"{text} {prose(text, 9)}{text}"):
            actual = simhash._compute_fingerprints(4, pa.array([full_text]))[0].as_py()
            assert actual % 2**64 == fingerprint(full_text)


def test_slices_overlap_by_shingle_size_minus_one(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_LENGTH", 3)
    parts = batches.split_with_overlap(pa.array(["a b c d e f g "]), 3)
    assert [part[0].as_py() for part in parts] == ["a b c d", " c d e f", " e f g "]


@pytest.mark.parametrize(
    ("num_segments", "max_distance"), [(2, 4), (3, 4), (None, 4), (4, 3)]
)
def test_hamming_components_match_brute_force(
    spark, monkeypatch, num_segments, max_distance
):
    monkeypatch.setattr(hamming, "CELL_SIZE", 40)
    fingerprints = clustered_fingerprints()
    fingerprints_df = create_local_dataframe(
        spark, [{"fingerprint": fp} for fp in fingerprints], "fingerprint long"
    )
    edges_df = hamming.find_hamming_edges(fingerprints_df, max_distance, num_segments)
    roots = dict(connected_components(edges_df).collect())
    expected = [
        fingerprints[root_index]
        for root_index in brute_force_components(fingerprints, max_distance)
    ]
    assert [roots.get(fp, fp) for fp in fingerprints] == expected


def test_dense_cluster_has_bounded_edge_count(spark):
    cluster_df = spark.range(2048).toDF("fingerprint")
    assert hamming.find_hamming_edges(cluster_df, 4).count() < 10 * 2048


def test_connected_components_on_chain_and_star_graphs(spark, either_join):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(100, 400)),
        (7, 7),
        (999, 100),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert roots == {
        **dict.fromkeys(chain, 0),
        **dict.fromkeys([*range(100, 400), 999], 100),
    }


def test_groups_and_deduplicates_edge_case_documents(spark, either_join):
    docs_df = make_edge_case_documents(spark)
    groups = simhash.near_duplicate_groups(docs_df).collect()
    expected = [
        (row.doc_id, fingerprint(row.text), row.doc_id if split_words(row.text) else 0)
        for row in docs_df.collect()
    ]
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    deduplicated = simhash.drop_near_duplicates(docs_df).collect()
    assert preserves_colliding_columns(deduplicated)
    expected_ids = [0, *range(3, 12), 50, 51, 51, None]
    assert sorted((row.doc_id for row in deduplicated), key=str) == sorted(
        expected_ids, key=str
    )


def test_keeps_one_document_per_group_when_ids_tie(spark):
    text = prose(0, 3000)
    texts = [
        text,
        text.replace("ka", "KA"),
        text + " more",
        text + " else",
        prose(1, 3000),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        documents(spark, texts, [None, 9, 4, 4, 7])
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [4, 7]


def test_empty_table(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicate_report_matches_brute_force(spark, medium_data):
    docs = jobs.read_table(spark, medium_data, "documents").orderBy("doc_id").collect()
    fingerprints = [fingerprint(row.text) for row in docs]
    expected = [
        (row.doc_id, f"{fp:016x}", docs[root_index].doc_id)
        for row, fp, root_index in zip(
            docs, fingerprints, brute_force_components(fingerprints)
        )
    ]
    actual = jobs.near_duplicate_report(spark, medium_data).collect()
    assert sorted(row[:3] for row in actual) == expected
