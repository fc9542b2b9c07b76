import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tastemill.llm import jobs, mixing
from tests.llm.corpus import (
    documents,
    preserves_colliding_columns,
    make_edge_case_documents,
)


def poisson_pmf(k, rate):
    return math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["hot"] * 6000 + ["small"] * 1000 + [None] * 1000 + ["tiny"] * 2
    return documents(spark, ["nine char"] * len(sources), sources=sources)


def test_poisson_quantile_inverts_cdf(spark):
    cases = [
        (u, rate)
        for u in (1e-9, 0.1, 0.5, 0.9, 0.999999)
        for rate in (0.01, 1.0, 7.5, 2e3)
    ]
    df = spark.createDataFrame([*cases, (0.99, 0.0)], "u double, rate double")
    actual = df.select(mixing.poisson_quantile(col("u"), col("rate"))).collect()

    def reference_quantile(u, rate):
        cdf = accumulate(poisson_pmf(k, rate) for k in count())
        return next(k for k, probability in enumerate(cdf) if probability > u)

    assert [row[0] for row in actual] == [
        *(reference_quantile(*case) for case in cases),
        0,
    ]


def test_resampling_matches_weights_with_poisson_counts(docs, either_join):
    rates = mixing.compute_sampling_rates(
        docs, {"hot": 3, None: 4, "tiny": 1, "absent": 9}, epochs=2
    )
    rows = mixing.resample_documents(docs, rates).collect()
    expected = {"hot": 6000, None: 8000, "tiny": 2000}
    assert Counter(row.source for row in rows) == pytest.approx(expected, rel=0.06)
    copies = Counter(row.doc_id for row in rows)
    assert {(r.doc_id, r.copy) for r in rows} == {
        (d, n) for d in copies for n in range(copies[d])
    }
    histogram = Counter(copies[doc_id] for doc_id in range(6000))
    for k in range(4):
        assert histogram[k] / 6000 == pytest.approx(poisson_pmf(k, 1.0), abs=0.025)


def test_temperature_flattens_source_distribution(docs):
    shares = {
        r.source: r.share
        for r in mixing.compute_sampling_rates(docs, temperature=2).collect()
    }
    assert sum(shares.values()) == pytest.approx(1)
    assert shares["hot"] / shares[None] == pytest.approx(math.sqrt(6))


def test_global_shuffle_order_depends_only_on_seed(docs):
    rates = mixing.compute_sampling_rates(docs)
    mixed_df = mixing.resample_documents(docs, rates)
    rows = mixed_df.collect()
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert sum(row.source == "hot" for row in rows[:1000]) == pytest.approx(750, abs=60)
    assert mixing.resample_documents(docs.repartition(5), rates).collect() == rows
    assert mixing.resample_documents(docs, rates, seed=1).collect() != rows
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()


def test_resamples_edge_case_rows(spark):
    edge_case_df = make_edge_case_documents(spark).withColumn("copy", lit("mine"))
    rates = mixing.compute_sampling_rates(edge_case_df, epochs=8)
    rows = mixing.resample_documents(edge_case_df, rates, numbered=False).collect()
    assert preserves_colliding_columns(rows) and {row.copy for row in rows} == {"mine"}
    assert {(r.doc_id, r.text) for r in rows} == {
        (r.doc_id, r.text) for r in edge_case_df.collect()
    }
    duplicate_rows = (
        mixing.resample_documents(edge_case_df, rates).where("doc_id = 50").collect()
    )
    assert sum(row.copy == 0 for row in duplicate_rows) == 2
    assert len({row.shuffle_key for row in duplicate_rows}) == len(duplicate_rows)


def test_duplicate_rows_match_weights_without_partition_skew(spark):
    ids = [None if n % 2 else n for n in range(6000)]
    docs = documents(spark, ["twin"] * 6000, ids, ["varied", "repeated"] * 3000)
    rates = mixing.compute_sampling_rates(docs, {"varied": 1, "repeated": 3})
    mixed_df = mixing.resample_documents(docs, rates)
    rows = mixed_df.withColumn("task", spark_partition_id()).collect()
    expected = {"varied": 1500, "repeated": 4500}
    assert Counter(row.source for row in rows) == pytest.approx(expected, rel=0.06)
    assert max(Counter(row.task for row in rows).values()) < 1000
    assert (
        mixing.resample_documents(docs.repartition(5), rates).collect()
        == mixed_df.collect()
    )


def test_empty_input_and_invalid_weights(spark, docs):
    empty_df = documents(spark, [])
    assert (
        mixing.resample_documents(
            empty_df, mixing.compute_sampling_rates(empty_df)
        ).collect()
        == []
    )
    assert (
        mixing.resample_documents(
            docs, mixing.compute_sampling_rates(docs, {})
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="negative"):
        mixing.compute_sampling_rates(docs, {"hot": -1})


def test_job_preserves_approximate_corpus_size(spark, medium_data):
    input_chars = (
        jobs.read_table(spark, medium_data, "documents")
        .agg(F.sum("n_chars"))
        .first()[0]
    )
    output_chars = (
        jobs.mixed_documents(spark, medium_data).agg(F.sum("n_chars")).first()[0]
    )
    assert output_chars == pytest.approx(input_chars, rel=0.15)
