"""Test that every job recomputes the same rows after losing shuffle output and cached blocks."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, sign

from tastemill.llm.__main__ import JOBS
from tests.llm.corpus import documents, make_junk_text, pages, prose


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    """Write tables with duplicate texts and rows to check deterministic tie-breaking on retry."""
    data_dir = tmp_path_factory.mktemp("corpus")
    ids = [*range(60), *[7] * 30]
    docs = documents(
        spark, [prose(n % 40) if n % 4 else make_junk_text(n) for n in ids], ids
    )
    rows = [
        (n, f"http://{n % 2}.example/{n}", f"<div>menu</div>{prose(n % 40)}")
        for n in ids
    ]
    tables = {
        "documents": docs,
        "labels": docs.select("doc_id", sign(col("doc_id") % 4).alias("quality")),
        "pages": pages(spark, rows),
        "url_labels": pages(spark, rows).withColumn("blocked", col("page_id") % 2 == 0),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def lose_shuffle_files_and_cached_blocks(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_recomputes_same_rows_after_executor_loss(spark, data, job):
    result_df = job(spark, data)
    expected = Counter(map(repr, result_df.collect()))
    lose_shuffle_files_and_cached_blocks(spark)
    assert expected and Counter(map(repr, result_df.collect())) == expected
