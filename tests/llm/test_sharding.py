import zlib
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tastemill.llm import jobs, sharding
from tests.llm.corpus import (
    documents,
    preserves_colliding_columns,
    make_edge_case_documents,
)


def assert_balanced_shard_boundaries(rows, num_shards):
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    ids = [-1 if row.doc_id is None else row.doc_id for row in rows]
    assert ids == sorted(ids)
    total_size = sum(row.size for row in rows)
    rows_per_shard = Counter()
    for row, end_offset in zip(rows, accumulate(row.size for row in rows)):
        assert row.size == len((row.text or "").encode()) + 1
        assert row.shard == (2 * end_offset - row.size) * num_shards // (2 * total_size)
        assert row.slot == rows_per_shard[row.shard]
        rows_per_shard[row.shard] += 1


def test_assigns_shards_to_edge_case_rows(spark, either_join):
    docs = make_edge_case_documents(spark).withColumn("shard", lit("replaced"))
    rows = sharding.assign_shards(docs, 5).collect()
    assert len(rows) == docs.count() and preserves_colliding_columns(rows)
    assert_balanced_shard_boundaries(rows, 5)


def test_balances_skewed_ids_and_texts_without_python_udfs(spark, many_partitions):
    texts = ["copy" if n % 3 == 1 else "é" * (n % 17) + str(n) for n in range(6000)]
    docs = documents(spark, texts, [None if n % 3 == 0 else n for n in range(6000)])
    sharded_df = sharding.assign_shards(docs, 7).withColumn(
        "task", spark_partition_id()
    )
    rows = sharded_df.collect()
    assert_balanced_shard_boundaries(rows, 7)
    assert max(Counter(row.task for row in rows).values()) < 1500
    assert "Python" not in sharded_df._jdf.queryExecution().executedPlan().toString()


def test_duplicate_rows_do_not_skew_partitions(spark, many_partitions):
    texts = ["twin" if n % 2 else f"{n:04}" for n in range(6000)]
    docs = documents(spark, texts, [77 if n % 2 else n for n in range(6000)])
    rows = (
        sharding.assign_shards(docs, 7)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert len(rows) == 6000
    assert_balanced_shard_boundaries(rows, 7)
    assert max(Counter(row.task for row in rows).values()) < 1500


def test_accepts_empty_input_and_rejects_zero_shards(spark, tmp_path):
    empty_df = sharding.assign_shards(documents(spark, []), 3)
    assert sharding.write_shards(empty_df, str(tmp_path / "shards")).collect() == []
    with pytest.raises(ValueError, match="at least one"):
        sharding.assign_shards(empty_df, 0)


def test_job_writes_each_shard_in_slot_order(spark, small_data, tmp_path):
    texts_df = jobs.read_table(spark, small_data, "documents").select("doc_id", "text")
    manifest_df = jobs.sharded_documents(spark, small_data, str(tmp_path / "shards"))
    rows = manifest_df.join(texts_df, "doc_id").collect()
    assert len(rows) == texts_df.count()
    assert_balanced_shard_boundaries(rows, 8)
    assert all(row.text_crc32 == zlib.crc32(row.text.encode()) for row in rows)
    for shard in range(8):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(sum(row.shard == shard for row in rows)))
