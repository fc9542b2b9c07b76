"""Co-locate each user's rows by hash-partitioning users into blocks.

Shuffling narrow numeric rows is dominated by per-row overhead. Each task therefore compresses its
rows for a block into one binary chunk, and Spark shuffles, groups and joins the chunks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, lit, pmod, struct, xxhash64

from tastemill.operators.arrays import Batches, as_numpy, runs

# Blocks shrink from the maximum size to give each core several, but not below the minimum.
MAX_BLOCK_ROWS = 500_000
MIN_BLOCK_ROWS = 5000
_BLOCKS_PER_CORE = 8
_BLOCKS_PER_TASK = 16

# A task compresses and flushes its buffered rows once they reach this many bytes.
MAX_HELD_BYTES = 24_000_000


@dataclass(frozen=True)
class UserBlocks:
    """Partitioning scheme: the number of user hash blocks and of tasks that process them."""

    count: int
    num_tasks: int

    @classmethod
    def for_rows(cls, spark: SparkSession, num_rows: int) -> "UserBlocks":
        cores = spark.sparkContext.defaultParallelism
        blocks_for_parallelism = min(
            num_rows // MIN_BLOCK_ROWS, cores * _BLOCKS_PER_CORE
        )
        count = max(math.ceil(num_rows / MAX_BLOCK_ROWS), blocks_for_parallelism, 1)
        return cls(
            count, min(count, cores * math.ceil(count / _BLOCKS_PER_TASK / cores))
        )

    @property
    def capacity(self) -> int:
        """Maximum row count of a table that can be grouped into these blocks."""
        return self.count * MAX_BLOCK_ROWS

    def gather(self, rows: DataFrame, name: str) -> DataFrame:
        """Return one row per ``block``, with its compressed chunks in the column ``name``.

        ``rows`` must contain ``user_id`` and other numeric columns, have no nulls, and not be
        heavily skewed toward any one user.
        """
        block = pmod(xxhash64("user_id"), lit(self.count)).cast("int")
        chunks = rows.withColumn("block", block).mapInArrow(
            _pack_batches, "block int, size int, data binary"
        )
        grouped = chunks.repartition(self.num_tasks, "block").groupBy("block")
        return grouped.agg(collect_list(struct("size", "data")).alias(name))


def to_record_dtype(rows: DataFrame) -> np.dtype:
    """Convert the DataFrame's schema to the NumPy structured dtype used to unpack its rows."""
    numpy_types = {
        "bigint": "<i8",
        "int": "<i4",
        "float": "<f4",
        "double": "<f8",
        "boolean": "?",
    }
    return np.dtype(
        [(name, numpy_types[spark_type]) for name, spark_type in rows.dtypes]
    )


def iter_blocks(
    batches: Batches, types: dict[str, np.dtype]
) -> Iterator[dict[str, np.ndarray]]:
    """Yield one dict per block, mapping each column in ``types`` to its unpacked records."""
    for batch in batches:
        for row in range(batch.num_rows):
            yield {
                name: _unpack_records(batch[name][row], dtype)
                for name, dtype in types.items()
            }


def _unpack_records(chunks: pa.ListScalar, kind: np.dtype) -> np.ndarray:
    byte_planes = [np.empty((kind.itemsize, 0), np.uint8)]
    for chunk in chunks.as_py() or []:
        data = pa.decompress(chunk["data"], chunk["size"], "zstd")
        byte_planes.append(np.frombuffer(data, np.uint8).reshape(kind.itemsize, -1))
    return np.concatenate(byte_planes, axis=1).T.ravel().view(kind)


def _pack_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= MAX_HELD_BYTES:
            yield _pack_records(pa.Table.from_batches(buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _pack_records(pa.Table.from_batches(buffer))


def _pack_records(rows: pa.Table) -> pa.RecordBatch:
    """Compress rows into one chunk per block, byte-transposing records for better compression."""
    blocks = as_numpy(rows["block"])
    values = rows.drop_columns("block")
    order = np.argsort(blocks.astype(np.min_scalar_type(blocks.max())), kind="stable")
    records = np.rec.fromarrays([as_numpy(column) for column in values.columns])
    record_bytes = np.frombuffer(records, np.uint8).reshape(len(records), -1)
    starts, sizes = runs(blocks[order])
    chunks = [
        pa.compress(record_bytes.take(indices, axis=0).T.ravel(), "zstd", asbytes=True)
        for indices in np.split(order, starts[1:])
    ]
    sizes = (sizes * record_bytes.shape[1]).astype(np.int32)
    return pa.record_batch(
        {"block": blocks[order[starts]], "size": sizes, "data": chunks}
    )
