"""Run streaming queries that write to stored tables with exactly-once semantics."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tastemill.session import cached, apply_default_settings, is_local
from tastemill.sources.outputs import StoredTable

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# The id of the empty batch that creates a job's tables when no input has arrived yet.
_BEFORE_FIRST_BATCH = -1


@dataclass(frozen=True)
class TriggerSettings:
    """Trigger and batch size settings for a streaming query.

    With an ``interval`` such as ``"1 minute"``, the job keeps running and polls for new files at
    that interval. Without one it processes all available data and stops.
    """

    files_per_batch: int | None = None
    interval: str | None = None


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent write methods.

    After a restart, Spark replays the unfinished batch. Each table commits the batch id with its
    rows, so tables that already committed the batch are skipped. Batch ids are only unique within
    a checkpoint, so the checkpoint's ``stream_id`` is committed too.
    """

    rows: DataFrame
    id: int
    stream_id: str

    def replace(self, table: StoredTable, rows: DataFrame) -> None:
        if self.is_new_to(table):
            table.replace(rows, batch_id=self.id, stream_id=self.stream_id)

    def append(self, table: StoredTable, rows: DataFrame) -> None:
        if self.is_new_to(table):
            table.append(rows, batch_id=self.id, stream_id=self.stream_id)

    def upsert(
        self,
        table: StoredTable,
        rows: DataFrame,
        key: Sequence[str],
        deleted: Column | None = None,
    ) -> None:
        if self.is_new_to(table):
            table.upsert(rows, key, deleted, batch_id=self.id, stream_id=self.stream_id)

    def is_new_to(self, table: StoredTable) -> bool:
        """Return whether ``table`` has yet to commit this batch. Raise on a checkpoint mismatch."""
        last_batch_id = table.notes.get("batch_id")
        if last_batch_id is not None and last_batch_id > _BEFORE_FIRST_BATCH:
            if table.notes.get("stream_id", self.stream_id) != self.stream_id:
                raise RuntimeError(
                    "the stream's tables are from another checkpoint; was it lost?"
                )
            if last_batch_id > self.id > _BEFORE_FIRST_BATCH:
                raise RuntimeError(
                    "the checkpoint is behind the stream's tables; was it restored?"
                )
        return last_batch_id is None or last_batch_id < self.id


def create_tick_stream(spark: SparkSession) -> DataFrame:
    """Create a stream with one batch per trigger, to poll sources a file stream cannot monitor."""
    return spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    checkpoint: str,
    pace: TriggerSettings,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch of ``stream``, resuming from ``checkpoint``."""
    spark = stream.sparkSession
    has_run = False
    stream_id: Future[str] = Future()

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        nonlocal has_run
        has_run = True
        # Spark 4.1 cannot cache the batch of a sort-based aggregate unless a column is added.
        with cached(rows.withColumn("_batch", lit(batch_id))) as cached_rows:
            # Materialize the batch so Spark commits its state store, even if no table is written.
            cached_rows.count()
            process_batch(
                MicroBatch(cached_rows.drop("_batch"), batch_id, stream_id.result())
            )

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    with _state_defaults(spark):
        query = writer.start(checkpointLocation=checkpoint)
    stream_id.set_result(str(query.id))
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not has_run:
        process_batch(
            MicroBatch(
                spark.createDataFrame([], stream.schema),
                _BEFORE_FIRST_BATCH,
                str(query.id),
            )
        )


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs; a query copies them at startup."""
    applied_keys = apply_default_settings(spark, _STATE_SETTINGS)
    if is_local(spark):
        num_cores = spark.sparkContext.defaultParallelism
        applied_keys += apply_default_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_cores)}
        )
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
