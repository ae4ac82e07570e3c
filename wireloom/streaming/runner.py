"""Run streaming queries with exactly-once micro-batch writes."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wireloom.runtime import get_parallelism, scratch_scope
from wireloom.sources.tables import Table

# With no watermark to drop late rows, state is unbounded. Keep it on disk with changelog checkpoints.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_stream_start_lock = threading.Lock()


def _get_state_partition_count(spark: SparkSession) -> int:
    """Return the number of state store partitions for a new stream.

    The count is fixed for the stream's lifetime, and each partition adds overhead to every batch.
    """
    if spark.sparkContext.master.startswith("local"):
        return get_parallelism(spark)
    return max(get_parallelism(spark), int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))


@contextmanager
def _apply_stream_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply stream startup config. The user's state store settings take precedence."""
    with _stream_start_lock:
        original_conf = {
            name: spark.conf.get(name, None)
            for name in (*_STATE_STORE_CONF, _SHUFFLE_PARTITIONS_KEY)
        }
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, _get_state_partition_count(spark))
        for name, value in _STATE_STORE_CONF.items():
            spark.conf.set(name, original_conf[name] or value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def start_stream(
    df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    checkpoint_path: str,
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``write_batch(batch_df, tag)`` per micro-batch. A replayed batch reuses its tag.

    With a trigger ``interval`` such as ``"1 minute"`` the stream keeps running; without one it
    processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            write_batch(batch_df, f"batch-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
    )
    with _apply_stream_conf(df.sparkSession):
        return writer.start()


def stream_to_table(
    df: DataFrame, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Write a stream to ``table``, upserting if the table has a key and appending otherwise."""
    write, output_mode = (
        (table.upsert, "update") if table.key else (table.append, "append")
    )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        if table.holds(tag):
            # The batch is already written, but Spark commits its state only if it is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            write(batch_df, tag)

    return start_stream(df, write_batch, f"{table.path}/_stream", output_mode, interval)


def await_streams(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, the others are stopped."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
