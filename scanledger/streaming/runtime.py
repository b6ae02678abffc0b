"""Helpers for running streaming queries with exactly-once table writes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import DataStreamWriter

from scanledger.storage.tables import MicroBatch
from scanledger.storage.workspace import temporary_copy

# State is unbounded without watermarks, so keep it on disk in RocksDB. Explicit session settings take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Prevents streams started from different threads from unsetting each other's session settings.
_STREAM_START_LOCK = Lock()


def run_stream(
    stream_df: DataFrame,
    checkpoint_dir: str,
    apply_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> None:
    """Call ``apply_batch`` with the new or updated rows and the ID of each micro-batch.

    After a restart, Spark replays the last batch with the same ID. Pass that ID to the table writes
    to make the replay idempotent.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing runs the stateful operators once and in full, even on replay. It also moves the rows to
        # the caller's session: AQE is disabled in the streaming session, and joins need it to handle skew.
        with temporary_copy(spark, batch_df) as materialized_df:
            apply_batch(materialized_df, MicroBatch(batch_id))

    run_writer(
        spark,
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        checkpoint_dir,
        interval,
    )


def run_writer(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None,
) -> None:
    """Process all available input and return, or run indefinitely if a trigger ``interval`` is given."""
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _STREAM_START_LOCK, _default_settings(spark, _STATE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_stream(stream_df: DataFrame, key_col: str) -> DataFrame:
    """Deduplicate the stream on ``key_col``, no matter how late a duplicate arrives.

    Streaming deduplication has no map-side step and would shuffle all duplicates of a hot key to a single task,
    so duplicates are first dropped within each Arrow batch. Only the key column is sent to Python.
    """

    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(keys, value_set=keys), np.arange(len(keys)))

    is_first_udf = arrow_udf(is_first_in_batch, "boolean").asNondeterministic()
    return stream_df.filter(is_first_udf(key_col)).dropDuplicates([key_col])


@contextmanager
def _default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
