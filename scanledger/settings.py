"""Tuning settings read from the Spark session config. They affect execution plans but never results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden with ``--conf <key>=<value>``."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Approximate hot key threshold: keys with fewer rows are never split across tasks.
HOT_KEY_ROWS = Setting("spark.scanledger.hotKeyRows", 25_000)

# Target rows per task when sorting and deduplicating within keys.
TASK_ROWS = Setting("spark.scanledger.taskRows", 400_000)

# Maximum measured size of a DataFrame that may be broadcast.
BROADCAST_BYTES = Setting("spark.scanledger.broadcastBytes", 64 * 1024**2)

# Maximum input size per micro-batch. A stream processes a larger backlog over several batches.
BATCH_BYTES = Setting("spark.scanledger.maxBytesPerTrigger", 256 * 1024**3)

# Operations that run in passes to save disk space process more per pass while the shuffle stays below this size.
PASS_BYTES = Setting("spark.scanledger.passBytes", 64 * 1024**2)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
