"""A table that commits accepted and quarantined rows together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnull, when

from scanledger.storage.tables import PartitionedTable, Table

ACCEPTED, QUARANTINE = "accepted", "quarantine"


def with_destination(rows: DataFrame, reason: str) -> DataFrame:
    """Add ``stored_in``: accepted where the ``reason`` column is null, else quarantine."""
    return rows.withColumn(
        "stored_in", when(isnull(reason), ACCEPTED).otherwise(QUARANTINE)
    )


class ValidatedTable:
    """A table that accepts rows with a null ``reason`` column and quarantines the rest.

    Rows are partitioned by ``stored_in``. Both partitions are written in a single pass and committed
    atomically, so every row is in exactly one of them even if a job is interrupted.
    """

    def __init__(self, spark: SparkSession, path: str, reason: str) -> None:
        self._table = PartitionedTable(spark, path, "stored_in")
        self._reason = reason
        self.counts = Table(spark, f"{path}_counts")

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self._table.exists()

    def read(self) -> DataFrame:
        """Read both accepted and quarantined rows."""
        return self._table.read()

    def accepted(self) -> DataFrame:
        """Read the accepted rows."""
        return self._table.read_partitions(ACCEPTED).drop("stored_in", self._reason)

    def quarantined(self) -> DataFrame:
        """Read the quarantined rows with their rejection reason."""
        return self._table.read_partitions(QUARANTINE).drop("stored_in")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite both the accepted and the quarantined rows."""
        self._table.replace(with_destination(rows, self._reason))

    def rescreen(self, rows: DataFrame) -> None:
        """Overwrite the quarantine with ``rows`` that still have a rejection reason; append the rest as accepted."""
        self._table.replace_partitions(with_destination(rows, self._reason), QUARANTINE)

    def record_counts(self) -> None:
        """Write row counts by destination and rejection reason to the ``counts`` table."""
        self.counts.replace(
            self.read()
            .groupBy("stored_in", self._reason)
            .agg(count("*").alias("row_count"))
        )
