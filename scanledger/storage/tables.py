"""Parquet output tables with atomic commits.

An interrupted in-place overwrite leaves a Parquet directory empty or partially written. Each write therefore goes
to a new directory, ``<table>/data/write_id=<id>``, and becomes visible only through a small commit file,
``<table>/commits/<version>.json``, that lists the table's active directories and applied batches.
Readers use the latest commit, so older ones can be expired. This module never deletes data, and each table
supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    month,
    pmod,
    struct,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from scanledger.operators.joins import prefilter_by_id_list
from scanledger.storage.files import Folder

Batch = int | str

DELETED = "is_deleted"
_WRITE_ID = "write_id"
_KEY_PARTITION = "key_partition"
_KEY_BUCKETS = 16
# Tier for initial loads and full overwrites. It holds most of the rows and is excluded from tiered compaction.
_BULK_TIER = 9


class MicroBatch(int):
    """A streaming micro-batch ID. Spark only replays the latest batch, so tables need not track earlier IDs."""


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the table while this one was writing."""


@dataclass(frozen=True)
class Commit:
    """Metadata for a table snapshot; version 0 is the table before its first write."""

    version: int = 0
    schema: str | None = None
    folders: list[str] = field(default_factory=list)
    batches: list[Batch] = field(default_factory=list)
    key: list[str] = field(default_factory=list)


class Table:
    """A table that supports atomic overwrites and appends.

    Writes with a ``batch`` ID are idempotent, so replaying a batch is a no-op.
    With a ``schema`` (DDL), reading before the first write returns an empty DataFrame.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.key: list[str] = []
        self._declared_schema = schema
        self._commits = Folder(spark, f"{path}/commits")
        self._seen_version = 0

    def last_commit(self) -> Commit:
        """Return the latest commit, listing the commit files only if the cached version is missing or stale."""
        name = _commit_name(self._seen_version)
        if not self._commits.has(name) or self._commits.has(
            _commit_name(self._seen_version + 1)
        ):
            name = self._commits.last_name("[0-9]*.json")
        commit = (
            Commit(**json.loads(self._commits.read_text(name))) if name else Commit()
        )
        self._seen_version = commit.version
        return commit

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.last_commit().version > 0

    def applied_batches(self) -> list[Batch]:
        """Return the applied batch IDs, oldest first."""
        return self.last_commit().batches

    def read(self) -> DataFrame:
        """Read the current snapshot; later writes do not affect the returned DataFrame."""
        commit = self.last_commit()
        return self._scan(commit, commit.folders).drop(_WRITE_ID)

    def replace(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table with ``df``."""
        if batch not in self.applied_batches():
            self.commit(self.stage(df, batch))

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append ``df`` to the table."""
        base = self.last_commit()
        if batch not in base.batches:
            self.commit(
                self._write(
                    base, df, base.folders, batch, 0 if base.version else _BULK_TIER
                )
            )

    def stage(self, df: DataFrame, batch: Batch | None = None) -> Commit:
        """Stage a full overwrite, which is not visible to readers until it is passed to ``commit``."""
        return self._write(self.last_commit(), df, [], batch, _BULK_TIER)

    def commit(self, commit: Commit) -> None:
        """Publish a staged write; raise ``ConcurrentWriteError`` if the table has changed since it was staged."""
        try:
            self._commits.create_text(
                _commit_name(commit.version), json.dumps(asdict(commit))
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} was changed by another job; run this one again"
            ) from error
        self._seen_version = commit.version

    def fold(self, fan_in: int = 16) -> None:
        """Run tiered compaction, merging ``fan_in`` or more same-tier directories of a partition into the next tier.

        Both the directory count per partition and write amplification are logarithmic in the number of writes.
        """
        for tier in range(_BULK_TIER):
            base = self.last_commit()
            dir_counts = Counter(
                _parse_partition_value(path)
                for path in base.folders
                if _parse_tier(path) == tier
            )
            dirs_to_compact = {
                path
                for path in base.folders
                if _parse_tier(path) <= tier
                and dir_counts[_parse_partition_value(path)] >= fan_in
            }
            if not dirs_to_compact:
                return
            retained_dirs = [
                path for path in base.folders if path not in dirs_to_compact
            ]
            self.commit(
                self._write(
                    base,
                    self._merged(self._scan(base, sorted(dirs_to_compact))),
                    retained_dirs,
                    None,
                    tier + 1,
                )
            )

    def unused_folders(self) -> list[str]:
        """List superseded, expired or uncommitted data directories for cleanup by the storage retention policy."""
        data_dir = f"{self.path}/data"
        active_dirs = set(self.last_commit().folders)
        partitioned_dirs = {path.split("/")[0] for path in active_dirs} - active_dirs
        all_dirs = [
            name
            for name in Folder(self.spark, data_dir).names()
            if name not in partitioned_dirs
        ]
        all_dirs += [
            f"{name}/{part}"
            for name in partitioned_dirs
            for part in Folder(self.spark, f"{data_dir}/{name}").names()
        ]
        return sorted(
            f"{data_dir}/{path}" for path in all_dirs if path not in active_dirs
        )

    def _write(
        self,
        base: Commit,
        df: DataFrame,
        retained_dirs: Sequence[str],
        batch: Batch | None,
        tier: int,
    ) -> Commit:
        """Write ``df`` and return an unpublished commit listing ``retained_dirs`` and the new directories."""
        # The version prefix makes committed directories sort lexicographically in write order.
        new_dirs = self._write_folder(
            df, f"{_WRITE_ID}={base.version + 1:010d}-{tier}-{uuid.uuid4().hex[:12]}"
        )
        previous_batches = [] if isinstance(batch, MicroBatch) else base.batches
        batches = previous_batches if batch is None else [*previous_batches, batch]
        return Commit(
            base.version + 1,
            df.schema.json(),
            [*retained_dirs, *new_dirs],
            batches,
            self.key,
        )

    def _write_folder(self, df: DataFrame, write_dir: str) -> list[str]:
        df.write.parquet(f"{self.path}/data/{write_dir}")
        return [write_dir]

    def _write_partitions(
        self, df: DataFrame, write_dir: str, column: str
    ) -> list[str]:
        df.write.partitionBy(column).parquet(f"{self.path}/data/{write_dir}")
        return [
            f"{write_dir}/{name}"
            for name in Folder(self.spark, f"{self.path}/data/{write_dir}").names()
        ]

    def _merged(self, df: DataFrame) -> DataFrame:
        return df.drop(_WRITE_ID).hint("rebalance")

    def _scan(self, commit: Commit, dirs: Sequence[str]) -> DataFrame:
        if commit.schema:
            schema = StructType.fromJson(json.loads(commit.schema))
        elif self._declared_schema:
            schema = StructType.fromDDL(self._declared_schema)
        else:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        schema.add(_WRITE_ID, "string")
        if not dirs:
            return self.spark.createDataFrame([], schema).filter(lit(False))
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*[f"{self.path}/data/{path}" for path in dirs]).select(
            *schema.names
        )


class PartitionedTable(Table):
    """A table partitioned by ``column``, such as a date or a simple string; nulls share a partition.

    Partitions can be read and overwritten independently, and a single write can update several atomically.
    """

    def __init__(
        self, spark: SparkSession, path: str, column: str, schema: str | None = None
    ) -> None:
        super().__init__(spark, path, schema)
        self.column = column

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as sorted strings."""
        return sorted(
            {_parse_partition_value(path) for path in self.last_commit().folders}
        )

    def read_partitions(self, *values: date | str) -> DataFrame:
        """Read the given partitions without listing any other partition directories."""
        commit = self.last_commit()
        return self._scan(commit, _get_partition_folders(commit, values)).drop(
            _WRITE_ID
        )

    def replace_partitions(
        self, df: DataFrame, *values: date | str, batch: Batch | None = None
    ) -> None:
        """Atomically truncate the partitions in ``values`` and append ``df``, which may span other partitions."""
        base = self.last_commit()
        if batch not in base.batches:
            self.commit(
                self._write(
                    base,
                    df,
                    sorted({*base.folders} - {*_get_partition_folders(base, values)}),
                    batch,
                    0,
                )
            )

    def _write_folder(self, df: DataFrame, write_dir: str) -> list[str]:
        return self._write_partitions(df, write_dir, self.column)


class KeyedTable(Table):
    """A merge-on-read table with one row per non-null ``key``, updated by upserts.

    An upsert writes only the changed rows, and reads return the latest version of each key. Rows are partitioned by
    the first key column (by month for dates and timestamps, by hash for IDs) and sorted by key, so lookups skip most
    directories and Parquet pages. Upserts run tiered compaction (``fold``) with ``fan_in``; ``None`` disables it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: str | None = None,
        fan_in: int | None = 16,
    ) -> None:
        super().__init__(spark, path, schema and f"{schema}, {DELETED} boolean")
        self.key = list(key)
        self._fan_in = fan_in

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``matching``, whose columns must be a prefix of the key."""
        if matching is not None:
            df = self._merged(self.versions(matching))
        else:
            # The oldest write holds most of the rows and only needs an anti-join against the keys changed since.
            commit = self.last_commit()
            oldest_write = min(commit.folders, default="").partition("/")[0]
            delta_dirs = [
                path for path in commit.folders if not path.startswith(oldest_write)
            ]
            df = self._scan(commit, sorted({*commit.folders} - {*delta_dirs})).drop(
                _WRITE_ID
            )
            if delta_dirs:
                changes_df = self._scan(commit, delta_dirs)
                df = self._merged(changes_df).unionByName(
                    df.join(changes_df, self.key, "left_anti")
                )
        return df.filter(~col(DELETED)).drop(DELETED)

    def versions(self, matching: DataFrame) -> DataFrame:
        """Return all stored versions of the ``matching`` rows, including superseded rows and tombstones."""
        commit = self.last_commit()
        partitions = (
            matching.select(self._partition(matching)).distinct().collect()
            if commit.folders
            else []
        )
        stored_df = self._scan(
            commit, _get_partition_folders(commit, [row[0] for row in partitions])
        )
        if partitions:
            stored_df = prefilter_by_id_list(stored_df, matching, self.key[0])
        return stored_df.join(
            matching.distinct(), matching.columns, "left_semi"
        ).select(*stored_df.columns)

    def upsert(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Upsert ``df`` (one row per key). A row with ``DELETED`` set to true is a tombstone that deletes its key."""
        if DELETED not in df.columns:
            df = df.withColumn(DELETED, lit(False))
        elif not self.exists():
            df = df.filter(~col(DELETED))
        self.append(df, batch)
        if self._fan_in is not None:
            self.fold(self._fan_in)

    def add(self, totals: DataFrame, batch: Batch) -> None:
        """Upsert ``totals`` (one row per key) after adding the stored value to each non-key column."""
        if self.exists():
            measures = [column for column in totals.columns if column not in self.key]
            stored_df = self.read(totals.select(self.key[0])).select(
                *self.key, struct(*measures).alias("stored")
            )
            sum_exprs = {
                column: col(column) + coalesce(col("stored")[column], lit(0))
                for column in measures
            }
            totals = (
                totals.join(stored_df, self.key, "left")
                .withColumns(sum_exprs)
                .select(*totals.columns)
            )
        self.upsert(totals, batch)

    def compact(self) -> None:
        """Rewrite the whole table, dropping superseded and deleted rows. No job runs this automatically."""
        self.replace(self.read().withColumn(DELETED, lit(False)))

    def _partition(self, df: DataFrame) -> Column:
        leading_key = col(self.key[0])
        if dict(df.dtypes)[self.key[0]] in ("date", "timestamp_ntz"):
            return year(leading_key) * 100 + month(leading_key)
        return pmod(xxhash64(leading_key.cast("string")), lit(_KEY_BUCKETS))

    def _write_folder(self, df: DataFrame, write_dir: str) -> list[str]:
        partitioned_df = df.withColumn(_KEY_PARTITION, self._partition(df)).hint(
            "rebalance", _KEY_PARTITION
        )
        return self._write_partitions(
            partitioned_df.sortWithinPartitions(_KEY_PARTITION, *self.key),
            write_dir,
            _KEY_PARTITION,
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*df.drop(_WRITE_ID).columns), _WRITE_ID).alias(
            "newest"
        )
        return df.groupBy(*self.key).agg(latest_row).select("newest.*")


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read back the committed result."""
    table = Table(df.sparkSession, path)
    table.replace(df)
    return table.read()


def read_stored_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current rows of a table that a job has published or upserted, such as ``<output_dir>/patient_timeline``."""
    table = Table(spark, table_dir)
    key = table.last_commit().key
    return (KeyedTable(spark, table_dir, key) if key else table).read()


def _commit_name(version: int) -> str:
    return f"{version:010d}.json"


def _parse_tier(path: str) -> int:
    return int(path.split("-")[1])


def _parse_partition_value(path: str) -> str:
    return path.partition("/")[2].partition("=")[2]


def _get_partition_folders(commit: Commit, partitions: Sequence[object]) -> list[str]:
    partition_values = {str(value) for value in partitions}
    return [
        path
        for path in commit.folders
        if _parse_partition_value(path) in partition_values
    ]
