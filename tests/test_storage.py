"""Tests for atomic table writes, the audit trail and the shared work directory."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from scanledger.storage.audit import AuditTrail
from scanledger.storage.tables import (
    DELETED,
    ConcurrentWriteError,
    KeyedTable,
    MicroBatch,
    PartitionedTable,
    Table,
    read_stored_table,
)
from scanledger.storage.workspace import (
    WORK_DIR_SETTING,
    materialize,
    temporary_copy,
    get_work_dir,
)
from tests.support import collect_sorted_rows


def test_replace_and_append(spark, output_dir):
    table = Table(spark, output_dir)
    table.replace(spark.range(2))
    snapshot = table.read()
    table.append(spark.range(5, 6))
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (5,)]
    table.replace(table.read().filter("id > 0"))
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(read_stored_table(spark, output_dir))
        == [(1,), (5,)]
    )
    assert collect_sorted_rows(snapshot) == [(0,), (1,)]
    assert len(table.unused_folders()) == 2


def test_table_remains_usable_after_oldest_commit_is_deleted(spark, output_dir):
    for value in range(3):
        Table(spark, output_dir).replace(spark.range(value, value + 1))
    min(Path(output_dir, "commits").glob("*.json")).unlink()
    Table(spark, output_dir).append(spark.range(3, 4))
    assert collect_sorted_rows(read_stored_table(spark, output_dir)) == [(2,), (3,)]


def test_batch_writes_are_idempotent(spark, output_dir):
    table = Table(spark, output_dir)
    for batch_id in (0, 2, 1, 0, 2):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    table.replace(spark.range(0), batch=1)
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]
    assert Table(spark, output_dir).applied_batches() == [0, 2, 1]


def test_only_latest_micro_batch_id_is_retained(spark, output_dir):
    table = Table(spark, output_dir)
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), MicroBatch(batch_id))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    assert table.applied_batches() == [1]


def test_failed_write_leaves_table_unchanged(spark, output_dir):
    table = Table(spark, output_dir)
    table.replace(spark.range(1))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).filter(assert_true(col("id") < 99).isNull()), batch=1
        )
    assert collect_sorted_rows(table.read()) == [(0,)]
    assert table.applied_batches() == []


def test_stale_commit_raises_concurrent_write_error(spark, output_dir):
    table = Table(spark, output_dir)
    stale_write = table.stage(spark.range(1))
    table.replace(spark.range(7, 8))
    with pytest.raises(ConcurrentWriteError):
        table.commit(stale_write)
    assert collect_sorted_rows(table.read()) == [(7,)]


def test_reading_unwritten_table_requires_declared_schema(spark, output_dir):
    assert Table(spark, output_dir, "id bigint").read().collect() == []
    with pytest.raises(FileNotFoundError):
        Table(spark, output_dir).read()


def test_replace_partitions_does_not_rewrite_other_partitions(spark, output_dir):
    day1, day2, day3 = (date(2025, 1, day) for day in (1, 2, 3))
    table = PartitionedTable(spark, output_dir, "day")
    table.replace(
        spark.createDataFrame(
            [(day1, 1), (day2, 2), (day3, 3), (None, 4)], "day date, value int"
        )
    )
    original_files = table.read_partitions(day1).inputFiles()

    table.replace_partitions(
        spark.createDataFrame([(day2, 20)], "day date, value int"), day2, day3
    )

    assert collect_sorted_rows(table.read()) == [(None, 4), (day1, 1), (day2, 20)]
    assert table.read_partitions(day1, day3).inputFiles() == original_files


@pytest.mark.parametrize("fan_in", [None, 2])
def test_upserts_insert_update_delete_and_reinsert(spark, output_dir, fan_in):
    table = KeyedTable(spark, output_dir, ["id"], fan_in=fan_in)
    upserts = [
        [(1, "a", False), (2, "a", False), (3, "a", False), (9, "a", True)],
        [(1, None, False), (2, "b", True), (4, "b", False)],
        [(2, "c", False), (4, "c", True)],
        [(5, "d", False)],
    ]
    for batch_id, rows in enumerate(upserts):
        table.upsert(
            spark.createDataFrame(rows, f"id int, value string, {DELETED} boolean"),
            batch_id,
        )
    assert collect_sorted_rows(table.read()) == [
        (1, None),
        (2, "c"),
        (3, "a"),
        (5, "d"),
    ]
    assert collect_sorted_rows(
        read_stored_table(spark, output_dir)
    ) == collect_sorted_rows(table.read())
    assert collect_sorted_rows(table.read(matching=spark.range(2, 5))) == [
        (2, "c"),
        (3, "a"),
    ]
    # Directory layout: write_id=<version>-<tier>-<id>/key_partition=<bucket>.
    path_parts = [re.split("[-/]", path) for path in table.last_commit().folders]
    if fan_in is None:
        assert (
            len({version for version, *_ in path_parts})
            == table.last_commit().version
            == len(upserts)
        )
    else:
        assert (
            max(Counter((tier, bucket) for _, tier, _, bucket in path_parts).values())
            < fan_in
        )
    assert table.applied_batches() == [0, 1, 2, 3]


def test_audit_trail_records_each_status_and_propagates_errors(spark, output_dir):
    trail = AuditTrail(spark, output_dir, {"rows": "bigint"})
    with trail.run("good") as run:
        assert collect_sorted_rows(trail.read(), "status") == [("STARTED",)]
        run.details["rows"] = 3
    with pytest.raises(KeyError), trail.run("bad"):
        raise KeyError

    assert collect_sorted_rows(
        trail.read(),
        "job_name",
        "status",
        "error_message",
        "rows",
        col("end_time") >= col("start_time"),
    ) == [
        ("bad", "FAILED", "KeyError", None, True),
        ("bad", "STARTED", None, None, None),
        ("good", "STARTED", None, None, None),
        ("good", "SUCCESS", None, 3, True),
    ]


def test_materialize_writes_to_work_dir_and_temporary_copy_is_cleaned_up(spark):
    materialized_df = materialize(spark.range(3))
    with temporary_copy(spark, spark.range(2)) as temp_df:
        assert temp_df.count() == 2
    materialized_file, temp_file = (
        Path(urlparse(df.inputFiles()[0]).path) for df in (materialized_df, temp_df)
    )
    assert materialized_file.is_relative_to(urlparse(get_work_dir(spark)).path)
    assert materialized_file.exists() and not temp_file.exists()


def test_work_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=WORK_DIR_SETTING):
        get_work_dir(SimpleNamespace(conf={}, sparkContext=context))
