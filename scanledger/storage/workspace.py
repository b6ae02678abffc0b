"""Helpers for the shared work directory (``spark.checkpoint.dir``), which survives executor loss."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from scanledger.storage.files import Folder

WORK_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_work_dir(spark: SparkSession) -> str:
    """Return the shared work directory. It must be set except in local mode, which falls back to the warehouse."""
    work_dir = (
        spark.conf.get(WORK_DIR_SETTING, None) or spark.sparkContext.getCheckpointDir()
    )
    if not work_dir and not is_local_mode(spark):
        raise RuntimeError(
            f"set {WORK_DIR_SETTING} to a folder that every executor can reach"
        )
    return (work_dir or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared work directory."""
    return f"{get_work_dir(spark)}/scanledger/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared work directory and read it back.

    This truncates the lineage in a way that survives executor loss, and gives downstream joins accurate size statistics.
    """
    path = new_work_path(df.sparkSession, "intermediate")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def temporary_copy(
    spark: SparkSession, df: DataFrame, *other_dfs: DataFrame
) -> AbstractContextManager[DataFrame]:
    """Materialize ``df`` to a temporary copy that is read through ``spark`` and deleted on exit.

    ``other_dfs`` must have the same schema, and are computed and appended sequentially.
    """
    return temporary_union(spark, (df, *other_dfs))


@contextmanager
def temporary_union(
    spark: SparkSession,
    parts: Iterable[DataFrame],
    options: Mapping[str, str] | None = None,
) -> Iterator[DataFrame]:
    """Yield a ``temporary_copy`` of one or more ``parts``, writing each with ``options`` before fetching the next."""
    with Folder(
        spark, f"{get_work_dir(spark)}/scanledger"
    ).temporary_subfolder() as temp_dir:
        for part in parts:
            part.write.options(**(options or {})).mode("append").parquet(temp_dir)
        yield spark.read.schema(part.schema).parquet(temp_dir)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark clean up shuffle files after each action instead of on garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
