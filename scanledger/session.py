"""Spark session setup with the recommended settings for these jobs.

The settings do not affect results. Every function accepts the caller's session and leaves it running.
"""

from __future__ import annotations

import tempfile
from collections.abc import Mapping

from pyspark.sql import SparkSession

from scanledger.storage.workspace import WORK_DIR_SETTING, is_local_mode

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a skewed join partition is worthwhile even when it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "scanledger",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return ensure_local_work_dir(
        (builder.master(master) if master else builder).getOrCreate()
    )


def ensure_local_work_dir(spark: SparkSession) -> SparkSession:
    """In local mode, set a temporary checkpoint directory if no work or checkpoint directory is configured."""
    work_dir = (
        spark.conf.get(WORK_DIR_SETTING, None) or spark.sparkContext.getCheckpointDir()
    )
    if is_local_mode(spark) and not work_dir:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="scanledger-"))
    return spark
