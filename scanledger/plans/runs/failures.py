"""Job failure causes and time to recovery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_replace,
    split,
)

from scanledger.functions.dates import hours_between
from scanledger.operators.asof import asof_join
from scanledger.sources import AUDIT_LOG, read_table
from scanledger.storage.audit import FAILED, SUCCESS


def normalize_error_message(error_message: str) -> Column:
    """Mask numbers with ``#`` and deduplicate the resulting lines, so that similar errors group together."""
    masked = regexp_replace(coalesce(error_message, lit("")), "[0-9]+", "#")
    return array_join(array_distinct(split(masked, "\n")), " | ")


def audit_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failures by job and cause, with first and last occurrence and time to recovery.

    An outage ends at the job's next SUCCESS, whether from the same run or another. ``unresolved`` counts
    failures with no subsequent SUCCESS; these are excluded from the outage durations.
    """
    events = read_table(spark, data_dir, AUDIT_LOG).withColumn(
        "event_time", coalesce("end_time", "start_time")
    )
    cause = normalize_error_message("error_message").alias("cause")
    failures = asof_join(
        events.filter(col("status") == FAILED).select(
            "job_name", "event_time", "job_id", cause
        ),
        events.filter(col("status") == SUCCESS).select("job_name", "event_time"),
        by=["job_name"],
        on=["event_time"],
        name="recovery",
        forward=True,
        inclusive=True,
    )
    outage_hrs = hours_between("event_time", "recovery.event_time")
    return failures.groupBy("job_name", "cause").agg(
        count("*").alias("failures"),
        F.min("event_time").alias("first_failed_at"),
        F.max("event_time").alias("last_failed_at"),
        count_if(outage_hrs.isNull()).alias("unresolved"),
        avg(outage_hrs).alias("avg_outage_hrs"),
        F.max(outage_hrs).alias("max_outage_hrs"),
    )
