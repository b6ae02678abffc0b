"""Latest states, reliability and overlaps of job runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    posexplode,
    struct,
    try_divide,
    when,
)

from scanledger.functions.dates import month_start, seconds_between
from scanledger.operators.ordered import SumBefore, with_ordered_columns
from scanledger.sources import AUDIT_LOG, read_table
from scanledger.storage.audit import FAILED, STARTED, SUCCESS


def filter_known_events(audit_log: DataFrame) -> DataFrame:
    """Keep events with a known status and add their ``precedence`` (STARTED < FAILED < SUCCESS)."""
    precedence = array_position(lit([STARTED, FAILED, SUCCESS]), col("status"))
    return audit_log.withColumn("precedence", precedence).filter(col("precedence") > 0)


def get_run_outcomes(audit_log: DataFrame) -> DataFrame:
    """Deduplicate the audit log to one row per run, preferring SUCCESS, then FAILED, then STARTED."""
    outcome_event = max_by(struct(*AUDIT_LOG.columns), "precedence")
    return (
        filter_known_events(audit_log)
        .groupBy("job_id")
        .agg(outcome_event.alias("run"))
        .select("run.*")
    )


def get_latest_run_states(audit_log: DataFrame) -> DataFrame:
    """Return each run's latest event, flagging whether the run ``ever_failed`` and its output ``is_current``."""
    events = filter_known_events(audit_log).withColumn(
        "event_time", coalesce("end_time", "start_time")
    )
    state_columns = ("job_name", "status", "start_time", "end_time", "error_message")
    latest = max_by(
        struct(*state_columns, "event_time"), struct("event_time", "precedence")
    )
    runs = (
        events.groupBy("job_id")
        .agg(
            latest.alias("latest"),
            bool_or(col("status") == FAILED).alias("ever_failed"),
        )
        .select("job_id", "latest.*", "ever_failed")
    )
    # Aggregating whole rows keeps both subplans for `runs` identical, so they share one scan and shuffle of the log.
    current_runs = (
        runs.filter(col("status") == SUCCESS)
        .groupBy("job_name")
        .agg(max_by(struct(*runs.columns), struct("event_time", "job_id")).alias("run"))
        .select("run.job_id", lit(True).alias("is_current"))
    )
    flagged_runs = runs.join(current_runs, "job_id", "left")
    return flagged_runs.select(
        "job_id",
        *state_columns,
        "ever_failed",
        isnotnull("is_current").alias("is_current"),
    )


def audit_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's latest state from the audit log, flagging the successful run that consumers should use."""
    return get_latest_run_states(read_table(spark, data_dir, AUDIT_LOG))


def audit_job_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outcome counts, mean duration of successful runs and longest failure streak per job and month."""
    status = col("status")
    group_keys = ["job_name", "month_start"]
    audit_log = read_table(spark, data_dir, AUDIT_LOG)
    month = month_start("start_time").alias("month_start")
    # Gaps and islands: consecutive failures share the same count of preceding non-failed runs.
    runs_with_streak_id = with_ordered_columns(
        get_run_outcomes(audit_log).select(
            "job_id", "job_name", month, "start_time", "end_time", "status"
        ),
        by=group_keys,
        order=["start_time", "job_id"],
        columns={"streak": SumBefore((status != FAILED).cast("int"))},
        keys_from=audit_log.select("job_name", month),
    )
    success_seconds = when(status == SUCCESS, seconds_between("start_time", "end_time"))
    outcomes = {"succeeded": SUCCESS, "failed": FAILED, "unfinished": STARTED}
    streaks = runs_with_streak_id.groupBy(*group_keys, "streak").agg(
        count("*").alias("runs"),
        *[count_if(status == value).alias(name) for name, value in outcomes.items()],
        F.sum(success_seconds).alias("seconds"),
        count(success_seconds).alias("timed"),
    )
    return streaks.groupBy(*group_keys).agg(
        *[F.sum(name).alias(name) for name in ("runs", *outcomes)],
        try_divide(F.sum("seconds"), F.sum("timed")).alias("avg_success_seconds"),
        F.max("failed").alias("longest_failure_streak"),
    )


def audit_overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that overlapped another run of the same job and could have raced to overwrite its output.

    Uses a sweep line over start and end events instead of a self-join. A run overlaps all runs that started
    before it ended, excluding itself and those that had ended by the time it started.
    """
    run_columns = ["job_id", "job_name", "start_time", "end_time"]
    # Ties sort as end, probe, start, so a probe counts active runs without those ending or starting at that instant.
    is_end, is_probe, is_start = (col("step") == step for step in range(3))
    sweep_events = posexplode(array("end_time", "start_time", "start_time")).alias(
        "step", "instant"
    )
    audit_log = read_table(spark, data_dir, AUDIT_LOG)
    cumulative_counts = with_ordered_columns(
        get_run_outcomes(audit_log)
        .filter(col("end_time") > col("start_time"))
        .select(*run_columns, sweep_events),
        by=["job_name"],
        order=["instant", "step", "job_id"],
        columns={
            "started": SumBefore(is_start.cast("int")),
            "ended": SumBefore(is_end.cast("int")),
        },
        keys_from=audit_log,
    )

    def count_at(is_step: Column, column: str) -> Column:
        return F.max(when(is_step, col(column)))

    overlap_counts = (
        cumulative_counts.filter(~is_start)
        .groupBy(*run_columns)
        .agg(
            (count_at(is_end, "started") - count_at(is_probe, "ended") - 1).alias(
                "overlapping_runs"
            ),
            (count_at(is_probe, "started") - count_at(is_probe, "ended")).alias(
                "already_running"
            ),
        )
    )
    return overlap_counts.filter(col("overlapping_runs") > 0)
