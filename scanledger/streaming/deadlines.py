"""Streaming detection of overdue items: orders without a timely report and job runs that have not succeeded.

Deadlines use event time rather than processing time, so replaying the same files gives the same results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct, when

from scanledger.functions.dates import hours_interval
from scanledger.plans.runs.audit_log import filter_known_events
from scanledger.sources import AUDIT_LOG, ORDERS, REPORTS, read_stream
from scanledger.storage.audit import FAILED, STARTED
from scanledger.storage.tables import DELETED, KeyedTable, Table
from scanledger.storage.workspace import new_work_path
from scanledger.streaming.runtime import run_stream

OVERDUE_SCHEMA = (
    "order_id bigint, patient_id bigint, location_id bigint, attending_physician_id bigint, "
    "order_datetime timestamp_ntz, deadline timestamp_ntz, late_report_at timestamp_ntz"
)
PROBLEM_SCHEMA = "job_id string, problem string, job_name string, start_time timestamp_ntz, error_message string"


class DeadlineTracker:
    """Maintain the ``due`` table of open items that are overdue as of the maximum event time seen so far.

    Open items that are not yet due are kept in a separate table, because advancing event time alone can make them due.
    ``is_open`` and ``is_due`` are row predicates; ``is_due`` may also reference ``clock``, the maximum event time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        schema: str,
        is_open: Column,
        is_due: Column,
    ) -> None:
        self.due = KeyedTable(spark, path, [key], schema)
        self._waiting = Table(spark, f"{path}/waiting", schema)
        self._clock = Table(spark, f"{path}/clock", "seen_at timestamp_ntz")
        self._is_open = is_open
        self._is_listed = (is_open & is_due).eqNullSafe(True)

    def update(self, updates_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch of updated items, each with its latest event time in ``seen_at``.

        Tombstones are only written for items already in ``due``. The waiting table is written last, so it is
        unchanged when a partially applied batch is retried.
        """
        event_times = updates_df.select("seen_at").union(self._clock.read())
        self._clock.replace(
            event_times.agg(F.max("seen_at").alias("seen_at")), batch_id
        )

        unchanged_df = self._waiting.read().join(updates_df, self.due.key, "left_anti")
        items = (
            updates_df.drop("seen_at")
            .unionByName(unchanged_df)
            .withColumn("clock", self._clock.read().scalar())
        )
        overdue_df = (
            items.filter(self._is_listed).drop("clock").withColumn(DELETED, lit(False))
        )
        resolved_df = self.due.read(
            matching=items.filter(~self._is_listed).select(*self.due.key)
        )
        self.due.upsert(
            overdue_df.unionByName(resolved_df.withColumn(DELETED, lit(True))), batch_id
        )
        self._waiting.replace(
            items.filter(self._is_open & ~self._is_listed).drop("clock"), batch_id
        )


def stream_overdue_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    hours: int = 24,
) -> DataFrame:
    """Track orders with no report within ``hours``, using the order and report streams.

    The streams are unioned and aggregated by order rather than joined, so arrival order and duplicates do not affect
    the result. A late-arriving report that met the deadline removes its order from the overdue table.
    """
    path = f"{output_dir or new_work_path(spark, 'stream')}/overdue_orders"
    order_columns = (
        "patient_id",
        "location_id",
        "attending_physician_id",
        "order_datetime",
    )
    orders = (
        read_stream(spark, data_dir, ORDERS)
        .select("order_id", *order_columns)
        .dropna(subset="order_datetime")
    )
    reports = (
        read_stream(spark, data_dir, REPORTS)
        .select("order_id", "report_datetime")
        .dropna()
    )
    order_states = (
        orders.unionByName(reports, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            *[F.max(column).alias(column) for column in order_columns],
            (F.max("order_datetime") + hours_interval(hours)).alias("deadline"),
            F.min("report_datetime").alias("late_report_at"),
            F.max("report_datetime").alias("seen_at"),
        )
    )
    deadline = col("deadline")
    first_report_at = col("late_report_at")
    lacks_timely_report = deadline.isNotNull() & (
        first_report_at.isNull() | (first_report_at > deadline)
    )
    tracker = DeadlineTracker(
        spark,
        path,
        "order_id",
        OVERDUE_SCHEMA,
        lacks_timely_report,
        deadline < col("clock"),
    )
    run_stream(order_states, f"{path}/checkpoint", tracker.update, interval)
    return tracker.due.read()


def stream_run_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    hours: int = 6,
) -> DataFrame:
    """Track job runs that ``failed`` without recovering or have been ``stuck`` for more than ``hours``.

    A SUCCESS event resolves its run regardless of arrival order.
    """
    path = f"{output_dir or new_work_path(spark, 'stream')}/run_problems"
    problem = (
        when(col("status") == FAILED, "failed")
        .when(col("status") == STARTED, "stuck")
        .alias("problem")
    )
    run_state = max_by(
        struct(problem, "job_name", "start_time", "error_message"), "precedence"
    )
    runs = (
        filter_known_events(read_stream(spark, data_dir, AUDIT_LOG))
        .groupBy("job_id")
        .agg(run_state.alias("run"), F.max("start_time").alias("seen_at"))
        .select("job_id", "run.*", "seen_at")
    )
    is_due = (col("problem") == "failed") | (
        col("start_time") + hours_interval(hours) < col("clock")
    )
    tracker = DeadlineTracker(
        spark, path, "job_id", PROBLEM_SCHEMA, isnotnull("problem"), is_due
    )
    run_stream(runs, f"{path}/checkpoint", tracker.update, interval)
    return tracker.due.read()
