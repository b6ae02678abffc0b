"""Match the orders and studies that belong to the same exam request. No foreign key links them.

A placeholder id is shared by many patients, so it is never used for matching.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, isnotnull, isnull, lit, when

from scanledger.functions.dates import day_of, seconds_between
from scanledger.functions.modality import exam_type
from scanledger.operators.asof import asof_join
from scanledger.operators.ordered import with_lag
from scanledger.operators.skew import apply_per_key

REQUEST_KEY = ("patient_id", "exam", "location_id", "attending_physician_id")
REPEAT_ORDER_WINDOW_MINUTES = 15
STUDY_MATCH_WINDOW_DAYS = 3


def is_identified(placeholder_ids: Sequence[int]) -> Column:
    """Return whether ``patient_id`` is neither null nor a placeholder. The result is never null."""
    return isnotnull("patient_id") & ~col("patient_id").isin(list(placeholder_ids))


def build_traceable_orders(
    orders: DataFrame,
    placeholder_ids: Sequence[int],
    within_minutes: int = REPEAT_ORDER_WINDOW_MINUTES,
) -> DataFrame:
    """Return deduplicated orders with a timestamp, an identified patient and a known ``exam``, marking repeat orders.

    An order repeats the previous one with the same ``REQUEST_KEY`` if that was placed at most ``within_minutes``
    earlier. Otherwise ``repeats_order_id`` and ``seconds_apart`` are null. Null ids never match.
    """
    is_traceable = (
        is_identified(placeholder_ids) & isnotnull("exam") & isnotnull("order_datetime")
    )
    requests = (
        orders.withColumn("exam", exam_type())
        .filter(is_traceable)
        .select("order_id", *REQUEST_KEY, "order_datetime")
    )
    lag_columns = {"previous_id": "order_id", "previous_time": "order_datetime"}
    seconds_apart = seconds_between("previous_time", "order_datetime")
    is_repeat = (
        (seconds_apart <= within_minutes * 60)
        & isnotnull("location_id")
        & isnotnull("attending_physician_id")
    )
    return with_lag(
        requests,
        REQUEST_KEY,
        ["order_datetime", "order_id"],
        lag_columns,
        drop_copies=True,
    ).select(
        *requests.columns,
        when(is_repeat, col("previous_id")).alias("repeats_order_id"),
        when(is_repeat, seconds_apart).alias("seconds_apart"),
    )


def link_studies_to_orders(
    studies: DataFrame,
    orders: DataFrame,
    placeholder_ids: Sequence[int],
    within_days: int = STUDY_MATCH_WINDOW_DAYS,
) -> DataFrame:
    """Link each distinct dated study to its most likely order in the stored output of ``build_traceable_orders``.

    The match is the patient's latest non-repeat order for the same exam on or before the study date, if placed at
    most ``within_days`` days earlier. A retake therefore links to the same order as the first attempt. ``link`` is
    ``linked``, ``no_order``, or ``untraceable`` for a study without an identified patient or a known exam.
    """
    study_day = col("study_date").alias("day")
    exams = studies.select(
        "study_id", "patient_id", exam_type().alias("exam"), study_day, "quality_score"
    )
    candidate_orders = orders.filter(isnull("repeats_order_id")).select(
        "patient_id",
        "exam",
        day_of("order_datetime").alias("day"),
        "order_datetime",
        "order_id",
        "location_id",
    )
    is_traceable = is_identified(placeholder_ids) & isnotnull("exam")
    joined = asof_join(
        exams.filter(is_traceable),
        candidate_orders,
        ["patient_id", "exam"],
        ["day"],
        "order",
        inclusive=True,
    )

    days_waited = datediff("day", "order.day")
    link_columns = {
        "order_id": col("order.order_id"),
        "location_id": col("order.location_id"),
        "days_waited": days_waited,
    }
    traceable = joined.select(
        *exams.columns,
        when(days_waited <= within_days, "linked").otherwise("no_order").alias("link"),
        *[
            when(days_waited <= within_days, value).alias(name)
            for name, value in link_columns.items()
        ],
    )
    distinct_untraceable = apply_per_key(
        exams.filter(~is_traceable), "study_id", DataFrame.distinct
    )
    untraceable = distinct_untraceable.withColumn("link", lit("untraceable"))
    return traceable.unionByName(
        untraceable, allowMissingColumns=True
    ).withColumnRenamed("day", "study_date")
