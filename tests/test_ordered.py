"""Tests that ordered operators return the same rows with and without hot-key splitting."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    least,
    lit,
    spark_partition_id,
)

from scanledger.operators.asof import asof_join
from scanledger.operators.ordered import (
    FirstAfter,
    LastBefore,
    SumBefore,
    with_ordered_columns,
    with_row_number,
)
from scanledger.operators.studies import with_study_gap
from scanledger.settings import HOT_KEY_ROWS
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(params=[0, 10**9], ids=["split", "whole"])
def either_plan(request, configure):
    configure({HOT_KEY_ROWS.key: request.param})


def nulls_first(row):
    return [(value is not None, value) for value in row]


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("drop_copies", [False, True])
def test_ordered_columns_match_python_reference(spark, drop_copies):
    rng = random.Random(5)
    keys = ["hot"] * 10 + [None] * 10 + list("abcdefghij")
    rows = [
        (rng.choice(keys), time, rng.randint(-5, 5) if rng.random() < 0.02 else None)
        for time in range(900)
    ]
    rows += [("hot", None, 7)] * 300 + rng.choices(rows, k=50)
    rng.shuffle(rows)

    expected = []
    for _, group in groupby(
        sorted(set(rows) if drop_copies else rows, key=nulls_first),
        key=lambda row: row[0],
    ):
        group = list(group)
        for i, row in enumerate(group):
            preceding = [value for _, _, value in group[:i] if value is not None]
            following = [value for _, _, value in group[i + 1 :] if value is not None]
            expected.append(
                (
                    *row,
                    preceding[-1] if preceding else None,
                    following[0] if following else None,
                    sum(preceding),
                )
            )

    columns = {
        "last": LastBefore("value"),
        "next": FirstAfter("value"),
        "sum": SumBefore("value"),
    }
    result = with_ordered_columns(
        spark.createDataFrame(rows, "key string, time int, value int"),
        ["key"],
        ["time"],
        columns,
        drop_copies,
    )
    assert_same_rows(collect_sorted_rows(result), expected)


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_asof_join_matches_brute_force_search(spark, forward, inclusive):
    rng = random.Random(6)
    left_rows = [
        (rng.choice([1, 1, 2, 3]), rng.randint(0, 40), row_id) for row_id in range(200)
    ]
    right_rows = [
        (rng.choice([1, 1, 2, 4]), rng.randint(5, 35), rng.choice("abc"))
        for _ in range(100)
    ]

    def find_nearest_match(key, time):
        candidates = [
            (t, tag)
            for k, t, tag in right_rows
            if k == key and (t > time if forward else t < time)
        ]
        candidates += [
            (t, tag) for k, t, tag in right_rows if k == key and t == time and inclusive
        ]
        return (min if forward else max)(candidates, default=(None, None))

    joined = asof_join(
        spark.createDataFrame(left_rows, "key int, time int, number int"),
        spark.createDataFrame(right_rows, "key int, time int, tag string"),
        by=["key"],
        on=["time"],
        name="match",
        forward=forward,
        inclusive=inclusive,
    )
    expected = [
        (row_id, *find_nearest_match(key, time)) for key, time, row_id in left_rows
    ]
    assert_same_rows(
        collect_sorted_rows(joined, "number", "match.time", "match.tag"), expected
    )


@pytest.mark.parametrize(
    "order", ["id", "key"], ids=["distinct rows", "identical rows"]
)
def test_single_hot_key_is_split_across_partitions(spark, configure, order):
    configure(
        {
            HOT_KEY_ROWS.key: 1000,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(40_000, numPartitions=16).withColumn("key", lit("hot"))
    numbered = (
        with_row_number(df, ["key"], [order], "position")
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert sorted(numbered.position) == list(range(1, 40_001))
    assert numbered.task.value_counts(normalize=True).max() < 0.55


def test_study_gap_handles_hot_key_with_duplicates_without_materializing(
    spark, configure
):
    configure(
        {
            HOT_KEY_ROWS.key: 1000,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    study_id = least(col("id"), lit(20_000)).cast("int")
    studies = spark.range(40_000, numPartitions=16).select(
        lit(1), study_id, date_from_unix_date(2 * study_id)
    )
    gaps = with_study_gap(studies.toDF("patient_id", "study_id", "study_date"))
    assert not gaps.inputFiles()
    result = gaps.select(
        "time_since_last", spark_partition_id().alias("task")
    ).toPandas()
    assert result.time_since_last.value_counts().to_dict() == {2: 20_000, 0: 19_999}
    assert result.task.value_counts(normalize=True).max() < 0.3


def test_split_boundaries_handle_dst_gaps_and_overlaps(spark, configure):
    configure({HOT_KEY_ROWS.key: 0})
    dst_hours = (datetime(2025, 3, 9, 2), datetime(2025, 11, 2, 1))
    times = [
        hour + timedelta(minutes=minute)
        for hour in dst_hours
        for minute in range(-30, 90)
    ]
    df = spark.createDataFrame(
        [(1, time) for time in times], "key int, time timestamp_ntz"
    )
    numbered = with_row_number(df, ["key"], ["time"], "position")
    assert collect_sorted_rows(numbered, "position", "time") == list(
        enumerate(times, 1)
    )
