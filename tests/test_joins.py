"""Tests that hot keys are detected and that every join strategy returns the same rows as a plain join."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    floor,
    least,
    length,
    lit,
    spark_partition_id,
    sqrt,
)

from scanledger.operators.joins import (
    skew_safe_inner_join,
    lookup_join,
    compute_table_stats,
    prefilter_by_keys,
)
from scanledger.operators.skew import find_hot_keys, apply_per_key
from scanledger.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

JOIN_OPTIMIZATIONS_DISABLED = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(params=[0, 10**9], ids=["split", "whole"])
def either_plan(request, configure):
    configure({HOT_KEY_ROWS.key: request.param, **JOIN_OPTIMIZATIONS_DISABLED})


def generate_skewed_rows(seed, hot_key_counts):
    """Generate (key, number) rows plus 10% duplicates; ``hot_key_counts`` maps keys to their extra row counts."""
    rng = random.Random(seed)
    keys = [*rng.choices([None, *range(30)], k=60), *Counter(hot_key_counts).elements()]
    rows = [(key, number) for number, key in enumerate(keys)]
    rows += rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_hot_keys_must_exceed_row_threshold(spark, configure):
    configure({HOT_KEY_ROWS.key: 1000})
    assert not find_hot_keys(spark.range(30_000), ["id"])
    df = spark.range(30_000).select(least("id", lit(20_000)).alias("key"))
    hot_keys = find_hot_keys(df, ["key"])
    assert df.filter(hot_keys.matches).count() == 10_000
    assert hot_keys.total_rows == pytest.approx(10_000, rel=0.25)


def test_hot_keys_must_exceed_average_partition_size(spark, configure):
    df = spark.range(10_000).select(floor(sqrt("id")).alias("key"))
    configure({HOT_KEY_ROWS.key: 0})
    assert not find_hot_keys(df, ["key"])
    configure({"spark.sql.shuffle.partitions": 52})
    assert collect_sorted_rows(
        df.filter(find_hot_keys(df, ["key"]).matches).distinct()
    ) == [(96,), (97,), (98,), (99,)]


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("measured", [False, True])
def test_inner_join_with_hot_keys_on_one_or_both_sides(spark, measured):
    left = generate_skewed_rows(1, {1: 80, 3: 40, None: 40, 99: 40})
    right = generate_skewed_rows(2, {2: 80, 3: 40, None: 40})
    left_df = spark.createDataFrame(left, "key long, a int")
    left_stats = compute_table_stats(left_df, "key") if measured else None
    joined_df = skew_safe_inner_join(
        left_df, spark.createDataFrame(right, "key long, b int"), "key", left_stats
    )
    expected = [
        (key, a, b)
        for key, a in left
        for right_key, b in right
        if key == right_key and key is not None
    ]
    assert_same_rows(collect_sorted_rows(joined_df), expected)


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize(
    ("how", "once_per"), [("inner", None), ("inner", "number"), ("left", None)]
)
def test_lookup_join_with_matched_unmatched_and_null_hot_keys(spark, how, once_per):
    rows = generate_skewed_rows(3, {2: 80, 99: 40, None: 40})
    names = {key: f"name {key}" for key in range(0, 30, 2)}
    joined_df = lookup_join(
        spark.createDataFrame(rows, "key long, number int"),
        spark.createDataFrame(list(names.items()), "key long, name string"),
        "key",
        how=how,
        once_per=once_per,
    )
    expected_rows = [
        row
        for row in (set(rows) if once_per else rows)
        if how == "left" or row[0] in names
    ]
    assert_same_rows(
        collect_sorted_rows(joined_df),
        [(key, number, names.get(key)) for key, number in expected_rows],
    )


@pytest.mark.usefixtures("either_plan")
def test_apply_per_key_processes_each_row_once(spark):
    rows = generate_skewed_rows(4, {1: 80, None: 40})
    counts_df = apply_per_key(
        spark.createDataFrame(rows, "key long, number int"),
        "key",
        lambda df: df.groupBy("key").count(),
    )
    assert dict(collect_sorted_rows(counts_df)) == Counter(key for key, _ in rows)


@pytest.mark.parametrize(
    "join",
    [
        lambda skewed_df, uniform_df: lookup_join(skewed_df, uniform_df, "key"),
        lambda skewed_df, uniform_df: skew_safe_inner_join(
            skewed_df, uniform_df, "key"
        ),
        lambda skewed_df, uniform_df: skew_safe_inner_join(
            uniform_df, skewed_df, "key"
        ),
    ],
    ids=["lookup", "hot on the left", "hot on the right"],
)
def test_join_spreads_duplicate_hot_key_rows_across_partitions(spark, configure, join):
    configure({HOT_KEY_ROWS.key: 1000, **JOIN_OPTIMIZATIONS_DISABLED})
    skewed_df = spark.range(40_000, numPartitions=64).select(
        (col("id") * (col("id") % 2)).alias("key")
    )
    uniform_df = spark.range(40_000).toDF("key")
    assert max_partition_fraction(skewed_df.join(uniform_df, "key")) > 0.5
    assert max_partition_fraction(join(skewed_df, uniform_df)) < 0.3


def test_long_strings_exceed_broadcast_limit_despite_low_row_count(spark, configure):
    configure({BROADCAST_BYTES.key: 1000})
    df = spark.createDataFrame([(1, "é" * 600), (2, None)], "id long, text string")
    assert not compute_table_stats(df, "id").fits_broadcast
    assert compute_table_stats(df.select("id", length("text")), "id").fits_broadcast
    assert compute_table_stats(df.limit(0), "id").rows == 0


@pytest.mark.parametrize(
    ("limit", "rows_left"), [(1000, 3), (10, 21)], ids=["by broadcast", "by range"]
)
def test_prefilter_is_exact_only_when_keys_fit_broadcast_limit(
    spark, configure, limit, rows_left
):
    configure({BROADCAST_BYTES.key: limit, **JOIN_OPTIMIZATIONS_DISABLED})
    filtered_df = prefilter_by_keys(spark.range(100), spark.range(30, 51, 10), "id")
    assert filtered_df.count() == rows_left
    assert "Exchange hashpartitioning" not in get_physical_plan(filtered_df)


def test_prefilter_with_no_keys_returns_no_rows(spark):
    assert prefilter_by_keys(spark.range(100), spark.range(0), "id").count() == 0
