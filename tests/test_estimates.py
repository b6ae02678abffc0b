"""Tests comparing approximate aggregations and samples with exact results."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations
from statistics import mean

from pyspark.sql.functions import col, desc, when

from scanledger.operators.frequent import find_frequent_values
from scanledger.operators.sampling import stratified_sample
from scanledger.plans.physicians.second_reading import peer_review_sample
from scanledger.plans.turnaround.distribution import approx_turnaround_quantiles
from scanledger.plans.workload.reach import (
    approx_distinct_patients,
    approx_location_overlap,
)
from tests.support import order, collect_sorted_rows, sql_rows, write_tables


def test_distinct_patients(spark, any_dir):
    exact = sql_rows(
        any_dir,
        """
        SELECT ['location_month', 'location', 'month', 'all'][grouping(location_id, month_start) + 1],
            location_id, month_start, count(*), count(DISTINCT patient_id)
        FROM (SELECT *, date_trunc('month', order_datetime)::DATE AS month_start FROM imaging_orders)
        WHERE month_start IS NOT NULL
        GROUP BY CUBE (location_id, month_start)
        """,
    )
    estimates = {
        row[:4]: row[4]
        for row in collect_sorted_rows(approx_distinct_patients(spark, any_dir))
    }
    assert estimates.keys() == {row[:4] for row in exact}
    assert all(
        abs(estimates[tuple(key)] - count) <= max(2, 0.03 * count)
        for *key, count in exact
    )


def assert_overlaps_are_close(spark, data_dir):
    patients = dict(
        sql_rows(
            data_dir,
            "SELECT location_id, list(DISTINCT patient_id) FROM imaging_orders GROUP BY 1",
        )
    )
    result = collect_sorted_rows(approx_location_overlap(spark, data_dir))
    assert [row[:2] for row in result] == list(combinations(sorted(patients), 2))
    for a, b, intersection, union in result:
        exact_intersection = len({*patients[a]} & {*patients[b]})
        exact_union = len({*patients[a], *patients[b]})
        assert 0 <= intersection <= union
        assert max(
            abs(intersection - exact_intersection), abs(union - exact_union)
        ) <= max(2, 0.03 * exact_union)


def test_location_overlap(spark, any_dir):
    assert_overlaps_are_close(spark, any_dir)


def test_location_overlap_of_large_nested_and_disjoint_sets(spark, data_dir):
    patients = {
        1: range(150_000),
        2: range(100_000, 220_000),
        3: range(5),
        4: range(300_000, 380_000),
    }
    orders = [
        order(site * 10**6 + patient, None, patient, location=site)
        for site in patients
        for patient in patients[site]
    ]
    assert_overlaps_are_close(spark, write_tables(data_dir, imaging_orders=orders))


def test_turnaround_quantiles(spark, any_dir):
    exact = sql_rows(
        any_dir,
        """
        SELECT modality_group, period, list(hours ORDER BY hours)
        FROM (SELECT *, unnest([strftime(report_datetime, '%Y-%m'), 'all']) AS period FROM turnarounds)
        GROUP BY ALL ORDER BY ALL
        """,
    )
    result = collect_sorted_rows(approx_turnaround_quantiles(spark, any_dir))
    assert [row[:3] for row in result] == [
        (modality, period, len(hours)) for modality, period, hours in exact
    ]
    for (*_, hours), (_, _, count, *estimates) in zip(exact, result):
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.002) * count), 1)
            max_rank = min(math.ceil((quantile + 0.002) * count) + 1, count)
            assert hours[min_rank - 1] <= estimate <= hours[max_rank - 1]


def assert_frequent_within_bounds(result, exact_counts, support, error):
    total = sum(exact_counts.values())
    estimates = {text: estimate for text, estimate, _ in result}
    assert {total_rows for *_, total_rows in result} == {total}
    assert {
        text for text, count in exact_counts.items() if count > support * total
    } <= estimates.keys()
    for text, estimate in estimates.items():
        assert (
            (support - error) * total
            < estimate
            <= exact_counts[text]
            <= estimate + error * total
        )


def test_finds_frequent_values_skewed_across_batches(spark):
    row_id = col("id")
    text = when((row_id < 950) | (row_id % 1000 == 0), "bunched").when(
        row_id % 7 > 0, row_id.cast("string")
    )
    df = spark.range(100_000, numPartitions=4).select(text.alias("text"))
    exact_counts = Counter(text for (text,) in df.dropna().collect())
    result = collect_sorted_rows(
        find_frequent_values(df, "text", support=0.012, error=0.002)
    )
    assert [text for text, *_ in result] == ["bunched"]
    assert_frequent_within_bounds(result, exact_counts, 0.012, 0.002)


def test_peer_review_samples_five_percent_of_each_stratum(spark, any_dir):
    population = sql_rows(
        any_dir,
        """
        SELECT report_id, order_id, attending_physician_id, modality_group,
            count(*) OVER (PARTITION BY attending_physician_id, modality_group)
        FROM unique_pairs
        """,
    )
    sample = collect_sorted_rows(peer_review_sample(spark, any_dir))
    assert len(set(sample)) == len(sample) and set(sample) <= set(population)
    assert Counter(row[2:] for row in sample) == {
        row[2:]: math.ceil(row[-1] / 20) for row in population
    }


def test_stratified_sample_is_uniform_and_deterministic_per_seed(spark):
    df = spark.range(60_001).withColumn("stratum", when(col("id") < 20_000, "small"))

    def sample_ids(source_df, seed):
        return [
            row_id
            for (row_id,) in collect_sorted_rows(
                stratified_sample(source_df, ["stratum"], "id", 20, seed), "id"
            )
        ]

    sample = sample_ids(df, seed=1)
    assert len(sample) == 1000 + 2001
    assert 0.48 < mean(sample) / 60_000 < 0.52
    assert sample_ids(df.orderBy(desc("id")).repartition(3), seed=1) == sample
    assert len(set(sample_ids(df, seed=2)) & set(sample)) < 0.1 * len(sample)
