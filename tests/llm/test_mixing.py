"""Tests for source mixing, checked against a reference schedule computed one slot at a time."""

from __future__ import annotations

import math
import re
from collections import Counter
from fractions import Fraction

import pytest

from scanledger.llm.mixing import (
    MAX_PERIOD,
    mix_sources,
    tempered_mix,
    tempered_weights,
)
from scanledger.llm.queries import source_mix
from tests.llm.support import assert_columns_preserved, with_clashing_columns
from tests.support import get_physical_plan, collect_sorted_rows

CORPUS_SCHEMA = "doc_id bigint, source string"


def make_corpus_df(spark, sizes):
    return spark.createDataFrame(enumerate(Counter(sizes).elements()), CORPUS_SCHEMA)


def make_weights_df(spark, weights):
    return spark.createDataFrame(weights.items(), "source string, weight int")


def reference_schedule(weights, block_counts):
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    scheduled_counts, schedule = Counter(), []
    while True:
        windows = [
            (
                math.ceil((scheduled_counts[s] + 1) / share),
                s,
                scheduled_counts[s] // share,
            )
            for s, share in shares.items()
        ]
        deadline, source, release = min(
            window for window in windows if window[2] <= len(schedule)
        )
        if scheduled_counts[source] == block_counts[source]:
            return schedule
        schedule.append(
            (len(schedule), source, scheduled_counts[source], release, deadline)
        )
        scheduled_counts[source] += 1


def target_blocks(sizes, block_rows):
    block_counts = {
        source: math.ceil(size / block_rows) for source, size in sizes.items()
    }
    scale = sum(block_counts.values()) / sum(map(math.sqrt, block_counts.values()))
    return {
        source: min(count, round(math.sqrt(count) * scale))
        for source, count in block_counts.items()
    }


def assert_fair_schedule(schedule, shares):
    scheduled_counts = Counter()
    for expected_slot, (slot, source, _, release, deadline) in enumerate(schedule):
        scheduled_counts[source] += 1
        assert release <= slot == expected_slot < deadline
        assert all(
            abs(scheduled_counts[name] - share * (slot + 1)) < 1
            for name, share in shares.items()
        )


def blocks_in_mix(mixed_df):
    return collect_sorted_rows(
        mixed_df.where("in_mix")
        .select("slot", "source", "block", "release", "deadline")
        .distinct()
    )


@pytest.mark.parametrize(
    "weights",
    [
        {"a": 5, "b": 3, "c": 2},
        {"a": 89, "b": 7, **dict.fromkeys("cdefgh", 1)},
        {"a": 1},
    ],
)
def test_schedule_is_earliest_deadline_first_with_lag_below_one_block(spark, weights):
    sizes = {source: 1201 if source == "a" else 150 for source in weights}
    mixed_df = mix_sources(
        make_corpus_df(spark, sizes), make_weights_df(spark, weights), block_rows=2
    )
    schedule = blocks_in_mix(mixed_df)
    assert schedule == reference_schedule(
        weights, {source: math.ceil(size / 2) for source, size in sizes.items()}
    )
    assert_fair_schedule(
        schedule,
        {
            source: Fraction(weight, sum(weights.values()))
            for source, weight in weights.items()
        },
    )
    expected_positions = [
        (source, *divmod(i, 2)) for source, size in sizes.items() for i in range(size)
    ]
    assert (
        collect_sorted_rows(mixed_df, "source", "block", "position")
        == expected_positions
    )


def test_additional_epochs_repeat_exhausted_source(spark):
    weights = {"a": 1, "b": 1}
    mixed_df = mix_sources(
        make_corpus_df(spark, {"a": 10, "b": 50}),
        make_weights_df(spark, weights),
        block_rows=1,
        epochs=3,
    )
    assert blocks_in_mix(mixed_df) == reference_schedule(weights, {"a": 30, "b": 150})
    assert collect_sorted_rows(mixed_df.groupBy("source", "in_mix").count()) == [
        ("a", True, 30),
        ("b", False, 20),
        ("b", True, 30),
    ]


def test_tempered_weights_downsample_large_source_without_tiny_source_truncating_mix(
    spark,
):
    sizes = {"hot": 900, "b": 100, "c": 100, "tiny": 1}
    docs_df = make_corpus_df(spark, sizes)
    weights_df = tempered_weights(docs_df, block_rows=1)
    expected = sizes | {"hot": round(1101 * 30 / (30 + 10 + 10 + 1))}
    assert dict(collect_sorted_rows(weights_df)) == expected
    schedule = blocks_in_mix(mix_sources(docs_df, weights_df, block_rows=1))
    assert schedule == reference_schedule(expected, sizes) and len(schedule) >= sum(
        expected.values()
    )
    coarse_weights_df = tempered_weights(docs_df, block_rows=1, period=100)
    assert collect_sorted_rows(coarse_weights_df) == [
        ("b", 11),
        ("c", 11),
        ("hot", 72),
        ("tiny", 0),
    ]


def test_pools_small_sources_that_outnumber_period_slots(spark):
    docs_df = make_corpus_df(
        spark, {"hot": 900, None: 2, **{f"site {i}": 1 for i in range(298)}}
    )
    mixed_df = tempered_mix(
        with_clashing_columns(docs_df, "pool", "origin", "periods"),
        block_rows=2,
        period=100,
    )
    rows = mixed_df.collect()
    assert_columns_preserved(rows)
    assert Counter(row.pool for row in rows) == {"hot": 900, None: 300}
    assert all(row.in_mix for row in rows if row.source != "hot")
    shares = {row.pool: row.target_share for row in rows}
    scheduled_counts = Counter()
    for expected_slot, (slot, pool) in enumerate(
        sorted({(row.slot, row.pool) for row in rows if row.in_mix})
    ):
        scheduled_counts[pool] += 1
        assert slot == expected_slot and all(
            abs(scheduled_counts[name] - share * (slot + 1)) < 1
            for name, share in shares.items()
        )


def test_pools_single_tiny_source_with_next_smallest(spark):
    mixed_df = tempered_mix(
        make_corpus_df(spark, {"hot": 900, "b": 110, "c": 98, "tiny": 1}),
        block_rows=1,
        period=100,
    )
    assert collect_sorted_rows(
        mixed_df.where("source != pool"), "source", "pool", "in_mix"
    ) == [("tiny", "c", True)]


@pytest.mark.parametrize(
    ("sizes", "period"),
    [
        ({"hot": 9000, **{f"site {i}": 4 + i % 2 * 3 for i in range(2000)}}, 4096),
        (
            {
                "hot": 900,
                "held back in the pool": 100,
                **{f"site {i}": 1 for i in range(2000)},
            },
            50,
        ),
    ],
)
def test_meets_target_counts_for_thousands_of_sources(spark, sizes, period):
    rows = (
        tempered_mix(make_corpus_df(spark, sizes), block_rows=1, period=period)
        .where("in_mix")
        .collect()
    )
    targets = target_blocks(sizes, 1)
    total = sum(targets.values())
    assert Counter(row.source for row in rows if row.slot < total) == targets
    assert sorted(row.slot for row in rows) == list(range(len(rows)))
    assert all(row.release <= row.slot < row.deadline for row in rows)


def test_mix_longer_than_max_period_matches_single_pass_schedule(spark):
    sizes = {
        "hot": 30_000,
        "large": 9001,
        **{f"site {i}": 150 + 37 * i for i in range(12)},
    }
    targets = target_blocks(sizes, 2)
    assert sum(targets.values()) > MAX_PERIOD
    block_counts = {source: math.ceil(size / 2) for source, size in sizes.items()}
    assert blocks_in_mix(
        tempered_mix(make_corpus_df(spark, sizes), block_rows=2)
    ) == reference_schedule(targets, block_counts)


def test_mixes_sample_documents_without_python_udfs(spark, sample_dir):
    mixed_df = source_mix(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", get_physical_plan(mixed_df)
    )
    assert collect_sorted_rows(mixed_df, "doc_id") == collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id"
    )
    assert_fair_schedule(
        blocks_in_mix(mixed_df),
        dict(collect_sorted_rows(mixed_df, "source", "target_share")),
    )


def test_result_is_independent_of_partitioning(spark, configure):
    docs_df = make_corpus_df(spark, {"a": 300, "b": 200})
    weights_df = make_weights_df(spark, {"a": 2, "b": 1})
    expected = collect_sorted_rows(mix_sources(docs_df, weights_df))
    configure({"spark.sql.shuffle.partitions": 37})
    assert (
        collect_sorted_rows(mix_sources(docs_df.repartition(3), weights_df)) == expected
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, large_run):
    rows = [
        *[(1, "a", "")] * 2500,
        (None, None, None),
        (2, None, "x" * 10**6),
        (3, "unlisted", ""),
        (4, "zero", ""),
    ]
    docs_df = with_clashing_columns(
        spark.createDataFrame(rows, f"{CORPUS_SCHEMA}, text string"), "slot", "position"
    )
    weights_df = make_weights_df(
        spark, {"a": 1, None: 1, "zero": 0, "unlisted": None, "absent": 5}
    )
    mixed_df = mix_sources(docs_df, weights_df, block_rows=1)
    assert_columns_preserved(mixed_df.collect())
    assert collect_sorted_rows(mixed_df, "source", "slot", "in_mix") == [
        (None, 0, True),
        (None, 2, True),
        *[("a", slot, slot < 4) for slot in range(1, 5000, 2)],
        ("unlisted", None, False),
        ("zero", None, False),
    ]


def test_handles_empty_corpus_and_empty_weights(spark):
    assert tempered_mix(make_corpus_df(spark, {})).collect() == []
    assert (
        mix_sources(
            make_corpus_df(spark, {}), tempered_weights(make_corpus_df(spark, {}))
        ).collect()
        == []
    )
    assert collect_sorted_rows(
        mix_sources(make_corpus_df(spark, {"a": 1}), make_weights_df(spark, {})),
        "slot",
        "in_mix",
    ) == [(None, False)]


def test_rejects_weights_exceeding_max_period(spark):
    with pytest.raises(ValueError, match="scale them down"):
        mix_sources(
            make_corpus_df(spark, {"a": 1}),
            make_weights_df(spark, {"a": MAX_PERIOD + 1}),
        )
