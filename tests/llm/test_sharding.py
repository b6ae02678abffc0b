"""Tests for balanced sharding, checked against reference largest differencing and shard invariants."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from scanledger.llm import sharding
from scanledger.llm.queries import balanced_shards
from scanledger.llm.sharding import (
    assign_shards,
    balance_items,
    largest_differencing,
    write_shards,
)
from tests.llm.support import (
    assert_columns_preserved,
    generate_text,
    make_documents_df,
    with_clashing_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows


def reference_shard_sizes(sizes, num_shards):
    partitions = [[size] + [0] * (num_shards - 1) for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda sums: sums[0] - sums[-1])
        partitions.append(
            sorted(
                map(sum, zip(partitions.pop(), partitions.pop()[::-1])), reverse=True
            )
        )
    return partitions[0]


def shard_bytes(rows):
    """Return the total bytes per shard, asserting that each shard's slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    bytes_by_shard = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        bytes_by_shard[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return bytes_by_shard


@pytest.mark.parametrize(
    ("count", "shards"), [(1, 3), (5, 1), (30, 2), (7, 9), (200, 5), (300, 40)]
)
def test_largest_differencing_matches_reference(count, shards):
    sizes = random.Random(count).sample(range(10**12), count)
    shard_sizes = np.bincount(largest_differencing(sizes, shards), sizes, shards)
    assert shard_sizes.tolist() == reference_shard_sizes(sizes, shards)


def test_multilevel_balancing_handles_skewed_item_sizes(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_FINAL_BINS", 32)
    sizes = np.random.default_rng(1).lognormal(7, 1, 30_000).astype(int)
    sizes[:3] = sizes.sum() // 7, sizes.sum() // 20, sizes.sum() // 50
    assignments = collect_sorted_rows(
        balance_items(
            spark.createDataFrame(
                enumerate(sizes.tolist()), "item bigint, size bigint"
            ),
            6,
        )
    )
    assert [item for item, _ in assignments] == list(range(len(sizes)))
    assert (
        np.ptp(np.bincount([shard for _, shard in assignments], sizes))
        < np.median(sizes) / 10
    )


def test_assigns_sample_documents_to_balanced_shards(spark, sample_dir):
    texts = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    result_df = balanced_shards(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
        "int",
        "bigint",
        "int",
    ]
    rows = result_df.collect()
    digests = {
        doc_id: (len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert (
        len(rows) == len(texts)
        and {row.doc_id: (row.size, row.text_crc32) for row in rows} == digests
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    bytes_by_shard = shard_bytes(rows)
    assert sorted(bytes_by_shard) == list(range(40)) and max(
        bytes_by_shard.values()
    ) < 1.005 * min(bytes_by_shard.values())


def test_handles_edge_case_rows_and_column_name_collisions(spark, large_run):
    rows = [*[(1, "flood")] * 2500, (None, None), (2, None), (3, ""), (4, "é" * 10**6)]
    rows += [(doc_id, str(doc_id)) for doc_id in range(10, 50)]
    results = assign_shards(
        with_clashing_columns(
            make_documents_df(spark, rows), "shard", "Size", "position"
        ),
        4,
    ).collect()
    assert_columns_preserved(results)
    assert len({row.shard for row in results if row.text is None}) == 1
    *small_shard_sizes, duplicate_shard_size, long_text_shard_size = sorted(
        shard_bytes(results).values()
    )
    assert (sum(small_shard_sizes), duplicate_shard_size, long_text_shard_size) == (
        3 * 16 + 40 * 18,
        2500 * 21,
        2 * 10**6 + 16,
    ) and np.ptp(small_shard_sizes) <= 18


def test_written_shards_are_complete_and_independent_of_row_order(spark, output_dir):
    docs_df = make_documents_df(
        spark, [generate_text(seed % 7, seed) for seed in range(200)]
    )
    write_shards(assign_shards(docs_df, 3), output_dir)
    expected_df = assign_shards(docs_df.repartition(5), 3)
    assert collect_sorted_rows(
        spark.read.parquet(output_dir), *expected_df.columns
    ) == collect_sorted_rows(expected_df)


def test_reads_text_from_source_without_materializing_it(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    sharded_df = assign_shards(docs_df, 40)
    assert set(docs_df.inputFiles()) <= set(sharded_df.inputFiles())
    assert get_physical_plan(sharded_df).count("text:string") == 1


def test_handles_empty_input(spark):
    assert assign_shards(make_documents_df(spark, []), 40).collect() == []
