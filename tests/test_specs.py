"""Tests that every query with a SQL specification returns the same rows as that specification."""

from __future__ import annotations

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

from scanledger.catalog import QUERIES
from scanledger.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from scanledger.specs import load_spec
from scanledger.storage.tables import publish
from tests.support import (
    assert_matches_spec,
    get_physical_plan,
    run_queries_concurrently,
)

parametrize_spec_queries = pytest.mark.parametrize(
    "query", [query for query in QUERIES if load_spec(query)]
)


def assert_scalable(df):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(df)
    )


@contextmanager
def checked_writes():
    """Check the physical plan of every Parquet write, since reading the output back hides the upstream plan."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_scalable(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    return run_queries_concurrently(
        request, lambda query: query(spark, sample_dir).toArrow()
    )


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    large_scale_session = spark.newSession()
    large_scale_session.conf.set(HOT_KEY_ROWS.key, 0)
    large_scale_session.conf.set(BROADCAST_BYTES.key, -1)
    large_scale_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    def check_and_collect(query):
        result = query(large_scale_session, awkward_dir)
        assert_scalable(result)
        return result.toArrow()

    with checked_writes():
        return run_queries_concurrently(request, check_and_collect)


@parametrize_spec_queries
def test_query_matches_spec_on_sample_tables(sample_results, sample_dir, query):
    assert assert_matches_spec(sample_results[query].result(), query, sample_dir) > 0


@parametrize_spec_queries
def test_query_matches_spec_on_edge_case_tables_with_large_scale_plans(
    awkward_results, awkward_dir, query
):
    assert assert_matches_spec(awkward_results[query].result(), query, awkward_dir) > 0


def test_checked_writes_detects_cross_join_in_published_result(spark, output_dir):
    with checked_writes(), pytest.raises(AssertionError):
        publish(spark.range(2).crossJoin(spark.range(2).toDF("other")), output_dir)
