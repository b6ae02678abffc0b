"""Tests that every query handles empty source tables, as found in a new installation."""

from __future__ import annotations

import pytest

from scanledger.catalog import QUERIES
from scanledger.operators.pairs import NoRecentReportsError
from tests.support import run_queries_concurrently

QUERIES_REQUIRING_RECENT_REPORTS = {
    "turnaround_summary",
    "summary_restart",
    "summary_restatement",
    "recent_reports",
    "recent_report_orders",
    "recent_rejected_pairs",
    "recent_clean_pairs",
    "turnaround_by_ids",
}
FIXED_ROW_COUNTS = {
    "source_validation": 32,
    "quality_threshold_sweep": 11,
    "summary_run_audit": 6,
}


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return run_queries_concurrently(
        request, lambda query: query(spark, empty_dir).collect()
    )


@pytest.mark.parametrize("query", QUERIES)
def test_query_handles_empty_tables(empty_results, query):
    if query.__name__ in QUERIES_REQUIRING_RECENT_REPORTS:
        with pytest.raises(NoRecentReportsError):
            empty_results[query].result()
    else:
        assert len(empty_results[query].result()) == FIXED_ROW_COUNTS.get(
            query.__name__, 0
        )
