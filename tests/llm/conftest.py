"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest

from scanledger.settings import BROADCAST_BYTES, HOT_KEY_ROWS


@pytest.fixture
def large_run(configure):
    """Force large-scale query plans by lowering the hot key threshold and disabling size-based broadcasts."""
    configure(
        {
            HOT_KEY_ROWS.key: 2,
            BROADCAST_BYTES.key: -1,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
