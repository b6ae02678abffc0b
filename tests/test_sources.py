"""Tests for reading source tables and validating them against declared schemas."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from scanledger.sources import LOCATIONS, SchemaError, read_stream, read_table
from tests.support import collect_sorted_rows


def write_locations(data_dir, **columns):
    pq.write_table(pa.table(columns), data_dir / "locations.parquet")
    return str(data_dir)


@pytest.mark.parametrize("read", [read_table, read_stream])
def test_schema_error_lists_all_missing_columns_and_type_mismatches(
    spark, tmp_path, read
):
    with pytest.raises(
        SchemaError,
        match="location_id is string, expected bigint; column location_name is missing",
    ):
        read(spark, write_locations(tmp_path, location_id=["1"]), LOCATIONS)


def test_narrow_ids_are_widened_and_extra_columns_ignored(spark, tmp_path):
    data_dir = write_locations(
        tmp_path,
        beds=[12],
        location_name=["North"],
        location_id=pa.array([1], pa.int32()),
    )
    locations = read_table(spark, data_dir, LOCATIONS)
    assert locations.dtypes == list(LOCATIONS.columns.items())
    assert collect_sorted_rows(locations) == [(1, "North")]


def test_empty_directory_reads_as_empty_table(spark, tmp_path):
    (tmp_path / "locations.parquet").mkdir()
    assert read_table(spark, str(tmp_path), LOCATIONS).count() == 0


@pytest.mark.parametrize("read", [read_table, read_stream])
def test_missing_table_raises_path_not_found(spark, tmp_path, read):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read(spark, str(tmp_path), LOCATIONS)
