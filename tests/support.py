"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import udf

from scanledger.sources import SOURCE_TABLES
from scanledger.specs import load_spec, prepend_shared_relations

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
RECEIVED_AT = datetime(2025, 6, 1)


def to_datetime(text):
    return datetime.fromisoformat(text) if isinstance(text, str) else text


def make_xml_report(title="Chest film", impression="Unremarkable."):
    return (
        f"<Report><Title>{title}</Title><Impression>{impression}</Impression></Report>"
    )


def study(
    study_id,
    patient=1,
    modality="CT",
    day="2025-01-01",
    score=90,
    xml=make_xml_report(),
    received=RECEIVED_AT,
):
    return study_id, patient, modality, day, score, xml, to_datetime(received)


def order(order_id, order_datetime, patient=1, modality="CT", location=1, physician=1):
    return order_id, patient, modality, to_datetime(order_datetime), location, physician


def report(
    report_id,
    order_id,
    report_datetime,
    critical=False,
    text="No change.",
    received=RECEIVED_AT,
):
    return (
        report_id,
        order_id,
        to_datetime(report_datetime),
        critical,
        text,
        to_datetime(received),
    )


def make_arrow_table(source, rows):
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in source.columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(source.columns, row, strict=True)) for row in rows], schema
    )


def make_df(spark, source, rows):
    return spark.createDataFrame(make_arrow_table(source, rows), source.ddl)


def write_tables(data_dir, **rows_by_table):
    """Append one Parquet file to each given table, and create any other missing source tables as empty."""
    for source in SOURCE_TABLES:
        path = Path(data_dir, f"{source.name}.parquet")
        if source.name in rows_by_table or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            rows = rows_by_table.get(source.name, [])
            pq.write_table(
                make_arrow_table(source, rows), path / f"{uuid.uuid4().hex}.parquet"
            )
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run SQL against the raw tables in DuckDB and return an Arrow table."""
    with duckdb.connect() as conn:
        for source in SOURCE_TABLES:
            path = Path(data_dir, f"{source.name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(source.name)
        return conn.sql(sql).to_arrow_table()


def sql_rows(data_dir, sql):
    """Run SQL with the specifications' shared relations in scope and return the rows as tuples."""
    return _to_tuples(run_sql(data_dir, prepend_shared_relations(sql)))


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return _sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def assert_same_rows(actual, expected, tolerance=1e-9):
    def values_match(actual_value, expected_value):
        if isinstance(actual_value, float) and expected_value is not None:
            return math.isclose(
                actual_value, expected_value, rel_tol=tolerance, abs_tol=tolerance
            )
        return actual_value == expected_value

    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert all(
            values_match(*values) for values in zip(got, wanted, strict=True)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_spec(result, query, data_dir):
    """Assert that a DataFrame or Arrow table matches the query's SQL specification; return the row count."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(data_dir, load_spec(query))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
    return actual.num_rows


def run_queries_concurrently(request, run_query):
    """Return a ``run_query(query)`` future for each ``query`` of the selected tests that use the calling fixture.

    On small tables a job spends most of its time planning on a single core, so several are run concurrently.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            query: pool.submit(run_query, query)
            for query in (test.callspec.params["query"] for test in tests)
        }


def find_connected_components(edges):
    """Map each node to the smallest id in its connected component, omitting single-node components."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return {
        node: min(component)
        for node, component in components.items()
        if len(component) > 1
    }


def get_physical_plan(df):
    """Return the physical plan as text, before adaptive execution changes it. ``explain`` would only print it."""
    return df._jdf.queryExecution().executedPlan().toString()


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator incremented each time Spark reads one of them."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_read():
        read_counter.add(1)
        return True

    return df.filter(udf(count_read, "boolean").asNondeterministic()()), read_counter


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows):
    def sort_key(row):
        return [
            (
                value is not None,
                float(f"{value:.7g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(rows, key=sort_key)
