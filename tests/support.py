"""Test helpers for building small input tables and comparing results."""

import os
import time
import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from kinfold import statements
from kinfold.catalog import get_all_jobs
from kinfold.operators import (
    assignment,
    match_counts,
    matching,
    similarity,
    skew,
    tracing,
)
from kinfold.sources.dataset import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def record(**cells):
    """Return a valid raw record for a synthetic person, with ``cells`` overriding the defaults."""
    return {
        "name": "Ann Lee",
        "email_address": "ann@oak.example",
        "phone_number": "555-010-0001",
        "title": "Buyer",
        "company_name": "Oak",
        "company_domain": "oak.example",
        "created_at": "2023-01-01",
        "updated_at": "2023-02-01",
        "favorite_color": "red",
        "country": "US",
        "company_industry": "Retail",
        "company_employees": "10",
        "company_revenue": "1000",
        "ip_address": "10.0.0.1",
        "intent_signals": '["demo"]',
        "do_not_call": "FALSE",
        **cells,
    }


def append_rows(data_dir, table, rows, days_old=0):
    """Append one Parquet file to a table. ``record_id`` defaults to the 1-based row number."""
    fields = (field.split() for field in SCHEMAS[table].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields])
    rows_with_ids = [
        {"record_id": row_number, **row} for row_number, row in enumerate(rows, 1)
    ]
    path = Path(data_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and then rename it, so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(rows_with_ids, schema), path / ".draft")
    mtime = time.time() - days_old * 24 * 60 * 60
    os.utime(path / ".draft", (mtime, mtime))
    (path / ".draft").rename(path / f"{uuid.uuid4().hex}.parquet")


def write_tables(data_dir, **tables):
    """Create a data directory with the given rows; all other tables are empty."""
    for table in SCHEMAS:
        append_rows(data_dir, table, tables.get(table, []))
    return str(data_dir)


def lower_skew_thresholds(monkeypatch):
    """Lower the skew thresholds so a few hundred rows exercise the hot-key code paths."""
    monkeypatch.setattr(matching, "CROWD_GROWTH", 4)
    monkeypatch.setattr(match_counts, "LIST_LIMIT", 4)
    monkeypatch.setattr(skew, "TILE_ROWS", 3)
    monkeypatch.setattr(skew, "RUN_COPIES", 2)
    monkeypatch.setattr(skew, "GROUP_ROWS", 40)
    monkeypatch.setattr(skew, "SAMPLE_STEP", 2)
    monkeypatch.setattr(tracing, "PIECE_RECORDS", 60)
    monkeypatch.setattr(similarity, "BUCKET_LIMIT", 3)
    monkeypatch.setattr(assignment, "WALK_LIMIT", 100)


def run_jobs_concurrently(spark, data_dir, job_names):
    """Return a future per job. Jobs share a session for speed and must not affect each other."""

    def run_job(name):
        return get_all_jobs()[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


def run_sql(data_dir, query):
    """Run a DuckDB query over a data directory and return an Arrow table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        if path.exists():
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return pa.table(connection.sql(query))


def reference_sql_rows(data_dir, query_name):
    """Run a reference SQL query and return its rows as dictionaries."""
    return run_sql(data_dir, statements.load(query_name)).to_pylist()


def to_multiset(data):
    """Count row tuples in a DataFrame or Arrow table, rounding floats to 9 significant digits."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return Counter(
        tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row.values())
        for row in table.to_pylist()
    )


def values(df, *columns):
    """Collect columns in a deterministic order, as tuples or as scalars for a single column."""
    rows = sorted((tuple(row) for row in df.select(*columns).collect()), key=str)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_physical_plan(df):
    """Return the physical plan of an unexecuted DataFrame as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def find_shuffles(df):
    """Return the lines of ``get_physical_plan`` that describe hash-partitioned shuffles."""
    return [
        line
        for line in get_physical_plan(df).splitlines()
        if "Exchange hashpartitioning" in line
    ]


def assert_matches_reference_sql(result, data_dir, query_name):
    """Assert that a result's columns and rows match its reference SQL query."""
    expected = run_sql(data_dir, statements.load(query_name))
    assert result.schema.names == expected.schema.names
    actual_rows = to_multiset(result)
    expected_rows = to_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"missing {list(expected_rows - actual_rows)[:3]}, unexpected {list(actual_rows - expected_rows)[:3]}"
