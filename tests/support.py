"""Helpers for comparing Spark results against DuckDB and plain Python references."""

import importlib
import importlib.util
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.catalog import discover_jobs
from rollbook.sources.tables import SCHEMAS

JOBS = discover_jobs()


def get_reference_queries() -> dict[str, str]:
    """Return reference SQL by job name, for jobs whose sibling `sql` module defines a query named after them."""
    queries = {}
    for name, job in JOBS.items():
        module = f"{job.__module__.rpartition('.')[0]}.sql"
        if importlib.util.find_spec(module) and hasattr(
            importlib.import_module(module), name.upper()
        ):
            queries[name] = getattr(importlib.import_module(module), name.upper())
    return queries


def run_sql(sql: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return _normalize_table(connection.sql(sql).to_arrow_table())


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to timezone-naive UTC and make all columns nullable."""
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def as_table(data: DataFrame | pa.Table) -> pa.Table:
    return _normalize_table(data.toArrow()) if isinstance(data, DataFrame) else data


def records(data: DataFrame | pa.Table) -> list[dict]:
    return as_table(data).to_pylist()


def to_multiset(data: DataFrame | pa.Table | list[dict]) -> Counter:
    """Return the rows as a multiset of tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value.values()))
            if isinstance(value, dict)
            else value
        )

    return Counter(map(to_hashable, data if isinstance(data, list) else records(data)))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same schema and rows, ignoring row order."""
    actual = as_table(actual)
    expected = as_table(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n\n{expected.schema}"
    extra = to_multiset(actual) - to_multiset(expected)
    missing = to_multiset(expected) - to_multiset(actual)
    examples = [
        str(row)[:400] for rows in (extra, missing) for row in sorted(rows, key=str)[:2]
    ]
    assert (
        not examples
    ), f"{extra.total()} surplus and {missing.total()} lacking rows, such as {examples}"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
