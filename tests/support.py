"""Helpers for building input tables and comparing results."""

from __future__ import annotations

import json
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from shelfrank.sources.files import Location
from shelfrank.sources.schemas import SCHEMAS


def collect_rows(table: DataFrame | pa.Table) -> list[dict]:
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def index_by_key(table: DataFrame | pa.Table, key: str) -> dict:
    rows = collect_rows(table)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def make_input_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name].struct()))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_input_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def read_table(folder: str | Path, name: str) -> pa.Table:
    return pq.read_table(f"{folder}/{name}.parquet")


def read_parquet_rows(folder: str | Path) -> list[dict]:
    return pq.read_table(folder).to_pylist()


def read_json_lines(folder: Path) -> list[dict]:
    part_files = sorted(folder.glob("part-*"))
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]


def run_sql(statement: str, folder: str | Path) -> pa.Table:
    """Run DuckDB SQL with the folder's input tables as views."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def query_vectors_by_key(subquery: str, folder: str) -> dict:
    """Run a shared SQL subquery and return its vectors, keyed by the first column."""
    table = run_sql(f"FROM {subquery}", folder)
    return dict(zip(table[0].to_pylist(), map(np.array, table["v"].to_pylist())))


def load_factors(folder: Path) -> tuple[dict, dict]:
    """Load the user and item factors from the latest model version, keyed by ID."""
    factor_rows = [
        row
        for row in read_parquet_rows(max(folder.glob("version-*")))
        if row["factors"]
    ]
    return tuple(
        {
            row["id"]: np.array(row["factors"])
            for row in factor_rows
            if row["kind"] == kind
        }
        for kind in ("user", "item")
    )


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _is_close(left[k], right[k]) for k in left
        )
    return left == right


def _sort_key(row: dict) -> tuple[str, str]:
    values = [row[name] for name in sorted(row)]
    exact_values = [v for v in values if not isinstance(v, float | list)]
    return repr(exact_values), repr(
        [f"{v:.6g}" for v in values if isinstance(v, float)]
    )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"\n got    {actual_row}\n wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(df: DataFrame, statement: str, folder: str | Path) -> None:
    """Assert that the DataFrame and SQL result have the same rows and column names, order and types."""
    expected = run_sql(statement, folder)
    expected_schema = from_arrow_schema(
        expected.schema, prefer_timestamp_ntz=True
    ).simpleString()
    assert (
        df.schema.simpleString() == expected_schema
    ), f"{df.schema.simpleString()} != {expected_schema}"
    assert_same_rows(collect_rows(df), collect_rows(expected))


@contextmanager
def session_settings(spark, settings: dict):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Interrupted(Exception):
    pass


def interrupt_at_marker(monkeypatch: pytest.MonkeyPatch, *, written: bool) -> None:
    """Interrupt a job just before it writes a completion marker, or just after if `written` is true."""
    original_mark_finished = Location.mark_finished

    def raise_interruption(path: Location, *args) -> None:
        if written:
            original_mark_finished(path, *args)
        raise Interrupted

    monkeypatch.setattr(Location, "mark_finished", raise_interruption)
