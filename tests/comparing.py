"""Test helpers for order-insensitive result comparison and query plan inspection."""

from __future__ import annotations

import io
import json
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from platerun.plans.cross_checks import load_sql
from platerun.sources.tables import INPUT_SCHEMAS
from tests.brute_force import decode_accepted_orders, build_document_fields
from tests.samples import Row, read_rows

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, with a rounding tolerance for floats only."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert that the schema and rows match DuckDB's result for ``sql`` over the input tables."""
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        path = data_dir / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    expected = connection.sql(sql)
    actual_columns = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in actual.dtypes
    ]
    expected_columns = list(zip(expected.columns, map(str, expected.types)))
    assert actual_columns == expected_columns, f"{actual_columns} != {expected_columns}"
    assert_same_rows(actual, expected.fetchall())


def read_first_orders(data_dir: Path) -> list[Row]:
    """Return the first accepted order for each delivery ID, decoded in pure Python."""
    orders = decode_accepted_orders(read_rows(data_dir, "order_messages"))
    return list({order["delivery_id"]: order for order in reversed(orders)}.values())


def assert_documents_of(documents_df: DataFrame, orders: Iterable[Row]) -> None:
    """Assert that each order has one document with exactly the expected fields and field order."""
    actual = [
        (d.doc_id, json.loads(d.doc, object_pairs_hook=list))
        for d in documents_df.collect()
    ]
    assert sorted(actual) == sorted(
        (o["delivery_id"], build_document_fields(o)) for o in orders
    )
    assert all(isinstance(dict(fields)["deliveryCharge"], int) for _, fields in actual)


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with floats rounded, so floating-point error can't reorder rows."""
    values = (
        float(f"{value:.7g}") if isinstance(value, float) else value for value in row
    )
    return tuple(
        (0, 0) if value is None or value != value else (1, value) for value in values
    )
