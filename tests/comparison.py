"""Helpers for inspecting results and comparing them with each other or with DuckDB output."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point columns are compared with a tolerance because summation order can vary.
    """
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-8, atol=1e-8, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), field.name


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def matrix(df: DataFrame, *columns: str, order_by: str = "obs_id") -> np.ndarray:
    """Collect numeric columns of a small DataFrame into a 2D array sorted by ``order_by``."""
    table = (
        df.select(order_by, *[c for c in columns if c != order_by])
        .toArrow()
        .sort_by(order_by)
    )
    return np.column_stack([table[name].to_numpy() for name in columns])


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()
