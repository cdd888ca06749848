"""Helpers for comparing job output with DuckDB reference queries over the same files."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run SQL with each table in ``data_dir`` and ``extra_tables`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and float rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name, dtype in _get_column_types(actual):
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(dtype):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            tolerance = 1e-6 if dtype == pa.float32() else 1e-9
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i
                for i, pair in enumerate(zip(actual_col, expected_col))
                if pair[0] != pair[1]
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            ), name


def assert_matches_sql(actual: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    assert_same_rows(actual, run_sql(data_dir, sql))


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sort_rows(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
