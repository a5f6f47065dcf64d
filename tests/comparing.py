"""Helpers for comparing query results with reference SQL and with each other."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickertide.sql import load_statement


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(query))


def run_reference_query(data_dir: str | Path, name: str) -> pa.Table:
    """Run the named SQL statement from the library in DuckDB and return its result."""
    return run_sql(data_dir, load_statement(name))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles use a relative tolerance of 1e-9."""
    actual, expected = (_to_sorted_table(data) for data in (actual, expected))
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_timestamp(actual_col.type):
            expected_col = expected_col.cast(actual_col.type)
        assert actual_col.type == expected_col.type, name
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_floating(actual_col.type):
            # A price can be far smaller than any absolute tolerance.
            abs_tolerance = 0 if "price" in name or "usd" in name else 1e-11
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=abs_tolerance,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), name


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
