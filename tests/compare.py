"""Compare a DataFrame with the expected result of a DuckDB reference query."""

from contextlib import redirect_stdout
from io import StringIO

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bookwright.plans import sql
from bookwright.schemas import INPUT_TABLES

# Subtracting nearly equal doubles loses precision, so these columns need a looser tolerance.
_ABSOLUTE_TOLERANCE = {"macd": 1e-7, "macd_signal": 1e-7}


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            conn.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(conn.sql(statement))


def run_named_statement(data_dir: str, name: str) -> pa.Table:
    """Run one of the library's SQL statements by name and return its result."""
    return run_sql(data_dir, sql.build_statement(name))


def assert_matches_sql(actual: DataFrame | pa.Table, data_dir: str, name: str) -> None:
    """Assert that ``actual`` matches the result of the named SQL statement."""
    assert_same_table(actual, run_named_statement(data_dir, name))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.toArrow()
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing doubles to nine significant digits."""
    actual = _normalize_table(
        actual.toArrow() if isinstance(actual, DataFrame) else actual
    )
    expected = _normalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} has other nulls"
            tolerance = _ABSOLUTE_TOLERANCE.get(name, 1e-10)
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=tolerance,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            row_index = next(
                i
                for i, pair in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{name}: {actual.take([row_index]).to_pylist()} != {expected.take([row_index]).to_pylist()}"
            )


def _normalize_table(table: pa.Table) -> pa.Table:
    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type

    table = table.cast(
        pa.schema({field.name: normalize_type(field.type) for field in table.schema})
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
