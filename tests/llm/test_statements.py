"""Tests that plan outputs match their reference SQL statements run in DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from bookwright.llm import plans, statements
from tests.compare import assert_same_table


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (plans.benchmark_overlap, statements.BENCHMARK_OVERLAP_SQL),
        (plans.repeated_lines, statements.REPEATED_LINES_SQL),
        (plans.repeated_passages, statements.REPEATED_PASSAGES_SQL),
    ],
    ids=["benchmark_overlap", "repeated_lines", "repeated_passages"],
)
def test_plan_matches_reference_sql(spark, data_root, plan, statement):
    data_dir = f"{data_root}/sf0.001"
    with duckdb.connect() as db:
        for table in ("documents", "benchmark"):
            db.sql(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'")
        assert_same_table(plan(spark, data_dir), pa.table(db.sql(statement)))
