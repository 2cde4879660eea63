"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            # Parquet statistics exclude NaN, so DuckDB would wrongly optimize away range checks without can_have_nan.
            conn.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}', can_have_nan = true)"
            )
        return conn.sql(sql).to_arrow_table()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame as a sorted list of tuples, nulls first."""
    collected = [tuple(row) for row in df.select(*columns or "*").collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def to_pandas(result: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pandas() if isinstance(result, pa.Table) else result


def assert_same_rows(
    actual: DataFrame | pa.Table | pd.DataFrame,
    expected: DataFrame | pa.Table | pd.DataFrame,
):
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    sort_columns = sorted(
        actual.columns, key=lambda name: actual[name].dtype.kind == "f"
    )
    actual, expected = (
        pdf.sort_values(sort_columns, ignore_index=True) for pdf in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=1e-8, atol=2e-9
    )


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same column names, types and rows as the DuckDB query result."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)
