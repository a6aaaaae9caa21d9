"""Test helpers to evaluate expressions and SQL, and to compare results ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from lumigrid.sources.schemas import SCHEMAS

Rows = DataFrame | pd.DataFrame | pa.Table


def make_df(spark: SparkSession, **columns) -> DataFrame:
    """Create a DataFrame from lists or arrays, one per column."""
    return spark.createDataFrame(pa.table(columns))


def evaluate_expression(spark: SparkSession, expression: Column, values: list) -> list:
    """Evaluate ``expression`` for each of ``values``, supplied as the column ``value``."""
    return [row[0] for row in make_df(spark, value=values).select(expression).collect()]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return pa.table(connection.sql(sql))


def _sort_rows(rows: Rows) -> pa.Table:
    """Sort by non-float columns first, then by floats cast to float32 to ignore rounding error."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    elif isinstance(rows, pd.DataFrame):
        rows = pa.Table.from_pandas(rows, preserve_index=False)
    exact_keys = {
        f.name: rows[f.name] for f in rows.schema if not pa.types.is_floating(f.type)
    }
    float_keys = {
        name: rows[name].cast("float32")
        for name in rows.column_names
        if name not in exact_keys
    }
    keys = pa.table(exact_keys | float_keys)
    return rows.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that columns, types and rows match, ignoring row order. Null and NaN are distinct."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name in expected.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_timestamp(actual_col.type):
            actual_col = actual_col.cast("int64")
            expected_col = expected_col.cast("int64")
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type}, not {expected_col.type}"
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name} is null in other rows"
        if pa.types.is_floating(expected_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tolerance, atol=1e-18, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), f"{name} differs"
