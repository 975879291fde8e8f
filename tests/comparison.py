"""Helpers for comparing a job's result with a DuckDB query over the same tables."""

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.dataset
from pyspark.sql import DataFrame

from barsmith.schemas import TABLE_SCHEMAS
from barsmith.sources.tables import table_path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.from_arrow(
                pyarrow.dataset.dataset(table_path(data_dir, name)).to_table()
            ).create(name)
        return conn.sql(sql).to_arrow_table()


def run_sql_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas(date_as_object=False)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring order. Floats are compared with a tolerance of 1e-9."""
    actual, expected = (
        rows if isinstance(rows, pa.Table) else rows.toArrow()
        for rows in (actual, expected)
    )
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns + float_columns:
        if name in float_columns:
            is_close = np.isclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
            matches = is_close & (
                actual[name].is_null().to_numpy() == expected[name].is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    left == right
                    for left, right in zip(
                        actual[name].to_pylist(), expected[name].to_pylist()
                    )
                ]
            )
        if not matches.all():
            idx = [int(matches.argmin())]
            raise AssertionError(
                f"{name} differs: {actual.take(idx).to_pylist()} != {expected.take(idx).to_pylist()}"
            )
