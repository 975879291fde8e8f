"""Helpers for building small input tables and inspecting job output."""

import json
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from barsmith.schemas import MEASURES, TABLE_SCHEMAS


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def make_dataframe(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables as Parquet, empty unless rows are given."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def make_quote(
    row_id: int,
    ts_code: str,
    trade_date: str | None,
    price: float | None = 10.0,
    **columns,
) -> dict:
    """Build a raw quote row with every measure set to `price`, unless overridden in `columns`."""
    metadata = {
        "row_id": row_id,
        "ts_code": ts_code,
        "trade_date": trade_date,
        "pulled_at": datetime(2012, 3, 14, 17),
    }
    return {**metadata, **dict.fromkeys(MEASURES, price), **columns}


def make_snapshot(
    row_id: int, ts_code: str, trade_date: str | None = "20120314", **columns
) -> dict:
    """Build a fundamentals row that passes the screens, unless overridden in `columns`."""
    return {
        "row_id": row_id,
        "ts_code": ts_code,
        "trade_date": trade_date,
        "name": "Alpha",
        "area": "North",
        **columns,
    }


def make_returns_df(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Build daily returns from a code-by-day matrix, skipping NaN entries. Row indices become the codes."""
    code_indices, day_indices = np.nonzero(~np.isnan(matrix))
    codes = [f"{index:06d}" for index in code_indices]
    return spark.createDataFrame(
        pa.table(
            {
                "ts_code": codes,
                "trade_date": day_indices.astype("M8[D]"),
                "pct_chg": matrix[code_indices, day_indices],
            }
        )
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*(columns or df.columns))
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def approx_rows(rows: Iterable[tuple]) -> list:
    """Wrap expected rows in `pytest.approx` to tolerate floating-point error."""
    return [pytest.approx(row, abs=1e-9) for row in rows]


def report(output: str, name: str) -> dict:
    return json.loads(Path(output, "reports", f"{name}.json").read_text())


def list_data_files(*path_parts: str | Path) -> set[Path]:
    """List data files recursively. Spark uses new file names on each write, so an unchanged set means no rewrite."""
    return set(Path(*path_parts).rglob("part-*"))


def get_rewritten_partitions(
    files_before: set[Path], *path_parts: str
) -> set[tuple[int, int]]:
    """Return the (month, bucket) of each serving table partition containing a file not in `files_before`."""
    new_files = set(Path(*path_parts).glob("month=*/bucket=*/part-*")) - files_before
    return {
        tuple(int(segment.partition("=")[2]) for segment in path.parts[-3:-1])
        for path in new_files
    }
