"""Vector representations of return series, one row per code, for jobs that use linear algebra."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CODES_PER_SLICE = 2048


def build_return_series(returns: DataFrame, min_days: int) -> DataFrame:
    """Build date-ordered `days` (since the epoch) and `returns` arrays per code with at least `min_days` returns."""
    point = F.struct(F.unix_date("trade_date").alias("day"), "pct_chg")
    series = (
        returns.repartition("ts_code")
        .groupBy("ts_code")
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
    )
    return series.filter(F.size("points") >= min_days).select(
        "ts_code",
        F.col("points.day").alias("days"),
        F.col("points.pct_chg").alias("returns"),
    )


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches of series into slices small enough to convert to dense matrices."""
    return (
        batch.slice(start, _CODES_PER_SLICE)
        for batch in batches
        for start in range(0, len(batch), _CODES_PER_SLICE)
    )


def as_matrix(
    series: pa.Table | pa.RecordBatch, calendar: np.ndarray | None = None
) -> np.ndarray:
    """Convert `build_return_series` rows to a (codes x days) matrix, with NaN for missing returns."""
    days = np.asarray(pc.list_flatten(series["days"]))
    calendar = np.unique(days) if calendar is None else calendar
    row_indices = np.repeat(
        np.arange(series.num_rows), np.asarray(pc.list_value_length(series["days"]))
    )
    matrix = np.full((series.num_rows, len(calendar)), np.nan)
    matrix[row_indices, np.searchsorted(calendar, days)] = np.asarray(
        pc.list_flatten(series["returns"])
    )
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Fill missing returns with 0 and scale each row to unit L2 norm."""
    filled = np.nan_to_num(matrix)
    filled /= np.abs(filled).max(axis=1, keepdims=True)
    return filled / np.linalg.norm(filled, axis=1, keepdims=True)


def collect_calendar(series: DataFrame) -> np.ndarray:
    """Collect the distinct days on which any series has a return, in ascending order."""
    return np.sort(
        series.select(F.explode("days")).distinct().toArrow().column(0).to_numpy()
    )


def aggregate_matrix(
    series: DataFrame,
    calendar: np.ndarray,
    map_func: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Apply `map_func` to each `as_matrix` slice and sum the resulting fixed-shape matrices over all codes.

    Each task computes a partial sum, and the partial sums are merged row by row across the cluster. Only the
    final matrix is collected to the driver, so its shape must not depend on the number of codes.
    """
    schema = "row_no BIGINT, cells ARRAY<DOUBLE>"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            map_func(as_matrix(batch, calendar)) for batch in slice_batches(batches)
        )
        if isinstance(total, np.ndarray):
            yield pa.record_batch(
                {"row_no": np.arange(len(total)), "cells": list(total)}
            )

    def merge_row_sums(partial_sums: pa.Table) -> pa.Table:
        cells = np.asarray(pc.list_flatten(partial_sums["cells"])).reshape(
            partial_sums.num_rows, -1
        )
        return pa.table(
            {"row_no": partial_sums["row_no"][:1], "cells": [cells.sum(axis=0)]}
        )

    rows = (
        series.mapInArrow(sum_partition, schema)
        .groupBy("row_no")
        .applyInArrow(merge_row_sums, schema)
        .toArrow()
    )
    return np.asarray(pc.list_flatten(rows.sort_by("row_no")["cells"])).reshape(
        rows.num_rows, -1
    )
