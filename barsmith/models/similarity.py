"""Market-wide approximate nearest neighbour search using overlapping cells of similar codes.

The days are split into two halves, each with its own centroids, and a cell is a pair of centroids (Babenko and
Lempitsky, "The inverted multi-index", 2012). Broadcasting c centroids per half therefore defines c squared cells.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.neighbours import find_top_neighbours, cosine
from barsmith.operators.series import (
    as_matrix,
    collect_calendar,
    slice_batches,
    build_return_series,
    aggregate_matrix,
    normalize_rows,
)
from barsmith.sources.tables import read_returns
from barsmith.workspace import materialize

NEIGHBOUR_COUNT = 5
MIN_RETURNS = 60
KMEANS_ITERATIONS = 3

# Each code is also hashed into a fallback cell of about this size, so that even outliers get enough neighbours.
_LOT_SIZE = 64
_NEIGHBOURHOODS_PER_CELL = 48
_HALVES = (slice(0, None, 2), slice(1, None, 2))


class CellPlan(NamedTuple):
    centres_per_half: int
    cells_per_code: int


def plan_cells(code_count: int) -> CellPlan:
    """Size the index so cell size and cells per code scale as the cube roots of the code and cell counts respectively.

    Most pairs with a cosine similarity of 0.5 then share a cell even in a large market, and n codes need
    O(n^(5/3)) comparisons. A billion codes need about 3,000 centroids per half.
    """
    disjoint_cells = code_count ** (2 / 3) / 32
    cells_per_code = math.ceil(1.8 * math.sqrt(disjoint_cells))
    return CellPlan(
        math.ceil(math.sqrt(disjoint_cells * cells_per_code)), cells_per_code
    )


def find_nearest_neighbours(
    returns: DataFrame, plan: CellPlan | None = None
) -> DataFrame:
    """Return five approximate nearest neighbours for each code, with their exact cosine similarity.

    Spherical k-means fits the centroids, each code is assigned to its nearest cells, and the search is exact within
    cells. A second pass then compares codes that share a neighbour.
    """
    has_nonzero_return = (F.array_min("returns") != 0) | (F.array_max("returns") != 0)
    series = materialize(
        build_return_series(returns, MIN_RETURNS).filter(has_nonzero_return)
    )
    code_count = series.count()
    assigned = materialize(
        _assign_cells(series, plan or plan_cells(max(code_count, 1)))
    )
    fallback_cell = -1 - F.pmod(
        F.xxhash64("ts_code"), F.lit(max(code_count // _LOT_SIZE, 1))
    )
    members = assigned.select(
        *series.columns, F.explode(F.array_append("cells", fallback_cell)).alias("cell")
    )
    candidates = find_top_neighbours(members, "cell", cosine, NEIGHBOUR_COUNT)
    neighbours = find_top_neighbours(
        _assign_neighbourhoods(series, candidates, code_count),
        "cell",
        cosine,
        NEIGHBOUR_COUNT,
    )
    renamed = neighbours.withColumnsRenamed(
        {"partner": "neighbour_code", "score": "similarity"}
    )
    return renamed.select("ts_code", "neighbour_code", "place", "similarity")


def _assign_neighbourhoods(
    series: DataFrame, candidates: DataFrame, code_count: int
) -> DataFrame:
    """Assign each code to its own and its neighbours' neighbourhoods. These are small, so many share a `cell`."""
    cell_count = max(code_count // _NEIGHBOURHOODS_PER_CELL, 1)
    neighbourhood_keys = F.array_append(F.collect_list("partner"), F.col("ts_code"))
    cells = F.array_distinct(
        F.transform(
            neighbourhood_keys, lambda key: F.pmod(F.hash(key), F.lit(cell_count))
        )
    )
    assigned = materialize(
        series.join(candidates.groupBy("ts_code").agg(cells.alias("cells")), "ts_code")
    )
    return assigned.select(*series.columns, F.explode("cells").alias("cell"))


def _assign_cells(series: DataFrame, plan: CellPlan) -> DataFrame:
    calendar = collect_calendar(series)
    centroids_bc = series.sparkSession.sparkContext.broadcast(
        _fit_centroids(series, calendar, plan.centres_per_half)
    )
    # The cell formed by a code's i-th and j-th nearest centroids can only be in its top m if i * j <= m.
    ranks = np.arange(1, min(plan) + 1)
    first_rank, second_rank = np.nonzero(np.outer(ranks, ranks) <= plan.cells_per_code)

    def add_nearest_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            vectors, rows = (
                normalize_rows(as_matrix(batch, calendar)),
                np.arange(len(batch))[:, None],
            )
            first_scores, second_scores = (
                vectors[:, half] @ centroids_bc.value[:, half].T for half in _HALVES
            )
            first_ids = np.argsort(-first_scores)[:, first_rank]
            second_ids = np.argsort(-second_scores)[:, second_rank]
            top_pairs = np.argsort(
                -first_scores[rows, first_ids] - second_scores[rows, second_ids]
            )[:, : plan.cells_per_code]
            yield batch.append_column(
                "cells",
                pa.array(
                    list(
                        (first_ids * plan.centres_per_half + second_ids)[
                            rows, top_pairs
                        ]
                    )
                ),
            )

    return series.mapInArrow(
        add_nearest_cells, f"{series.schema.toDDL()}, cells ARRAY<BIGINT>"
    )


def _fit_centroids(
    series: DataFrame, calendar: np.ndarray, centroid_count: int
) -> np.ndarray:
    """Fit spherical k-means per half. Row i of the result holds each half's i-th centroid in that half's columns."""
    centroids = _normalize_halves(
        np.random.default_rng(0).normal(size=(centroid_count, len(calendar)))
    )
    for _ in range(KMEANS_ITERATIONS if len(calendar) else 0):
        centroids = _normalize_halves(
            _sum_by_nearest_centroid(series, calendar, centroids)
        )
    return centroids


def _sum_by_nearest_centroid(
    series: DataFrame, calendar: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Sum the unit vectors by nearest centroid, separately for each half."""
    centroids_bc = series.sparkSession.sparkContext.broadcast(centroids)

    def compute_partial_sums(matrix: np.ndarray) -> np.ndarray:
        vectors = normalize_rows(matrix)
        totals = np.zeros_like(centroids_bc.value)
        for half in _HALVES:
            np.add.at(
                totals[:, half],
                (vectors[:, half] @ centroids_bc.value[:, half].T).argmax(axis=1),
                vectors[:, half],
            )
        return totals

    totals = aggregate_matrix(series, calendar, compute_partial_sums)
    centroids_bc.unpersist()
    return totals


def _normalize_halves(centroids: np.ndarray) -> np.ndarray:
    """Scale each half to unit length. The centroid of an empty cluster stays at zero."""
    normalized = np.zeros_like(centroids)
    for half in _HALVES:
        norms = np.linalg.norm(centroids[:, half], axis=1, keepdims=True)
        np.divide(centroids[:, half], norms, out=normalized[:, half], where=norms > 0)
    return normalized


def approx_similar_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each code's five approximate nearest neighbours by return history, across the whole market."""
    return find_nearest_neighbours(read_returns(spark, data_dir))
