"""Exact top-k similarity search over return series within a group, without materializing a row per pair.

Each group is hashed into panels of bounded size. Each pair of panels (a tile) is scored in one task using blocked
matrix multiplication, and only the top k neighbours per code are emitted. A larger group therefore produces more
tasks rather than larger ones.
"""

from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.operators.joins import join_lookup
from barsmith.operators.ranking import top_n_per_group
from barsmith.operators.series import as_matrix, normalize_rows

BLOCK_SIZE = 1024
# Each series is shuffled once per panel in its group, so multi-block panels reduce shuffle volume by this factor.
BLOCKS_PER_PANEL = 5

# Round scores to this many decimals so that floating-point noise does not break ties.
SCORE_DECIMALS = 12

# Takes two (codes x days) matrices with NaN for missing returns. Returns the pairwise scores, with NaN for
# ineligible pairs.
Scorer = Callable[[np.ndarray, np.ndarray], np.ndarray]


def find_top_neighbours(
    series: DataFrame,
    group_col: str,
    scorer: Scorer,
    k: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each code's `k` highest-scoring neighbours among the codes with the same `group_col` value.

    The output has `ts_code`, `partner`, `score`, `day_count` (overlapping days), the group column and `place`.
    Ties go to the lowest partner code. A code may belong to several groups. `series` is read twice.
    """
    panel_counts = series.groupBy(group_col).agg(
        F.ceil(F.count("*") / (block_size * BLOCKS_PER_PANEL)).alias("panels")
    )
    bucketed = join_lookup(series, panel_counts, [group_col], spread_by="ts_code")
    bucketed = bucketed.withColumn("panel", F.pmod(F.xxhash64("ts_code"), "panels"))
    replicated = bucketed.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("panels") - 1))
    )
    tiles = replicated.withColumns(
        {"first": F.least("panel", "other"), "second": F.greatest("panel", "other")}
    )

    def score_tile(key: tuple, tile: pa.Table) -> pa.Table:
        neighbours = _top_k_in_tile(
            tile, key[1].as_py(), key[2].as_py(), scorer, k, block_size
        )
        return neighbours.append_column(
            group_col, pa.repeat(key[0], neighbours.num_rows)
        )

    schema = f"ts_code STRING, partner STRING, score DOUBLE, day_count BIGINT, {group_col} {dict(series.dtypes)[group_col]}"
    candidates = tiles.groupBy(group_col, "first", "second").applyInArrow(
        score_tile, schema
    )
    unique_pairs = candidates.groupBy("ts_code", "partner").agg(
        *(F.max(name).alias(name) for name in ("score", "day_count", group_col))
    )
    return top_n_per_group(unique_pairs, ["ts_code"], [F.desc("score"), "partner"], k)


def _top_k_in_tile(
    tile: pa.Table,
    left_panel: int,
    right_panel: int,
    scorer: Scorer,
    k: int,
    block_size: int,
) -> pa.Table:
    tile = tile.sort_by("ts_code").combine_chunks()

    def split_panel(panel: int) -> list[np.ndarray]:
        rows = np.flatnonzero(np.asarray(tile["panel"]) == panel)
        return [
            rows[start : start + block_size]
            for start in range(0, len(rows), block_size)
        ]

    left_blocks = split_panel(left_panel)
    pairs = (
        combinations_with_replacement(left_blocks, 2)
        if left_panel == right_panel
        else product(left_blocks, split_panel(right_panel))
    )
    candidates = [
        result
        for left, right in pairs
        for result in _top_k_in_blocks(tile, left, right, scorer, k)
    ]
    codes, partners, scores, day_counts = map(
        np.concatenate, zip(*candidates, [np.zeros(0, int)] * 4)
    )
    order = np.lexsort((partners, -scores, codes))
    top_k = order[
        np.arange(len(order)) - np.searchsorted(codes[order], codes[order]) < k
    ]
    return pa.table(
        {
            "ts_code": tile["ts_code"].take(codes[top_k]),
            "partner": tile["ts_code"].take(partners[top_k]),
            "score": scores[top_k].astype(float),
            "day_count": day_counts[top_k],
        }
    )


def _top_k_in_blocks(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, scorer: Scorer, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices, top-k neighbour indices, scores and overlap counts. One matrix keeps scores symmetric."""
    rows = np.union1d(left, right)
    matrix = as_matrix(tile.take(rows))
    left = rows.searchsorted(left)
    right = rows.searchsorted(right)
    scores = np.nan_to_num(scorer(matrix[left], matrix[right]), nan=-np.inf).round(
        SCORE_DECIMALS
    )
    if left[0] == right[0]:
        scores = np.minimum(scores, scores.T)
        np.fill_diagonal(scores, -np.inf)
        candidates = [_top_k_per_row(scores, left, right, k)]
    else:
        candidates = [
            _top_k_per_row(scores, left, right, k),
            _top_k_per_row(scores.T, right, left, k),
        ]
    has_return = ~np.isnan(matrix)
    for codes, partners, top_scores in candidates:
        yield rows[codes], rows[partners], top_scores, (
            has_return[codes] & has_return[partners]
        ).sum(axis=1)


def _top_k_per_row(
    scores: np.ndarray, row_labels: np.ndarray, col_labels: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return row labels, column labels and values of each row's top `k` finite scores. Ties go to the first column."""
    remaining = scores.copy()
    row_indices = np.arange(len(row_labels))
    top_indices = np.empty((len(row_labels), min(k, len(col_labels))), dtype=int)
    top_scores = np.empty(top_indices.shape)
    for rank in range(top_indices.shape[1]):
        top_indices[:, rank] = remaining.argmax(axis=1)
        top_scores[:, rank] = remaining[row_indices, top_indices[:, rank]]
        remaining[row_indices, top_indices[:, rank]] = -np.inf
    is_finite = np.isfinite(top_scores)
    return (
        row_labels[is_finite.nonzero()[0]],
        col_labels[top_indices[is_finite]],
        top_scores[is_finite],
    )


def cosine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise cosine similarity over the full calendar, treating missing returns as 0."""
    return normalize_rows(left) @ normalize_rows(right).T


def pearson(left: np.ndarray, right: np.ndarray, min_days: int) -> np.ndarray:
    """Compute pairwise correlation on overlapping days; NaN if fewer than `min_days` or either side is constant."""
    left_mask = (~np.isnan(left)).astype(float)
    right_mask = (~np.isnan(right)).astype(float)
    x, y = (
        np.nan_to_num(side - np.nanmean(side, axis=1, keepdims=True))
        for side in (left, right)
    )
    day_counts = left_mask @ right_mask.T
    day_counts[day_counts < min_days] = np.nan
    sum_x, sum_y = x @ right_mask.T, left_mask @ y.T
    sum_sq_x = x**2 @ right_mask.T
    sum_sq_y = left_mask @ (y**2).T
    sq_dev_x = sum_sq_x - sum_x**2 / day_counts
    sq_dev_y = sum_sq_y - sum_y**2 / day_counts
    with np.errstate(invalid="ignore", divide="ignore"):
        scores = (x @ y.T - sum_x * sum_y / day_counts) / np.sqrt(sq_dev_x * sq_dev_y)

    # A series that is nearly constant on the overlap causes catastrophic cancellation. Recompute those pairs directly.
    unstable_pairs = np.argwhere(
        (sq_dev_x <= 1e-4 * sum_sq_x) | (sq_dev_y <= 1e-4 * sum_sq_y)
    )
    for start in range(0, len(unstable_pairs), BLOCK_SIZE):
        rows, columns = unstable_pairs[start : start + BLOCK_SIZE].T
        scores[rows, columns] = _rowwise_correlations(left[rows], right[columns])
    return scores


def _rowwise_correlations(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Correlate paired rows on overlapping days. Shifting first centres a constant row to exactly zero, giving NaN."""
    stacked = np.where(np.isnan(left) | np.isnan(right), np.nan, [left, right])
    stacked -= np.nanmin(stacked, axis=2, keepdims=True)
    x, y = np.nan_to_num(stacked - np.nanmean(stacked, axis=2, keepdims=True))
    with np.errstate(invalid="ignore"):
        return (x * y).sum(axis=1) / (
            np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1)
        )
