"""Exact top-k inner-product search (after Li, Chan, Yiu and Mamoulis, "FEXIPRO", 2017).

Within a tile of queries and items, items are scanned in descending norm order, and a query terminates early once no
remaining item can reach its k-th score. For active queries, an SVD rotation concentrates most of each product in the
leading coordinates, and Cauchy-Schwarz bounds the residual. Only pairs that pass both bounds are scored exactly.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.arrays import concat_ranges, find_runs
from barsmith.operators.ranking import top_n_per_group
from barsmith.workspace import materialize

# Target number of vector components per query or item block.
BLOCK_COMPONENTS = 1 << 19
# Partial inner products use the leading singular vectors that cover this fraction of the singular value sum.
HEAD_SHARE = 0.85

_ITEMS_PER_STEP = 512
_QUERIES_PER_BATCH = 256
# Bounds are widened by this fraction of the product of the norms, which exceeds the rounding error of the rotation.
_BOUND_TOLERANCE = 1e-9
_NO_SCORE = np.iinfo(np.int64).min
_MAX_SCORE = np.iinfo(np.int64).max


def quantize(embedding: Column | str, scale: int) -> Column:
    """Quantize each component to `floor(scale * x)`, or null if it is null, non-finite or overflows int64."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(embedding, quantize_component)


def find_top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    skip_own: bool = True,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to `k` items with the highest inner product per query, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer array `vector`; other columns are ignored. `skip_own` excludes the item
    with the same id as the query. Ties go to the smaller id. Rows with a null id, vector or component are dropped.
    Shorter vectors, including empty ones, are zero-padded. Scores that overflow int64 saturate. Rows are deduplicated
    by id, keeping the greatest vector. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries, num_query_blocks = _assign_blocks(queries, block_components)
    items, num_item_blocks = _assign_blocks(items, block_components)
    tile_keys = ["query_block", "item_block"]
    queries = _replicate_across_blocks(
        queries, "query_block", "item_block", num_item_blocks
    ).groupBy(*tile_keys)
    items = _replicate_across_blocks(
        items, "item_block", "query_block", num_query_blocks
    ).groupBy(*tile_keys)
    search = partial(_search_tile, k=k, skip_own=skip_own)
    candidates = queries.cogroup(items).applyInArrow(
        search, "query_id BIGINT, vec_id BIGINT, score BIGINT"
    )
    top_k = top_n_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _assign_blocks(df: DataFrame, block_components: int) -> tuple[DataFrame, int]:
    valid = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    valid = valid.filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))
    deduplicated = materialize(
        valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )
    num_components = deduplicated.agg(
        F.count("*") * F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()[0]
    num_blocks = max(math.ceil(num_components / block_components), 1)
    return (
        deduplicated.withColumn("block", F.pmod(F.hash("vec_id"), F.lit(num_blocks))),
        num_blocks,
    )


def _replicate_across_blocks(
    df: DataFrame, block_col: str, other_block_col: str, num_other_blocks: int
) -> DataFrame:
    other_block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
    return df.withColumnRenamed("block", block_col).withColumn(
        other_block_col, other_block_ids
    )


def _search_tile(
    queries: pa.Table, items: pa.Table, *, k: int, skip_own: bool
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(items):
        query_ids, (query_vectors, item_vectors) = queries[
            "vec_id"
        ].to_numpy(), _to_matrices(queries, items)
        index = NormSortedItems(items["vec_id"].to_numpy(), item_vectors)
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            ids = query_ids[start : start + _QUERIES_PER_BATCH]
            top_ids, scores = index.search(
                query_vectors[start : start + len(ids)], k, ids if skip_own else None
            )
            rows, ranks = np.nonzero(scores != _NO_SCORE)
            results.append(
                np.stack([ids[rows], top_ids[rows, ranks], scores[rows, ranks]])
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _to_matrices(queries: pa.Table, items: pa.Table) -> list[np.ndarray]:
    vectors = pa.concat_arrays([*queries["vector"].chunks, *items["vector"].chunks])
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(sizes.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return np.split(matrix, [len(queries)])


class NormSortedItems:
    """An SVD-rotated block of items sorted by descending norm. `multiplied` counts the pairs that were not pruned."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        norms = np.linalg.norm(vectors, axis=1)
        order = np.lexsort((ids, -norms))
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.lengths = norms[order]
        _, singular_values, basis = np.linalg.svd(
            np.linalg.qr(vectors, mode="r"), full_matrices=False
        )
        self.head = basis[
            : np.searchsorted(
                np.cumsum(singular_values), HEAD_SHARE * singular_values.sum()
            )
            + 1
        ]
        self.summaries = self._summaries(self.vectors)
        self.multiplied = 0

    def _summaries(self, vectors: np.ndarray) -> np.ndarray:
        """Summarise each vector as its leading coordinates, residual norm and a tolerance term.

        The inner product of two summaries is an upper bound on that of the original vectors.
        """
        leading = vectors @ self.head.T
        residual_norms = np.linalg.norm(vectors - leading @ self.head, axis=1)
        return np.column_stack(
            [
                leading,
                residual_norms,
                math.sqrt(_BOUND_TOLERANCE) * np.linalg.norm(vectors, axis=1),
            ]
        )

    def search(
        self, queries: np.ndarray, k: int, excluded_ids: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` item ids and scores per query. `excluded_ids` holds one item id to skip for each query."""
        summaries = self._summaries(queries)
        norms = np.linalg.norm(queries, axis=1)
        top_ids = np.zeros((len(queries), k), np.int64)
        top_scores = np.full((len(queries), k), _NO_SCORE)
        active, start = np.arange(len(queries)), 0
        while start < len(self.ids) and len(active):
            # Steps start small, because nothing can be pruned until a query has k scores.
            stop = start + min(start + k + 1, _ITEMS_PER_STEP)
            thresholds = np.where(
                top_scores[:, -1] > -_MAX_SCORE, top_scores[:, -1], -np.inf
            )
            active = active[
                norms[active] * self.lengths[start] * (1 + _BOUND_TOLERANCE)
                >= thresholds[active]
            ]
            rows, items = np.nonzero(
                summaries[active] @ self.summaries[start:stop].T
                >= thresholds[active, None]
            )
            rows = active[rows]
            items = items + start
            start = stop

            self.multiplied += len(rows)
            scores = np.einsum("ij,ij->i", queries[rows], self.vectors[items])
            ids = self.ids[items]
            if norms.max() * self.lengths[0] > _MAX_SCORE / 2:
                scores = _saturate_overflow(
                    scores,
                    np.einsum(
                        "ij,ij->i", queries[rows].astype(float), self.vectors[items]
                    ),
                )
            is_better = (scores > top_scores[rows, -1]) | (
                (scores == top_scores[rows, -1]) & (ids < top_ids[rows, -1])
            )
            if excluded_ids is not None:
                is_better &= ids != excluded_ids[rows]
            _merge_candidates(
                top_ids, top_scores, rows[is_better], ids[is_better], scores[is_better]
            )
        return top_ids, top_scores


def _saturate_overflow(int_scores: np.ndarray, float_scores: np.ndarray) -> np.ndarray:
    """Clamp integer scores that overflowed, detecting wraparound by comparison with their floating-point estimates."""
    limit = np.where(float_scores > 0, _MAX_SCORE, -_MAX_SCORE)
    return np.where(
        (np.abs(float_scores - int_scores) > _MAX_SCORE) | (int_scores == _NO_SCORE),
        limit,
        int_scores,
    )


def _merge_candidates(
    top_ids: np.ndarray,
    top_scores: np.ndarray,
    rows: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Merge new candidates into each row's top-k list in place."""
    updated_rows = np.unique(rows)
    k = top_ids.shape[1]
    rows = np.concatenate([rows, np.repeat(updated_rows, k)])
    ids = np.concatenate([ids, top_ids[updated_rows].ravel()])
    scores = np.concatenate([scores, top_scores[updated_rows].ravel()])
    order = np.lexsort((ids, ~scores, rows))
    top_indices = order[
        concat_ranges(find_runs(rows[order])[0], np.full(len(updated_rows), k))
    ].reshape(-1, k)
    top_ids[updated_rows], top_scores[updated_rows] = (
        ids[top_indices],
        scores[top_indices],
    )
