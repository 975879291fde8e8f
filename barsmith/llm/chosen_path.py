"""Chosen-path trees over MinHash sketches (Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join").

Each tree node is a set of documents. Its path selects sketch positions, and its documents are partitioned by their
MinHash values at those positions, so two documents share a branch with probability equal to their similarity. Sketches
in small nodes are compared by brute force. Enough independent trees are used to reach the target recall for pairs at
the similarity threshold.

Matching pairs are never enumerated. Matches only merge documents into candidate clusters for exact verification.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.arrays import find_runs, splitmix64
from barsmith.llm.batches import map_small_groups
from barsmith.llm.shingles import SKETCH_SIZE
from barsmith.operators.components import connected_components
from barsmith.operators.joins import join_lookup, union_all_by_name
from barsmith.workspace import materialize

# The first levels of a tree have one branch each and are computed per document, before any shuffle.
TRUNK_DEPTH = 3
LEAF_DOCS = 32
# Nodes with more documents are too large for one task and are split across executors, for up to `MAX_CLUSTER_LEVELS`
# levels. A node that is still too large becomes a single candidate cluster, so no pairs are lost.
TASK_DOCS = 4096
MAX_CLUSTER_LEVELS = 8


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest in which a pair with similarity `threshold` collides and matches with probability `recall`."""

    threshold: float
    recall: float

    def __post_init__(self):
        if not (0.3 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie between 0.3 and 1, and the recall between 0 and 1."
            )

    @property
    def branches(self) -> int:
        return math.ceil(1.5 / self.threshold)

    @property
    def trees(self) -> int:
        """The number of trees, chosen to use half of the false negative budget.

        Below the trunk, a pair's survival is modelled as a branching process.
        """
        survival_prob = 1.0
        for _ in range(100):
            survival_prob = 1 - (1 - self.threshold * survival_prob) ** self.branches
        collision_prob = min(self.threshold**TRUNK_DEPTH * survival_prob, self.recall)
        return math.ceil(math.log((1 - self.recall) / 2, 1 - collision_prob))

    @property
    def min_agreement(self) -> int:
        """The number of equal sketch positions needed to match. Uses the other half of the false negative budget."""
        binomial_pmf = [
            math.comb(SKETCH_SIZE, k)
            * self.threshold**k
            * (1 - self.threshold) ** (SKETCH_SIZE - k)
            for k in range(SKETCH_SIZE + 1)
        ]
        return int(np.searchsorted(np.cumsum(binomial_pmf), (1 - self.recall) / 2))

    def trunks(self, minhashes: np.ndarray) -> np.ndarray:
        """Return the node at the end of each tree's trunk for each row of MinHash values."""
        paths = np.tile(
            splitmix64(np.arange(self.trees, dtype=np.uint64)), (len(minhashes), 1)
        )
        for _ in range(TRUNK_DEPTH):
            paths = _extend_paths(paths, minhashes)
        return paths.view(np.int64)

    def children(self, nodes: np.ndarray, sketches: np.ndarray) -> np.ndarray:
        """Return each sketch's child node on every branch of its current node."""
        paths = splitmix64(
            nodes.view(np.uint64)[:, None] + np.arange(self.branches, dtype=np.uint64)
        )
        return _extend_paths(paths, sketches).view(np.int64)


def _extend_paths(paths: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return splitmix64(
        paths
        ^ np.take_along_axis(tokens, (paths % SKETCH_SIZE).astype(np.intp), axis=1)
    )


def find_candidate_clusters(
    docs: DataFrame, forest: ChosenPathForest, task_docs: int = TASK_DOCS
) -> DataFrame:
    """Return `doc_id` and `component` (the candidate cluster id) for each document whose sketch matches another.

    `docs` must have a unique `doc_id`, `n_shingles`, the forest's `trunks` and a `sketch` of one byte per MinHash.
    """
    sketches = docs.select("doc_id", "n_shingles", "sketch")
    # A member's `label` is the id of a document known to be in the same candidate cluster.
    members = docs.select(
        F.explode("trunks").alias("node"), "doc_id", F.col("doc_id").alias("label")
    )
    edges = []
    for level in range(MAX_CLUSTER_LEVELS + 1):
        nodes = materialize(_filter_active_nodes(members))
        small = nodes.filter(F.col("size") <= task_docs)
        large = nodes.filter(F.col("size") > task_docs)
        small_members = join_lookup(
            members, small.select("node"), ["node"], spread_by="doc_id"
        ).join(sketches, "doc_id")
        edges.append(
            map_small_groups(
                small_members.drop("label"),
                "node",
                _make_node_searcher(forest),
                "doc_id LONG, label LONG",
            )
        )
        if large.isEmpty():
            break
        pivots = large.join(
            sketches.select(
                F.col("doc_id").alias("pivot"), F.col("sketch").alias("centre")
            ),
            "pivot",
        )
        large_members = join_lookup(members, pivots, ["node"], spread_by="doc_id")
        if level == MAX_CLUSTER_LEVELS:
            edges.append(large_members.select("doc_id", F.col("pivot").alias("label")))
        else:
            members = materialize(
                large_members.join(sketches, "doc_id").mapInArrow(
                    _make_node_splitter(forest), members.schema
                )
            )
            edges.append(members.filter("label != doc_id").select("doc_id", "label"))
    return find_document_components(union_all_by_name(edges))


def find_document_components(edges: DataFrame) -> DataFrame:
    """Return `doc_id` and its connected `component` (an arbitrary member's id) for a two-column edge list."""
    components = connected_components(
        edges.select(*(F.col(column).cast("string") for column in edges.columns))
    )
    return components.select(
        F.col("node").cast("long").alias("doc_id"), F.col("component").cast("long")
    )


def _filter_active_nodes(members: DataFrame) -> DataFrame:
    """Return nodes that still have multiple labels, deduplicating leaves with identical members across trees."""
    nodes = members.groupBy("node").agg(
        F.count("*").alias("size"),
        F.min("label").alias("pivot"),
        F.max("label").alias("last_label"),
        F.bit_xor(F.xxhash64("doc_id")).alias("roster"),
    )
    dedup_key = (
        F.when(F.col("size") <= LEAF_DOCS, F.col("roster"))
        .otherwise(F.col("node"))
        .alias("identity")
    )
    distinct = (
        nodes.filter("pivot != last_label")
        .groupBy("size", "pivot", dedup_key)
        .agg(F.min("node").alias("node"))
    )
    return distinct.drop("identity")


def _make_node_splitter(forest: ChosenPathForest) -> Callable:
    """Return a `mapInArrow` function that moves the members of large nodes down one level.

    Members that match their node's pivot take its label, so a huge group of near-duplicates is resolved in one step.
    """
    min_agreement = forest.min_agreement

    def split_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = _to_sketch_matrix(batch["sketch"])
            matches_pivot = (sketches == _to_sketch_matrix(batch["centre"])).sum(
                axis=1
            ) >= min_agreement
            yield pa.record_batch(
                {
                    "node": forest.children(batch["node"].to_numpy(), sketches).ravel(),
                    "doc_id": np.repeat(batch["doc_id"], forest.branches),
                    "label": np.repeat(
                        np.where(matches_pivot, batch["pivot"], batch["label"]),
                        forest.branches,
                    ),
                }
            )

    return split_nodes


def _make_node_searcher(forest: ChosenPathForest) -> Callable:
    """Return a function that expands a node to its leaves in one task and links matching documents in each leaf."""
    min_agreement = forest.min_agreement

    def search_node(node: pa.Table) -> pa.Table:
        node = node.sort_by("doc_id")
        ids = node["doc_id"].to_numpy()
        sizes = node["n_shingles"].to_numpy()
        sketches = _to_sketch_matrix(node["sketch"])

        def is_match(row: int, others: np.ndarray) -> np.ndarray:
            ratio = np.minimum(sizes[others], sizes[row]) / np.maximum(
                sizes[others], sizes[row]
            )
            return (ratio >= forest.threshold) & (
                (sketches[others] == sketches[row]).sum(axis=1) >= min_agreement
            )

        leaves = _iter_leaves(forest, node["node"][0].as_py(), sketches)
        rows, labels = np.hstack(
            [(leaf, label_components(leaf, is_match)) for leaf in leaves]
            or [np.zeros((2, 0), int)]
        )
        return pa.table(
            {"doc_id": ids[rows[rows != labels]], "label": ids[labels[rows != labels]]}
        )

    return search_node


def _iter_leaves(
    forest: ChosenPathForest, root: int, sketches: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the row indices of each leaf. A node is also a leaf if splitting it would not reduce the pair count."""
    stack = [(root, np.arange(len(sketches)))]
    while stack:
        node, rows = stack.pop()
        if len(rows) > LEAF_DOCS:
            children = forest.children(np.full(len(rows), node), sketches[rows]).ravel()
            order = np.argsort(children, kind="stable")
            starts, sizes = find_runs(children[order])
            if sizes @ (sizes - 1) < len(rows) * (len(rows) - 1):
                for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):
                    stack.append(
                        (
                            children[order[start]],
                            rows[order[start : start + size] // forest.branches],
                        )
                    )
                continue
        yield rows


def label_components(
    items: np.ndarray, is_adjacent: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Label each item with the first item in its connected component. Already connected items are not compared."""
    labels = items.copy()
    unvisited = np.arange(len(items))
    while len(unvisited) > 1:
        label = items[unvisited[0]]
        frontier = [unvisited[0]]
        unvisited = unvisited[1:]
        while frontier and len(unvisited):
            adjacent = is_adjacent(items[frontier.pop()], items[unvisited])
            labels[unvisited[adjacent]] = label
            frontier.extend(unvisited[adjacent])
            unvisited = unvisited[~adjacent]
    return labels


def _to_sketch_matrix(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(
        -1, SKETCH_SIZE
    )
