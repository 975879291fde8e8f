"""Connected components by iterative graph contraction.

In each step, tasks merge their partition's edges into local components, which become the nodes of a smaller graph.
A component is labelled with its minimum node under a hash order that is reseeded every step. This shrinks any graph,
even a long chain, by a constant factor per step (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020).
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from barsmith.operators.joins import join_lookup
from barsmith.workspace import materialize

# Number of Arrow batches a task merges at a time, which bounds its memory use regardless of partition size.
BATCHES_PER_CHUNK = 100
# Once at most this many edges remain, merge them in a single task to save several rounds of shuffles.
LAST_STEP_EDGES = 200_000

_ROOTS_SCHEMA = "node STRING, root STRING"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for an undirected graph given as an edge list with two string columns.

    A self-loop represents an isolated node. `component` is an arbitrary node of the component.
    """
    levels, edge_count = [], math.inf
    while edge_count > LAST_STEP_EDGES:
        level, edge_count = _run_contraction_step(edges, len(levels))
        levels.append(level.filter("is_first").select("node", "component"))
        edges = level.filter("root != component").select("root", "component").distinct()
    if edge_count:
        remaining_edges = _with_hash_ranks(
            level.filter("root != component").select("root", "component"), len(levels)
        ).coalesce(1)
        levels.append(
            remaining_edges.mapInArrow(
                partial(_contract, chunk_batches=None), _ROOTS_SCHEMA
            )
        )

    components = levels.pop()
    for level in reversed(levels):
        merged = join_lookup(
            level,
            components.toDF("component", "merged"),
            ["component"],
            spread_by="node",
            how="left",
        )
        components = merged.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return components


def _run_contraction_step(edges: DataFrame, step: int) -> tuple[DataFrame, int]:
    """Return each node's per-chunk roots, with the minimum as `component`, and the number of remaining edges."""
    symmetric_edges = edges.toDF("node", "other").select(
        F.stack(F.lit(2), "node", "other", "other", "node")
    )
    # Rebalancing co-locates a node's edges, but splits those of a high-degree node across several tasks.
    rebalanced = symmetric_edges.toDF("node", "other").hint("rebalance", "node")
    roots = _with_hash_ranks(rebalanced, step).mapInArrow(
        partial(_contract, chunk_batches=BATCHES_PER_CHUNK), _ROOTS_SCHEMA
    )
    # A node has at most one root per chunk, and all of its roots belong to the same component.
    window = Window.partitionBy("node").orderBy("root")
    observation = Observation()
    component = F.first("root").over(window)
    is_first = F.row_number().over(window) == 1
    level = roots.withColumns({"component": component, "is_first": is_first})
    level = materialize(
        level.observe(
            observation, F.count_if(F.col("root") != F.col("component")).alias("edges")
        )
    )
    return level, observation.get["edges"]


def _with_hash_ranks(edges: DataFrame, step: int) -> DataFrame:
    edges = edges.toDF("node", "other")
    return edges.withColumns(
        {
            f"{endpoint}_rank": F.xxhash64(endpoint, F.lit(step))
            for endpoint in edges.columns
        }
    )


def _contract(
    batches: Iterator[pa.RecordBatch], chunk_batches: int | None
) -> Iterator[pa.RecordBatch]:
    while chunk := list(itertools.islice(batches, chunk_batches)):
        encoded = pa.concat_arrays(
            [batch[name] for name in ("node", "other") for batch in chunk]
        ).dictionary_encode()
        endpoints = np.asarray(encoded.indices)
        ranks = np.empty(len(encoded.dictionary), dtype=np.int64)
        ranks[endpoints] = np.concatenate(
            [batch[name] for name in ("node_rank", "other_rank") for batch in chunk]
        )
        order = np.argsort(ranks)
        nodes = encoded.dictionary.take(order)
        left, right = np.split(np.argsort(order)[endpoints], 2)
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes.take(_find_component_roots(left, right, len(nodes))),
            }
        )


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the smallest node index in each node's component, using union-find. Indices are 0-based."""
    parent = np.arange(node_count)
    while (parent[left] != parent[right]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[left], parent[right]),
            np.minimum(parent[left], parent[right]),
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent
