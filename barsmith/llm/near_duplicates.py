"""Near-duplicate detection using the Jaccard similarity of word shingles.

Documents with identical shingle sets are deduplicated first. Chosen-path trees then group the sets into candidate
clusters (`neighbourhood`) using only their sketches. Text is fetched only for candidates, to verify exact similarity.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.batches import map_small_groups, map_texts
from barsmith.llm.chosen_path import (
    TASK_DOCS,
    ChosenPathForest,
    find_document_components,
    label_components,
    find_candidate_clusters,
)
from barsmith.llm.shingles import count_shared_shingles, compute_minhash_sketches
from barsmith.operators.joins import join_lookup
from barsmith.operators.latest import get_latest_per_key
from barsmith.schemas import COUNT, NUMBER, layout
from barsmith.workspace import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.75
RECALL = 0.99999
# Approximate document and shingle limits per block of a candidate cluster. A task compares at most two blocks.
BLOCK_DOCS = 1024
BLOCK_SHINGLES = 1 << 19

_MEMBER_SCHEMA = layout(
    doc_id=COUNT, neighbourhood=COUNT, size=COUNT, blocks=COUNT, share=NUMBER
)
_SKETCH_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "digest": pa.string(),
        "sketch": pa.binary(),
        "trunks": pa.list_(pa.int64()),
    }
)


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
    task_docs: int = TASK_DOCS,
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return one row per `doc_id` with `n_shingles`, `component_id` (smallest connected id), `kept` and `n_rows`.

    Two documents match if their `text` similarity is at least `threshold`. There are no false positives, and a pair
    exactly at the threshold is found with probability `recall`. Texts are not truncated. Null texts and texts without
    words never match. Rows sharing an id count as one document of `n_rows` rows, represented by the text with the
    smallest `text_hash`. Rows with a null id are excluded, and other columns are ignored.
    """
    forest = ChosenPathForest(threshold, recall)
    texts = docs.select(F.col("doc_id").cast("long"), "text", _text_hash()).filter(
        F.isnotnull("doc_id")
    )
    sketches = materialize(_compute_sketches(texts, forest, shingle_words))
    dup_sets = sketches.filter("n_shingles > 0").groupBy("digest")
    dup_sets = (
        dup_sets.agg(F.min("doc_id").alias("set_id"), F.count("*").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    sketches = join_lookup(
        sketches, dup_sets, ["digest"], spread_by="doc_id", how="left"
    )
    sketches = sketches.withColumn("set_id", F.coalesce("set_id", "doc_id"))

    distinct_sets = sketches.filter("n_shingles > 0 AND doc_id = set_id")
    members = find_candidate_clusters(
        distinct_sets, forest, task_docs
    ).withColumnRenamed("component", "neighbourhood")
    members = materialize(
        members.join(
            distinct_sets.select("doc_id", "text_hash", "n_shingles"), "doc_id"
        )
    )
    members = _add_block_counts(members, block_docs)
    members = join_lookup(
        texts, members, ["doc_id", "text_hash"], spread_by="doc_id"
    ).dropDuplicates(["doc_id"])
    verify = partial(
        _verify_tile,
        threshold=Fraction(threshold).limit_denominator(10**6),
        width=shingle_words,
    )
    components = _resolve_components(materialize(members), verify).withColumnRenamed(
        "doc_id", "set_id"
    )

    joined = join_lookup(
        sketches, components, ["set_id"], spread_by="doc_id", how="left"
    )
    component_id = F.coalesce("component_id", "set_id")
    is_canonical = (F.col("doc_id") == component_id).alias("kept")
    return joined.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical,
        "n_rows",
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep one row per near-duplicate group (smallest `doc_id`) and all rows with a null id, preserving all columns."""
    groups = find_near_duplicate_groups(docs, threshold, shingle_words)
    duplicates = groups.filter("NOT kept OR n_rows > 1").select(
        "doc_id", "kept", F.col("text_hash").alias("chosen")
    )
    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    rows = join_lookup(rows, duplicates, ["doc_id"], spread_by="row.text", how="left")
    deduplicated = rows.filter(
        F.col("kept") & (F.col("chosen") == _text_hash("row.text"))
    ).dropDuplicates(["doc_id"])
    return rows.filter(F.isnull("kept")).unionByName(deduplicated).select("row.*")


def _text_hash(text_col: str = "text") -> Column:
    return F.xxhash64(text_col).alias("text_hash")


def _compute_sketches(
    texts: DataFrame, forest: ChosenPathForest, width: int
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, digests, minhashes = compute_minhash_sketches(batch, width)
            trunks = pa.FixedSizeListArray.from_arrays(
                forest.trunks(minhashes).ravel(), forest.trees
            )
            columns = [
                sizes,
                digests,
                list(map(bytes, minhashes.astype(np.uint8))),
                trunks.cast(_SKETCH_TYPE["trunks"].type),
            ]
            yield pa.StructArray.from_arrays(columns, type=_SKETCH_TYPE)

    rows = texts.select(
        "doc_id",
        "text_hash",
        map_texts("text", sketch_batches, _SKETCH_TYPE).alias("set"),
    )
    sketches = rows.groupBy("doc_id").agg(
        F.count("*").alias("n_rows"),
        F.min("text_hash").alias("text_hash"),
        F.min_by("set", "text_hash").alias("set"),
    )
    return sketches.select("doc_id", "n_rows", "text_hash", "set.*")


def _add_block_counts(members: DataFrame, block_docs: int) -> DataFrame:
    """Add the `size` of each member's candidate cluster and the number of `blocks` that the cluster needs."""
    weight = F.least(
        F.greatest(F.col("n_shingles") / BLOCK_SHINGLES, F.lit(1 / block_docs)),
        F.lit(1.0),
    )
    sizes = members.groupBy("neighbourhood").agg(
        F.count("*").alias("size"), F.ceil(F.sum(weight)).alias("blocks")
    )
    return join_lookup(
        members.withColumn("share", weight),
        sizes,
        ["neighbourhood"],
        spread_by="doc_id",
    )


def _resolve_components(members: DataFrame, verify: partial) -> DataFrame:
    """Return `doc_id` and `component_id` for the members of all candidate clusters.

    Nearly every cluster fits in one block and needs one task. In larger ones, each block is first compared with block
    0, connecting the dominant group (the core) in linear time. Only non-core members are then compared with all blocks.
    """
    assigned = members.withColumn("block", _assign_block("blocks"))
    initial_partners = F.when(
        F.col("block") == 0, _block_ids(F.col("blocks"))
    ).otherwise(F.array(F.lit(0)))
    labels = materialize(_compare_blocks(assigned, initial_partners, verify))
    resolved = labels.filter("blocks = 1").select(
        "doc_id", F.col("label").alias("component_id")
    )
    labels = labels.filter("blocks > 1")
    if labels.isEmpty():
        return resolved

    in_core = F.col("in_core")
    other_blocks = F.col("other_blocks")
    block = F.when(in_core, other_blocks + _assign_block("core_blocks")).otherwise(
        _assign_block("other_blocks")
    )
    assigned = (
        members.filter("blocks > 1")
        .join(_flag_core_members(labels), "doc_id")
        .withColumn("block", block)
    )
    new_labels = _compare_blocks(
        assigned,
        _block_ids(other_blocks + F.when(in_core, 0).otherwise(F.col("core_blocks"))),
        verify,
    )
    components = find_document_components(
        labels.union(new_labels).select("doc_id", "label")
    )
    min_ids = components.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return resolved.union(
        join_lookup(components, min_ids, ["component"], spread_by="doc_id").select(
            *resolved.columns
        )
    )


def _flag_core_members(labels: DataFrame) -> DataFrame:
    """Return each member's `in_core` flag and the core and non-core block counts, skipping all-core clusters."""
    groups = labels.distinct().groupBy("neighbourhood", "size", "blocks", "label")
    groups = groups.agg(F.sum("share").alias("share"), F.count("*").alias("docs"))
    cores = (
        get_latest_per_key(groups, ["neighbourhood"], ["share", "label"])
        .filter("docs < size")
        .select(
            "neighbourhood",
            F.col("label").alias("core_label"),
            F.ceil("share").alias("core_blocks"),
            F.greatest(F.col("blocks") - F.floor("share"), F.lit(1)).alias(
                "other_blocks"
            ),
        )
    )
    joined = join_lookup(labels, cores, ["neighbourhood"], spread_by="doc_id")
    return joined.groupBy("doc_id", "core_blocks", "other_blocks").agg(
        F.expr("any(label = core_label) AS in_core")
    )


def _assign_block(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_blocks_col)


def _block_ids(n_blocks: Column) -> Column:
    return F.sequence(F.lit(0), n_blocks - 1)


def _compare_blocks(members: DataFrame, partners: Column, verify: partial) -> DataFrame:
    """Compare each member's block with the blocks in `partners`, setting `label` to the id of a connected document."""
    tile_id = F.xxhash64(
        "neighbourhood", F.least("block", "partner"), F.greatest("block", "partner")
    ).alias("tile")
    tiles = members.withColumn("partner", F.explode(partners)).select(
        tile_id, "block", "text", *_MEMBER_SCHEMA.names
    )
    return map_small_groups(tiles, "tile", verify, layout(_MEMBER_SCHEMA, label=COUNT))


def _verify_tile(tile: pa.Table, *, threshold: Fraction, width: int) -> pa.Table:
    """Label each connected component with its first document in the lower block, so tiles sharing that block agree."""
    tile = tile.sort_by([("block", "ascending"), ("doc_id", "ascending")])
    shared_counts = count_shared_shingles(tile["text"].combine_chunks(), width)
    sizes = shared_counts.diagonal()

    def is_similar(i: int, candidates: np.ndarray) -> np.ndarray:
        overlap = shared_counts[i, candidates]
        return threshold.denominator * overlap >= threshold.numerator * (
            sizes[i] + sizes[candidates] - overlap
        )

    labels = tile["doc_id"].take(label_components(np.arange(len(tile)), is_similar))
    return tile.select(_MEMBER_SCHEMA.names).append_column("label", labels)
