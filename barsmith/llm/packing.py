"""Bin packing of document chunks into as few training sequences as possible.

One plan is computed for the whole corpus from a histogram of chunk lengths. The plan has a slot for the n-th chunk
of each length, so each chunk is assigned to a slot by its rank among chunks of the same length.
"""

from collections import Counter
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.bin_plan import BinPattern, plan_bins
from barsmith.llm.tokens import SEQUENCE_TOKENS
from barsmith.operators.joins import join_lookup
from barsmith.operators.ranking import with_position
from barsmith.workspace import materialize

_SLOT_SCHEMA = pa.schema(
    {
        name: pa.int64()
        for name in (
            "length",
            "first_rank",
            "end_rank",
            "each",
            "first_sequence",
            "first_offset",
        )
    }
    | {"fixed": pa.bool_()}
)


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each row a zero-based `sequence_id` and an `offset` so that sequences have no gaps and fit `capacity`.

    `chunks` needs `doc_id`, `piece` and a `length` from 1 to `capacity`, as produced by `tokenize_and_chunk`; any other
    length raises ValueError. `fixed` marks sequences that the reduction step proved to be part of an optimal packing.
    Equal-length chunks are assigned in `doc_id`, `piece` order, nulls first, and duplicate rows get separate slots.
    Existing `sequence_id`, `offset` and `fixed` columns are overwritten. Empty input yields empty output.
    """
    row = F.struct("*").alias("row")
    chunks = materialize(
        chunks.drop("sequence_id", "offset", "fixed").select(
            "length", "doc_id", "piece", row
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )
    slots = chunks.sparkSession.createDataFrame(
        _build_slots(plan_bins(histogram, capacity))
    )

    ranked = with_position(chunks, ["length"], ["doc_id", "piece"]).withColumn(
        "rank", F.col("position") - 1
    )
    assigned = join_lookup(ranked, slots, ["length"], spread_by="rank").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    return assigned.select(
        "row.*",
        F.expr("first_sequence + (rank - first_rank) DIV each").alias("sequence_id"),
        F.expr("first_offset + (rank - first_rank) % each * length").alias("offset"),
        "fixed",
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate the token `ids` of packed chunks into one row per sequence, with their `doc_ids` and `offsets`."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _build_slots(patterns: list[BinPattern]) -> pa.Table:
    """Return one row per pattern and chunk size, with its rank range and the number of chunks per sequence (`each`)."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for sizes, count, fixed in patterns:
        offset = 0
        for size, group in groupby(sizes):
            per_seq = len(list(group))
            rows.append(
                (
                    size,
                    next_rank[size],
                    next_rank[size] + count * per_seq,
                    per_seq,
                    sequence_id,
                    offset,
                    fixed,
                )
            )
            next_rank[size] += count * per_seq
            offset += size * per_seq
        sequence_id += count
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(_SLOT_SCHEMA)))
