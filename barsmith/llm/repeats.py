"""Exact substring deduplication across documents, using a partitioned suffix array.

Suffixes can share a byte window only if they share its anchor, so the corpus suffix array can be partitioned into one
small array per anchor. Documents are hash-partitioned into blocks once, then five stages alternate between blocks
and buckets:

1. each block emits its distinct anchors, at six bytes each;
2. each bucket tells the blocks which anchors occur in multiple documents, and which have many distinct contexts;
3. each block emits the excerpts around those anchors, skipping duplicates of one it emits for an earlier document;
4. each bucket sorts the suffixes of every anchor's variants (distinct excerpts), and compares adjacent suffixes;
5. each block removes the duplicate spans from its texts.

Hashes are used only for routing; every removal is verified by a byte comparison. To limit skew, a passage reaches its
bucket once per block even if it occurs in a third of all documents, and an anchor with many contexts is split across
finer-grained keys.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barsmith.llm.arrays import factorize_rows, chunk_by_size, concat_ranges, find_runs
from barsmith.llm.batches import text_or_empty
from barsmith.llm.excerpts import Excerpts, TextBlock, max_excerpt_bytes
from barsmith.llm.parcels import PACKET_SCHEMA, encode_packets, decode_packets
from barsmith.llm.suffix_array import TERMINATOR, build_suffix_arrays
from barsmith.session import get_shuffle_partitions

MIN_BYTES = 50
BLOCK_BYTES = 8 << 20

_EXCERPTS_PER_BATCH = 1 << 18
_SYMBOLS_PER_BATCH = 1 << 19

# An anchor's flags (the "marks" field) are a bitset that can be merged across blocks. One bit means "occurs in multiple
# documents", and each excerpt variant hashes to one of the other 15. About 20 variants are needed to set 11 of them.
_VARIANT_BITS = 15
_SHARED_FLAG = np.uint16(1 << _VARIANT_BITS)
_MANY_VARIANT_BITS = 11

_BLOCK_ORDER = [("doc_id", "ascending"), ("text", "ascending")]
_ANCHOR_DTYPE = np.dtype([("tag", "<u4"), ("marks", "<u2")])
_SPAN_DTYPE = np.dtype([("start", "<u4"), ("windows", "u1")])
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove from `text` every substring of at least `min_bytes` that occurs in a document with a smaller `doc_id`.

    Returns one row per input row with `doc_id`, `n_bytes`, the maximal removed `spans` and the `kept` bytes. Spans may
    split a multi-byte character. Matches are computed on the original input and never cross document boundaries.
    Null text is treated as empty, and long texts are searched in full. Rows with the same `doc_id` are not deduplicated
    against each other. Rows with a null `doc_id` are left intact and affect no other row. Other columns are ignored.
    """
    if not 16 <= min_bytes <= 500:
        raise ValueError("min_bytes must lie between 16 and 500.")
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty("text").cast("binary").alias("text")
    )
    total_bytes = texts.agg(F.zeroifnull(F.sum(F.length("text")))).first()[0]
    fan_out = max(
        math.ceil(total_bytes / block_bytes), get_shuffle_partitions(docs.sparkSession)
    )
    packet_schema = from_arrow_schema(PACKET_SCHEMA)
    result_schema = from_arrow_schema(_RESULT_SCHEMA)
    emit_excerpts = partial(_emit_excerpts, length=min_bytes, fan_out=fan_out)

    def emit_anchors(block: pa.Table) -> pa.Table:
        return _emit_anchors(block, min_bytes, fan_out)

    def find_duplicate_spans(bucket: pa.Table) -> pa.Table:
        return _find_duplicate_spans(bucket, min_bytes)

    # Spark shuffles the texts once and reads the shuffle output three times.
    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(fan_out))
    ).groupBy("block")
    anchors = blocks.applyInArrow(emit_anchors, packet_schema).groupBy("target")
    shared_anchors = anchors.applyInArrow(_find_shared_anchors, packet_schema).groupBy(
        "target"
    )
    excerpts = (
        blocks.cogroup(shared_anchors)
        .applyInArrow(emit_excerpts, packet_schema)
        .groupBy("target")
    )
    duplicates = excerpts.applyInArrow(find_duplicate_spans, packet_schema).groupBy(
        "target"
    )
    return blocks.cogroup(duplicates).applyInArrow(
        partial(_remove_duplicate_spans, length=min_bytes), result_schema
    )


def _emit_anchors(docs: pa.Table, length: int, fan_out: int) -> pa.Table:
    block, doc_ids = _read_block(docs, length)
    excerpts = block.excerpts()
    variant_hashes = block.hashes(excerpts.starts, excerpts.windows + length - 1)
    flags = (1 << variant_hashes % _VARIANT_BITS).astype(np.uint16)
    excerpt_doc_ids = doc_ids[block.owners(excerpts.starts)]
    addresses, flags, _ = _merge_flags(
        _to_bucket_addresses(excerpts.keys, fan_out), flags, excerpt_doc_ids
    )
    return encode_packets(
        addresses >> 32,
        docs["block"][0].as_py(),
        np.rec.fromarrays([addresses, flags], _ANCHOR_DTYPE),
    )


def _find_shared_anchors(parcels: pa.Table) -> pa.Table:
    anchors, block_ids = decode_packets(parcels, _ANCHOR_DTYPE)
    _, flags, inverse = _merge_flags(anchors["tag"], anchors["marks"], block_ids)
    anchors["marks"] = flags[inverse]
    is_shared = anchors["marks"] >= _SHARED_FLAG
    return encode_packets(
        block_ids[is_shared], parcels["target"][0].as_py(), anchors[is_shared]
    )


def _emit_excerpts(
    docs: pa.Table, parcels: pa.Table, *, length: int, fan_out: int
) -> pa.Table:
    """Send shared excerpts to their buckets. In-block duplicates go back to the block as spans with a null source."""
    if not len(parcels):
        return PACKET_SCHEMA.empty_table()
    block, doc_ids = _read_block(docs, length)
    block_id, packets = docs["block"][0].as_py(), []
    for excerpts in _iter_shared_excerpts(block, parcels, fan_out):
        excerpt_doc_ids = doc_ids[block.owners(excerpts.starts)]
        records = np.empty(len(excerpt_doc_ids), _excerpt_dtype(length))
        records["doc_id"], records["start"] = excerpt_doc_ids, excerpts.starts
        variants = records["spelling"]
        variants["tag"], variants["windows"] = excerpts.keys, excerpts.windows
        variants["bytes"] = block.spellings(excerpts)
        _, min_doc_ids, inverse = _deduplicate_variants(records)
        is_duplicate = excerpt_doc_ids > min_doc_ids[inverse]
        spans = np.rec.fromarrays(
            [excerpts.starts[is_duplicate], excerpts.windows[is_duplicate]], _SPAN_DTYPE
        )
        packets.append(encode_packets(np.full(len(spans), block_id), None, spans))
        bucket_ids = _to_bucket_addresses(excerpts.keys[~is_duplicate], fan_out) >> 32
        packets.append(
            encode_packets(
                bucket_ids, block_id, records[~is_duplicate], max_excerpt_bytes(length)
            )
        )
    return pa.concat_tables(packets)


def _iter_shared_excerpts(
    block: TextBlock, parcels: pa.Table, fan_out: int
) -> Iterator[Excerpts]:
    anchors, bucket_ids = decode_packets(parcels, _ANCHOR_DTYPE)
    excerpts = block.excerpts()
    anchor_idx = pd.Index(bucket_ids << 32 | anchors["tag"]).get_indexer(
        _to_bucket_addresses(excerpts.keys, fan_out)
    )
    excerpts = excerpts.take(anchor_idx >= 0)
    flags = anchors["marks"][anchor_idx[anchor_idx >= 0]]
    has_many_variants = np.bitwise_count(flags & ~_SHARED_FLAG) >= _MANY_VARIANT_BITS
    regular = excerpts.take(~has_many_variants)
    skewed = excerpts.take(has_many_variants)
    yield from (
        regular.take(batch)
        for batch in chunk_by_size(np.ones_like(regular.windows), _EXCERPTS_PER_BATCH)
    )
    yield from (
        block.narrowed(skewed.take(batch))
        for batch in chunk_by_size(skewed.windows, 2 * _EXCERPTS_PER_BATCH)
    )


def _find_duplicate_spans(parcels: pa.Table, length: int) -> pa.Table:
    known_spans = parcels.filter(parcels["source"].is_null())
    records, block_ids = decode_packets(
        parcels.drop_null(), _excerpt_dtype(length), max_excerpt_bytes(length)
    )
    variants, min_doc_ids, inverse = _deduplicate_variants(records)
    earliest_ids = _find_earliest_documents(variants, min_doc_ids, length)

    windows = variants["windows"].astype(np.intp)
    row_idx = np.repeat(np.arange(len(records)), windows[inverse])
    offsets = concat_ranges(0, windows[inverse])
    is_duplicate = (
        earliest_ids[(np.cumsum(windows) - windows)[inverse][row_idx] + offsets]
        < records["doc_id"][row_idx]
    )
    run_starts, run_lengths = find_runs(row_idx, is_duplicate)
    run_starts, run_lengths = (
        run_starts[is_duplicate[run_starts]],
        run_lengths[is_duplicate[run_starts]],
    )
    spans = np.rec.fromarrays(
        [records["start"][row_idx[run_starts]] + offsets[run_starts], run_lengths],
        _SPAN_DTYPE,
    )
    return pa.concat_tables(
        [
            known_spans.cast(PACKET_SCHEMA),
            encode_packets(block_ids[row_idx[run_starts]], None, spans),
        ]
    )


def _find_earliest_documents(
    variants: np.ndarray, min_doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return the smallest `doc_id` containing each window of each variant, in input order.

    The variants of an anchor are concatenated into one text. Anchors with a single variant have nothing to match
    against, so they skip suffix sorting.
    """
    windows = variants["windows"].astype(np.intp)
    window_offsets = np.cumsum(windows) - windows
    earliest_ids = np.repeat(min_doc_ids, windows)
    anchor_order = np.argsort(variants["tag"])
    run_starts, run_lengths = find_runs(variants["tag"][anchor_order])
    # Batch texts of similar size together, since the longest one determines the number of iterations.
    text_order = np.argsort(run_lengths)[(run_lengths == 1).sum() :]
    for batch in chunk_by_size(
        run_lengths[text_order] * variants["bytes"].shape[1], _SYMBOLS_PER_BATCH
    ):
        variant_idx = anchor_order[
            concat_ranges(run_starts[text_order[batch]], run_lengths[text_order[batch]])
        ]
        window_order, sizes = _group_equal_windows(
            variants[variant_idx], run_lengths[text_order[batch]], length
        )
        window_idx = concat_ranges(window_offsets[variant_idx], windows[variant_idx])[
            window_order
        ]
        earliest_ids[window_idx] = np.repeat(
            np.minimum.reduceat(earliest_ids[window_idx], np.cumsum(sizes) - sizes),
            sizes,
        )
    return earliest_ids


def _group_equal_windows(
    variants: np.ndarray, variants_per_text: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the variants' window indices in suffix order, and the length of each run of equal windows."""
    windows = variants["windows"].astype(np.intp)
    sizes = windows + length
    ends = np.cumsum(sizes)
    padded = np.pad(variants["bytes"], ((0, 0), (0, 1)))
    text = padded[np.arange(padded.shape[1]) < sizes[:, None]]
    symbols = text.astype(np.int16) + 1
    symbols[ends - 1] = TERMINATOR
    suffixes = build_suffix_arrays(
        symbols, np.concatenate([[0], ends[np.cumsum(variants_per_text) - 1]])
    )

    window_idx = np.full(len(symbols), -1)
    window_idx[concat_ranges(ends - sizes, windows)] = np.arange(windows.sum())
    suffixes = suffixes[window_idx[suffixes] >= 0]
    return (
        window_idx[suffixes],
        find_runs(
            sliding_window_view(text, length)[suffixes].view(f"S{length}").ravel()
        )[1],
    )


def _remove_duplicate_spans(
    docs: pa.Table, parcels: pa.Table, *, length: int
) -> pa.Table:
    docs = docs.sort_by(_BLOCK_ORDER)
    texts = docs["text"].to_pylist()
    offsets = np.cumsum([0, *map(len, texts)])
    spans, _ = decode_packets(parcels, _SPAN_DTYPE)
    spans = spans[np.argsort(spans["start"])]
    starts = spans["start"].astype(np.intp)
    ends = starts + spans["windows"] + length - 1
    text_idx = offsets.searchsorted(starts, "right") - 1
    run_starts, run_lengths = find_runs(text_idx, np.cumsum(starts > np.roll(ends, 1)))
    merged = (
        np.column_stack([starts[run_starts], ends[run_starts + run_lengths - 1]])
        - offsets[text_idx[run_starts], None]
    )
    spans_by_text = np.split(
        merged, text_idx[run_starts].searchsorted(np.arange(1, len(texts)))
    )

    removed_spans, kept_bytes = [], []
    for text, text_spans in zip(texts, spans_by_text):
        bounds = [0, *text_spans.ravel().tolist(), len(text)]
        removed_spans.append(list(zip(bounds[1::2], bounds[2::2])))
        kept_bytes.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    return pa.table(
        [docs["doc_id"], np.diff(offsets), removed_spans, kept_bytes],
        schema=_RESULT_SCHEMA,
    )


def _read_block(docs: pa.Table, length: int) -> tuple[TextBlock, np.ndarray]:
    """Return the texts and ids of rows with a non-null `doc_id`. Sorting keeps byte offsets stable across stages."""
    docs = docs.drop_null().sort_by(_BLOCK_ORDER)
    return TextBlock(docs["text"].to_pylist(), length), docs["doc_id"].to_numpy()


def _excerpt_dtype(length: int) -> np.dtype:
    variant_fields = [
        ("tag", "<u4"),
        ("windows", "u1"),
        ("bytes", "u1", max_excerpt_bytes(length)),
    ]
    return np.dtype([("doc_id", "<i8"), ("start", "<u4"), ("spelling", variant_fields)])


def _to_bucket_addresses(keys: np.ndarray, fan_out: int) -> np.ndarray:
    """Pack each key's bucket id into the high 32 bits, and its tag within that bucket into the low 32 bits."""
    return ((keys >> 32) % fan_out << 32 | keys & 0xFFFFFFFF).astype(np.int64)


def _merge_flags(
    keys: np.ndarray, flags: np.ndarray, source_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the unique keys, their OR-ed flags and the inverse indices. Keys with multiple sources are marked shared."""
    inverse, unique_keys = pd.factorize(keys)
    merged_flags = np.zeros(len(unique_keys), np.uint16)
    source_by_key = np.empty(len(unique_keys), source_ids.dtype)
    source_by_key[inverse] = source_ids
    np.bitwise_or.at(
        merged_flags,
        inverse,
        flags | _SHARED_FLAG * (source_ids != source_by_key[inverse]),
    )
    return unique_keys, merged_flags, inverse


def _deduplicate_variants(records: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the unique variants, the smallest `doc_id` of each, and each record's index into them."""
    inverse, num_variants = factorize_rows(records["spelling"])
    min_doc_ids = np.full(num_variants, np.iinfo(np.int64).max)
    representative_idx = np.empty(num_variants, np.intp)
    np.minimum.at(min_doc_ids, inverse, records["doc_id"].copy())
    representative_idx[inverse] = np.arange(len(records))
    return records["spelling"].take(representative_idx), min_doc_ids, inverse
