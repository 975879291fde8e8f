import os
import struct
import zlib
from collections import Counter
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barsmith.llm import batches
from barsmith.llm.bin_plan import best_fit_decreasing, extract_dominant_bins, plan_bins
from barsmith.llm.packing import assemble_sequences, pack_chunks
from barsmith.llm.queries import TOKENIZER_FILE, packed_documents
from barsmith.llm.tokens import Encoder, tokenize_and_chunk
from tests.llm.brute_force import best_fit_bin_count, optimal_bin_count
from tests.llm.samples import documents, prose, read_table_rows, with_extra_columns
from tests.tables import collect_sorted_rows

EDGE_CASE_TEXTS = [
    "",
    " ",
    "It's 2 o'clock,\tisn't it?\n",
    "ΟΔΟΣ é ́a İ",
    "a\xa0b\x1cc\0d",
    "x<|endoftext|>y 😀 中文",
]


def get_tokenizer_path(filename: str = TOKENIZER_FILE) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to the folder that holds the tokenizer files.")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def count_packed_lengths(patterns) -> Counter:
    return sum(
        (Counter({size: count}) for sizes, count, _ in patterns for size in sizes),
        Counter(),
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.integers(1, 30), max_size=9) | st.lists(st.integers(7, 16), max_size=9)
)
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    histogram = np.bincount(np.array(sizes, int), minlength=31)
    dominant_patterns = extract_dominant_bins(histogram)
    remaining_sizes = np.repeat(np.arange(31), histogram).tolist()
    assert count_packed_lengths(dominant_patterns) + Counter(
        remaining_sizes
    ) == Counter(sizes) and all(
        sum(pattern.sizes) <= 30 for pattern in dominant_patterns
    )
    assert sum(pattern.count for pattern in dominant_patterns) + optimal_bin_count(
        remaining_sizes, 30
    ) == optimal_bin_count(sizes, 30)


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=200))
def test_histogram_best_fit_matches_per_item_best_fit(sizes):
    patterns = best_fit_decreasing(np.bincount(np.array(sizes, int), minlength=31))
    assert count_packed_lengths(patterns) == Counter(sizes) and all(
        sum(pattern.sizes) <= 30 for pattern in patterns
    )
    assert sum(pattern.count for pattern in patterns) == best_fit_bin_count(sizes, 30)


def test_dominance_reduction_matches_known_example():
    plan = plan_bins({99: 1, 70: 2, 30: 1, 28: 1, 20: 1, 19: 3}, 100)
    assert plan == [
        ((99,), 1, True),
        ((70, 30), 1, True),
        ((70, 28), 1, True),
        ((20, 19, 19, 19), 1, False),
    ]


def test_plan_size_is_bounded_for_large_chunk_counts():
    histogram = {size: 10**11 // (size + 50) for size in range(1, 2049)}
    plan = plan_bins(histogram, 2048)
    total_tokens = sum(size * count for size, count in histogram.items())
    assert (
        len(plan) < 4 * 2048
        and sum(sum(pattern.sizes) * pattern.count for pattern in plan) == total_tokens
    )
    assert sum(pattern.count for pattern in plan) < 1.001 * total_tokens / 2048


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
@pytest.mark.parametrize("memo_bytes", [0, batches.MEMO_BYTES])
def test_encoder_matches_reference_tokenizer(name, memo_bytes, monkeypatch):
    monkeypatch.setattr(batches, "MEMO_BYTES", memo_bytes)
    encoder = Encoder(Path(get_tokenizer_path(name)).read_text())
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    assert encoder.word_by_word == (name == TOKENIZER_FILE)
    for texts in (EDGE_CASE_TEXTS, [prose(50, 1), *EDGE_CASE_TEXTS], [""]):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )


def test_word_splitting_handles_combining_marks_and_mixed_scripts():
    rng = np.random.default_rng(0)
    alphabet = [
        *map(chr, range(0x3100)),
        *map(chr, range(0x300, 0x370)),
        *" aeİ'\u0344\u0f73\u1100\u1161" * 900,
    ]
    texts = [
        "".join(alphabet[index] for index in rng.integers(len(alphabet), size=40))
        for _ in range(5000)
    ]
    expected = Tokenizer.from_file(get_tokenizer_path()).encode_batch(
        texts, add_special_tokens=False
    )
    ids, counts = Encoder(Path(get_tokenizer_path()).read_text()).encode(
        pa.array(texts)
    )
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == [encoding.ids for encoding in expected]


def test_edge_case_documents_round_trip_through_packing(spark, many_tasks):
    rows = [
        *enumerate([None, prose(30_000, 1), "a " * 63, "a " * 64, *EDGE_CASE_TEXTS]),
        (None, "no id"),
        (4, ""),
    ]
    chunks_df = tokenize_and_chunk(
        with_extra_columns(documents(spark, rows), "pieces", "length"),
        get_tokenizer_path(),
        64,
    )
    packed_df = pack_chunks(
        with_extra_columns(chunks_df, "offset", "rank", "position", "row", "each"), 64
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 64
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, start, *ids[start : start + 64])
            for start in range(0, len(ids), 64)
        )
    packed_rows = packed_df.collect()
    actual = [
        (row.doc_id, row.start, *sequences[row.sequence_id][row.offset :][: row.length])
        for row in packed_rows
    ]
    assert Counter(actual) == expected


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack_chunks(
            tokenize_and_chunk(documents(spark, []), get_tokenizer_path())
        ).collect()
        == []
    )


def test_rejects_oversized_and_null_length_chunks(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(
            spark.createDataFrame(
                [(1, 0, 9), (2, 0, None)], "doc_id LONG, piece INT, length LONG"
            ),
            8,
        )


def test_job_packs_all_tokens_contiguously_and_near_optimally(spark, market):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc_id, text in sorted(read_table_rows(market, "documents", "doc_id", "text")):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), 2048):
            chunk = ids[start : start + 2048]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            expected.append((doc_id, start // 2048, start, len(chunk), checksum))
    packed_df = packed_documents(spark, market)
    assert (
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )

    sequences = [
        list(rows)
        for _, rows in groupby(
            collect_sorted_rows(packed_df, "sequence_id", "offset", "length"),
            lambda r: r[0],
        )
    ]
    for chunks in sequences:
        end_offsets = np.cumsum([length for *_, length in chunks]).tolist()
        assert [offset for _, offset, _ in chunks] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= 2048
    assert len(sequences) <= 1.005 * sum(chunk[3] for chunk in expected) / 2048 + 1
