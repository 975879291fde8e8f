import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barsmith.llm.excerpts import TextBlock
from barsmith.llm.queries import repeated_passages
from barsmith.llm.repeats import remove_duplicate_substrings
from barsmith.llm.suffix_array import build_suffix_arrays
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.samples import (
    documents,
    prose,
    read_table_rows,
    with_extra_columns,
    replace_words,
)


def collect_removal_results(docs_df, **options) -> Counter:
    rows = remove_duplicate_substrings(docs_df, **options).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.lists(st.integers(1, 3), max_size=25), min_size=1, max_size=4),
        min_size=1,
        max_size=4,
    )
)
def test_suffix_arrays_match_sorted_suffixes(texts):
    flattened = [
        [symbol for string in text for symbol in (*string, 0)] for text in texts
    ]
    symbols = sum(flattened, [])
    bounds = np.cumsum([0, *map(len, flattened)])
    expected = [
        suffix
        for start, end in zip(bounds, bounds[1:])
        for suffix in sorted(
            range(start, end),
            key=lambda offset: symbols[offset : symbols.index(0, offset)],
        )
    ]
    assert build_suffix_arrays(np.array(symbols), bounds).tolist() == expected


@pytest.mark.parametrize("narrow", [False, True])
def test_each_window_has_one_content_defined_key(narrow):
    shared = prose(9000, 1).encode()
    texts = [
        shared,
        b"",
        b"short",
        b"a" * 200,
        b"xyz" + shared[777:],
        b"ab" * 90 + shared[:60],
    ]
    block = TextBlock(texts, 50)
    excerpts = block.narrowed(block.excerpts()) if narrow else block.excerpts()
    data = b"".join(texts)
    key_by_window = {}
    starts = []
    for excerpt_start, window_count, key in zip(
        excerpts.starts, excerpts.windows, excerpts.keys
    ):
        for start in range(excerpt_start, excerpt_start + window_count):
            starts.append(start)
            assert key_by_window.setdefault(data[start : start + 50], key) == key
    assert starts == [
        start
        for doc_start, doc_end in zip(block.bounds, block.bounds[1:])
        for start in range(doc_start, doc_end - 49)
    ]


def test_substring_deduplication_matches_known_examples(spark):
    min_length_text = "The quick brown fox jumps over the lazy dog again."
    rows = [
        (1, min_length_text),
        (2, f"<{min_length_text}>"),
        (3, min_length_text[:49] + "!"),
        (4, min_length_text + min_length_text),
        (5, min_length_text[:25]),
        (6, min_length_text[25:]),
    ]
    assert collect_removal_results(documents(spark, rows)) == Counter(
        [
            (1, 50, (), min_length_text.encode()),
            (2, 52, ((1, 51),), b"<>"),
            (3, 50, (), min_length_text[:49].encode() + b"!"),
            (4, 100, ((0, 100),), b""),
            (5, 25, (), min_length_text[:25].encode()),
            (6, 25, (), min_length_text[25:].encode()),
        ]
    )


def test_edge_case_rows_match_brute_force(spark):
    text, long_text = prose(60, 2), prose(60_000, 3)
    rows = [
        (None, text),
        (None, text),
        (7, text),
        (7, text),
        (7, "own " + text),
        (8, text),
        (9, None),
        (10, ""),
    ]
    rows += [
        (-5, "é" * 40),
        (11, "è" + "é" * 40),
        (12, "\0" * 70),
        (13, "\0" * 60 + "a"),
        (14, "ab" * 3000),
    ]
    rows += [
        (15, "ba" * 99),
        (16, long_text),
        (2**62, replace_words(long_text, range(0, 60_000, 23))),
        (17, prose(40, 4) * 3),
    ]
    docs_df = with_extra_columns(
        documents(spark, rows), "block", "target", "spans", "kept"
    )
    assert collect_removal_results(docs_df) == Counter(remove_repeated_spans(rows))


@pytest.mark.parametrize("length", [16, 37, 50])
def test_frequent_substring_removal_matches_brute_force(spark, length):
    rng, passage = random.Random(length), prose(14, 5)
    rows = [
        (n, prose(rng.randint(0, 12), n) + passage[rng.randint(0, 40) :] + prose(9, -n))
        for n in range(900)
    ]
    rows += [(1000 + n, "".join(rng.choices("ab", [12, 1], k=300))) for n in range(60)]
    assert collect_removal_results(
        documents(spark, rows), min_bytes=length, block_bytes=9000
    ) == Counter(remove_repeated_spans(rows, length))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, "x" * 80)]])
def test_handles_inputs_without_windows(spark, rows):
    assert collect_removal_results(documents(spark, rows)) == Counter(
        remove_repeated_spans(rows)
    )


def test_job_matches_brute_force_and_shuffles_text_once(spark, market):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in remove_repeated_spans(
            read_table_rows(market, "documents", "doc_id", "text")
        )
    ]
    result_df = repeated_passages(spark, market)
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )
