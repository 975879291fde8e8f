import random
import re
from itertools import combinations

import pytest

from barsmith.llm.contamination import (
    SEED_MASKS,
    MAX_SUBSTITUTIONS,
    WINDOW_WORDS,
    find_benchmark_overlaps,
    drop_contaminated,
)
from barsmith.llm.queries import contaminated_documents
from tests.llm.brute_force import find_contaminated_spans
from tests.llm.samples import (
    documents,
    prose,
    read_table_rows,
    with_extra_columns,
    replace_words,
)
from tests.tables import collect_sorted_rows


def benchmark(spark, rows):
    return documents(spark, rows, id_column="item_id")


def test_seed_masks_tolerate_max_substitutions():
    placements = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for start in range(WINDOW_WORDS - len(mask) + 1)
    ]
    for replaced in combinations(range(WINDOW_WORDS), MAX_SUBSTITUTIONS):
        assert any(placement.isdisjoint(replaced) for placement in placements)


@pytest.mark.parametrize("salted", [False, True])
def test_fuzzy_overlaps_match_brute_force(spark, request, salted):
    if salted:
        request.getfixturevalue("many_tasks")
    rng = random.Random(0)
    items = [prose(count, count) for count in (7, 8, 11, 15, 16, 17, 40)]
    rows = []
    for doc_id in range(150):
        item = rng.choice(items)
        replaced = [position for position in range(40) if rng.random() < doc_id / 400]
        prefix = prose(rng.randint(0, 5), 100 + doc_id)
        suffix = prose(rng.randint(0, 5), 300 + doc_id)
        rows.append(
            (
                doc_id,
                f"{prefix} {replace_words(item, replaced)[rng.randint(0, 9) :]} {suffix}",
            )
        )
    overlaps_df = find_benchmark_overlaps(
        documents(spark, rows), benchmark(spark, list(enumerate(items)))
    )
    expected = [(doc_id, find_contaminated_spans(text, items)) for doc_id, text in rows]
    assert 30 < sum(bool(spans) for _, spans in expected) < 120
    assert collect_sorted_rows(overlaps_df, "doc_id", "spans") == expected


def test_handles_edge_case_rows(spark):
    item, null_id_item = prose(20, 1), prose(20, 2)
    benchmark_df = benchmark(
        spark,
        [(5, item), (5, item), (9, item), (None, null_id_item), (6, None), (7, "")],
    )
    rows = [
        (None, item),
        (None, "clean"),
        (1, None),
        (2, ""),
        (3, item.upper().replace(" ", ",\n")),
        (3, "clean"),
    ]
    rows += [(4, null_id_item), (4, null_id_item), (5, f"{prose(100_000, 3)} {item}")]
    docs_df = with_extra_columns(
        documents(spark, rows), "row", "words", "seed", "spans", "row_hash", "found"
    )
    assert collect_sorted_rows(
        find_benchmark_overlaps(docs_df, benchmark_df),
        "doc_id",
        "contaminated",
        "item_ids",
        "spans",
        "words",
    ) == [
        (None, False, [], [], "extra"),
        (None, True, [5], [(0, 20)], "extra"),
        (1, False, [], [], "extra"),
        (2, False, [], [], "extra"),
        (3, False, [], [], "extra"),
        (3, True, [5], [(0, 20)], "extra"),
        (4, True, [], [(0, 20)], "extra"),
        (4, True, [], [(0, 20)], "extra"),
        (5, True, [5], [(100_000, 100_020)], "extra"),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (None, "clean"),
        (1, None),
        (2, ""),
        (3, "clean"),
    ]


def test_handles_empty_inputs(spark):
    text = prose(30, 1)
    assert collect_sorted_rows(
        drop_contaminated(documents(spark, [(1, text)]), benchmark(spark, []))
    ) == [(1, text)]
    assert (
        collect_sorted_rows(
            find_benchmark_overlaps(documents(spark, []), benchmark(spark, [(1, text)]))
        )
        == []
    )


def test_job_flags_match_exact_ngram_overlap(spark, market):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize(text).split()
        for (text,) in read_table_rows(market, "benchmark", "text")
    ]
    ngrams = {
        " ".join(item[start : start + 13])
        for item in items
        for start in range(len(item) - 12)
    }
    texts = {
        doc_id: normalize(text)
        for doc_id, text in read_table_rows(market, "documents", "doc_id", "text")
    }
    expected = sorted(
        (doc_id, any(ngram in text for ngram in ngrams))
        for doc_id, text in texts.items()
    )
    assert any(flag for _, flag in expected)
    assert (
        collect_sorted_rows(
            contaminated_documents(spark, market), "doc_id", "contaminated"
        )
        == expected
    )
