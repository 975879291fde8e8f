import random

import numpy as np
import pyarrow as pa
import pytest

from barsmith.llm import chosen_path
from barsmith.llm.chosen_path import ChosenPathForest
from barsmith.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from barsmith.llm.queries import duplicate_groups
from barsmith.llm.shingles import count_shared_shingles, compute_minhash_sketches
from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    generate_words,
    prose,
    read_table_rows,
    with_extra_columns,
    replace_words,
)
from tests.tables import collect_sorted_rows


def groups(docs_df, **options) -> list[tuple]:
    return collect_sorted_rows(
        find_near_duplicate_groups(docs_df, **options),
        "doc_id",
        "n_shingles",
        "component_id",
        "kept",
    )


def test_shingle_counts_and_overlaps_match_python_sets():
    texts = [
        "",
        " \t",
        "A b",
        "a\x0bB\r\n",
        "a\xa0b",
        "É b",
        "é b",
        "a\x1cb",
        "x " * 30,
        "x x x x",
        "x x x x x",
    ]
    texts += [
        replace_words(prose(3000, 1), range(n, 3000, 211), n % 7) for n in range(40)
    ]
    shingle_sets = [brute_force.shingle_set(text) for text in texts]
    assert count_shared_shingles(pa.array(texts), 5).tolist() == [
        [len(left & right) for right in shingle_sets] for left in shingle_sets
    ]
    sizes, digests, _ = compute_minhash_sketches(pa.array(texts), 5)
    assert sizes.tolist() == list(map(len, shingle_sets))
    assert list(map(digests.index, digests)) == list(
        map(shingle_sets.index, shingle_sets)
    )


def test_path_prefix_collision_rate_matches_recall_assumption():
    texts = [
        " ".join(generate_words(84, seed)[:count])
        for seed in range(1000)
        for count in (84, 64)
    ]
    prefix_hashes = ChosenPathForest(0.75, 0.99999).trunks(
        compute_minhash_sketches(pa.array(texts), 5)[2]
    )
    assert np.mean(prefix_hashes[::2] == prefix_hashes[1::2]) == pytest.approx(
        0.75**3, abs=0.02
    )


def test_matches_pairs_at_similarity_threshold_but_not_below(spark):
    # A subset of 60 out of 80 shingles has Jaccard similarity 0.75; a subset of 59 is below the threshold.
    rows = [
        (2 * n + side, prose((84, 64 - n % 2)[side], n))
        for n in range(600)
        for side in (0, 1)
    ]
    actual = groups(documents(spark, rows))
    assert [doc_id for doc_id, _, _, is_retained in actual if not is_retained] == list(
        range(1, 1200, 4)
    )


def test_edge_cases_and_transitive_duplicates_match_brute_force(spark):
    words = generate_words(400, 1)
    long_text = prose(100_000, 2)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Two words"),
        (6, "two\tWORDS "),
        (7, "two words more"),
    ]
    rows += [
        (-8, long_text),
        (2**62, replace_words(long_text, range(0, 100_000, 50))),
        (9, long_text[: len(long_text) // 2]),
    ]
    rows += [(100 - step, " ".join(words[10 * step :][:100])) for step in range(30)]
    docs_df = with_extra_columns(
        documents(spark, rows), "kept", "set_id", "digest", "label", "text_hash"
    )
    assert groups(docs_df) == brute_force.find_duplicate_groups(rows)


def test_groups_too_large_for_one_task_match_brute_force(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(chosen_path, "MAX_CLUSTER_LEVELS", 1)
    rng, text = random.Random(3), prose(120, 3)
    rows = [
        (n, replace_words(text, rng.sample(range(120), rng.randint(1, 5)), n % 90))
        for n in range(250)
    ]
    rows += [(1000 + n, prose(50, 4)) for n in range(200)] + [
        (2000 + n, prose(50, 5 + n // 2)) for n in range(20)
    ]
    expected = brute_force.find_duplicate_groups(rows)
    assert 20 < sum(is_retained for *_, is_retained in expected) < 200
    assert groups(documents(spark, rows), task_docs=60, block_docs=40) == expected


def test_deduplication_keeps_one_row_per_group_and_null_id_rows(spark):
    text, other_text = prose(80, 1), prose(80, 2)
    rows = [
        (1, text),
        (1, text),
        (2, text + " more"),
        (None, text),
        (3, other_text),
        (3, "second text"),
    ]
    rows += [(4, None), (4, None)]
    docs_df = with_extra_columns(documents(spark, rows), "kept", "row", "chosen")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (None, "extra"),
        (1, "extra"),
        (3, "extra"),
        (4, "extra"),
    ]


def test_empty_input_returns_no_groups(spark):
    assert groups(documents(spark, [])) == []


def test_job_matches_brute_force(spark, market):
    expected = brute_force.find_duplicate_groups(
        read_table_rows(market, "documents", "doc_id", "text")
    )
    assert collect_sorted_rows(duplicate_groups(spark, market)) == expected
