import math

import numpy as np
import pytest

from barsmith.llm.queries import nearest_embeddings
from barsmith.llm.top_k import NormSortedItems, quantize, find_top_inner_products
from tests.llm.brute_force import top_k_inner_products
from tests.llm.samples import read_table_rows, with_extra_columns
from tests.tables import collect_sorted_rows


def vectors(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id LONG, vector ARRAY<LONG>")


@pytest.mark.parametrize("spread", [2, 10**8])
def test_tiled_search_matches_brute_force_with_ties_and_scores_beyond_double_precision(
    spark, spread
):
    rng = np.random.default_rng(0)
    items = dict(
        enumerate(
            rng.integers(-spread, spread, (600, 6)).tolist()
            + [[1, 1, 0, 1, 1, 0]] * 300
        )
    )
    queries = {vec_id: vector for vec_id, vector in items.items() if vec_id % 3 == 0}
    top_k_df = find_top_inner_products(
        vectors(spark, queries.items()),
        vectors(spark, items.items()),
        7,
        block_components=1200,
    )
    assert collect_sorted_rows(top_k_df) == top_k_inner_products(queries, items, 7)


def test_bounds_prune_most_pairs_without_losing_recall():
    rng = np.random.default_rng(1)
    items = rng.normal(size=(20_000, 8)) @ rng.normal(size=(8, 32)) + rng.normal(
        size=(20_000, 32)
    )
    items = np.floor(items * rng.lognormal(2, 0.5, (20_000, 1))).astype(np.int64)
    index = NormSortedItems(np.arange(len(items)), items)
    top_ids, scores = index.search(items[:50], 10, None)
    products = items[:50] @ items.T
    assert (top_ids == np.argsort(-products, axis=1, kind="stable")[:, :10]).all()
    assert (scores == np.take_along_axis(products, top_ids, axis=1)).all()
    assert index.multiplied < products.size / 50


def test_handles_edge_case_rows(spark):
    rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, [3]),
        (2, []),
        (3, [0, 0]),
        (4, [-1, -1, 9]),
        (5, [0, 1]),
        (5, [0, 2]),
    ]
    rows += [
        (6, None),
        (7, [1, None]),
        (None, [9, 9]),
        (8, [2**40, 0]),
        (9, [-(2**62), -(2**62)]),
    ]
    items_df = with_extra_columns(
        vectors(spark, rows), "block", "score", "query_id", "item_block"
    )
    top_k_df = find_top_inner_products(
        items_df.filter("vec_id IN (0, 6, 7)"), items_df, 20
    )
    expected_neighbors = [
        (8, 2**40),
        (5, 4),
        (1, 3),
        (2, 0),
        (3, 0),
        (4, -3),
        (9, 1 - 2**63),
    ]
    assert collect_sorted_rows(top_k_df) == [
        (0, rank, *neighbor) for rank, neighbor in enumerate(expected_neighbors, 1)
    ]


def test_self_matches_are_optional_and_empty_inputs_return_no_rows(spark):
    single_row_df = vectors(spark, [(1, [2])])
    empty_df = vectors(spark, [])
    assert collect_sorted_rows(
        find_top_inner_products(single_row_df, single_row_df, 3, skip_own=False)
    ) == [(1, 1, 1, 4)]
    assert [
        collect_sorted_rows(find_top_inner_products(*inputs, 3))
        for inputs in (
            (single_row_df, single_row_df),
            (single_row_df, empty_df),
            (empty_df, single_row_df),
        )
    ] == [[]] * 3


def test_quantize_rounds_down_and_nulls_unrepresentable_values(spark):
    embedding = [0.999, -0.001, math.nan, math.inf, None, 1e30]
    df = spark.createDataFrame([(embedding,)], "embedding ARRAY<FLOAT>")
    assert df.select(quantize("embedding", 64)).first()[0] == [
        63,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_job_matches_brute_force(spark, market):
    embedding_rows = read_table_rows(market, "embeddings", "vec_id", "embedding")
    items = {
        vec_id: [math.floor(64 * x) for x in embedding]
        for vec_id, embedding in embedding_rows
    }
    queries = {vec_id: vector for vec_id, vector in items.items() if vec_id % 20 == 0}
    top_k_df = nearest_embeddings(spark, market)
    assert top_k_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted_rows(top_k_df) == top_k_inner_products(queries, items, 20)
