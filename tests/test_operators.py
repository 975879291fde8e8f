"""Test the generic operators against brute-force results, forcing their large-data code paths on small inputs."""

import random
from datetime import date
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barsmith.operators import components
from barsmith.operators.components import connected_components
from barsmith.operators.joins import join_all_on_key, join_as_of, join_lookup
from barsmith.operators.latest import get_latest_per_key
from barsmith.operators.least_squares import covariances, fit
from barsmith.operators.neighbours import find_top_neighbours, pearson
from barsmith.operators.ranking import is_median_row, with_mean_rank, with_position
from barsmith.operators.series import build_return_series
from tests.tables import make_returns_df, collect_sorted_rows


def test_latest_per_key_returns_entire_row_and_ranks_nulls_lowest(spark):
    change_log_df = spark.createDataFrame(
        [
            ("a", 2, 1, None),
            ("a", 1, 2, "older"),
            ("a", None, 3, "undated"),
            ("b", None, 4, "x"),
            ("b", None, 5, "y"),
        ],
        "key STRING, day INT, row_id INT, value STRING",
    )
    assert collect_sorted_rows(
        get_latest_per_key(change_log_df, ["key"], ["day", "row_id"])
    ) == [("a", 2, 1, None), ("b", None, 5, "y")]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_is_salted_above_broadcast_threshold(spark, many_tasks, how):
    skewed_df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 50)
    )
    lookup_df = spark.range(40).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("double")
    )
    salted_df = join_lookup(skewed_df, lookup_df, ["key"], "id", how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    assert max(salted_df.rdd.glom().map(len).collect()) < 1000


@pytest.mark.parametrize(
    "strict, expected",
    [(False, [None, 1, 1, None, None]), (True, [None, None, 1, 1, None])],
)
def test_as_of_join_preserves_nulls_in_matched_version(spark, strict, expected):
    days_df = spark.createDataFrame(
        [("a", date(2012, 1, day)) for day in range(1, 6)], "ts_code STRING, day DATE"
    )
    versions_df = spark.createDataFrame(
        [
            ("a", date(2012, 1, 2), 1),
            ("a", date(2012, 1, 4), None),
            ("b", date(2011, 1, 1), 9),
        ],
        "ts_code STRING, since DATE, value INT",
    )
    joined_df = join_as_of(days_df, versions_df, "day", "since", strict)
    assert [
        value for _, value in collect_sorted_rows(joined_df, "day", "value")
    ] == expected


def test_join_all_on_key_suffixes_duplicate_columns_without_coalescing(spark):
    dfs = [
        spark.createDataFrame(rows, "key INT, name STRING")
        for rows in ([(1, None)], [(1, "b"), (2, "c")], [(3, "d")])
    ]
    joined_df = join_all_on_key(dfs, "key")
    assert joined_df.columns == ["key", "name", "name_1", "name_2"]
    assert collect_sorted_rows(joined_df) == [
        (1, None, "b", None),
        (2, None, "c", None),
        (3, None, None, "d"),
    ]
    assert collect_sorted_rows(join_all_on_key(dfs, "key", "left")) == [
        (1, None, "b", None)
    ]


@pytest.fixture
def skewed_values():
    """Return skewed data in which one group has most of the rows and about half of all values are zero."""
    rng = np.random.default_rng(1)
    values = np.where(rng.random(4000) < 0.5, 0.0, rng.normal(size=4000).round(2))
    return pd.DataFrame(
        {
            "id": range(4000),
            "team": rng.choice(4, 4000, p=[0.8, 0.15, 0.049, 0.001]),
            "value": values,
        }
    )


def test_positions_and_medians_are_correct_across_partitions(
    spark, many_tasks, skewed_values
):
    ranked_df = with_position(
        spark.createDataFrame(skewed_values), ["team"], ["value", "id"]
    )
    grouped_values = skewed_values.groupby("team")["value"]
    assert collect_sorted_rows(ranked_df, "id", "position", "group_size") == list(
        zip(range(4000), grouped_values.rank("first"), grouped_values.transform("size"))
    )
    assert (
        dict(ranked_df.where(is_median_row()).groupBy("team").avg("value").collect())
        == grouped_values.median().to_dict()
    )


def test_tied_values_get_mean_rank(spark, many_tasks, skewed_values):
    ranked_df = with_mean_rank(
        spark.createDataFrame(skewed_values), ["team"], "value", "id"
    )
    assert collect_sorted_rows(ranked_df, "id", "rank") == list(
        enumerate(skewed_values.groupby("team")["value"].rank())
    )


@pytest.mark.parametrize("last_step_edges", [0, components.LAST_STEP_EDGES])
def test_connected_components_handles_long_chain_star_and_isolated_node(
    spark, many_tasks, monkeypatch, last_step_edges
):
    chain = [f"chain {number}" for number in range(2000)]
    random.Random(1).shuffle(chain)
    spokes = [f"spoke {number}" for number in range(1000)]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", spoke) for spoke in spokes * 2),
        ("", ""),
        ("x", "y"),
        ("y", "x"),
        ("x\0", "z"),
    ]
    monkeypatch.setattr(components, "LAST_STEP_EDGES", last_step_edges)
    components_pdf = connected_components(
        spark.createDataFrame(edges, "a STRING, b STRING")
    ).toPandas()
    assert len(set(components_pdf["node"])) == len(components_pdf)
    assert set(components_pdf.groupby("component")["node"].agg(frozenset)) == set(
        map(frozenset, [chain, ["hub", *spokes], [""], ["x", "y"], ["x\0", "z"]])
    )


def test_top_neighbours_are_independent_of_block_size(spark, many_tasks):
    rng = np.random.default_rng(2)
    matrix = np.where(rng.random((30, 50)) < 0.3, np.nan, rng.normal(size=(30, 50)))
    matrix[[4, 9, 17]] = matrix[2]
    series_df = build_return_series(make_returns_df(spark, matrix), 1).withColumn(
        "team", F.lit("all")
    )
    correlations = pd.DataFrame(matrix.T).corr(min_periods=22).round(9)
    expected = [
        (f"{code:06d}", rank, f"{neighbour:06d}")
        for code in range(30)
        for rank, neighbour in enumerate(
            correlations[code].drop(code).dropna().nlargest(3).index, 1
        )
    ]
    for block_size in (2, 7, 100):
        neighbours_df = find_top_neighbours(
            series_df, "team", partial(pearson, min_days=22), 3, block_size
        )
        assert (
            collect_sorted_rows(neighbours_df, "ts_code", "place", "partner")
            == expected
        )


def test_correlation_is_nan_when_series_is_constant_on_overlapping_days():
    constant_on_overlap = np.array([[0.1, 0.1, 0.1, 0.1, 7.0, -3.0]])
    nearly_constant = np.array([[0.1, 0.1, 0.1, 0.1 + 1e-9, 7.0, -3.0]])
    partial_series = np.array([[1.0, 1.0, 1.0, 2.0, np.nan, np.nan]])
    assert np.isnan(pearson(constant_on_overlap, partial_series, 4)).all()
    assert pearson(nearly_constant, partial_series, 4).item() == pytest.approx(1.0)


def test_constant_regressor_has_no_solution_regardless_of_partitioning(spark):
    df = spark.range(5000, numPartitions=7).selectExpr(
        "(1 + id % 100) / 7e0 AS constant", "sin(id) AS target"
    )
    moments_df = df.groupBy("constant").agg(
        F.array(*covariances(["constant", "target"])).alias("moments")
    )
    assert (
        collect_sorted_rows(
            moments_df.select(fit("moments")["r_squared"].alias("r_squared"))
        )
        == [(None,)] * 100
    )
