"""Exact ranks and order statistics for groups that are too large for one task.

A daily market cross-section grows with the number of codes, and a window partitioned by day would sort all of it
in a single task. These operators distribute each group across tasks according to its size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.joins import join_lookup
from barsmith.workspace import materialize


def with_position(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `position` (the 1-based row number within each group, ascending by `order_by`) and `group_size`.

    Rows are range-partitioned and sorted. Cumulative row counts per group and partition provide the offsets that
    convert partition-local row IDs to group positions. Group columns must not be null. End `order_by` with a
    unique column so that heavily repeated values are also split across partitions.
    """
    ordered = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    numbered = ordered.withColumns(
        {"_slice": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
    )
    # Range boundaries are resampled on every evaluation, so materialize the partitions before reading them twice.
    materialized = materialize(numbered)
    counts = materialized.groupBy(*group_cols, "_slice").agg(
        F.count("*").alias("share"), F.min("_place").alias("first_place")
    )
    group_window = Window.partitionBy(*group_cols)
    rows_before = F.sum("share").over(group_window.orderBy("_slice")) - F.col("share")
    offsets = counts.select(
        *group_cols,
        "_slice",
        (rows_before + 1 - F.col("first_place")).alias("_offset"),
        F.sum("share").over(group_window).alias("group_size"),
    )
    joined = join_lookup(
        materialized, offsets, [*group_cols, "_slice"], spread_by="_slice"
    )
    return joined.select(
        *df.columns,
        (F.col("_place") + F.col("_offset")).alias("position"),
        "group_size",
    )


def value_at(col_name: str, position: Column) -> Column:
    """Return an aggregate that selects a column's value at `position` in the group. Requires `with_position`."""
    return F.max(F.when(F.col("position") == position, F.col(col_name)))


def is_median_row() -> Column:
    """Match the one or two middle rows whose mean is the group's median. Requires `with_position`."""
    return F.abs(2 * F.col("position") - F.col("group_size") - 1) <= 1


def with_mean_rank(
    df: DataFrame, group_cols: Sequence[str], value_col: str, unique: str
) -> DataFrame:
    """Add the `rank` of `value_col` within each group, assigning tied values their average rank."""
    positioned = with_position(df, group_cols, [value_col, unique])
    ties = positioned.groupBy(*group_cols, value_col).agg(
        F.avg("position").alias("_shared"), F.count("*").alias("_copies")
    )
    ranked = join_lookup(
        positioned,
        ties.filter("_copies > 1"),
        [*group_cols, value_col],
        spread_by=unique,
        how="left",
    )
    return ranked.select(*df.columns, F.coalesce("_shared", "position").alias("rank"))


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their row number in `place`.

    Spark optimizes a `row_number` filter into a per-task limit before the shuffle, so at most `n` rows per
    task and group are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
