"""Deduplicate a log to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the full row with the highest `order_by` value for each key, followed by `extra_aggs`.

    Nulls rank lowest. Tied rows within a key must be exact duplicates, so end `order_by` with the delivery number as
    a tie-breaker. This uses an aggregation rather than a window: partial aggregation reduces a hot key to one row per
    task before the shuffle, unused columns are pruned from the scan, and streaming DataFrames are supported.
    """
    sort_key = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    value_aggs = [
        F.max_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    latest = df.groupBy(*keys).agg(*value_aggs, *extra_aggs)
    return latest.select(*df.columns, *latest.columns[len(df.columns) :])
