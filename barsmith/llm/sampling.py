"""Deterministic, size-bounded sampling for model training."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.operators.ranking import top_n_per_group

_ROWS_PER_DRAW = 32


def sample_per_class(
    df: DataFrame, label_column: str, sample_hash: Column, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` rows per class by `sample_hash`, adding a `place` rank column that may have gaps.

    Classes can be heavily skewed, so each is sampled in many small hash buckets. Each bucket is limited before the
    shuffle, which Spark does only for small limits, and is processed by its own task afterwards.
    """
    num_buckets = math.ceil(max_rows / _ROWS_PER_DRAW)
    bucketed_df = df.withColumn("lot", sample_hash).withColumn(
        "draw", F.pmod("lot", F.lit(num_buckets))
    )
    sampled_df = top_n_per_group(
        bucketed_df, [label_column, "draw"], ["lot"], _ROWS_PER_DRAW
    )
    rank = (F.col("place") - 1) * num_buckets + F.col("draw") + 1
    return sampled_df.select(*df.columns, rank.alias("place")).filter(
        F.col("place") <= max_rows
    )
