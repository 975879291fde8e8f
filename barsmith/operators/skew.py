"""Helpers for mitigating data skew caused by hot keys."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.session import get_shuffle_partitions


def salt(df: DataFrame, *columns: str) -> Column:
    """Return a deterministic salt that spreads a key's rows over as many buckets as there are shuffle partitions."""
    return F.pmod(F.xxhash64(*columns), F.lit(get_shuffle_partitions(df.sparkSession)))


def with_range_bucket(df: DataFrame, order_col: str, num_buckets: int) -> DataFrame:
    """Add `stretch`, the row's index among `num_buckets` approximate quantile buckets of a numeric column.

    Computing the boundaries takes a pass over the column. They affect load balancing only, never the result.
    """
    probabilities = [i / num_buckets for i in range(num_buckets)]
    boundaries = df.approxQuantile(order_col, probabilities, 0.1 / num_buckets)[1:] or [
        0.0
    ]
    splits = [float("-inf"), *sorted(set(boundaries)), float("inf")]
    bucketed = Bucketizer(
        splits=splits, inputCol=order_col, outputCol="stretch"
    ).transform(df)
    return bucketed.withColumn("stretch", F.col("stretch").cast("int"))


def deduplicate_locally(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming `dropDuplicates` has no map-side aggregation, so it would shuffle every copy of a row to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
