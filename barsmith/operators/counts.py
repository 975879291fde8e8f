"""Row and code count metrics for job reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_and_code_counts() -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        F.count_distinct("ts_code").alias("code_count"),
    ]


def count_rows_and_codes(df: DataFrame) -> dict[str, int]:
    """Return the number of rows and distinct codes as `row_count` and `code_count`."""
    return df.agg(*row_and_code_counts()).first().asDict()
