"""Avoid repeated evaluation of expensive expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown on them.

    Spark pushes a filter below a projection by inlining the projected expression, which would parse a date, a
    line or a JSON body once per reference. Wrapping the expressions in a single-row generator prevents this.
    Filters on the other columns are still pushed down to the scan.
    """
    computed = F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_columns, computed).select(
        *dict.fromkeys([*df.columns, *columns])
    )
