"""Helpers for skewed joins and for join types that Spark does not provide."""

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from barsmith.operators.skew import salt
from barsmith.session import get_broadcast_bytes
from barsmith.workspace import materialize, staged

_ROW_OVERHEAD_BYTES = 32


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed `df` to a lookup table with few rows per key.

    The lookup is materialized first, and broadcast if its estimated size is within `get_broadcast_bytes`. Otherwise,
    `df` is salted on `spread_by`, and each lookup row is replicated for every salt value that occurs for its key.
    """
    observation = Observation()
    lookup = materialize(_observe_size(lookup, observation))
    if observation.get["bytes"] <= get_broadcast_bytes(df.sparkSession):
        return df.join(F.broadcast(lookup), list(keys), how)
    salted = df.withColumn("_salt", salt(df, spread_by))
    replicated_lookup = (
        salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


@contextmanager
def staged_lookup(lookup: DataFrame) -> Iterator[DataFrame]:
    """Stage a lookup with `staged`, adding a broadcast hint if its estimated size is within `get_broadcast_bytes`."""
    observation = Observation()
    with staged(_observe_size(lookup, observation)) as lookup:
        yield (
            F.broadcast(lookup)
            if observation.get["bytes"] <= get_broadcast_bytes(lookup.sparkSession)
            else lookup
        )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that `df` is not broadcast. A broadcast hint on the other side still applies.

    Spark estimates table size from file size, and sorted keys compress very well, so it could otherwise broadcast
    a hash table with millions of keys to every task.
    """
    return df.hint("merge")


def _observe_size(df: DataFrame, observation: Observation) -> DataFrame:
    row_bytes = _ROW_OVERHEAD_BYTES + sum(
        _estimate_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    return df.observe(observation, F.zeroifnull(F.sum(row_bytes)).alias("bytes"))


def _estimate_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate the size of a value in bytes, including nested values."""
    if isinstance(dtype, StringType | BinaryType):
        content_bytes = F.octet_length(value)
    elif isinstance(dtype, ArrayType):
        content_bytes = F.aggregate(
            value,
            F.lit(0).cast("long"),
            lambda acc, x: acc + _estimate_bytes(x, dtype.elementType),
        )
    elif isinstance(dtype, StructType):
        content_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in dtype
        )
    else:
        content_bytes = F.lit(0)
    return 8 + F.coalesce(content_bytes, F.lit(0))


def join_calendar_lookup(
    df: DataFrame, calendar: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a table with a fixed number of narrow rows per calendar day or month.

    The table's size does not depend on the number of codes, so it is safe to broadcast. A shuffle join would
    send all rows for a given day to one task.
    """
    return df.join(
        F.broadcast(calendar), key if isinstance(key, str) else list(key), how
    )


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    date_col: str,
    version_date_col: str,
    strict: bool = False,
) -> DataFrame:
    """Join each row to its code's latest version on or before `date_col` (strictly before it if `strict`).

    All values, including nulls, come from that one version; unmatched rows get nulls. Both sides are unioned into
    one timeline per code, which needs a single shuffle and never matches a row to multiple versions. Each side must
    have at most one row per code and day.
    """
    version = F.struct(*(name for name in versions.columns if name != "ts_code"))
    changes = versions.select(
        "ts_code", F.col(version_date_col).alias("_day"), version.alias("_version")
    )
    timeline = df.withColumn("_day", F.col(date_col)).unionByName(
        changes, allowMissingColumns=True
    )
    timeline = timeline.withColumn("_is_row", F.isnull("_version"))
    window = Window.partitionBy("ts_code").orderBy(
        "_day", F.desc("_is_row") if strict else F.asc("_is_row")
    )
    latest_version = F.last("_version", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn("_version", latest_version)
        .filter("_is_row")
        .select(*df.columns, "_version.*")
    )


def union_all_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name."""
    return reduce(DataFrame.unionByName, dfs)


def join_all_on_key(dfs: Sequence[DataFrame], key: str, how: str = "full") -> DataFrame:
    """Join tables that have one row per key, keeping all keys ('full') or only the first table's ('left').

    Duplicate column names are kept for the leftmost table and become `name_1`, `name_2` and so on for later ones.
    Values are not coalesced across tables. 'full' left-joins every table to the union of the keys, which shuffles
    each of them once; chained full joins would reshuffle the growing result at every step.
    """
    if how not in ("full", "left"):
        raise ValueError(f"Cannot align tables with a {how!r} join.")
    seen = Counter()
    renamed = []
    for df in dfs:
        names = [name for name in df.columns if name != key]
        renamed.append(
            df.withColumnsRenamed(
                {name: f"{name}_{seen[name]}" for name in names if seen[name]}
            )
        )
        seen.update(names)
    if how == "full":
        renamed.insert(0, union_all_by_name([df.select(key) for df in dfs]).distinct())
    return reduce(lambda left, right: left.join(right, key, "left"), renamed)
