"""Upserts into a plain partitioned Parquet table."""

import math
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from barsmith.operators.latest import get_latest_per_key
from barsmith.operators.loads import upsert_rows
from barsmith.schemas import layout
from barsmith.session import get_default_bucket_count, run_concurrently, get_task_bytes
from barsmith.sources.folders import Folder
from barsmith.workspace import staged

# Partition column values: a month, a bucket, or both.
Partition = tuple[int, ...]

_COLUMNS = "_columns.txt"
_BUCKETS = "_buckets.txt"
_INCOMING = "_incoming"
_SUPERSEDED = "_superseded"
_READY = "_READY"
# A table that is also partitioned by month needs fewer buckets.
_CORES_PER_MONTHLY_BUCKET = 32
# Approximate minimum size of a row in Parquet.
_ROW_BYTES = 16
# Splitting one task's rows across more files than this causes a small files problem.
_MAX_FILES_PER_TASK = 64


def get_observed_partitions(observation: Observation) -> set[Partition]:
    return set(map(tuple, observation.get["partitions"]))


class KeyedTable:
    """A single-writer table with one row per key.

    It is partitioned by the month of the key column `month_of`, by a hash of the key column `bucket_of`, or by both.
    Each affected partition is written once to a staging directory and then committed by renaming. If the job fails
    mid-commit, the next `open` completes the renames, so a change is applied either fully or not at all.
    """

    def __init__(
        self,
        root: Folder,
        schema: StructType,
        key: Sequence[str],
        month_of: str | None = None,
        bucket_of: str | None = None,
    ):
        self.root = root
        self.spark = root.spark
        self.schema = layout(**{field.name: field.dataType for field in schema})
        self.key = list(key)
        self.month_of = month_of
        self.bucket_of = bucket_of
        # Files written by this instance, by partition. It never deletes any other files.
        self._own_files: dict[str, list[str]] = {}

    @cached_property
    def buckets(self) -> int:
        """The bucket count, persisted with the table because a key must always map to the same partition."""
        cores_per_bucket = _CORES_PER_MONTHLY_BUCKET if self.month_of else 1
        return int(
            self._recorded(_BUCKETS)
            or get_default_bucket_count(self.spark, cores_per_bucket)
        )

    @cached_property
    def partition_columns(self) -> dict[str, Column]:
        columns = {}
        if self.month_of:
            columns["month"] = F.year(self.month_of) * 100 + F.month(self.month_of)
        if self.bucket_of:
            columns["bucket"] = F.pmod(
                F.xxhash64(self.bucket_of), F.lit(self.buckets)
            ).cast("int")
        return columns

    def open(self, seed: DataFrame | None = None) -> Self:
        """Create the table if it does not exist, recover interrupted commits, and load `seed` if the table is empty.

        Raises `ValueError` if the existing columns or partitioning differ, since a rewrite could drop columns.
        """
        columns = ", ".join([*self.schema.names, *self.partition_columns])
        if not (stored_columns := self._recorded(_COLUMNS)):
            self.root.write_text(_BUCKETS, str(self.buckets))
            self.root.write_text(_COLUMNS, columns)
        elif stored_columns != columns:
            raise ValueError(
                f"The table in {self.root.path} has the columns {stored_columns}, not {columns}."
            )
        self._finish_interrupted_changes()
        if seed is not None and (not self.partitions() or self.read().isEmpty()):
            self.rewrite([], lambda _: seed)
        return self

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table, or only the given partitions. The result is stale after a write and must be re-read."""
        partition_names = list(self.partition_columns)
        schema = layout(self.schema, **dict.fromkeys(partition_names, IntegerType()))
        if partitions is not None and not partitions:
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = self.spark.read.schema(schema).parquet(self.root.path)
        if partitions is not None:
            df = df.filter(self._is_among(partitions))
        return df.drop(*partition_names)

    def partitions(self) -> set[Partition]:
        paths = self._partition_paths(self.root)
        return {
            tuple(int(segment.partition("=")[2]) for segment in path.split("/"))
            for path in paths
        }

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the table partitions that `df` maps to. The result is bounded by months and buckets, not row count."""
        return set(
            map(tuple, df.select(*self.partition_columns.values()).distinct().collect())
        )

    def observe_partitions(self, df: DataFrame, observation: Observation) -> DataFrame:
        """Attach `observation` so that `get_observed_partitions` needs no extra scan once `df` is written."""
        return df.observe(
            observation,
            F.collect_set(F.array(*self.partition_columns.values())).alias(
                "partitions"
            ),
        )

    def upsert(
        self, updates: DataFrame, partitions: Collection[Partition] | None = None
    ) -> None:
        """Insert new keys and overwrite existing rows. `updates` must be unique by key and is read multiple times.

        Pass the affected `partitions`, if known, to avoid an extra scan.
        """
        updates = updates.select(*self.schema.names)
        partitions = self.partitions_of(updates) if partitions is None else partitions
        self.rewrite(
            partitions, lambda existing: upsert_rows(existing, updates, self.key)
        )

    def upsert_changed(
        self, updates: DataFrame, existing: DataFrame, withdraw: bool = False
    ) -> None:
        """Like `upsert`, but skip unchanged partitions. Intended for updates that mostly match the stored rows.

        `existing` is a subset of the table with all rows matching the update keys. `withdraw` deletes its other rows.
        """
        stale_keys = (existing if withdraw else updates).select(*self.key)
        self.merge_changed(
            updates,
            existing,
            lambda df: df.join(stale_keys.hint("merge"), self.key, "left_anti"),
            withdraw,
        )

    def merge_changed(
        self,
        updates: DataFrame,
        existing: DataFrame,
        retain_rows: Callable[[DataFrame], DataFrame],
        withdraw: bool = False,
    ) -> None:
        """Rewrite partitions where `updates` differs from `existing`, with `updates` plus the rows from `retain_rows`.

        `updates` must be unique by key and is read multiple times. With `withdraw`, rows found only in `existing` also
        count as changes. Rows are compared only in partitions where row counts do not already show a change. The
        rebalance shuffle is skipped when the update is large enough to avoid small files without it.
        """
        new_counts, old_counts = run_concurrently(
            self.spark, lambda: self._sizes(updates), lambda: self._sizes(existing)
        )
        partitions = set(new_counts - old_counts) | set(
            old_counts - new_counts if withdraw else ()
        )
        if to_compare := set(new_counts) - partitions:
            partitions |= self._differing(
                self._within(updates, to_compare), self._within(existing, to_compare)
            )
        if not partitions:
            return
        rows_to_write, row_count = self._within(updates, partitions), sum(
            new_counts[partition] for partition in partitions
        )
        rows_per_task = get_task_bytes(self.spark) / _ROW_BYTES
        needs_rebalance = (
            min(row_count, rows_per_task) / len(partitions)
            < rows_per_task / _MAX_FILES_PER_TASK
        )
        if not needs_rebalance:
            rows_to_write = rows_to_write.coalesce(math.ceil(row_count / rows_per_task))
        self.rewrite(
            partitions & self.partitions(),
            lambda df: retain_rows(df).unionByName(rows_to_write),
            needs_rebalance,
        )

    def _sizes(self, df: DataFrame) -> Counter[Partition]:
        counts = df.groupBy(*self.partition_columns.values()).count().collect()
        return Counter({tuple(partition): count for *partition, count in counts})

    def _within(self, df: DataFrame, partitions: Collection[Partition]) -> DataFrame:
        return (
            df.withColumns(self.partition_columns)
            .filter(self._is_among(partitions))
            .select(*self.schema.names)
        )

    def _is_among(self, partitions: Collection[Partition]) -> str:
        in_list = ", ".join(
            repr("/".join(map(str, partition))) for partition in sorted(partitions)
        )
        return f"concat_ws('/', {', '.join(self.partition_columns)}) IN ({in_list})"

    def _differing(self, updates: DataFrame, existing: DataFrame) -> set[Partition]:
        # Struct comparison treats null fields as equal. Both sides may be full tables, so neither is broadcast.
        values = F.struct(*(name for name in self.schema.names if name not in self.key))
        new = updates.select(*self.key, values.alias("new"))
        old = existing.select(*self.key, values.alias("old"))
        return self.partitions_of(
            new.join(old.hint("merge"), self.key, "left").filter("NOT new <=> old")
        )

    def upsert_newer(self, updates: DataFrame, version: Sequence[str]) -> None:
        """Keep the highest `version` per key across existing and incoming rows, so update order does not matter.

        Null versions rank lowest.
        """
        updates, order_by = updates.select(*self.schema.names), [*version, *self.key]
        self.rewrite(
            self.partitions_of(updates),
            lambda existing: get_latest_per_key(
                existing.union(updates), self.key, order_by
            ),
        )

    def append_new(self, df: DataFrame) -> None:
        """Append rows whose keys are not yet in the table, as new files. Intended for immutable rows."""
        new_rows = df.select(*self.schema.names).join(
            self.read(self.partitions_of(df)), self.key, "left_anti"
        )
        self._write(new_rows, self.root, mode="append")

    def replace(self, delete_keys: DataFrame, new_rows: DataFrame) -> None:
        """Delete the rows that match `delete_keys` on all of its columns, and insert `new_rows`."""
        new_rows = new_rows.select(*self.schema.names)
        self.rewrite(
            self.partitions_of(delete_keys),
            lambda existing: existing.join(
                delete_keys, delete_keys.columns, "left_anti"
            ).unionByName(new_rows),
        )

    def rewrite(
        self,
        partitions: Collection[Partition],
        transform: Callable[[DataFrame], DataFrame],
        rebalance: bool = True,
    ) -> None:
        """Overwrite `partitions` with the result of applying `transform` to their rows. This may add new partitions."""
        self._finish_interrupted_changes()
        commit_id = uuid.uuid4().hex
        staging_dir = self.root / _INCOMING / commit_id
        self._write(transform(self.read(partitions)), staging_dir, rebalance)
        written_paths = set(self._partition_paths(staging_dir))
        emptied_paths = {
            self._path(partition) for partition in partitions
        } - written_paths
        for path in filter(self.root.has, emptied_paths):
            (staging_dir / path).create()
        staging_dir.write_text(_READY)
        self._own_files |= {
            path: (self.root / path).names() for path in self._swap_in(commit_id)
        }
        staging_dir.remove()

    def _write(
        self,
        df: DataFrame,
        target: Folder,
        rebalance: bool = True,
        mode: str = "errorifexists",
    ) -> None:
        """Write partitioned Parquet. Rebalancing yields one file per small partition and splits large ones across tasks."""
        partition_names = list(self.partition_columns)
        output_df = df.select(*self.schema.names).withColumns(self.partition_columns)
        sorted_df = (
            output_df.hint("rebalance", *partition_names) if rebalance else output_df
        ).sortWithinPartitions(*partition_names, *self.key)
        sorted_df.write.partitionBy(*partition_names).parquet(
            target.path, mode=mode, compression="zstd"
        )

    def _swap_in(self, commit_id: str) -> list[str]:
        """Commit staged partitions and return their paths. Earlier runs' files go to `_superseded` for manual cleanup."""
        staging_dir = self.root / _INCOMING / commit_id
        paths = self._partition_paths(staging_dir)
        for path in paths:
            partition_dir = self.root / path
            if (
                path in self._own_files
                and partition_dir.names() == self._own_files[path]
            ):
                partition_dir.remove()
            elif partition_dir.exists():
                partition_dir.move_to(self.root / _SUPERSEDED / commit_id / path)
            (staging_dir / path).move_to(partition_dir)
        return paths

    def _finish_interrupted_changes(self) -> None:
        for commit_id in (self.root / _INCOMING).names():
            if (self.root / _INCOMING / commit_id).has(_READY):
                self._swap_in(commit_id)

    def _path(self, partition: Sequence[int | str]) -> str:
        return "/".join(
            f"{name}={value}" for name, value in zip(self.partition_columns, partition)
        )

    def _partition_paths(self, folder: Folder) -> list[str]:
        return folder.matching(self._path(["*"] * len(self.partition_columns)))

    def _recorded(self, file_name: str) -> str:
        return self.root.read_text(file_name) if self.root.has(file_name) else ""
