"""Shared sink, checkpoint and execution helpers for streaming jobs.

No job sets a watermark, because corrections can arrive months late and must still be applied. Appends use Spark's
exactly-once file sink. All other sinks are idempotent merges, so a micro-batch can safely be replayed.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barsmith.session import is_local_mode
from barsmith.sources.folders import Folder
from barsmith.workspace import Workspace, staged

# State is unbounded without a watermark, so use RocksDB to keep it on executor disk instead of the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's named sinks and result reader. Resumes from its checkpoints in the same workspace."""

    workspace: Workspace
    sinks: Mapping[str, DataStreamWriter]
    result: Callable[[], DataFrame]

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start the job with a Spark trigger, such as `processingTime="1 minute"`."""
        checkpoints = self.workspace / "checkpoints"
        with _use_state_settings(self.workspace.spark):
            return [
                sink.trigger(**trigger).start(
                    checkpointLocation=(checkpoints / name).path
                )
                for name, sink in self.sinks.items()
            ]

    def drain(self) -> DataFrame:
        """Process all available data, stop, and return the result. Raises if any sink fails."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()


def build_append_sink(stream: DataFrame, folder: Folder) -> DataStreamWriter:
    """Build a sink that appends each row to a Parquet folder exactly once."""
    return stream.writeStream.format("parquet").option("path", folder.path)


def quarantine(
    rejected: DataFrame, workspace: Workspace, name: str
) -> dict[str, DataStreamWriter]:
    """Return a quarantine sink for a stream's rejected rows, keyed by `name`."""
    return {name: build_append_sink(rejected, workspace / "quarantine" / name)}


def build_sink_reader(stream: DataFrame, folder: Folder) -> Callable[[], DataFrame]:
    """Return a function that reads the committed output of `build_append_sink`."""
    return lambda: folder.spark.read.schema(stream.schema).parquet(folder.path)


def build_merge_sink(
    stream: DataFrame, merge_fn: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Build a sink that passes each batch's new or updated rows to `merge_fn`, which may read them repeatedly."""

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with staged(batch_df) as staged_df:
            if not staged_df.isEmpty():
                merge_fn(staged_df)

    return stream.writeStream.outputMode("update").foreachBatch(merge_batch)


@contextmanager
def _use_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. Queries copy the session config at startup."""
    settings = dict(_ROCKSDB_STATE_SETTINGS)
    if is_local_mode(spark):
        # Each shuffle partition has its own state store, and Spark's default of 200 overloads a single machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
