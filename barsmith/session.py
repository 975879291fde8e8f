"""SparkSession configuration and concurrent execution of independent Spark actions."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # A nightly run or a micro-batch reuses more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Capturing the Python call site of every column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8
BROADCAST_BYTES_SETTING = "spark.barsmith.broadcastBytes"
BUCKETS_SETTING = "spark.barsmith.buckets"
FILES_PER_BATCH_SETTING = "spark.barsmith.filesPerBatch"
TASK_BYTES_SETTING = "spark.barsmith.taskBytes"

_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
)
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
# Approximate upper bound on the ratio of shuffle size to Parquet size for the same rows.
_SHUFFLE_EXPANSION_FACTOR = 3


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session. Executor sizing is left to the cluster or `settings`, task sizing to `configure_task_sizes`."""
    builder = SparkSession.builder.appName("barsmith").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_bytes(spark: SparkSession) -> int:
    """Return the target bytes of file or shuffle input per task (default: 16 MB)."""
    return int(spark.conf.get(TASK_BYTES_SETTING, str(16 * 1024 * 1024)))


def configure_task_sizes(spark: SparkSession, input_bytes: int) -> None:
    """Configure the session so that task count, rather than task size, scales with the input.

    A compressed quote expands about 30x in the aggregations and sorts that build its bars. Input splits and shuffle
    partitions are therefore capped at `get_task_bytes`, and shuffles start with enough partitions to meet that cap;
    AQE coalesces the small ones. The settings are not restored, since Spark reads them only at execution time. More
    fine-grained settings are preserved, and this is a no-op if the input fits in one task.
    """
    max_task_bytes = get_task_bytes(spark)
    if input_bytes <= max_task_bytes:
        return
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for name in _TASK_SIZE_SETTINGS:
        if parse_bytes(spark.conf.get(name)) > max_task_bytes:
            spark.conf.set(name, max_task_bytes)
    required_partitions = math.ceil(
        _SHUFFLE_EXPANSION_FACTOR * input_bytes / max_task_bytes
    )
    if required_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
        or get_shuffle_partitions(spark)
    ):
        spark.conf.set(_INITIAL_PARTITIONS_SETTING, required_partitions)


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast size limit for datasets that grow with the input (default: 64 MB)."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(64 * 1024 * 1024)))


def get_default_bucket_count(spark: SparkSession, cores_per_bucket: int) -> int:
    """Return the bucket count for a new keyed table, derived from cluster parallelism unless configured."""
    default_buckets = max(spark.sparkContext.defaultParallelism // cores_per_bucket, 1)
    return int(spark.conf.get(BUCKETS_SETTING, str(default_buckets)))


def get_files_per_batch(spark: SparkSession) -> int:
    """Return the maximum number of files per streaming micro-batch (default: 256)."""
    return int(spark.conf.get(FILES_PER_BATCH_SETTING, "256"))


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    max_workers: int = MAX_CONCURRENT_ACTIONS
) -> list:
    """Run independent actions concurrently, so that one job's straggler tasks do not leave the cluster idle.

    Results are returned in input order. A failure is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
