"""Streaming job that groups failed vendor calls into outages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.functions.dates import minute_number
from barsmith.operators.skew import salt
from barsmith.operators.windows import cumulative_window
from barsmith.schemas import COUNT, TEXT, WALL_CLOCK, layout
from barsmith.sources.keyed_table import KeyedTable
from barsmith.streaming.arrivals import stream_table
from barsmith.streaming.jobs import StreamJob, build_merge_sink
from barsmith.workspace import Workspace, cached

# Maximum gap between consecutive failures in the same outage. Must be at least one minute.
OUTAGE_GAP = timedelta(seconds=60)

PULL_KEY = ["pull_id", "endpoint"]
OUTAGES_SCHEMA = layout(
    pull_id=COUNT,
    endpoint=TEXT,
    started_at=WALL_CLOCK,
    ended_at=WALL_CLOCK,
    failure_count=COUNT,
    code_count=COUNT,
)


def group_into_outages(failures: DataFrame) -> DataFrame:
    """Sessionize each pull's failures into outages, with counts of failed calls and distinct codes.

    Failures in the same clock minute always belong to the same outage, so the window sorts per-minute aggregates
    instead of individual calls. The join back to the calls is salted to handle skew from high-volume minutes.
    """
    calls = failures.withColumns(
        {"minute": minute_number("called_at"), "salt": salt(failures, "call_id")}
    )
    minutes = calls.groupBy(*PULL_KEY, "minute").agg(
        F.min("called_at").alias("first_at"),
        F.max("called_at").alias("last_at"),
        F.collect_set("salt").alias("salts"),
    )
    window = Window.partitionBy(*PULL_KEY).orderBy("minute")
    minutes = minutes.withColumn(
        "opens", F.col("first_at") > F.lag("last_at").over(window) + F.lit(OUTAGE_GAP)
    )
    minutes = minutes.withColumn(
        "outage", F.count_if("opens").over(cumulative_window(window))
    )
    labeled_calls = calls.join(
        minutes.withColumn("salt", F.explode("salts")), [*PULL_KEY, "minute", "salt"]
    )
    outages = labeled_calls.groupBy(*PULL_KEY, "outage").agg(
        F.min("called_at").alias("started_at"),
        F.max("called_at").alias("ended_at"),
        F.count("*").alias("failure_count"),
        F.count_distinct("ts_code").alias("code_count"),
    )
    return outages.drop("outage")


def vendor_outage_job(replies: DataFrame, workspace: Workspace) -> StreamJob:
    """Build a job that recomputes all outages of each affected pull, since a late failure can merge two outages.

    Spark's session windows would either require a watermark or emit every outage after every batch.
    """
    failed = replies.filter(F.isnotnull("error_text")).select(
        *PULL_KEY, "call_id", "ts_code", "called_at"
    )
    failures = KeyedTable(
        workspace / "failed_calls",
        failed.schema,
        [*PULL_KEY, "call_id"],
        bucket_of="pull_id",
    ).open()
    outages = KeyedTable(
        workspace / "outages",
        OUTAGES_SCHEMA,
        [*PULL_KEY, "started_at"],
        bucket_of="pull_id",
    ).open()

    def merge_batch(batch_df: DataFrame) -> None:
        failures.append_new(batch_df)
        with cached(batch_df.select(*PULL_KEY).distinct()) as pulls:
            pull_failures = failures.read(failures.partitions_of(pulls)).join(
                pulls, PULL_KEY, "left_semi"
            )
            outages.replace(pulls, group_into_outages(pull_failures))

    return StreamJob(
        workspace, {"outages": build_merge_sink(failed, merge_batch)}, outages.read
    )


def streaming_vendor_outages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    watch_dir: str | None = None,
) -> DataFrame:
    """Group failed calls from the streaming vendor log into outages, to identify time ranges to refetch."""
    workspace = Workspace(spark, output, "streaming_vendor_outages")
    return vendor_outage_job(
        stream_table(spark, data_dir, "vendor_replies", watch_dir), workspace
    ).drain()
