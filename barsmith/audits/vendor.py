"""Audits of the vendor call log: API health metrics and requests to retry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.feeds import PAGED_FEEDS
from barsmith.sources.replies import (
    get_latest_history_replies,
    find_pull_end_offsets,
    get_usable_pages,
)
from barsmith.sources.tables import read_table
from barsmith.workspace import materialize


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the calls needed to complete each pull: codes whose last call failed, and page offsets to resume from."""
    replies = read_table(spark, data_dir, "vendor_replies")
    plan = (
        get_latest_history_replies(replies)
        .filter("outcome = 'errored'")
        .select("pull_id", "endpoint", "ts_code")
    )
    for endpoint in PAGED_FEEDS:
        pages = materialize(get_usable_pages(replies, endpoint).drop("fields", "items"))
        end_offsets = find_pull_end_offsets(
            pages, replies.filter(F.col("endpoint") == endpoint)
        )
        incomplete_pulls = end_offsets.filter("NOT complete").select(
            "pull_id", F.lit(endpoint).alias("endpoint"), "end_offset"
        )
        plan = plan.unionByName(
            incomplete_pulls.withColumnRenamed("end_offset", "page_offset"),
            allowMissingColumns=True,
        )
    return plan


def vendor_call_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pull's duration, failures, latency and peak calls per minute, for tuning rate limits."""
    pull_key = ["pull_id", "endpoint"]
    minute_key = [
        F.col("called_at").cast("date"),
        F.hour("called_at"),
        F.minute("called_at"),
    ]
    minute_stats = (
        read_table(spark, data_dir, "vendor_replies")
        .groupBy(*pull_key, *minute_key)
        .agg(
            F.min("called_at").alias("first_at"),
            F.max("called_at").alias("last_at"),
            F.count("*").alias("calls"),
            F.count("error_text").alias("failures"),
            F.count("elapsed_ms").alias("timed_calls"),
            F.sum("elapsed_ms").alias("total_ms"),
            F.max("elapsed_ms").alias("slowest_ms"),
        )
    )
    return minute_stats.groupBy(*pull_key).agg(
        F.min("first_at").alias("started_at"),
        F.max("last_at").alias("ended_at"),
        F.sum("calls").alias("call_count"),
        F.sum("failures").alias("failure_count"),
        F.try_divide(F.sum("total_ms"), F.sum("timed_calls")).alias("mean_ms"),
        F.max("slowest_ms").alias("slowest_ms"),
        F.max("calls").alias("peak_calls_per_minute"),
    )
