"""Jobs that parse the vendor call log into tables and report on call outcomes.

The first three functions accept any call log, whether stored or returned by `barsmith.sources.vendor.Vendor`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.sources import replies as reply_log
from barsmith.sources.tables import read_table
from barsmith.workspace import Workspace, materialize

NAME_CHANGE_FIELDS = ("ts_code", "name", "ann_date", "change_reason")


def assemble_pages(
    replies: DataFrame, workspace: Workspace, endpoint: str, fields: Sequence[str]
) -> DataFrame:
    """Write the items of a paginated endpoint, and list incomplete pulls in `reports/<endpoint>_unfinished`."""
    pages = materialize(reply_log.get_usable_pages(replies, endpoint))
    pull_ids = replies.filter(F.col("endpoint") == endpoint).select("pull_id")
    end_offsets = materialize(reply_log.find_pull_end_offsets(pages, pull_ids))
    incomplete_pulls = workspace.save(
        f"reports/{endpoint}_unfinished",
        end_offsets.filter("NOT complete").drop("complete"),
    )
    workspace.report(endpoint, unfinished_pulls=incomplete_pulls.count())
    return workspace.save(
        f"pages/{endpoint}", reply_log.extract_page_items(pages, end_offsets, fields)
    )


def land_histories(replies: DataFrame, workspace: Workspace) -> DataFrame:
    """Write the fetched quotes, partitioned by `pull_id`. Reloading a pull overwrites only its partition."""
    quotes = reply_log.fetched_history(reply_log.get_latest_history_replies(replies))
    path = (workspace / "fetched_history").path
    quotes.write.partitionBy("pull_id").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path, mode="overwrite")
    return (
        workspace.spark.read.schema(quotes.schema).parquet(path).select(*quotes.columns)
    )


def report_pull_outcomes(replies: DataFrame, workspace: Workspace) -> DataFrame:
    """Write each requested code's outcome, and return the totals per pull."""
    outcome = F.col("outcome")
    error_text = F.coalesce(
        "error_text", F.when(outcome == "errored", "unreadable body")
    )
    latest_replies = reply_log.get_latest_history_replies(replies).withColumn(
        "error_text", error_text
    )
    outcomes = workspace.save(
        "fetch_outcomes",
        latest_replies.select(
            "pull_id", "ts_code", "outcome", "error_text", "item_count", "call_count"
        ),
    )
    return outcomes.groupBy("pull_id").agg(
        F.count("*").alias("total_codes"),
        *(
            F.count_if(outcome == name).alias(f"{name}_codes")
            for name in ("succeeded", "empty", "errored")
        ),
        F.count_if(outcome != "succeeded").alias("failed_codes"),
        F.sum(F.zeroifnull("item_count")).alias("rows_fetched"),
        F.sum("call_count").alias("call_count"),
    )


def paged_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assemble the logged pages of the name-change endpoint, reading each pull up to its first empty or missing page."""
    replies = read_table(spark, data_dir, "vendor_replies")
    return assemble_pages(
        replies,
        Workspace(spark, output, "paged_scan"),
        "name_changes",
        NAME_CHANGE_FIELDS,
    )


def keyed_fetch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the logged per-code histories into one typed table, skipping codes with empty or failed replies."""
    return land_histories(
        read_table(spark, data_dir, "vendor_replies"),
        Workspace(spark, output, "keyed_fetch"),
    )


def fetch_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the codes that succeeded, returned no data or failed in each history pull."""
    return report_pull_outcomes(
        read_table(spark, data_dir, "vendor_replies"),
        Workspace(spark, output, "fetch_report"),
    )
