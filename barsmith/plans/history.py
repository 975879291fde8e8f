"""Jobs that build daily history from raw quote deliveries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.defaults import HISTORY_START, RUN_DATE
from barsmith.functions.dates import format_yyyymmdd
from barsmith.operators.counts import count_rows_and_codes
from barsmith.operators.quotes import (
    get_invalid_date_rows,
    deduplicate_deliveries,
    get_quote_history,
)
from barsmith.plans.master import publish_master
from barsmith.schemas import DAILY_SCHEMA, DAY_KEY
from barsmith.session import run_concurrently
from barsmith.sources.snapshots import SnapshotStore
from barsmith.sources.tables import read_table
from barsmith.workspace import Workspace


def daily_normalized(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the current quote and delivery count per code and day, sorted by code and date."""
    workspace = Workspace(spark, output, "daily_normalized")
    deliveries = read_table(spark, data_dir, "daily_quotes")
    quotes = deduplicate_deliveries(
        deliveries, F.count_distinct("row_id").alias("deliveries")
    ).drop("row_id")
    history, _ = run_concurrently(
        spark,
        lambda: workspace.save("daily", quotes.orderBy(*DAY_KEY)),
        lambda: workspace.quarantine("bad_dates", get_invalid_date_rows(deliveries)),
    )
    return history


def publish_history(
    master: DataFrame,
    deliveries: DataFrame,
    workspace: Workspace,
    run_date: date,
    start_date: date,
    skip_empty: bool,
) -> DataFrame:
    """Write the run date's history snapshot for the codes in the master, and report how many codes have data."""
    # Write the quarantine first, because a restart skips this stage once the snapshot is complete.
    workspace.quarantine(
        f"bad_dates_{format_yyyymmdd(run_date)}", get_invalid_date_rows(deliveries)
    )
    store = SnapshotStore(workspace / "history")
    store.publish(
        get_quote_history(master, deliveries, start_date, run_date),
        run_date,
        skip_empty,
    )
    history = (
        store.read(run_date)
        if store.has(run_date)
        else workspace.spark.createDataFrame([], DAILY_SCHEMA)
    )
    counts, total_codes = run_concurrently(
        workspace.spark, lambda: count_rows_and_codes(history), master.count
    )
    workspace.report(
        f"history_{format_yyyymmdd(run_date)}",
        row_count=counts["row_count"],
        codes_with_rows=counts["code_count"],
        codes_without_rows=total_codes - counts["code_count"],
        total_codes=total_codes,
    )
    return history


def universe_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
    start_date: date = HISTORY_START,
) -> DataFrame:
    """Build daily history from `start_date` to `run_date` for the codes in the latest master snapshot.

    If `output` is given, it must already contain a master. Otherwise the job builds one in a new workspace.
    """
    workspace = Workspace(spark, output, "universe_history")
    if output is None:
        publish_master(data_dir, workspace, run_date)
    master = SnapshotStore(workspace / "master").read_latest()
    deliveries = read_table(spark, data_dir, "daily_quotes")
    return publish_history(
        master, deliveries, workspace, run_date, start_date, skip_empty=True
    )
