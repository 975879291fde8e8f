"""Load raw replies from successive history pulls into the serving table as bars for all five cycles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.defaults import HISTORY_START
from barsmith.functions.dates import format_yyyymmdd
from barsmith.functions.text import first_matching_label
from barsmith.operators.joins import join_lookup
from barsmith.operators.latest import get_latest_per_key
from barsmith.operators.loads import is_valid_key_part
from barsmith.plans.refresh import apply_quotes
from barsmith.schemas import COUNT, DAY_KEY, layout
from barsmith.session import run_concurrently
from barsmith.sources.replies import (
    HISTORY_ENDPOINT,
    fetched_history,
    get_latest_history_replies,
)
from barsmith.sources.serving import ServingTable
from barsmith.sources.snapshots import SnapshotStore
from barsmith.sources.tables import read_table, read_universe
from barsmith.workspace import Workspace, materialize, staged


def apply_pulls(
    calls: DataFrame,
    codes: DataFrame,
    workspace: Workspace,
    start_date: date = HISTORY_START,
) -> DataFrame:
    """Load a call log's history pulls, one run per pull start date, and return the serving table.

    A run's pulls are marked as applied after the table is written. The next call resumes from the earliest run date
    with an unapplied pull and reprocesses all later dates, so that newer quotes take precedence.
    """
    table = ServingTable(workspace / "serving", pull_id=COUNT).open()
    applied_store = SnapshotStore(workspace / "applied_pulls")
    calls = calls.filter(F.col("endpoint") == HISTORY_ENDPOINT)
    pulls = materialize(
        calls.groupBy("pull_id").agg(F.min("called_at").cast("date").alias("run_date"))
    )
    earliest_pending = pulls.join(
        applied_store.read_all(layout(pull_id=COUNT)), "pull_id", "left_anti"
    ).agg(F.min("run_date"))
    run_dates = (
        pulls.filter(F.col("run_date") >= earliest_pending.first()[0])
        .select("run_date")
        .distinct()
    )
    codes = materialize(codes.select("ts_code"))
    for (run_date,) in sorted(run_dates.collect()):
        pull_ids = pulls.filter(F.col("run_date") == run_date).select("pull_id")
        fetched_quotes = _land(
            join_lookup(calls, pull_ids, ["pull_id"], spread_by="call_id"),
            workspace,
            run_date,
        )
        valid_quotes = fetched_quotes.filter(
            F.col("trade_date").between(start_date, run_date)
            & is_valid_key_part("ts_code")
        )
        latest_quotes = get_latest_per_key(
            valid_quotes, DAY_KEY, ["pull_id", "item_no"]
        ).drop("item_no")
        with staged(latest_quotes.join(codes, "ts_code", "left_semi")) as quotes:
            apply_quotes(table, quotes)
        applied_store.publish(pull_ids, run_date)
    return table.read()


def _land(calls: DataFrame, workspace: Workspace, run_date: date) -> DataFrame:
    """Snapshot the fetched rows by run date, report succeeded and failed code counts, and quarantine invalid rows."""
    store = SnapshotStore(workspace / "fetched")
    succeeded = F.col("outcome") == "succeeded"
    outcome_aggs = [
        F.count_if(succeeded).alias("succeeded_codes"),
        F.count_if(~succeeded).alias("failed_codes"),
    ]
    latest_replies = get_latest_history_replies(calls)
    _, counts = run_concurrently(
        workspace.spark,
        lambda: store.publish(fetched_history(latest_replies), run_date),
        latest_replies.agg(*outcome_aggs).first,
    )
    workspace.report(f"fetch_{format_yyyymmdd(run_date)}", **counts.asDict())
    fetched_quotes = store.read(run_date)
    reason = first_matching_label(
        {"bad_date": F.isnull("trade_date"), "bad_key": ~is_valid_key_part("ts_code")}
    )
    workspace.quarantine(
        f"unfit_{format_yyyymmdd(run_date)}",
        fetched_quotes.withColumn("reason", reason).filter(F.isnotnull("reason")),
    )
    return fetched_quotes


def vendor_to_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start_date: date = HISTORY_START,
) -> DataFrame:
    """Load the logged history pulls into the serving table in run order, without losing quotes between pulls."""
    workspace = Workspace(spark, output, "vendor_to_store")
    calls = read_table(spark, data_dir, "vendor_replies")
    return apply_pulls(calls, read_universe(spark, data_dir), workspace, start_date)
