"""Point-in-time and incremental refreshes of the serving table between nightly runs."""

import json
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.defaults import CATCH_UP_DATES, FIRST_UNLOADED_DAY, HISTORY_START
from barsmith.errors import DeliveryOrderError
from barsmith.functions.dates import compact_date
from barsmith.operators.bars import (
    get_first_changed_days,
    build_multi_cycle_bars,
    recompute_affected_bars,
)
from barsmith.operators.loads import is_valid_key_part, upsert_rows
from barsmith.operators.master import build_screened_universe
from barsmith.operators.quotes import (
    get_invalid_date_rows,
    get_quote_history,
    with_finite_measures,
)
from barsmith.schemas import DATE, DAY_KEY, WALL_CLOCK
from barsmith.session import run_concurrently
from barsmith.sources.serving import ServingTable
from barsmith.sources.tables import read_initial_bars, read_table
from barsmith.workspace import Workspace, materialize, staged

_PROGRESS_FILE = "_applied_deliveries.json"


def _start_of_day(day: date) -> Column:
    """Return midnight in exchange local time. Filtering directly on `pulled_at` lets the scan skip old row groups."""
    return F.lit(day).cast(WALL_CLOCK)


def refresh_as_of(
    table: ServingTable, data_dir: str, run_date: date, start_date: date = HISTORY_START
) -> None:
    """Refresh a table from the data available as of `run_date`, tagging each written bar with that date."""
    fundamentals = read_table(table.spark, data_dir, "fundamentals").filter(
        compact_date("trade_date") <= run_date
    )
    raw_quotes = read_table(table.spark, data_dir, "daily_quotes")
    as_of_quotes = raw_quotes.filter(
        F.col("pulled_at") < _start_of_day(run_date + timedelta(days=1))
    )
    history = get_quote_history(
        build_screened_universe(fundamentals).filter(is_valid_key_part("ts_code")),
        as_of_quotes,
        start_date,
        run_date,
    )
    with staged(build_multi_cycle_bars(history)) as bars:
        table.upsert(bars.withColumn("run_date", F.lit(run_date)))


def scheduled_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_dates: Sequence[date] = CATCH_UP_DATES,
    start_date: date = HISTORY_START,
) -> DataFrame:
    """Refresh for each run date in order, updating open periods. Codes that leave the universe keep their last bars."""
    table = ServingTable(
        Workspace(spark, output, "scheduled_refresh") / "serving", run_date=DATE
    ).open()
    for run_date in sorted(run_dates):
        refresh_as_of(table, data_dir, run_date, start_date)
    return table.read()


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pulled_from: date = FIRST_UNLOADED_DAY,
    start_date: date = HISTORY_START,
) -> DataFrame:
    """Apply new and corrected quotes to the codes in the serving table, rebuilding only the affected bars.

    The high-water mark is checkpointed after the table is written. The next run resumes from it, so a run that fails
    before checkpointing is simply repeated. Rows that arrive later without a higher `row_id` fail the job.
    """
    workspace = Workspace(spark, output, "incremental_refresh")
    table = ServingTable(workspace / "serving").open(
        with_finite_measures(read_initial_bars(spark, data_dir))
    )
    pending_quotes = read_table(spark, data_dir, "daily_quotes").filter(
        F.col("pulled_at") >= _start_of_day(pulled_from)
    )
    max_pulled_at = F.max("pulled_at")
    if checkpoint := _read_progress(table):
        is_applied = F.col("row_id") <= checkpoint["row_id"]
        last_pulled_at = F.lit(checkpoint["pulled_at"]).cast(WALL_CLOCK)
        if out_of_order_count := pending_quotes.filter(
            is_applied & (F.col("pulled_at") > last_pulled_at)
        ).count():
            raise DeliveryOrderError(
                f"{out_of_order_count} deliveries came after {checkpoint} but are not numbered above it."
            )
        pending_quotes, max_pulled_at = pending_quotes.filter(~is_applied), F.greatest(
            max_pulled_at, last_pulled_at
        )
    high_water_mark = pending_quotes.agg(
        F.max("row_id").alias("row_id"), max_pulled_at.alias("pulled_at")
    ).first()
    if high_water_mark.row_id is not None:
        run_concurrently(
            spark,
            lambda: apply_quotes(
                table,
                materialize(
                    get_quote_history(
                        table.codes(), pending_quotes, start_date, date.max
                    )
                ),
            ),
            lambda: workspace.quarantine(
                f"bad_dates_through_{high_water_mark.row_id}",
                get_invalid_date_rows(pending_quotes),
            ),
        )
        table.root.write_text(
            _PROGRESS_FILE, json.dumps(high_water_mark.asDict(), default=str)
        )
    return table.read()


def get_last_applied_row_id(table: ServingTable) -> int | None:
    """Return the `row_id` of the last input row applied to the table."""
    return _read_progress(table).get("row_id")


def _read_progress(table: ServingTable) -> dict:
    """Read the maximum `row_id` and `pulled_at` applied so far. A truncated checkpoint is treated as missing."""
    try:
        return (
            json.loads(table.root.read_text(_PROGRESS_FILE))
            if table.root.has(_PROGRESS_FILE)
            else {}
        )
    except json.JSONDecodeError:
        return {}


def apply_quotes(table: ServingTable, quotes: DataFrame) -> None:
    """Upsert the latest quotes as daily rows, along with the affected period bars.

    Stored period bars may be stale, so previous closes are also derived from the daily rows.
    """
    changes = get_first_changed_days(quotes)
    with table.days_behind(changes) as stored_days:
        with staged(
            recompute_affected_bars(upsert_rows(stored_days, quotes, DAY_KEY), changes)
        ) as bars:
            table.upsert_changed(bars, table.bars_from(changes))
