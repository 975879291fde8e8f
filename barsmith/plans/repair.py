"""Backfill and repair jobs for serving table issues found by `store_coverage` and `bar_reconciliation`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.audits.store import find_restatements
from barsmith.defaults import HISTORY_START, RUN_DATE
from barsmith.operators.bars import (
    get_first_changed_days,
    build_multi_cycle_bars,
    recompute_affected_bars,
)
from barsmith.operators.joins import disable_broadcast, staged_lookup
from barsmith.operators.loads import is_valid_key_part
from barsmith.operators.quotes import get_quote_history, with_finite_measures
from barsmith.operators.reconciliation import find_discrepancies
from barsmith.schemas import BAR_KEY, DAY_KEY
from barsmith.sources.serving import ServingTable
from barsmith.sources.tables import read_initial_bars, read_table, read_universe
from barsmith.workspace import Workspace, materialize, staged


def store_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
    start_date: date = HISTORY_START,
) -> DataFrame:
    """Backfill the universe's daily quotes that are missing from the serving table, and rebuild the affected bars.

    Codes whose stored closes the vendor has restated are fully reloaded, since mixing the old and new price bases
    would produce incorrect returns. Those codes are listed in `reports/reloaded_codes`. Existing daily rows for all
    other codes are left unchanged.
    """
    workspace = Workspace(spark, output, "store_backfill")
    table = ServingTable(workspace / "serving").open(
        with_finite_measures(read_initial_bars(spark, data_dir))
    )
    universe = read_universe(spark, data_dir).filter(is_valid_key_part("ts_code"))
    history = materialize(
        get_quote_history(
            universe, read_table(spark, data_dir, "daily_quotes"), start_date, run_date
        )
    )
    restated_codes = workspace.save(
        "reports/reloaded_codes", find_restatements(table.read(), history)
    ).select("ts_code")
    unrestated_history = history.join(restated_codes, "ts_code", "left_anti")
    missing_days = materialize(
        unrestated_history.join(
            disable_broadcast(table.daily_rows()), list(DAY_KEY), "left_anti"
        )
    )
    with staged_lookup(
        get_first_changed_days(missing_days)
    ) as changes, table.days_behind(changes) as stored_days:
        reloaded_bars = build_multi_cycle_bars(
            history.join(restated_codes, "ts_code", "left_semi")
        )
        with staged(
            reloaded_bars.unionByName(
                recompute_affected_bars(stored_days.unionByName(missing_days), changes)
            )
        ) as bars:
            table.upsert_changed(bars, table.read())
    workspace.report(
        "backfill",
        days_added=missing_days.count(),
        codes_reloaded=restated_codes.count(),
    )
    return table.read()


def store_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile the stored period bars with the stored daily rows, inserting, updating and deleting bars as needed.

    This is the only batch job that deletes bars. Deleted and overwritten bars are archived in `replaced_bars`.
    """
    workspace = Workspace(spark, output, "store_repair")
    table = ServingTable(workspace / "serving").open(read_initial_bars(spark, data_dir))
    findings = materialize(find_discrepancies(table.read()))
    replaced_bars = findings.filter(F.isnotnull("stored")).select(
        *BAR_KEY, "stored.*", "finding"
    )
    workspace.append("replaced_bars", replaced_bars)
    table.replace(
        findings.select(*BAR_KEY),
        findings.filter(F.isnotnull("expected")).select(*BAR_KEY, "expected.*"),
    )
    workspace.report("repair", **dict(findings.groupBy("finding").count().collect()))
    return table.read()
