"""Audits of the serving table and the bar files staged for loading."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.defaults import HISTORY_START, RUN_DATE
from barsmith.functions.numbers import distinct_sketch
from barsmith.functions.text import first_matching_label
from barsmith.operators.bars import extract_daily_rows
from barsmith.operators.joins import disable_broadcast
from barsmith.operators.loads import find_key_violations
from barsmith.operators.quotes import HALF_CENT, get_quote_history, with_finite_measures
from barsmith.operators.reconciliation import find_discrepancies
from barsmith.schemas import BAR_KEY, DAY_KEY, MEASURES
from barsmith.sources.tables import (
    read_bar_lines,
    read_quotes,
    read_served_bars,
    read_table,
    read_universe,
)
from barsmith.workspace import Workspace


def compute_coverage(
    bars: DataFrame, universe: DataFrame, history: DataFrame
) -> DataFrame:
    """Compare stored days with the quote `history` for each code that is in the universe or has stored days."""
    quoted = history.select(*DAY_KEY, F.col("trade_date").alias("quoted"))
    stored = extract_daily_rows(bars).select(
        *DAY_KEY, F.col("trade_date").alias("stored")
    )
    missing_date = F.when(F.isnull("stored"), F.col("quoted"))
    metrics = {
        "stored_days": F.count("stored"),
        "last_stored": F.max("stored"),
        "last_quoted": F.max("quoted"),
        "missing_days": F.count(missing_date),
        "first_missing": F.min(missing_date),
    }
    joined = quoted.join(stored, list(DAY_KEY), "full")
    coverage = joined.groupBy("ts_code").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    coverage = coverage.join(
        universe.select("ts_code", F.lit(True).alias("listed")), "ts_code", "full"
    ).fillna(0)
    status = first_matching_label(
        {
            "left_universe": F.isnull("listed"),
            "never_loaded": F.col("stored_days") == 0,
            "behind": F.col("last_quoted") > F.col("last_stored"),
            "holes": F.col("missing_days") > 0,
            "current": F.lit(True),
        }
    )
    return coverage.select("ts_code", status.alias("status"), *metrics)


def find_restatements(bars: DataFrame, quotes: DataFrame) -> DataFrame:
    """Find codes whose stored daily closes differ from the current quotes, with the min and max price ratio."""
    stored_bars = disable_broadcast(
        with_finite_measures(extract_daily_rows(bars)).filter("close > 0")
    )
    joined = quotes.filter("close > 0").join(
        stored_bars.select(*DAY_KEY, F.col("close").alias("stored")), list(DAY_KEY)
    )
    is_restated = F.abs(F.col("close") - F.col("stored")) > HALF_CENT
    restated_date = F.when(is_restated, F.col("trade_date"))
    ratio = F.when(is_restated, F.col("close") / F.col("stored"))
    code_stats = joined.groupBy("ts_code").agg(
        F.count("*").alias("compared_days"),
        F.count(restated_date).alias("restated_days"),
        F.min(restated_date).alias("first_restated"),
        F.max(restated_date).alias("last_restated"),
        F.min(ratio).alias("least_ratio"),
        F.max(ratio).alias("greatest_ratio"),
    )
    return code_stats.filter("restated_days > 0")


def compute_column_statistics(bars: DataFrame) -> DataFrame:
    """Compute each column's null count, approximate distinct count and range per cycle, in a single pass."""

    def profile_column(col_name: str) -> Column:
        measure = (
            F.col(col_name) if col_name in MEASURES else F.lit(None).cast("double")
        )
        return F.struct(
            F.lit(col_name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(col_name)).alias("null_count"),
            F.hll_sketch_estimate(distinct_sketch(col_name)).alias("distinct_estimate"),
            F.min(measure).alias("min_value"),
            F.max(measure).alias("max_value"),
        )

    profiles = F.array(*map(profile_column, (*DAY_KEY, *MEASURES)))
    cycle_profiles = (
        with_finite_measures(bars).groupBy("cycle").agg(profiles.alias("profiles"))
    )
    return cycle_profiles.select("cycle", F.inline("profiles"))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every bar-file line that would violate the serving table's key constraints, with each violated rule."""
    return find_key_violations(read_bar_lines(spark, data_dir))


def bar_reconciliation(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Find stored period bars that are inconsistent with the stored daily rows, e.g. after a lost load batch."""
    close_cols = [
        F.col(f"{side}.close").alias(f"{side}_close") for side in ("stored", "expected")
    ]
    return find_discrepancies(read_served_bars(spark, data_dir, table)).select(
        *BAR_KEY, "finding", "differing", *close_cols
    )


def store_coverage(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    run_date: date = RUN_DATE,
    start_date: date = HISTORY_START,
) -> DataFrame:
    """Plan a backfill: classify each code as current, stale, incomplete, never loaded or no longer in the universe."""
    universe = read_universe(spark, data_dir)
    history = get_quote_history(
        universe, read_table(spark, data_dir, "daily_quotes"), start_date, run_date
    )
    return compute_coverage(read_served_bars(spark, data_dir, table), universe, history)


def restated_prices(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Find the codes whose stored closes the vendor has since restated, and by what ratio.

    New quotes appended to such a code would mix two price bases in one bar, so it needs a full refresh.
    """
    return find_restatements(
        read_served_bars(spark, data_dir, table), read_quotes(spark, data_dir)
    )


def table_statistics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Refresh and store the serving table's column statistics for each cycle."""
    statistics = compute_column_statistics(read_served_bars(spark, data_dir, table))
    return Workspace(spark, output, "table_statistics").save("statistics", statistics)
