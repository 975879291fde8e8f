"""Jobs that build bars directly from quote deliveries."""

from pyspark.sql import DataFrame, SparkSession

from barsmith.functions.dates import PERIOD_CYCLES
from barsmith.operators.bars import RETURN_COLUMNS, build_multi_cycle_bars
from barsmith.operators.counts import count_rows_and_codes
from barsmith.operators.quotes import get_invalid_date_rows
from barsmith.schemas import BAR_KEY, BARS_SCHEMA
from barsmith.session import run_concurrently
from barsmith.sources.tables import read_quotes, read_table
from barsmith.workspace import Workspace


def bars_all_cycles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every code's daily, weekly, monthly, quarterly and yearly bars as one dataset.

    All cycles are committed in a single write. The previous dataset is retained until that write succeeds.
    """
    workspace = Workspace(spark, output, "bars_all_cycles")
    folder, _ = run_concurrently(
        spark,
        lambda: workspace.publish(
            "all_cycles",
            build_multi_cycle_bars(read_quotes(spark, data_dir)).write.parquet,
        ),
        lambda: workspace.quarantine(
            "bad_dates",
            get_invalid_date_rows(read_table(spark, data_dir, "daily_quotes")),
        ),
    )
    bars = spark.read.schema(BARS_SCHEMA).parquet(folder.path)
    workspace.report("all_cycles", **count_rows_and_codes(bars))
    return bars


def bars_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build only the weekly bars, Saturday to Friday."""
    return build_multi_cycle_bars(read_quotes(spark, data_dir), ["weekly"])


def bars_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build only the monthly bars."""
    return build_multi_cycle_bars(read_quotes(spark, data_dir), ["monthly"])


def bars_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build only the calendar-quarter bars."""
    return build_multi_cycle_bars(read_quotes(spark, data_dir), ["quarterly"])


def bars_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build only the calendar-year bars."""
    return build_multi_cycle_bars(read_quotes(spark, data_dir), ["yearly"])


def period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each code's period-over-period returns for all four period cycles, omitting volume columns."""
    return build_multi_cycle_bars(read_quotes(spark, data_dir), PERIOD_CYCLES).select(
        *BAR_KEY, "close", *RETURN_COLUMNS
    )
