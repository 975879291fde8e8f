"""Derived bar views: bars adjusted for corporate actions, period-to-date bars and a multi-cycle panel."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.functions.dates import (
    CYCLES,
    PERIOD_CYCLES,
    PERIOD_UNITS,
    explode_periods,
)
from barsmith.operators.bars import build_multi_cycle_bars, resample
from barsmith.operators.windows import code_history_window, cumulative_window
from barsmith.schemas import BAR_KEY, DAY_KEY, PRICE_COLUMNS
from barsmith.sources.tables import read_quotes


def back_adjust_prices(quotes: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return quotes with a positive close, back-adjusted by `factor` to the share basis of each code's last day.

    The feed lowers `pre_close` after a split or dividend, so its ratio to the actual previous close is the adjustment.
    The columns in `passthrough_cols` are included unchanged.
    """
    latest_first = Window.partitionBy("ts_code").orderBy(F.desc("trade_date"))
    next_pre_close = F.lag("pre_close").over(latest_first)
    ratios = quotes.filter("close > 0").withColumn(
        "step",
        F.when(next_pre_close > 0, next_pre_close / F.col("close")).otherwise(1.0),
    )
    factors = ratios.withColumn(
        "factor", F.product("step").over(cumulative_window(latest_first))
    )
    return factors.select(
        *DAY_KEY,
        *((F.col(name) * F.col("factor")).alias(name) for name in PRICE_COLUMNS),
        "factor",
        *passthrough_cols,
    )


def build_period_to_date_bars(quotes: DataFrame) -> DataFrame:
    """Build a period-to-date bar for each quote and period cycle, including the quote's own day."""
    period_quotes = quotes.repartition("ts_code").select(
        "*", explode_periods("trade_date", PERIOD_CYCLES)
    )
    period_to_date = cumulative_window(code_history_window("cycle", "period_end"))
    return period_quotes.select(
        *BAR_KEY,
        "period_end",
        F.count("*").over(period_to_date).cast("int").alias("day_count"),
        F.first("open", ignorenulls=True).over(period_to_date).alias("open"),
        F.max("high").over(period_to_date).alias("high"),
        F.min("low").over(period_to_date).alias("low"),
        F.last("close", ignorenulls=True).over(period_to_date).alias("close"),
        F.zeroifnull(F.sum("vol").over(period_to_date)).alias("vol"),
    )


def add_last_completed_bars(bars: DataFrame) -> DataFrame:
    """Add the date, close and return of each cycle's last completed bar to the daily bars (one window, no join)."""
    is_period = F.col("cycle") != "daily"
    # A daily bar sorts before period bars with the same date, which prevents look-ahead into its own period.
    history_window = cumulative_window(
        Window.partitionBy("ts_code").orderBy("trade_date", is_period)
    )

    def get_last_completed_value(cycle: str, name: str) -> Column:
        return F.last(
            F.when(F.col("cycle") == cycle, F.col(name)), ignorenulls=True
        ).over(history_window)

    last_completed_cols = [
        get_last_completed_value(cycle, name).alias(
            f"{unit}_{name.removeprefix('trade_')}"
        )
        for cycle, unit in PERIOD_UNITS.items()
        for name in ("trade_date", "close", "pct_chg")
    ]
    return (
        bars.select(*BAR_KEY, "close", *last_completed_cols)
        .filter(~is_period)
        .drop("cycle")
    )


def adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars for all five cycles from prices adjusted for splits and dividends."""
    adjusted_quotes = back_adjust_prices(read_quotes(spark, data_dir))
    return resample(
        adjusted_quotes, CYCLES, F.max_by("factor", "trade_date").alias("factor")
    )


def period_to_date_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the period-to-date bars as of each trading day, which upserts otherwise overwrite."""
    return build_period_to_date_bars(read_quotes(spark, data_dir))


def multi_cycle_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each trading day with the last completed bar of every longer cycle, without look-ahead."""
    return add_last_completed_bars(build_multi_cycle_bars(read_quotes(spark, data_dir)))
