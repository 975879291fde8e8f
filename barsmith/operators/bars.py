"""Resample daily quotes into weekly, monthly, quarterly and yearly bars."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.dates import CYCLES, cycle_order, explode_periods
from barsmith.functions.numbers import earliest_value, latest_value, round_half_even
from barsmith.functions.text import any_of
from barsmith.schemas import BARS_SCHEMA, DAILY_SCHEMA, DAY_KEY, PRICE_COLUMNS

VOLUME_COLUMNS = ("vol", "amount")
RETURN_COLUMNS = ("pre_close", "change", "pct_chg")


def resample(daily: DataFrame, cycles: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Compute OHLC prices and `extra_aggs` per code, cycle and period.

    `daily` must have one row per code and day. No shuffle is needed if it is already partitioned by code.
    """
    periods = daily.select("*", explode_periods("trade_date", cycles)).groupBy(
        "ts_code", "period_end", "cycle"
    )
    bars = periods.agg(
        earliest_value("open").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        latest_value("close").alias("close"),
        *extra_aggs,
    )
    return bars.withColumnRenamed("period_end", "trade_date")


def extract_daily_rows(bars: DataFrame) -> DataFrame:
    """Return the daily rows of a multi-cycle table without the `cycle` column, ready for resampling."""
    return bars.filter(F.col("cycle") == "daily").drop("cycle")


def as_daily_bars(daily: DataFrame) -> DataFrame:
    """Label quotes as the daily rows of a multi-cycle table. This avoids shuffling quotes that are already stored."""
    return daily.withColumn("cycle", F.lit("daily"))


def sort_bars_for_export(bars: DataFrame) -> DataFrame:
    """Sort by cycle from daily to yearly, then by code and date."""
    return bars.orderBy(cycle_order(F.col("cycle")), "cycle", *DAY_KEY)


def has_all_prices() -> Column:
    return ~any_of(F.isnull(name) for name in PRICE_COLUMNS)


def build_multi_cycle_bars(
    daily: DataFrame, cycles: Sequence[str] = CYCLES
) -> DataFrame:
    """Build a long-format table of bars, each dated on the last calendar day of its period.

    Daily rows pass through unchanged, including extra columns. A period missing any OHLC price is dropped,
    though its days still contribute to other cycles; returns are computed between consecutive remaining periods.
    Input that already has a `cycle` column is returned unchanged, so the conversion is idempotent.
    """
    if "cycle" in daily.columns:
        return daily
    is_daily = F.col("cycle") == "daily"
    extra_columns = [name for name in daily.columns if name not in DAILY_SCHEMA.names]
    # Repartition by code before exploding into cycles, so the aggregation and the returns window share one shuffle.
    # Sorting makes the floating-point sums independent of the input row order.
    bars = resample(
        daily.repartition("ts_code").sortWithinPartitions(*DAY_KEY),
        cycles,
        *(F.sum(name).alias(name) for name in VOLUME_COLUMNS),
        *(
            F.max(F.when(is_daily, F.col(name))).alias(name)
            for name in (*RETURN_COLUMNS, *extra_columns)
        ),
    )
    valid_bars = bars.filter(is_daily | has_all_prices())
    measures = {
        name: F.when(is_daily, F.col(name)).otherwise(value)
        for name, value in _build_period_return_columns().items()
    }
    return valid_bars.withColumns(measures).select(*BARS_SCHEMA.names, *extra_columns)


def _build_period_return_columns() -> dict[str, Column]:
    """Build period return and volume expressions. `pre_close` and `pct_chg` are 0 for a code's first period."""
    pre_close = F.lag("close", 1, 0.0).over(
        Window.partitionBy("ts_code", "cycle").orderBy("trade_date")
    )
    change = F.col("close") - pre_close
    return {
        "pre_close": pre_close,
        "change": round_half_even(change, 2),
        "pct_chg": round_half_even(
            F.zeroifnull(F.try_divide(change, pre_close) * 100), 2
        ),
        **{name: F.zeroifnull(name) for name in VOLUME_COLUMNS},
    }


def get_first_changed_days(changed_days: DataFrame) -> DataFrame:
    """Return each code's earliest new or corrected day as `changed_from`.

    `periods_from` is a lower bound on the start of any affected period, allowing for weeks that span a year boundary.
    """
    first_date = F.min("trade_date")
    periods_from = F.least(F.trunc(first_date, "year"), F.date_sub(first_date, 6))
    return changed_days.groupBy("ts_code").agg(
        first_date.alias("changed_from"), periods_from.alias("periods_from")
    )


def recompute_affected_bars(daily: DataFrame, changes: DataFrame) -> DataFrame:
    """Recompute the bars dated on or after each code's first change in `changes` (see `get_first_changed_days`).

    `daily` must go back to a day with all OHLC prices before `periods_from`, or else to the code's first day. Periods
    containing a fully priced day are never dropped, so no earlier history is needed for the previous close.
    """
    bars = build_multi_cycle_bars(daily).join(
        changes.select("ts_code", "changed_from"), "ts_code"
    )
    return bars.filter("trade_date >= changed_from").drop("changed_from")
