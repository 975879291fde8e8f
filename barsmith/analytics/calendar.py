"""Trading calendar dataset."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.dates import PERIOD_UNITS, period_end
from barsmith.operators.calendar import numbered_days
from barsmith.operators.quotes import typed_deliveries
from barsmith.sources.tables import read_table


def build_trading_calendar(raw_quotes: DataFrame) -> DataFrame:
    """Return one row per trading day, with period end dates and flags for the last day of each week and month."""

    def is_last_trading_day(cycle: str) -> Column:
        return ~period_end("next_date", cycle).eqNullSafe(
            period_end("trade_date", cycle)
        )

    trading_days = numbered_days(
        typed_deliveries(raw_quotes), F.count_distinct("ts_code").alias("code_count")
    )
    return trading_days.select(
        "trade_date",
        "day_no",
        "prev_date",
        "code_count",
        *(
            period_end("trade_date", cycle).alias(f"{unit}_end")
            for cycle, unit in PERIOD_UNITS.items()
        ),
        is_last_trading_day("weekly").alias("last_of_week"),
        is_last_trading_day("monthly").alias("last_of_month"),
    )


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trading days with the week, month, quarter and year bar that each belongs to."""
    return build_trading_calendar(read_table(spark, data_dir, "daily_quotes"))
