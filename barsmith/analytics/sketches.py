"""Approximate market-wide aggregates using mergeable sketches, whose size is independent of the number of codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.dates import CYCLES, explode_periods
from barsmith.functions.numbers import distinct_sketch
from barsmith.operators.quotes import typed_deliveries
from barsmith.operators.windows import market_days_window, cumulative_window
from barsmith.sources.tables import read_returns, read_table

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
QUANTILE_CYCLES = ("monthly", "quarterly", "yearly")

# The relative rank error of an estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def estimate_quantiles_per_period(
    returns: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Compute the exact count and approximate `QUANTILES` of returns per cycle and period."""
    by_period = returns.select(
        "pct_chg", explode_periods("trade_date", QUANTILE_CYCLES)
    ).groupBy("cycle", "period_end")
    estimates = F.percentile_approx("pct_chg", list(QUANTILES.values()), accuracy)
    return by_period.agg(
        F.count("*").alias("return_count"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES))
    )


def estimate_traded_codes_per_period(deliveries: DataFrame) -> DataFrame:
    """Estimate distinct traded codes per period and to date by merging daily HLL sketches built in one scan."""
    trades = typed_deliveries(deliveries).filter("vol > 0")
    daily_sketches = trades.groupBy("trade_date").agg(
        distinct_sketch("ts_code").alias("codes")
    )
    daily_sketches = daily_sketches.withColumn(
        "to_date",
        F.hll_sketch_estimate(
            F.hll_union_agg("codes").over(cumulative_window(market_days_window()))
        ),
    )
    return (
        daily_sketches.select("*", explode_periods("trade_date", CYCLES))
        .groupBy("cycle", "period_end")
        .agg(
            F.count("*").alias("day_count"),
            F.hll_sketch_estimate(F.hll_union_agg("codes")).alias("active_codes"),
            F.max_by("to_date", "trade_date").alias("codes_to_date"),
        )
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the market-wide distribution of daily returns for each month, quarter and year."""
    return estimate_quantiles_per_period(read_returns(spark, data_dir))


def approx_active_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-period and cumulative counts of traded codes, without deduplicating the deliveries."""
    return estimate_traded_codes_per_period(read_table(spark, data_dir, "daily_quotes"))
