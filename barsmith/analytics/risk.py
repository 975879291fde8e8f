"""Risk metrics per security: annual risk profile and market exposure."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.functions.dates import month_number
from barsmith.operators.joins import join_calendar_lookup
from barsmith.operators.quotes import daily_growth, group_by_code_and_month
from barsmith.operators.windows import code_history_window, cumulative_window
from barsmith.sources.tables import read_returns

TRADING_DAYS_PER_YEAR = 252
BETA_MONTHS = 12
BETA_MIN_DAYS = 60


def compute_annual_risk(returns: DataFrame) -> DataFrame:
    """Compute risk metrics per security and calendar year. The wealth index starts at 1 each year."""
    ytd_window = cumulative_window(code_history_window("trade_year"))
    daily = returns.withColumn("trade_year", F.year("trade_date"))
    daily = daily.withColumn("wealth", F.product(daily_growth()).over(ytd_window))
    daily = daily.withColumn(
        "peak", F.greatest(F.max("wealth").over(ytd_window), F.lit(1.0))
    )
    p05_rank = F.ceil(F.count("*") / 20).cast("int")
    return daily.groupBy("ts_code", "trade_year").agg(
        F.count("*").alias("day_count"),
        F.max_by("wealth", "trade_date").alias("growth"),
        F.min(F.col("wealth") / F.col("peak")).alias("worst_peak_ratio"),
        (F.stddev_samp("pct_chg") * math.sqrt(TRADING_DAYS_PER_YEAR)).alias(
            "volatility"
        ),
        F.element_at(F.sort_array(F.collect_list("pct_chg")), p05_rank).alias(
            "return_p05"
        ),
    )


def compute_trailing_betas(
    returns: DataFrame,
    lookback_months: int = BETA_MONTHS,
    min_days: int = BETA_MIN_DAYS,
) -> DataFrame:
    """Regress each security's trailing returns (y) on equal-weighted market returns (x) at every month end.

    Daily rows are pre-aggregated by month, so the sliding window spans a dozen rows instead of a year of daily rows.
    """
    market_returns = returns.groupBy("trade_date").agg(F.avg("pct_chg").alias("x"))
    pairs = join_calendar_lookup(
        returns.withColumnRenamed("pct_chg", "y"), market_returns, "trade_date"
    )
    x, y = F.col("x"), F.col("y")
    # Each aggregate function is reused to merge its own monthly partial results.
    agg_specs = {
        "day_count": (F.sum, F.lit(1)),
        "sum_x": (F.sum, x),
        "sum_y": (F.sum, y),
        "sum_xx": (F.sum, x * x),
        "sum_yy": (F.sum, y * y),
        "sum_xy": (F.sum, x * y),
        "least_x": (F.min, x),
        "greatest_x": (F.max, x),
        "least_y": (F.min, y),
        "greatest_y": (F.max, y),
    }
    monthly_stats = group_by_code_and_month(pairs).agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in agg_specs.items())
    )
    trailing_window = (
        Window.partitionBy("ts_code")
        .orderBy(month_number("month_end"))
        .rangeBetween(1 - lookback_months, 0)
    )
    trailing_stats = monthly_stats.withColumns(
        {
            name: agg_func(name).over(trailing_window)
            for name, (agg_func, _) in agg_specs.items()
        }
    )

    ss_xx = F.expr("sum_xx - sum_x * sum_x / day_count")
    ss_yy = F.expr("sum_yy - sum_y * sum_y / day_count")
    ss_xy = F.expr("sum_xy - sum_x * sum_y / day_count")
    beta = F.try_divide(ss_xy, ss_xx)
    return (
        trailing_stats.filter(F.col("day_count") >= min_days)
        .filter("least_x < greatest_x AND least_y < greatest_y")
        .select(
            "ts_code",
            "month_end",
            "day_count",
            beta.alias("beta"),
            ((F.col("sum_y") - beta * F.col("sum_x")) / F.col("day_count")).alias(
                "alpha"
            ),
            F.try_divide(ss_xy, F.sqrt(ss_xx * ss_yy)).alias("correlation"),
        )
    )


def yearly_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute compound growth, maximum drawdown, volatility and the 5th percentile return per security and year."""
    return compute_annual_risk(read_returns(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's trailing 12-month beta, alpha and correlation against the market at every month end."""
    return compute_trailing_betas(read_returns(spark, data_dir))
