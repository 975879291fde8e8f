"""Point-in-time backtests of a trend-following strategy and of industry index value at risk (VaR)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.analytics.indices import compute_index_weights
from barsmith.analytics.timeframes import back_adjust_prices
from barsmith.analytics.universe import build_month_end_universe
from barsmith.functions.dates import next_month_end
from barsmith.operators.joins import join_calendar_lookup
from barsmith.operators.quotes import daily_returns, limit_direction
from barsmith.operators.windows import (
    code_history_window,
    market_days_window,
    cumulative_window,
)
from barsmith.sources.tables import read_quotes, read_snapshots
from barsmith.workspace import Workspace, materialize

SHORT_DAYS, LONG_DAYS = 5, 20
TRANSACTION_COST = 0.001
SCENARIO_DAYS, TAIL_DAYS = 250, 3

# Tolerance for floating-point comparisons.
_EPSILON = 1e-9


def backtest_ma_crossover(
    quotes: DataFrame,
    universe: DataFrame,
    short_days: int = SHORT_DAYS,
    long_days: int = LONG_DAYS,
    cost: float = TRANSACTION_COST,
) -> DataFrame:
    """Return the trades from holding a security while its short moving average is above its long moving average.

    Averages use adjusted closes. A security is eligible if it was in `universe` at the previous `month_end`. Orders
    fill at the next close, unless a limit-up blocks the buy or a limit-down blocks the sell. Each day either sets
    the position or leaves it unchanged, so positions can be forward-filled with a window instead of a loop.
    """
    code_window = code_history_window()

    def moving_average(num_days: int) -> Column:
        return F.avg("close").over(code_window.rowsBetween(1 - num_days, 0))

    daily = back_adjust_prices(quotes, "pct_chg").withColumn(
        "month_end", F.date_sub(F.trunc("trade_date", "month"), 1)
    )
    is_uptrend = moving_average(short_days) > (1 + _EPSILON) * moving_average(long_days)
    is_eligible = (F.row_number().over(code_window) >= long_days) & F.array_contains(
        "member_at", F.col("month_end")
    )
    membership = universe.groupBy("ts_code").agg(
        F.collect_set("month_end").alias("member_at")
    )
    daily = daily.join(membership, "ts_code").withColumn(
        "signal", is_uptrend & is_eligible
    )

    target_position = F.lag("signal", 1, False).over(code_window)
    is_blocked = limit_direction().eqNullSafe(
        F.when(target_position, "up").otherwise("down")
    )
    daily = daily.withColumn("settled", F.when(~is_blocked, target_position))
    daily = daily.withColumn(
        "held",
        F.last("settled", ignorenulls=True)
        .over(cumulative_window(code_window))
        .eqNullSafe(True),
    )
    daily = daily.withColumn(
        "was_held", F.lag("held", 1, False).over(code_window)
    ).filter("held OR was_held")
    daily = daily.withColumn(
        "trade", F.count_if(~F.col("was_held")).over(cumulative_window(code_window))
    )

    fill_count = 1 + F.count_if(~F.col("held"))
    gross_growth = F.try_divide(
        F.max_by("close", "trade_date"), F.min_by("close", "trade_date")
    )
    trades = daily.groupBy("ts_code", "trade").agg(
        F.min("trade_date").alias("entry_date"),
        F.max(F.when(~F.col("held"), F.col("trade_date"))).alias("exit_date"),
        F.count_if("was_held").cast("int").alias("days_held"),
        (gross_growth * (1 - cost) ** fill_count).alias("growth"),
    )
    return trades.drop("trade")


def value_at_risk(
    weights: DataFrame,
    returns: DataFrame,
    scenario_days: int = SCENARIO_DAYS,
    tail_days: int = TAIL_DAYS,
) -> DataFrame:
    """Compute historical VaR, expected shortfall and next-month breaches per industry portfolio and `month_end`.

    Losses are aggregated per portfolio and day before `collect_list`, so array sizes are bounded by the number of
    trading days. Both inputs are read twice.
    """
    portfolio_key = ["month_end", "industry"]
    trade_date = F.col("trade_date")
    portfolios = materialize(
        weights.groupBy(*portfolio_key).agg(F.count("*").alias("member_count"))
    )
    scenario_windows = materialize(
        _build_scenario_windows(portfolios, returns, scenario_days)
    )
    member_returns = join_calendar_lookup(weights, scenario_windows, "month_end").join(
        returns, "ts_code"
    )
    losses = member_returns.filter(
        trade_date.between(F.col("first_day"), next_month_end("month_end"))
    ).groupBy(*portfolio_key, "trade_date")
    losses = losses.agg((0.0 - F.sum(F.col("weight") * F.col("pct_chg"))).alias("loss"))
    loss_arrays = losses.groupBy(*portfolio_key).agg(
        F.collect_list(F.when(trade_date <= F.col("month_end"), F.col("loss"))).alias(
            "past"
        ),
        F.collect_list(F.when(trade_date > F.col("month_end"), F.col("loss"))).alias(
            "next"
        ),
    )

    def pad_with_zeros(col_name: str, num_days: Column) -> Column:
        """Pad a loss array with a zero for each trading day on which no constituent has a return."""
        observed_losses = F.coalesce(col_name, F.array())
        return F.concat(
            observed_losses,
            F.array_repeat(F.lit(0.0), num_days - F.size(observed_losses)),
        )

    backtest = join_calendar_lookup(portfolios, scenario_windows, "month_end").join(
        loss_arrays, portfolio_key, "left"
    )
    backtest = backtest.withColumn(
        "tail",
        F.slice(
            F.sort_array(pad_with_zeros("past", F.lit(scenario_days)), False),
            1,
            tail_days,
        ),
    )
    breaches = F.filter(
        pad_with_zeros("next", F.col("test_days")),
        lambda loss: loss - F.array_min("tail") > _EPSILON,
    )
    return backtest.select(
        *portfolio_key,
        "member_count",
        F.array_min("tail").alias("value_at_risk"),
        (
            F.aggregate("tail", F.lit(0.0), lambda acc, loss: acc + loss) / tail_days
        ).alias("expected_shortfall"),
        "test_days",
        F.size(breaches).alias("breaches"),
    )


def _build_scenario_windows(
    portfolios: DataFrame, returns: DataFrame, scenario_days: int
) -> DataFrame:
    """Return the lookback start (`first_day`) and next month's `test_days` for each month end with enough history."""
    trading_days = returns.select("trade_date").distinct()
    trading_days = trading_days.withColumn(
        "first_day", F.lag("trade_date", scenario_days - 1).over(market_days_window())
    )
    months = trading_days.groupBy(F.last_day("trade_date").alias("month_end"))
    months = months.agg(
        F.max("first_day").alias("first_day"), F.count("*").cast("int").alias("days")
    )
    timeline = months.join(
        portfolios.select("month_end").distinct(), "month_end", "full"
    )
    timeline = timeline.withColumn("trade_date", F.col("month_end"))
    has_next_month = F.lead("month_end").over(market_days_window()) == next_month_end(
        "month_end"
    )
    return timeline.select(
        "month_end",
        F.max("first_day")
        .over(cumulative_window(market_days_window()))
        .alias("first_day"),
        F.zeroifnull(
            F.when(has_next_month, F.lead("days").over(market_days_window()))
        ).alias("test_days"),
    ).dropna()


def strategy_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    short_days: int = SHORT_DAYS,
    long_days: int = LONG_DAYS,
    cost: float = TRANSACTION_COST,
) -> DataFrame:
    """Backtest a moving-average strategy with next-day fills, price limits and costs, and write its trades."""
    quotes = materialize(read_quotes(spark, data_dir))
    universe = build_month_end_universe(quotes, read_snapshots(spark, data_dir))
    trades = backtest_ma_crossover(quotes, universe, short_days, long_days, cost)
    return Workspace(spark, output, "strategy_backtest").save("trades", trades)


def value_at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each industry index's daily value at risk at every month end, and count the next month's breaches."""
    quotes = materialize(
        read_quotes(spark, data_dir).select("ts_code", "trade_date", "close", "pct_chg")
    )
    return value_at_risk(
        materialize(compute_index_weights(quotes, read_snapshots(spark, data_dir))),
        daily_returns(quotes),
    )
