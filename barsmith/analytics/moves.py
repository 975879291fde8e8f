"""Price movement analytics: price-limit streaks, top gainers and losers, and market breadth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.numbers import total
from barsmith.operators.bars import build_multi_cycle_bars
from barsmith.operators.master import on_screened_board
from barsmith.operators.quotes import daily_growth, limit_direction
from barsmith.operators.ranking import is_median_row, top_n_per_group, with_position
from barsmith.operators.windows import (
    code_history_window,
    market_days_window,
    cumulative_window,
)
from barsmith.sources.tables import read_quotes, read_universe

MOVERS_PER_SIDE = 10


def find_limit_streaks(quotes: DataFrame) -> DataFrame:
    """Find streaks of two or more limit moves in the same direction. A day without a quote does not end a streak."""
    code_window = code_history_window()
    daily = quotes.withColumn("direction", limit_direction()).withColumns(
        {
            "turns": ~F.lag("direction")
            .over(code_window)
            .eqNullSafe(F.col("direction")),
            "next_pct_chg": F.lead("pct_chg").over(code_window),
        }
    )
    limit_days = daily.filter(F.isnotnull("direction")).withColumn(
        "run", F.count_if("turns").over(cumulative_window(code_window))
    )
    streaks = limit_days.groupBy("ts_code", "run").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.max("direction").alias("direction"),
        F.count("*").alias("day_count"),
        F.product(daily_growth()).alias("growth"),
        F.max_by("next_pct_chg", "trade_date").alias("next_pct_chg"),
    )
    return streaks.filter("day_count > 1").drop("run")


def rank_top_movers(
    bars: DataFrame, universe: DataFrame, top_n: int = MOVERS_PER_SIDE
) -> DataFrame:
    """Rank the universe's top gainers and losers per cycle and date, breaking ties by ascending `ts_code`."""
    movers = bars.filter("pre_close > 0 AND close > 0 AND pct_chg <> 0")
    enriched = movers.join(universe.select("ts_code", "name", "industry"), "ts_code")
    with_side = enriched.withColumn(
        "side", F.when(F.col("pct_chg") > 0, "gainer").otherwise("loser")
    )
    group_key = ["cycle", "trade_date", "side"]
    ranked = top_n_per_group(
        with_side, group_key, [F.abs("pct_chg").desc(), "ts_code"], top_n
    )
    return ranked.select(*group_key, "place", "ts_code", "name", "industry", "pct_chg")


def compute_market_breadth(quotes: DataFrame) -> DataFrame:
    """Compute daily breadth, with the exact median return and top-decile turnover share from one distributed sort."""
    is_return = F.col("is_move")
    value = F.col("value")
    turnover = F.when(F.col("amount") > 0, F.col("amount"))
    stacked_metrics = F.stack(
        F.lit(2), F.lit(True), "pct_chg", F.lit(False), turnover
    ).alias("is_move", "value")
    # Rank nulls separately instead of dropping them, so days with only null values still appear in the output.
    metrics = quotes.select("trade_date", "ts_code", stacked_metrics).withColumn(
        "known", value.isNotNull()
    )
    ranked = with_position(
        metrics, ["trade_date", "is_move", "known"], ["value", "ts_code"]
    )

    pct_chg = F.when(is_return, value)
    amount = F.when(~is_return, value)
    in_top_decile = F.expr("group_size - position < group_size / 10")
    daily = ranked.groupBy("trade_date").agg(
        F.count_if(pct_chg > 0).alias("advancers"),
        F.count_if(pct_chg < 0).alias("decliners"),
        F.count_if(pct_chg == 0).alias("unchanged"),
        (F.count_if(pct_chg > 0) - F.count_if(pct_chg < 0)).alias(
            "advance_decline_line"
        ),
        F.avg(F.when(is_median_row(), pct_chg)).alias("median_pct_chg"),
        total(amount).alias("amount_sum"),
        (F.sum(F.when(in_top_decile, amount)) / F.sum(amount)).alias("top_tenth_share"),
    )
    return daily.withColumn(
        "advance_decline_line",
        F.sum("advance_decline_line").over(cumulative_window(market_days_window())),
    )


def limit_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each security's limit-up and limit-down streaks, with the daily return that followed each one."""
    return find_limit_streaks(read_quotes(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the universe's top ten gainers and losers for every day, week, month, quarter and year."""
    bars = build_multi_cycle_bars(
        read_quotes(spark, data_dir).filter(on_screened_board())
    )
    return rank_top_movers(bars, read_universe(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advancer and decliner counts, median return, turnover and turnover concentration."""
    return compute_market_breadth(read_quotes(spark, data_dir))
