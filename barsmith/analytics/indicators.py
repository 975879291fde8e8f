"""Technical indicators per security, computed over rows with a valid close. Halts and holidays are skipped."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.bars import build_multi_cycle_bars
from barsmith.operators.windows import code_history_window
from barsmith.schemas import BAR_KEY
from barsmith.sources.tables import read_quotes

MOVING_AVERAGE_WINDOWS = (5, 20, 60)
BAND_LENGTH, BAND_WIDTH = 20, 2
BREAKOUT_WINDOW = 250

# Spark recomputes a sliding window frame for every row, so long frames are built from short partial aggregates.
_SUM_PIECE, _HIGH_PIECE = 5, 25

# Smoothing factor (alpha) of each exponential moving average.
FAST_WEIGHT = 2 / 13
SLOW_WEIGHT = 2 / 27
SIGNAL_WEIGHT = 2 / 10
STRENGTH_WEIGHT = 1 / 14


def compute_moving_averages(bars: DataFrame) -> DataFrame:
    """Compute moving averages, Bollinger Bands and breakout flags for bars of any cycle."""
    code_window = code_history_window("cycle")

    def rolling(agg_expr: Column, length: int) -> Column:
        return agg_expr.over(code_window.rowsBetween(1 - length, 0))

    partial_aggs = bars.where("close > 0").select(
        *BAR_KEY,
        "close",
        F.when(
            F.row_number().over(code_window) >= _SUM_PIECE,
            rolling(F.sum("close"), _SUM_PIECE),
        ).alias("piece_sum"),
        rolling(F.max("close"), _HIGH_PIECE).alias("piece_high"),
        rolling(F.stddev_samp("close"), BAND_LENGTH).alias("deviation"),
    )
    partial_sums = [
        F.lag("piece_sum", offset).over(code_window)
        for offset in range(0, max(MOVING_AVERAGE_WINDOWS), _SUM_PIECE)
    ]
    partial_highs = [
        F.lag("piece_high", offset).over(code_window)
        for offset in range(1, BREAKOUT_WINDOW, _HIGH_PIECE)
    ]
    averages = {
        f"ma{length}": sum(partial_sums[: length // _SUM_PIECE]) / length
        for length in MOVING_AVERAGE_WINDOWS
    }
    middle_band = F.col(f"ma{BAND_LENGTH}")
    band_offset = BAND_WIDTH * F.col("deviation")
    return partial_aggs.withColumns(
        {**averages, "prior_high": F.greatest(*partial_highs)}
    ).select(
        *BAR_KEY,
        "close",
        *averages,
        (middle_band + band_offset).alias("band_upper"),
        (middle_band - band_offset).alias("band_lower"),
        "prior_high",
        F.coalesce(F.col("close") > F.col("prior_high"), F.lit(False)).alias(
            "breakout"
        ),
    )


def compute_ema_indicators(quotes: DataFrame) -> DataFrame:
    """Compute EMAs, MACD and RSI. These are recursive, so they cannot be expressed as window functions.

    Sorted partitions stream through pandas in multi-security batches, which is far cheaper than a call per security.
    """
    closes = quotes.where("close > 0").select(
        "ts_code", F.unix_date("trade_date").alias("trade_date"), "close"
    )
    indicators = (
        closes.repartition("ts_code")
        .sortWithinPartitions("ts_code", "trade_date")
        .mapInPandas(
            lambda batches: map(_compute_ema_batch, _rebatch_by_code(batches)),
            "ts_code STRING, trade_date INT, ema12 DOUBLE, ema26 DOUBLE, macd DOUBLE, macd_signal DOUBLE, rsi14 DOUBLE",
        )
    )
    return indicators.withColumn("trade_date", F.date_from_unix_date("trade_date"))


def _rebatch_by_code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Realign batches sorted by `ts_code` so that each security's history is in a single batch."""
    carryover = None
    for batch in batches:
        rows = pd.concat([carryover, batch], ignore_index=True)
        split_index = (rows["ts_code"] == rows["ts_code"].iloc[-1]).argmax()
        carryover = rows.iloc[split_index:]
        if split_index:
            yield rows.iloc[:split_index]
    if carryover is not None:
        yield carryover


def _compute_ema_batch(rows: pd.DataFrame) -> pd.DataFrame:
    group_ids = rows["ts_code"].ne(rows["ts_code"].shift()).cumsum()

    def compute_ema(values: pd.Series, alpha: float) -> pd.Series:
        return (
            values.groupby(group_ids)
            .ewm(alpha=alpha, adjust=False)
            .mean()
            .set_axis(rows.index)
        )

    fast_ema = compute_ema(rows["close"], FAST_WEIGHT)
    slow_ema = compute_ema(rows["close"], SLOW_WEIGHT)
    price_change = rows["close"].groupby(group_ids).diff()
    avg_gain, avg_loss = (
        compute_ema(delta.clip(lower=0), STRENGTH_WEIGHT)
        for delta in (price_change, -price_change)
    )
    return rows[["ts_code", "trade_date"]].assign(
        ema12=fast_ema,
        ema26=slow_ema,
        macd=fast_ema - slow_ema,
        macd_signal=compute_ema(fast_ema - slow_ema, SIGNAL_WEIGHT),
        rsi14=(100 * avg_gain / (avg_gain + avg_loss)).mask(
            avg_gain + avg_loss == 0, 50.0
        ),
    )


def rolling_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, Bollinger Bands and breakout flags for every security and cycle."""
    return compute_moving_averages(build_multi_cycle_bars(read_quotes(spark, data_dir)))


def smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages, MACD and RSI over each security's full daily history."""
    return compute_ema_indicators(read_quotes(spark, data_dir))
