"""Anomaly scoring for quotes that pass the data quality rules but deviate from their code's normal trading."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.audits.quotes import build_quality_rules
from barsmith.functions.text import first_matching_label
from barsmith.operators.windows import code_history_window
from barsmith.schemas import DAY_KEY
from barsmith.sources.tables import read_quotes
from barsmith.workspace import Workspace, materialize

# The signals are log ratios. Each has a minimum spread, so that a short or flat history does not make ordinary days
# look like outliers.
MIN_SPREADS = {
    "move": 0.02,
    "range": 0.03,
    "volume": 0.4,
    "traded_price": 0.02,
    "price_level": 0.005,
}
ANOMALY_SCORE_THRESHOLD = 6.0

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def compute_quote_signals(quotes: DataFrame) -> DataFrame:
    """Compute anomaly signals, one per type of vendor error, for the quotes that pass every quality rule."""
    window = code_history_window()
    log_volume = F.log1p("vol")
    # A split shifts the price level permanently, whereas a misplaced row differs from both adjacent rows.
    prev_gap = F.log(F.try_divide("pre_close", F.lag("close").over(window)))
    next_gap = F.log(F.try_divide("close", F.lead("pre_close").over(window)))
    signals = {
        "move": F.log(F.try_divide("close", "pre_close")),
        "range": F.log(F.try_divide("high", "low")),
        "volume": log_volume - F.avg(log_volume).over(window.rowsBetween(-10, -1)),
        # Amounts are in thousands and volumes in lots of 100 shares.
        "traded_price": F.log(
            F.try_divide(10 * F.col("amount"), F.col("vol") * F.col("close"))
        ),
        "price_level": F.when(
            prev_gap * next_gap > 0, F.least(F.abs(prev_gap), F.abs(next_gap))
        ).otherwise(0.0),
    }
    with_signals = quotes.withColumns(
        {**signals, "broken_rule": first_matching_label(build_quality_rules())}
    )
    return with_signals.filter(F.isnull("broken_rule")).select(*DAY_KEY, *signals)


def normal_behaviour(signals: DataFrame) -> DataFrame:
    """Compute each signal's median (`usual`) and IQR-based `spread` per code. Both are robust to outliers."""

    def build_baseline(name: str) -> Column:
        quartiles = F.percentile(name, [0.25, 0.5, 0.75])
        spread = F.greatest(
            (quartiles[2] - quartiles[0]) / _NORMAL_IQR, F.lit(MIN_SPREADS[name])
        )
        return F.struct(quartiles[1].alias("usual"), spread.alias("spread")).alias(
            f"normal_{name}"
        )

    return signals.groupBy("ts_code").agg(*map(build_baseline, MIN_SPREADS))


def score_signals(signals: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return each quote's largest absolute robust z-score as `score`, with the `signal` that produced it."""
    stats = {name: F.col(f"normal_{name}") for name in MIN_SPREADS}
    z_scores = {
        name: F.abs(F.col(name) - stats[name]["usual"]) / stats[name]["spread"]
        for name in stats
    }
    scored = (
        signals.join(baselines, "ts_code")
        .withColumns(z_scores)
        .withColumn("score", F.greatest(*z_scores))
    )
    signal = first_matching_label(
        {name: F.col(name) == F.col("score") for name in z_scores}
    )
    return scored.select(
        *DAY_KEY,
        "score",
        signal.alias("signal"),
        (F.col("score") >= ANOMALY_SCORE_THRESHOLD).alias("suspect"),
    )


def quote_anomaly_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit price and volume baselines per code, and score quotes against them to flag likely vendor errors."""
    workspace = Workspace(spark, output, "quote_anomaly_scores")
    signals = materialize(compute_quote_signals(read_quotes(spark, data_dir)))
    return score_signals(
        signals, workspace.save("models/normal_behaviour", normal_behaviour(signals))
    )
