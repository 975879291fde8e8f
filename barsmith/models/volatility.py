"""Forecast next month's volatility from a code's recent and long-run volatility."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.functions.dates import next_month_end
from barsmith.models.training import round_score, train
from barsmith.operators.quotes import group_by_code_and_month
from barsmith.operators.windows import cumulative_window
from barsmith.sources.tables import read_returns
from barsmith.workspace import Workspace, materialize

TRAIN_END_DATE = date(2011, 6, 30)
MIN_RETURNS = 10
FEATURES = ("last_month", "last_days", "last_quarter", "long_run")

# Lower bound on volatility, in percent, applied before the log transform.
_VOLATILITY_FLOOR = 0.05

# Half-life of the exponential decay that weights a month's days in `last_days`.
_HALF_LIFE_DAYS = 7


def _log_volatility(volatility: Column | str) -> Column:
    return F.log(F.greatest(volatility, F.lit(_VOLATILITY_FLOOR)))


def build_volatility_samples(returns: DataFrame) -> DataFrame:
    """Build the `actual` target and lagged features for each month whose previous month also has a volatility."""
    recency_weight = F.pow(2, F.dayofmonth("trade_date") / _HALF_LIFE_DAYS)
    monthly_stats = group_by_code_and_month(returns).agg(
        F.count("*").alias("return_count"),
        F.stddev_samp("pct_chg").alias("volatility"),
        (F.sum(recency_weight * F.abs("pct_chg")) / F.sum(recency_weight)).alias(
            "late_move"
        ),
    )
    window = Window.partitionBy("ts_code").orderBy("month_end")
    samples = monthly_stats.filter(F.col("return_count") >= MIN_RETURNS).select(
        "ts_code",
        next_month_end("month_end").alias("month_end"),
        F.lead("month_end").over(window).alias("measured_next"),
        F.lead("volatility").over(window).alias("actual"),
        F.col("volatility").alias("previous"),
        _log_volatility("volatility").alias("last_month"),
        _log_volatility("late_move").alias("last_days"),
        F.avg(_log_volatility("volatility"))
        .over(window.rowsBetween(-2, 0))
        .alias("last_quarter"),
        F.avg(_log_volatility("volatility"))
        .over(cumulative_window(window))
        .alias("long_run"),
    )
    return samples.filter("measured_next = month_end").drop("measured_next")


def volatility_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trained_through: date = TRAIN_END_DATE,
) -> DataFrame:
    """Train on the months up to a cut-off, and forecast each code's volatility for every later month.

    The regression is fitted in log space, so it forecasts the median, which minimises absolute error.
    """
    workspace = Workspace(spark, output, "volatility_forecast")
    samples = materialize(build_volatility_samples(read_returns(spark, data_dir)))
    is_train = F.col("month_end") <= trained_through
    train_df = samples.filter(is_train)
    test_df = samples.filter(~is_train)
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LinearRegression(regParam=0.01, solver="normal"),
    ]
    model = train(
        Pipeline(stages=stages),
        train_df.withColumn("label", _log_volatility("actual")),
        workspace,
        "volatility",
    )
    scored = (
        model.transform(test_df)
        if model
        else test_df.withColumn("prediction", F.col("long_run"))
    )
    scored = scored.withColumn(
        "predicted",
        round_score(F.greatest(F.exp("prediction"), F.lit(_VOLATILITY_FLOOR))),
    )

    forecasts = {
        "model": F.col("predicted"),
        "previous_month": F.col("previous"),
        "earlier_mean": train_df.agg(F.avg("actual")).scalar(),
    }
    errors = [
        F.avg(F.abs(F.col("actual") - forecast)).alias(f"{name}_error")
        for name, forecast in forecasts.items()
    ]
    workspace.report(
        "volatility",
        **scored.agg(F.count("*").alias("held_out_cases"), *errors).first().asDict(),
    )
    return scored.select("ts_code", "month_end", "actual", "predicted")
