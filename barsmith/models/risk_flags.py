"""Forecasts of which companies will be risk-flagged and therefore excluded from the universe."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.models.training import round_score, train
from barsmith.operators.master import is_risk_flagged
from barsmith.operators.windows import code_history_window, cumulative_window
from barsmith.schemas import DAY_KEY
from barsmith.sources.tables import read_snapshots
from barsmith.workspace import Workspace, materialize

HORIZON_DAYS = 180

# Scoring starts a full horizon after training ends, so the scored period cannot leak into the training labels.
TRAIN_END_DATE = date(2010, 12, 31)
SCORED_FROM = date(2011, 7, 1)
SCORED_THROUGH = date(2011, 8, 31)

# Fundamentals that predict losses, each with the scale beyond which larger values add little information.
FEATURE_SCALES = {
    "eps": 0.2,
    "npr": 5.0,
    "per_undp": 0.5,
    "profit_yoy": 50.0,
    "rev_yoy": 30.0,
    "gpr": 40.0,
}


def _build_feature_columns() -> dict[str, Column]:
    """Forward-fill each feature and apply tanh so that outliers cannot dominate. Remaining nulls become 0."""
    filled = {
        name: F.last(name, ignorenulls=True).over(
            cumulative_window(code_history_window())
        )
        for name in FEATURE_SCALES
    }
    return {
        name: F.zeroifnull(F.tanh(filled[name] / scale))
        for name, scale in FEATURE_SCALES.items()
    }


def build_risk_flag_samples(snapshots: DataFrame) -> DataFrame:
    """Build features for unflagged snapshots with a name, labelled by whether a flag followed within the horizon."""
    horizon_window = (
        Window.partitionBy("ts_code")
        .orderBy(F.unix_date("trade_date"))
        .rangeBetween(1, HORIZON_DAYS)
    )
    flagged_later = F.count_if(is_risk_flagged()).over(horizon_window) > 0
    samples = snapshots.withColumns(
        {"flagged_later": flagged_later, **_build_feature_columns()}
    ).filter(~is_risk_flagged())
    return samples.select(
        *DAY_KEY,
        "flagged_later",
        F.col("flagged_later").cast("double").alias("label"),
        *FEATURE_SCALES
    )


def risk_flag_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trained_through: date = TRAIN_END_DATE,
    scored_from: date = SCORED_FROM,
    scored_through: date = SCORED_THROUGH,
) -> DataFrame:
    """Train on fundamentals to predict the probability that an unflagged company is risk-flagged within six months."""
    workspace = Workspace(spark, output, "risk_flag_forecast")
    samples = materialize(build_risk_flag_samples(read_snapshots(spark, data_dir)))
    stages = [
        VectorAssembler(inputCols=list(FEATURE_SCALES), outputCol="features"),
        LogisticRegression(family="binomial", regParam=0.01),
    ]
    model = train(
        Pipeline(stages=stages),
        samples.filter(F.col("trade_date") <= trained_through),
        workspace,
        "risk_flags",
    )
    holdout = samples.filter(F.col("trade_date").between(scored_from, scored_through))
    if model is None:
        scored = holdout.withColumn("risk", F.lit(0.5))
    else:
        scored = model.transform(holdout).withColumn(
            "risk", round_score(1 - vector_to_array(F.col("probability"))[0])
        )

    counts = scored.agg(
        F.count("*").alias("held_out_cases"),
        F.count_if("flagged_later").alias("flagged"),
    ).first()
    has_both_labels = 0 < counts.flagged < counts.held_out_cases
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(scored)
        if has_both_labels
        else None
    )
    workspace.report(
        "risk_flags", **counts.asDict(), area_under_roc=auc, area_by_chance=0.5
    )
    return scored.select(*DAY_KEY, "flagged_later", "risk")
