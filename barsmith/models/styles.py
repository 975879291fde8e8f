"""Cluster codes into trading styles with k-means."""

import math
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.models.training import save_and_reload
from barsmith.operators.quotes import is_valid_return
from barsmith.session import run_concurrently
from barsmith.sources.tables import read_quotes
from barsmith.workspace import Workspace, cached, materialize

STYLE_COUNT = 5
MIN_DAYS = 60
FEATURES = ("mean_return", "volatility", "log_amount")

# k-means converges to a local optimum, so fit with several seeds and keep the model with the lowest cost.
_SEEDS = (1, 2, 3)
_CODES_PER_TASK = 250_000


def compute_trading_features(quotes: DataFrame) -> DataFrame:
    """Compute drift, volatility and liquidity for each code with enough trading days."""
    code_stats = (
        quotes.filter(is_valid_return() & (F.col("amount") > 0))
        .groupBy("ts_code")
        .agg(
            F.count("*").alias("day_count"),
            F.avg("pct_chg").alias("mean_return"),
            F.stddev_samp("pct_chg").alias("volatility"),
            F.avg(F.log("amount")).alias("log_amount"),
        )
    )
    return code_stats.filter(F.col("day_count") >= MIN_DAYS).drop("day_count")


def fit_styles(features: DataFrame, code_count: int) -> PipelineModel:
    """Fit the scaler and k-means, and return a pipeline model that adds a `style` column."""
    scaler = StandardScaler(inputCol="traits", outputCol="features", withMean=True)
    scaling_model = Pipeline(
        stages=[VectorAssembler(inputCols=FEATURES, outputCol="traits"), scaler]
    ).fit(features)
    # Initial centroids are sampled per partition, so fix the partitioning and row order for reproducibility.
    partitioned = features.repartition(
        math.ceil(code_count / _CODES_PER_TASK), "ts_code"
    ).sortWithinPartitions("ts_code")
    estimators = [
        KMeans(k=STYLE_COUNT, seed=seed, maxIter=100, tol=1e-3, predictionCol="style")
        for seed in _SEEDS
    ]
    with cached(scaling_model.transform(partitioned).select("features")) as scaled:
        models = run_concurrently(
            features.sparkSession,
            *(partial(estimator.fit, scaled) for estimator in estimators),
        )
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / code_count, 9)
    )
    return PipelineModel([*scaling_model.stages, best_model])


def trading_style_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the codes into five trading styles by drift, volatility and liquidity."""
    features = materialize(compute_trading_features(read_quotes(spark, data_dir)))
    if not (code_count := features.count()):
        return features.withColumn("style", F.lit(None).cast("int"))
    workspace = Workspace(spark, output, "trading_style_clusters")
    model = save_and_reload(fit_styles(features, code_count), workspace, "styles")
    return model.transform(features).select(*features.columns, "style")
