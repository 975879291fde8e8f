"""Shared helpers for model training, persistence and reproducible scoring."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.workspace import Workspace

_SCORE_DECIMALS = 6


def save_and_reload(
    model: PipelineModel, workspace: Workspace, name: str
) -> PipelineModel:
    """Save a model to `models/<name>` and reload it, so that the persisted model is the one evaluated."""
    path = (workspace / "models" / name).path
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def train(
    pipeline: Pipeline, train_df: DataFrame, workspace: Workspace, name: str
) -> PipelineModel | None:
    """Fit, save and reload a model. Return None if the training set is empty."""
    return (
        None
        if train_df.isEmpty()
        else save_and_reload(pipeline.fit(train_df), workspace, name)
    )


def round_score(score: Column) -> Column:
    """Round a score for reproducibility, since task completion order adds floating-point noise to fitted weights."""
    return F.round(score, _SCORE_DECIMALS)
