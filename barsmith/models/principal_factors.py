"""Statistical factors: the principal components of the market's daily returns."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barsmith.operators.series import (
    collect_calendar,
    build_return_series,
    aggregate_matrix,
)
from barsmith.sources.tables import read_returns
from barsmith.workspace import materialize

COMPONENT_COUNT = 3
MIN_RETURNS = 60

# The Gram matrix is aggregated in row bands of at most this many cells (64 MB), with one pass over the codes per band.
MAX_CELLS_PER_BAND = 1 << 23

# Components below this explained variance ratio are rounding noise in a rank-deficient matrix.
_MIN_EXPLAINED_VARIANCE_RATIO = 1e-12
_OUTPUT_SCHEMA = "component INT, trade_date DATE, score DOUBLE, explained_share DOUBLE"


def compute_principal_components(
    returns: DataFrame,
    num_components: int = COMPONENT_COUNT,
    max_cells_per_band: int = MAX_CELLS_PER_BAND,
) -> DataFrame:
    """Compute the leading right singular vectors of the codes-by-days return matrix, mean-centred per code.

    These are the eigenvectors of the days-by-days Gram matrix, which is a sum over codes. The return series therefore
    stay on the executors, and the driver only collects a matrix whose size depends on the number of days.
    """
    spark = returns.sparkSession
    series = materialize(build_return_series(returns, MIN_RETURNS))
    calendar = collect_calendar(series)
    if not len(calendar):
        return spark.createDataFrame([], _OUTPUT_SCHEMA)
    gram = np.empty((len(calendar), len(calendar)))
    days_per_band = max(max_cells_per_band // len(calendar), 1)
    for start in range(0, len(calendar), days_per_band):
        band = slice(start, start + days_per_band)
        gram[band] = aggregate_matrix(
            series, calendar, partial(_compute_gram_band, band=band)
        )
    (eigenvalues, eigenvectors), trace = np.linalg.eigh(gram), gram.trace()
    leading = np.flatnonzero(eigenvalues > _MIN_EXPLAINED_VARIANCE_RATIO * trace)[::-1][
        :num_components
    ]
    scores = eigenvectors[:, leading].T
    scores *= np.sign(
        np.take_along_axis(scores, np.abs(scores).argmax(axis=1, keepdims=True), axis=1)
    )
    components = {
        "component": np.repeat(np.arange(1, len(leading) + 1), len(calendar)),
        "trade_date": np.tile(calendar, len(leading)).astype("datetime64[D]"),
        "score": scores.ravel(),
        "explained_share": np.repeat(eigenvalues[leading] / trace, len(calendar)),
    }
    return spark.createDataFrame(pa.table(components), _OUTPUT_SCHEMA)


def _centre_rows(matrix: np.ndarray) -> np.ndarray:
    # Subtract the minimum first so that a constant series centres to exactly zero.
    shifted = matrix - np.nanmin(matrix, axis=1, keepdims=True)
    return np.nan_to_num(shifted - np.nanmean(shifted, axis=1, keepdims=True))


def _compute_gram_band(matrix: np.ndarray, band: slice) -> np.ndarray:
    centred = _centre_rows(matrix)
    return centred[:, band].T @ centred


def principal_return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the three statistical factors that explain the most variance in the market's daily returns."""
    return compute_principal_components(read_returns(spark, data_dir))
