"""Per-group least squares. Spark aggregates each group's moments, and NumPy solves the small linear systems."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from barsmith.functions.numbers import varies

# Regressors count as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-12


def covariances(columns: Sequence[str]) -> list[Column]:
    """Return aggregates for the covariance matrix's upper triangle in row-major order. Put the target column last.

    Merging partial means adds floating-point noise to a constant column's variance, so it is set to exactly 0.
    """
    pairs = combinations_with_replacement(columns, 2)
    return [
        F.when(varies(left) & varies(right), F.covar_pop(left, right)).otherwise(0.0)
        for left, right in pairs
    ]


def fit(upper_triangle: Column | str, ridge: float = 0.0) -> Column:
    """Return a struct of `slopes` and `r_squared` from a `covariances` array; both are null without a unique solution.

    `ridge` is an L2 penalty on the standardised slopes. A positive penalty ensures a unique solution.
    """

    @F.pandas_udf("slopes ARRAY<DOUBLE>, r_squared DOUBLE")
    def solve(upper_triangles: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_solve(values, ridge) for values in upper_triangles],
            columns=["slopes", "r_squared"],
        )

    return solve(upper_triangle)


def _solve(
    upper_triangle: np.ndarray, ridge: float
) -> tuple[np.ndarray | None, float | None]:
    size = int(np.sqrt(2 * len(upper_triangle)))
    covariance = np.zeros((size, size))
    covariance[np.triu_indices(size)] = upper_triangle
    covariance += np.triu(covariance, 1).T
    scale = np.sqrt(covariance.diagonal())
    scale[scale == 0] = 1
    correlation = covariance / np.outer(scale, scale)
    lhs = correlation[:-1, :-1] + ridge * np.eye(size - 1)
    rhs = correlation[:-1, -1]
    if (
        not np.isfinite(correlation).all()
        or np.linalg.eigvalsh(lhs)[0] < _COLLINEARITY_TOLERANCE
    ):
        return None, None
    slopes = np.linalg.solve(lhs, rhs)
    return slopes * scale[-1] / scale[:-1], slopes @ rhs
