"""Numeric cleaning, rounding and aggregation helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def finite(value: Column) -> Column:
    """Replace NaN and infinities with null. NaN would otherwise propagate through every max and sum."""
    return F.when(F.abs(value) < float("inf"), value)


def normalize_negative_zero(value: Column) -> Column:
    """Convert -0.0 to 0.0 for bitwise comparison or hashing."""
    return value + 0.0


def decimal_number(text: Column) -> Column:
    """Parse `text` as a finite double, with optional sign and exponent; return null for any other input."""
    return finite(F.regexp_extract(text, _DECIMAL_NUMBER, 0).try_cast("double"))


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale, round half to even and scale back in double precision, matching NumPy.

    Spark's `round` and `bround` use the decimal representation instead, rounding 1.015 to 1.02 where this gives 1.01.
    """
    scale = 10.0**decimals
    return normalize_negative_zero(F.rint(value * scale) / scale)


def clip(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp `value` between `lower` and `upper`, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def earliest_value(col_name: str, order_by: str = "trade_date") -> Column:
    """Return the group's first non-null value of a column, ordered by `order_by`."""
    return F.min_by(col_name, F.when(F.isnotnull(col_name), F.col(order_by)))


def latest_value(col_name: str, order_by: str = "trade_date") -> Column:
    """Return the group's last non-null value of a column, ordered by `order_by`."""
    return F.max_by(col_name, F.when(F.isnotnull(col_name), F.col(order_by)))


def total(value: Column | str) -> Column:
    """Return the group's sum, or 0 if every value is null."""
    return F.coalesce(F.sum(value), F.lit(0.0))


def varies(value: Column | str) -> Column:
    """Return whether the group's values differ. Unlike a variance check, this has no rounding error."""
    return F.min(value) < F.max(value)


def correlation(left: Column | str, right: Column | str) -> Column:
    """Return the group's Pearson correlation of complete pairs; a constant input yields null instead of an error."""
    return F.try_divide(
        F.covar_pop(left, right), F.stddev_pop(left) * F.stddev_pop(right)
    )


def distinct_sketch(col_name: str) -> Column:
    """Aggregate a column's distinct non-null values into a mergeable HLL sketch (standard error below 1 percent)."""
    return F.hll_sketch_agg(F.when(F.isnotnull(col_name), F.xxhash64(col_name)), 14)
