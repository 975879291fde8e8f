"""Window specs for data with at most one row per day, so partition size is bounded by the number of days."""

from pyspark.sql import Window, WindowSpec


def code_history_window(*extra_keys: str) -> WindowSpec:
    """Return a window partitioned by code and `extra_keys`, ordered by date."""
    return Window.partitionBy("ts_code", *extra_keys).orderBy("trade_date")


def market_days_window() -> WindowSpec:
    """Return an unpartitioned, date-ordered window for data already aggregated to one row per day."""
    return Window.orderBy("trade_date")


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set the frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Set the frame to all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def whole(window: WindowSpec) -> WindowSpec:
    """Set the frame to the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
