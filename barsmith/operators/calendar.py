"""The trading calendar, which is derived from the quotes and not from a list of holidays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.operators.windows import market_days_window


def numbered_days(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per `trade_date` with a 1-based `day_no`, the previous and next dates, and `extra_aggs`."""
    days = (
        df.groupBy("trade_date").agg(*extra_aggs)
        if extra_aggs
        else df.select("trade_date").distinct()
    )
    window = market_days_window()
    return days.withColumns(
        {
            "day_no": F.row_number().over(window),
            "prev_date": F.lag("trade_date").over(window),
            "next_date": F.lead("trade_date").over(window),
        }
    )
