"""Clean and deduplicate raw quote deliveries to one current row per code and trading day.

A code can have any number of deliveries, so raw deliveries are aggregated rather than windowed. After
deduplication a code has at most one row per calendar day, which bounds the size of windows partitioned by code.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from barsmith.functions.dates import compact_date, format_yyyymmdd
from barsmith.functions.numbers import finite
from barsmith.functions.text import first_matching_label
from barsmith.operators.evaluation import with_columns_no_pushdown
from barsmith.operators.latest import get_latest_per_key
from barsmith.schemas import DAILY_SCHEMA, DAY_KEY, MEASURES

# Percentage change that counts as reaching the exchange's 10% daily price limit.
LIMIT_PCT = 9.9

# Rounding tolerance: values within this distance are treated as equal.
HALF_CENT = 0.005

# A code with more deliveries than this is a hot key. A billion deliveries contain at most 10,000 hot keys.
HOT_KEY_THRESHOLD = 100_000


def with_finite_measures(df: DataFrame) -> DataFrame:
    return df.withColumns({name: finite(F.col(name)) for name in MEASURES})


def get_invalid_date_rows(deliveries: DataFrame) -> DataFrame:
    """Return the raw deliveries whose `trade_date` is not a valid date."""
    return deliveries.filter(compact_date("trade_date").isNull())


def typed_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse `trade_date`, drop rows with a null code or invalid date, and set non-finite measures to null."""
    parsed = with_columns_no_pushdown(
        deliveries, {"trade_date": compact_date("trade_date")}
    )
    # Filter null codes up front. A join would infer the filter on its own branch only, preventing shuffle reuse.
    return with_finite_measures(
        parsed.filter(F.isnotnull("ts_code") & F.isnotnull("trade_date"))
    )


def filter_date_range(deliveries: DataFrame, start: date, end: date) -> DataFrame:
    """Filter raw rows to an inclusive date range. Dates are compared as strings to allow predicate pushdown."""
    return deliveries.filter(
        F.col("trade_date").between(format_yyyymmdd(start), format_yyyymmdd(end))
    )


def deduplicate_deliveries(deliveries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest delivery per code and day, including its `row_id` and `pulled_at`."""
    return get_latest_per_key(
        typed_deliveries(deliveries), DAY_KEY, ["row_id"], *extra_aggs
    )


def get_current_quotes(deliveries: DataFrame) -> DataFrame:
    """Return the code, date and nine measures of the latest delivery per code and day."""
    return deduplicate_deliveries(deliveries).select(*DAILY_SCHEMA.names)


def deduplicate_hot_keys(
    typed_df: DataFrame, most: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Keep the latest delivery per day for codes with over `most` rows. Other rows pass through without a shuffle."""
    hot_keys = F.broadcast(
        typed_df.groupBy("ts_code")
        .count()
        .filter(F.col("count") > most)
        .select("ts_code")
    )
    deduplicated = get_latest_per_key(
        typed_df.join(hot_keys, "ts_code", "left_semi"), DAY_KEY, ["row_id"]
    )
    return typed_df.join(hot_keys, "ts_code", "left_anti").unionByName(deduplicated)


def deduplicate_days_by_code(typed_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Keep the latest delivery per code and day, after `deduplicate_hot_keys`. Bars reuse its one shuffle by code."""
    return get_latest_per_key(
        typed_df.repartition("ts_code"), DAY_KEY, ["row_id"], *extra_aggs
    )


def get_quote_history(
    codes: DataFrame, deliveries: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the current quotes for the given codes from `start` to `end`, inclusive."""
    quotes = deduplicate_days_by_code(
        deduplicate_hot_keys(
            typed_deliveries(filter_date_range(deliveries, start, end))
        )
    )
    return quotes.select(*DAILY_SCHEMA.names).join(
        codes.select("ts_code"), "ts_code", "left_semi"
    )


def is_valid_return() -> Column:
    """Check whether `pct_chg` can be compounded. A drop of 100% or more is a feed error."""
    return F.col("pct_chg") > -100


def daily_growth() -> Column:
    return 1 + F.col("pct_chg") / 100


def daily_returns(quotes: DataFrame) -> DataFrame:
    return quotes.filter(is_valid_return()).select(*DAY_KEY, "pct_chg")


def group_by_code_and_month(quotes: DataFrame) -> GroupedData:
    """Group by code and `month_end`. Partitioning by code alone avoids another shuffle for per-code windows."""
    return quotes.repartition("ts_code").groupBy(
        "ts_code", F.last_day("trade_date").alias("month_end")
    )


def compute_monthly_growth(returns: DataFrame) -> DataFrame:
    """Compute the compounded growth factor for each code and calendar month with at least one return."""
    return group_by_code_and_month(returns).agg(
        F.product(daily_growth()).alias("growth")
    )


def limit_direction(limit_pct: float = LIMIT_PCT) -> Column:
    """Return 'up' or 'down' when `pct_chg` reaches the price limit, otherwise null."""
    pct_change = F.col("pct_chg")
    return first_matching_label(
        {"up": pct_change >= limit_pct, "down": pct_change <= -limit_pct}
    )
