"""Input coverage audits: row counts, quote gaps and heavy-hitter codes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.defaults import RUN_DATE
from barsmith.operators.calendar import numbered_days
from barsmith.operators.counts import row_and_code_counts
from barsmith.operators.joins import join_calendar_lookup, union_all_by_name
from barsmith.operators.quotes import filter_date_range, typed_deliveries
from barsmith.operators.windows import code_history_window, market_days_window, whole
from barsmith.schemas import DAY_KEY, TABLE_SCHEMAS
from barsmith.sources.tables import read_table

# Minimum share of a month's rows for a code to be reported. The sketch error is well below 0.25 percent of the
# rows, so every code above 2 percent is reported and none below 1.5 percent.
HEAVY_HITTER_SHARE = 0.0175
_TRACKED_CODES = 10_000


def find_quote_gaps(quoted_days: DataFrame) -> DataFrame:
    """Find runs of market days without a quote. Expects one row per quoted code and day.

    Gaps are detected as jumps in day number between consecutive quotes, which avoids generating a row per missing day.
    """
    calendar = numbered_days(quoted_days).withColumns(
        {
            "past_last_no": F.max("day_no").over(whole(market_days_window())) + 1,
            "last_date": F.max("trade_date").over(whole(market_days_window())),
        }
    )
    next_quote = {
        name: F.lead(name).over(code_history_window())
        for name in ("trade_date", "prev_date", "day_no")
    }
    gaps = join_calendar_lookup(quoted_days, calendar, "trade_date").select(
        "ts_code",
        F.col("next_date").alias("first_missing"),
        F.coalesce(next_quote["prev_date"], "last_date").alias("last_missing"),
        (F.coalesce(next_quote["day_no"], "past_last_no") - F.col("day_no") - 1)
        .cast("long")
        .alias("missing_days"),
        next_quote["trade_date"].alias("resumed_on"),
    )
    return gaps.filter("missing_days > 0")


def find_heavy_hitter_codes(deliveries: DataFrame) -> DataFrame:
    """Find codes with at least `HEAVY_HITTER_SHARE` of a month's deliveries, in one pass with fixed-size sketches."""
    top_codes = F.call_function(
        "approx_top_k",
        "ts_code",
        F.lit(round(2 / HEAVY_HITTER_SHARE)),
        F.lit(_TRACKED_CODES),
    )
    monthly_stats = deliveries.groupBy(F.last_day("pulled_at").alias("month_end")).agg(
        top_codes.alias("frequent"), F.count("*").alias("month_rows")
    )
    code_counts = monthly_stats.select(
        "month_end", F.inline("frequent").alias("ts_code", "row_estimate"), "month_rows"
    )
    return code_counts.filter(
        F.col("row_estimate") >= HEAVY_HITTER_SHARE * F.col("month_rows")
    )


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct codes of every non-empty input table with a `ts_code` column."""
    table_names = [
        name for name, schema in TABLE_SCHEMAS.items() if "ts_code" in schema.names
    ]
    dfs = [
        read_table(spark, data_dir, name).select(
            F.lit(name).alias("dataset"), "ts_code"
        )
        for name in table_names
    ]
    return union_all_by_name(dfs).groupBy("dataset").agg(*row_and_code_counts())


def trading_halts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find halts, lost deliveries and delistings: runs of market days on which a listed code has no quote."""
    deliveries = filter_date_range(
        read_table(spark, data_dir, "daily_quotes"), date.min, run_date
    )
    return find_quote_gaps(typed_deliveries(deliveries).select(*DAY_KEY).distinct())


def approx_heavy_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's heavy-hitter codes in the quote feed, by approximate delivery count."""
    return find_heavy_hitter_codes(read_table(spark, data_dir, "daily_quotes"))
