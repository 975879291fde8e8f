"""Price behaviour around corporate events: splits, dividends, IPOs and name changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.operators.calendar import numbered_days
from barsmith.operators.feeds import deduplicate_feed, clean_columns
from barsmith.operators.joins import join_calendar_lookup
from barsmith.operators.quotes import HALF_CENT
from barsmith.operators.windows import code_history_window, cumulative_window
from barsmith.schemas import DAY_KEY
from barsmith.sources.tables import read_quotes, read_returns, read_table

# Horizons, in trading days, at which an IPO's close is compared with its offer price.
IPO_HORIZONS = (1, 20, 60, 250)

# Maximum calendar days from listing to first quote. A history that starts later is missing the first trading day.
DEBUT_DAYS = 30

# Event window bounds, in trading days relative to the announcement.
FIRST_OFFSET, LAST_OFFSET = -5, 10


def detect_price_adjustments(quotes: DataFrame) -> DataFrame:
    """Return the quotes whose `pre_close` is below the previous trading day's close.

    Only consecutive trading days are compared, since a difference across a gap may be an ordinary price move.
    """
    valid_quotes = quotes.filter("close > 0").select(*DAY_KEY, "close", "pre_close")
    code_window = code_history_window()
    prior_close = F.when(
        F.lag("trade_date").over(code_window) == F.col("prev_date"),
        F.lag("close").over(code_window),
    )
    daily = join_calendar_lookup(
        valid_quotes, numbered_days(quotes), "trade_date"
    ).withColumn("prior_close", prior_close)
    adjustments = daily.filter(
        (F.col("pre_close") > 0)
        & (F.col("prior_close") - F.col("pre_close") > HALF_CENT)
    )
    return adjustments.select(
        *DAY_KEY,
        "prior_close",
        "pre_close",
        F.expr("pre_close / prior_close").alias("ratio"),
    )


def compute_ipo_performance(ipos: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute close-to-offer-price ratios at `IPO_HORIZONS` for each IPO with a price and a listing date.

    `ipos` must have one row per security.
    """
    ipos = ipos.filter("price > 0 AND issue_date IS NOT NULL").select(
        "ts_code", "issue_date", "price"
    )
    post_ipo_quotes = (
        quotes.filter("close > 0")
        .join(ipos, "ts_code")
        .filter("trade_date >= issue_date")
    )
    code_window = code_history_window()
    daily = post_ipo_quotes.withColumns(
        {
            "day_no": F.row_number().over(code_window),
            "debut": F.min("trade_date").over(cumulative_window(code_window)),
        }
    )
    ratio = F.col("close") / F.col("price")
    performance = (
        daily.filter(F.datediff("debut", "issue_date") <= DEBUT_DAYS)
        .groupBy("ts_code")
        .agg(
            F.count("*").alias("day_count"),
            F.min("trade_date").alias("first_date"),
            *(
                F.max(F.when(F.col("day_no") == horizon, ratio)).alias(
                    f"ratio_{horizon}"
                )
                for horizon in IPO_HORIZONS
            ),
            F.min(F.when(F.col("close") < F.col("price"), F.col("trade_date"))).alias(
                "first_below_offer"
            ),
        )
    )
    return ipos.join(performance, "ts_code", "left").fillna(0, ["day_count"])


def compute_event_excess_returns(
    announcements: DataFrame, returns: DataFrame
) -> DataFrame:
    """Compute mean excess returns over the market per `change_reason` and trading-day offset from `ann_date`."""
    calendar = numbered_days(returns, F.avg("pct_chg").alias("market"))
    excess_returns = join_calendar_lookup(returns, calendar, "trade_date").select(
        "ts_code", "day_no", (F.col("pct_chg") - F.col("market")).alias("excess")
    )
    # Day 0 is the first trading day on or after the announcement date.
    covered_dates = F.sequence(
        F.coalesce(F.date_add("prev_date", 1), "trade_date"), "trade_date"
    )
    day_zero_lookup = calendar.select(
        F.explode(covered_dates).alias("ann_date"), F.col("day_no").alias("day_zero")
    )

    events = (
        announcements.select("ts_code", "ann_date", "change_reason").dropna().distinct()
    )
    offset = F.explode(F.sequence(F.lit(FIRST_OFFSET), F.lit(LAST_OFFSET)))
    event_days = join_calendar_lookup(events, day_zero_lookup, "ann_date").withColumn(
        "day_offset", offset
    )
    event_returns = event_days.withColumn(
        "day_no", F.expr("day_zero + day_offset")
    ).join(excess_returns, ["ts_code", "day_no"])
    offset_stats = event_returns.groupBy("change_reason", "day_offset").agg(
        F.count("*").alias("event_count"), F.avg("excess").alias("mean_excess")
    )
    running_window = cumulative_window(
        Window.partitionBy("change_reason").orderBy("day_offset")
    )
    return offset_stats.withColumn(
        "cumulative_excess", F.sum("mean_excess").over(running_window)
    )


def corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the splits and dividends inferred from the quote feed, with their price adjustment ratios."""
    return detect_price_adjustments(read_quotes(spark, data_dir))


def ipo_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each IPO's performance against its offer price, on its first day and over the following year."""
    ipos = deduplicate_feed("ipos", read_table(spark, data_dir, "ipos"))
    return compute_ipo_performance(ipos, read_quotes(spark, data_dir))


def name_change_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean excess returns over the market around name-change announcements, by reason."""
    return compute_event_excess_returns(
        clean_columns(read_table(spark, data_dir, "name_changes")),
        read_returns(spark, data_dir),
    )
