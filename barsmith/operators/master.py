"""Screen the stock universe and build the security master."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.numbers import round_half_even
from barsmith.functions.text import first_matching_label, starts_with_any
from barsmith.operators.feeds import (
    REFERENCE_FEEDS,
    get_latest_per_code,
    deduplicate_feed,
)
from barsmith.operators.joins import join_all_on_key, union_all_by_name

# Code prefixes of the main and growth boards, and of the science board, which is excluded.
BOARD_PREFIXES = ("6", "3", "0")
EXCLUDED_BOARD_PREFIXES = ("68",)

# The exchange adds this "special treatment" marker to the name of an at-risk company.
RISK_FLAG = "ST"

# When feeds share a column name, the first one listed here takes precedence.
FEED_PRECEDENCE = (
    "fundamentals",
    "listings",
    "name_changes",
    "ipos",
    "company_profiles",
    "daily_quotes",
)

SHARE_COUNTS = ("total_share", "float_share")

# The published columns of the master, in order. TMC and CMV are the total and the floating market cap.
MASTER_COLUMNS = (
    "ts_code",
    "name",
    "industry",
    "fullname",
    "area",
    "city",
    "close",
    "TMC",
    "CMV",
    "list_date",
    "ipo_date",
    "ann_date",
    "change_reason",
    "act_name",
    "act_ent_type",
    "chairman",
    "manager",
    "business_scope",
    "employees",
    "introduction",
    "main_business",
    "total_assets",
    "liquid_assets",
    "bvps",
    "pb",
    "undp",
    "profit_yoy",
    "holder_num",
)


def on_screened_board() -> Column:
    code = F.col("ts_code")
    return starts_with_any(code, BOARD_PREFIXES) & ~starts_with_any(
        code, EXCLUDED_BOARD_PREFIXES
    )


def is_risk_flagged() -> Column:
    return F.col("name").contains(RISK_FLAG)


def screen_failure_reason() -> Column:
    """Return the first screen that a cleaned fundamentals row fails, or null if it passes all of them."""
    return first_matching_label(
        {
            "no_area": F.isnull("area"),
            "no_name": F.isnull("name"),
            "flagged": is_risk_flagged(),
        }
    )


def passes_screens() -> Column:
    return screen_failure_reason().isNull()


def with_market_caps(df: DataFrame) -> DataFrame:
    """Add the total and floating market caps, in units of 100 million, rounded to one decimal place."""
    total_cap, float_cap = (
        round_half_even(F.col(shares) * F.col("close"), 1) for shares in SHARE_COUNTS
    )
    return df.withColumns({"TMC": total_cap, "CMV": float_cap})


def build_screened_universe(fundamentals: DataFrame) -> DataFrame:
    """Return the latest fundamentals row for each code that passes the screens. No other feed affects membership."""
    return get_latest_per_code(
        "fundamentals", fundamentals.filter(on_screened_board())
    ).filter(passes_screens())


def build_priced_universe(universe: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add closing prices and market caps to the universe, for jobs that do not need the descriptive feeds."""
    closes = deduplicate_feed("daily_quotes", deliveries).select("ts_code", "close")
    return with_market_caps(universe.join(closes, "ts_code", "left"))


def build_unscreened_master(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the full outer join of the six deduplicated feeds on `ts_code`, keeping all columns."""
    return join_all_on_key(
        [deduplicate_feed(feed, feeds[feed]) for feed in FEED_PRECEDENCE], "ts_code"
    )


def build_master(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Build the security master. Screens are applied first, so only codes in the universe are joined."""
    details = [
        deduplicate_feed(feed, feeds[feed])
        for feed in FEED_PRECEDENCE
        if feed != "fundamentals"
    ]
    joined = join_all_on_key(
        [build_screened_universe(feeds["fundamentals"]), *details],
        "ts_code",
        how="left",
    )
    return with_market_caps(joined).select(*MASTER_COLUMNS)


def repeated_codes(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the duplicate codes in each reference feed, with their row counts."""
    codes = union_all_by_name(
        [
            feeds[feed].select(F.lit(feed).alias("feed"), "ts_code")
            for feed in REFERENCE_FEEDS
        ]
    )
    return (
        codes.groupBy("feed", "ts_code")
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )
