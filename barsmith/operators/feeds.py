"""Filter, clean and deduplicate the six base feeds for the security master."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.dates import compact_date
from barsmith.functions.numbers import finite
from barsmith.functions.text import non_empty, starts_with_any
from barsmith.operators.joins import join_as_of
from barsmith.operators.latest import get_latest_per_key
from barsmith.operators.quotes import get_current_quotes
from barsmith.schemas import DAY_KEY

# Code prefixes excluded from each feed: other exchanges, B shares and placeholder codes.
EXCLUDED_PREFIXES = {
    "daily_quotes": ("8", "9"),
    "fundamentals": ("8",),
    "listings": ("8",),
    "company_profiles": ("8",),
    "name_changes": ("T", "A", "9", "8", "7"),
    "ipos": ("8", "9"),
}
FEEDS = tuple(EXCLUDED_PREFIXES)

# Log feeds, mapped to the date column that determines a code's latest row.
LOG_DATE_COLUMNS = {"fundamentals": "trade_date", "name_changes": "ann_date"}

# Feeds expected to have one row per code.
REFERENCE_FEEDS = ("listings", "company_profiles", "ipos")

# Feeds that the vendor paginates.
PAGED_FEEDS = ("company_profiles", "name_changes", "ipos")


def is_excluded_code(feed: str) -> Column:
    return starts_with_any(F.col("ts_code"), EXCLUDED_PREFIXES[feed])


def clean_columns(df: DataFrame) -> DataFrame:
    """Parse the `*_date` columns, and replace invalid dates, empty strings and non-finite numbers with null.

    Codes are left unchanged, and no rows are dropped.
    """
    cleaned = {}
    for name, dtype in df.dtypes:
        if dtype == "double":
            cleaned[name] = finite(F.col(name))
        elif dtype == "string" and name != "ts_code":
            cleaned[name] = (
                compact_date(name) if name.endswith("_date") else non_empty(F.col(name))
            )
    return df.withColumns(cleaned)


def get_latest_per_code(feed: str, df: DataFrame) -> DataFrame:
    """Return the latest cleaned row per code: by date for log feeds (nulls rank lowest), then by delivery order."""
    order_by = (
        [LOG_DATE_COLUMNS[feed], "row_id"] if feed in LOG_DATE_COLUMNS else ["row_id"]
    )
    return get_latest_per_key(clean_columns(df), ["ts_code"], order_by).drop("row_id")


def deduplicate_snapshots(fundamentals: DataFrame) -> DataFrame:
    """Clean the fundamentals and keep the last delivered row per code and valid date."""
    return get_latest_per_key(
        clean_columns(fundamentals).filter(F.isnotnull("trade_date")),
        DAY_KEY,
        ["row_id"],
    ).drop("row_id")


def with_fundamentals(
    df: DataFrame,
    snapshots: DataFrame,
    columns: Sequence[str],
    on: str = "trade_date",
    strict: bool = False,
) -> DataFrame:
    """Add `columns` and `snapshot_date` from the code's latest snapshot as of `on` (strictly before it if `strict`)."""
    versions = snapshots.select(
        "ts_code", F.col("trade_date").alias("snapshot_date"), *columns
    )
    return join_as_of(df, versions, on, "snapshot_date", strict)


def get_last_trading_day(deliveries: DataFrame) -> DataFrame:
    """Return a single-value DataFrame with the latest valid date as a yyyyMMdd string, or null if there is none."""
    return (
        deliveries.select("trade_date")
        .distinct()
        .agg(F.date_format(F.max(compact_date("trade_date")), "yyyyMMdd"))
    )


def get_last_day_quotes(deliveries: DataFrame) -> DataFrame:
    """Return the current quotes for the market's last trading day. Codes not quoted that day are omitted."""
    return get_current_quotes(
        deliveries.filter(
            F.col("trade_date") == get_last_trading_day(deliveries).scalar()
        )
    )


def clean_feed(feed: str, df: DataFrame) -> DataFrame:
    """Prepare a feed for landing: clean columns, drop excluded codes, and keep the latest rows of quotes and logs."""
    filtered = df.filter(~is_excluded_code(feed))
    if feed == "daily_quotes":
        return get_last_day_quotes(filtered)
    if feed in LOG_DATE_COLUMNS:
        latest = get_latest_per_code(feed, filtered)
        return latest.select("ts_code", *latest.drop("ts_code").columns)
    return clean_columns(filtered)


def deduplicate_feed(feed: str, df: DataFrame) -> DataFrame:
    """Return the cleaned feed, deduplicating reference feeds to the last delivered row per code."""
    return (
        get_latest_per_code(feed, df.filter(~is_excluded_code(feed)))
        if feed in REFERENCE_FEEDS
        else clean_feed(feed, df)
    )
