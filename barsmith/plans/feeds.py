"""Jobs that land the six base feeds as CSV. Each job returns data read back from its output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.counts import row_and_code_counts
from barsmith.operators.feeds import is_excluded_code, clean_feed, get_last_trading_day
from barsmith.operators.joins import union_all_by_name
from barsmith.session import run_concurrently
from barsmith.sources.csv_files import read_csv, write_csv
from barsmith.sources.tables import read_feeds, read_table
from barsmith.workspace import Workspace


def land_feed(feed: str, rows: DataFrame, workspace: Workspace) -> DataFrame:
    """Write one feed to `<feed>.csv`, overwriting prior output. The quotes file name also includes the trading day."""
    name = feed
    if feed == "daily_quotes" and (
        day := get_last_trading_day(rows.filter(~is_excluded_code(feed))).first()[0]
    ):
        name = f"{feed}_{day}"
        rows = rows.filter(F.col("trade_date") == day)
    cleaned = clean_feed(feed, rows)
    path = (workspace / f"{name}.csv").path
    write_csv(cleaned, path)
    return read_csv(workspace.spark, path, cleaned.schema)


def _land(
    spark: SparkSession, data_dir: str, output: str | None, feed: str
) -> DataFrame:
    return land_feed(
        feed, read_table(spark, data_dir, feed), Workspace(spark, output, feed)
    )


def latest_quotes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land market-wide quotes for the last trading day. These supply the prices in the security master."""
    return _land(spark, data_dir, output, "daily_quotes")


def latest_fundamentals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land each code's latest fundamentals snapshot, regardless of age."""
    return _land(spark, data_dir, output, "fundamentals")


def latest_name_change(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land each code's most recently announced name change."""
    return _land(spark, data_dir, output, "name_changes")


def listing_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land the listed securities, preserving leading zeros in their symbols."""
    return _land(spark, data_dir, output, "listings")


def company_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land the company profiles, preserving long free-text fields exactly."""
    return _land(spark, data_dir, output, "company_profiles")


def ipo_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land the IPOs, including offerings that never listed."""
    return _land(spark, data_dir, output, "ipos")


def land_base_feeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land all six feeds concurrently and return the rows read, excluded and written per feed."""
    workspace = Workspace(spark, output, "land_base_feeds")
    inputs = read_feeds(spark, data_dir)
    outputs = run_concurrently(
        spark,
        *(partial(land_feed, feed, rows, workspace) for feed, rows in inputs.items()),
    )
    read_counts, write_counts = [], []
    for (feed, source), landed in zip(inputs.items(), outputs):
        feed_col = F.lit(feed).alias("feed")
        excluded = F.count_if(is_excluded_code(feed))
        read_counts.append(
            source.agg(
                feed_col,
                F.count("*").alias("rows_read"),
                excluded.alias("rows_excluded"),
            )
        )
        write_counts.append(
            landed.agg(feed_col, *row_and_code_counts()).toDF(
                "feed", "rows_written", "codes_written"
            )
        )
    return union_all_by_name(read_counts).join(union_all_by_name(write_counts), "feed")
