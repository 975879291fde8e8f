"""Point-in-time universe membership and name history, without look-ahead bias."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.operators.feeds import is_excluded_code, clean_columns, with_fundamentals
from barsmith.operators.latest import get_latest_per_key
from barsmith.operators.master import (
    SHARE_COUNTS,
    is_risk_flagged,
    on_screened_board,
    passes_screens,
    screen_failure_reason,
    with_market_caps,
)
from barsmith.operators.quotes import group_by_code_and_month
from barsmith.operators.windows import before, code_history_window
from barsmith.sources.tables import read_quotes, read_snapshots, read_table


def build_month_end_universe(quotes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the codes that passed the screens at each month end, with the month's last close and market caps."""
    closes = quotes.filter(on_screened_board() & F.isnotnull("close"))
    monthly_closes = group_by_code_and_month(closes).agg(
        F.max_by("close", "trade_date").alias("close")
    )
    attribute_cols = ["name", "industry", "area"]
    enriched = with_fundamentals(
        monthly_closes,
        snapshots.filter(on_screened_board()),
        [*attribute_cols, *SHARE_COUNTS],
        on="month_end",
    )
    members = with_market_caps(enriched.filter(passes_screens()))
    return members.select(
        "month_end", "ts_code", *attribute_cols, "close", "TMC", "CMV"
    )


def build_membership_intervals(snapshots: DataFrame) -> DataFrame:
    """Collapse each code's consecutive passing snapshots into intervals, with the exit date and reason."""
    screened = snapshots.filter(on_screened_board()).withColumn(
        "failure", screen_failure_reason()
    )
    # Gaps and islands: counting earlier failures groups each run of passing snapshots with the failure that ends it.
    with_interval_id = screened.withColumn(
        "spell", F.count("failure").over(before(code_history_window()))
    )
    pass_date = F.when(F.isnull("failure"), F.col("trade_date"))
    fail_date = F.when(F.isnotnull("failure"), F.col("trade_date"))
    intervals = with_interval_id.groupBy("ts_code", "spell").agg(
        F.min(pass_date).alias("first_date"),
        F.max(pass_date).alias("last_date"),
        F.count(pass_date).alias("snapshots"),
        F.max(fail_date).alias("exit_date"),
        F.max("failure").alias("exit_reason"),
    )
    return intervals.filter("snapshots > 0").drop("spell")


def build_name_intervals(name_changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 name intervals. Each ends when the next starts, as the feed's end dates are unreliable."""
    changes = clean_columns(
        name_changes.filter(~is_excluded_code("name_changes"))
    ).dropna(subset=["name", "start_date"])
    deduplicated = get_latest_per_key(changes, ["ts_code", "start_date"], ["row_id"])
    window = Window.partitionBy("ts_code").orderBy("start_date")
    is_new_name = ~F.lag("name").over(window).eqNullSafe(F.col("name"))
    return (
        deduplicated.withColumn("is_new", is_new_name)
        .filter("is_new")
        .select(
            "ts_code",
            F.row_number().over(window).alias("version"),
            "name",
            F.col("start_date").alias("valid_from"),
            F.date_sub(F.lead("start_date").over(window), 1).alias("valid_to"),
            "change_reason",
            is_risk_flagged().alias("flagged"),
        )
    )


def point_in_time_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the screened universe and its market caps as of every month end, free of survivorship bias."""
    return build_month_end_universe(
        read_quotes(spark, data_dir), read_snapshots(spark, data_dir)
    )


def universe_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each code's continuous universe membership intervals, with the exit date and reason."""
    return build_membership_intervals(read_snapshots(spark, data_dir))


def name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the name-change log into contiguous validity intervals per code, marking the risk-flagged ones."""
    return build_name_intervals(read_table(spark, data_dir, "name_changes"))
