"""Security master audits: screening results per code, and conflicts masked by feed precedence."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.text import first_matching_label, non_empty
from barsmith.operators.feeds import get_latest_per_code, is_excluded_code
from barsmith.operators.joins import union_all_by_name
from barsmith.operators.master import on_screened_board, screen_failure_reason
from barsmith.sources.tables import read_feeds, read_table

SHARED_FIELDS = ("name", "area", "industry", "list_date")


def evaluate_screens(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return every code in any feed, with its feed count and the first screen it fails, or 'kept'."""
    feed_codes = union_all_by_name(
        [df.select("ts_code").distinct() for df in feeds.values()]
    )
    feed_counts = feed_codes.groupBy("ts_code").agg(
        F.count("*").cast("int").alias("feed_count")
    )
    fundamentals = get_latest_per_code("fundamentals", feeds["fundamentals"])
    screened = fundamentals.select(
        "ts_code", F.coalesce(screen_failure_reason(), F.lit("kept")).alias("verdict")
    )
    precheck_failure = first_matching_label(
        {"board": ~on_screened_board(), "no_fundamentals": F.isnull("verdict")}
    )
    return feed_counts.join(screened, "ts_code", "left").withColumn(
        "verdict", F.coalesce(precheck_failure, "verdict")
    )


def find_field_conflicts(fundamentals: DataFrame, listings: DataFrame) -> DataFrame:
    """Find the `SHARED_FIELDS` whose raw values differ between a code's latest records in the two feeds."""

    def get_shared_fields(feed: str, df: DataFrame) -> DataFrame:
        raw_values = F.array(*(non_empty(F.col(name)) for name in SHARED_FIELDS))
        return get_latest_per_code(
            feed, df.filter(~is_excluded_code(feed)).withColumn(feed, raw_values)
        ).select("ts_code", feed)

    joined = get_shared_fields("fundamentals", fundamentals).join(
        get_shared_fields("listings", listings), "ts_code"
    )
    zipped_values = F.arrays_zip(F.lit(list(SHARED_FIELDS)), "fundamentals", "listings")
    fields = joined.select(
        "ts_code",
        F.inline(zipped_values).alias("field", "fundamentals_value", "listings_value"),
    )
    primary = F.col("fundamentals_value")
    secondary = F.col("listings_value")
    conflict_kinds = {
        "only_listings": primary.isNull(),
        "only_fundamentals": secondary.isNull(),
        "different": primary != secondary,
    }
    return fields.filter(~primary.eqNullSafe(secondary)).withColumn(
        "kind", first_matching_label(conflict_kinds)
    )


def screen_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each code in any feed is in the master and, if not, the first screen it failed."""
    return evaluate_screens(read_feeds(spark, data_dir))


def feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shared-column conflicts between fundamentals and listings. The master always uses fundamentals."""
    return find_field_conflicts(
        read_table(spark, data_dir, "fundamentals"),
        read_table(spark, data_dir, "listings"),
    )
