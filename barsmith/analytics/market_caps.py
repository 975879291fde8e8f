"""Daily market caps and market cap rollups of the security master."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.numbers import total
from barsmith.operators.feeds import with_fundamentals
from barsmith.operators.master import (
    SHARE_COUNTS,
    build_priced_universe,
    with_market_caps,
)
from barsmith.operators.ranking import is_median_row, with_position
from barsmith.schemas import DAY_KEY
from barsmith.sources.tables import (
    read_quotes,
    read_snapshots,
    read_table,
    read_universe,
)
from barsmith.workspace import materialize

DIMENSIONS = ("area", "industry")
GROUPINGS = {
    "area_industry": DIMENSIONS,
    "area": ("area",),
    "industry": ("industry",),
    "all": (),
}


def compute_daily_market_caps(quotes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute market caps and turnover for each quote, using the latest snapshot as of its trade date."""
    daily = with_market_caps(
        with_fundamentals(
            quotes.select(*DAY_KEY, "close", "vol"), snapshots, SHARE_COUNTS
        )
    )
    # Volume is in lots of 100 shares and float in units of 100 million, so dividing by 10,000 gives a percentage.
    turnover = F.when(
        F.col("float_share") > 0, F.col("vol") / F.col("float_share") / 10_000
    )
    return daily.select(
        *DAY_KEY, "snapshot_date", "close", "TMC", "CMV", turnover.alias("turnover_pct")
    )


def aggregate_market_caps(master: DataFrame) -> DataFrame:
    """Aggregate the security master by each grouping set in `GROUPINGS`. `master` is read twice."""

    def build_grouping_struct(label: str) -> Column:
        dimension_cols = [
            F.col(name) if name in GROUPINGS[label] else F.lit("(all)").alias(name)
            for name in DIMENSIONS
        ]
        return F.struct(F.lit(label).alias("grouped_by"), *dimension_cols)

    group_key = ["grouped_by", *DIMENSIONS]
    grouping_sets = F.inline(F.array(*map(build_grouping_struct, GROUPINGS)))
    exploded = master.fillna("(none)", ["industry"]).select(
        grouping_sets, "ts_code", "TMC", "CMV", "pb"
    )
    market_cap_desc = F.when(F.isnotnull("TMC"), F.struct(-F.col("TMC"), "ts_code"))
    totals = exploded.groupBy(*group_key).agg(
        F.count("*").alias("code_count"),
        F.count("TMC").alias("priced_count"),
        total("TMC").alias("tmc_sum"),
        total("CMV").alias("cmv_sum"),
        F.min_by("ts_code", market_cap_desc).alias("largest_code"),
    )
    ranked_by_pb = with_position(
        exploded.filter("pb > 0").select(*group_key, "pb", "ts_code"),
        group_key,
        ["pb", "ts_code"],
    )
    medians = (
        ranked_by_pb.filter(is_median_row())
        .groupBy(*group_key)
        .agg(F.avg("pb").alias("median_pb"))
    )
    return totals.join(medians, group_key, "left").select(
        *group_key,
        "code_count",
        "priced_count",
        "tmc_sum",
        "cmv_sum",
        "median_pb",
        "largest_code",
    )


def daily_market_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market caps and turnover from point-in-time share counts."""
    return compute_daily_market_caps(
        read_quotes(spark, data_dir), read_snapshots(spark, data_dir)
    )


def market_cap_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the security master by area and industry, with subtotals, median P/B and each group's largest stock."""
    master = build_priced_universe(
        read_universe(spark, data_dir), read_table(spark, data_dir, "daily_quotes")
    )
    return aggregate_market_caps(
        materialize(master.select("ts_code", *DIMENSIONS, "TMC", "CMV", "pb"))
    )
