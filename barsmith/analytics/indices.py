"""Industry indices weighted by float market cap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.analytics.universe import build_month_end_universe
from barsmith.operators.feeds import with_fundamentals
from barsmith.operators.joins import join_lookup
from barsmith.operators.quotes import daily_growth, is_valid_return
from barsmith.operators.ranking import top_n_per_group
from barsmith.operators.windows import cumulative_window
from barsmith.schemas import DAY_KEY
from barsmith.sources.tables import read_quotes, read_snapshots
from barsmith.workspace import materialize

BASE_LEVEL = 1000
WEIGHT_CAP = 0.15


def compute_chained_indices(quotes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute each industry's cap-weighted daily return and compound it into an index from `BASE_LEVEL`."""
    returns = quotes.filter(is_valid_return() & (F.col("pre_close") > 0)).select(
        *DAY_KEY, "pre_close", "pct_chg"
    )
    enriched = with_fundamentals(
        returns, snapshots, ["industry", "float_share"], strict=True
    )
    weight = F.col("float_share") * F.col("pre_close")
    index_returns = (
        enriched.filter("industry IS NOT NULL AND float_share > 0")
        .groupBy("industry", "trade_date")
        .agg(
            F.count("*").alias("member_count"),
            F.sum(weight).alias("weight_sum"),
            F.try_divide(F.sum(weight * F.col("pct_chg")), F.sum(weight)).alias(
                "pct_chg"
            ),
        )
    )
    cumulative_growth = F.product(daily_growth()).over(
        cumulative_window(Window.partitionBy("industry").orderBy("trade_date"))
    )
    return index_returns.withColumn("index_level", BASE_LEVEL * cumulative_growth)


def compute_capped_weights(
    constituents: DataFrame, cap: float = WEIGHT_CAP
) -> DataFrame:
    """Compute `CMV` weights per month and industry, redistributing any weight above `cap` pro rata.

    No iteration is needed. If the k largest constituents are capped, the rest have a weight per unit of CMV of
    (1 - k * cap) / their total CMV, and the correct k maximises this rate. At most 1 / cap constituents can be capped,
    so each index reduces to its top few constituents and one total for the rest. `constituents` is read three times.
    """
    index_key = ["month_end", "industry"]
    max_capped = int(1 / cap)
    top_constituents = top_n_per_group(
        constituents, index_key, [F.desc("CMV"), "ts_code"], max_capped
    )
    ranked = constituents.join(
        top_constituents.select("month_end", "ts_code", "place"),
        ["month_end", "ts_code"],
        "left",
    )
    rank_totals = (
        ranked.fillna(max_capped + 1, ["place"])
        .groupBy(*index_key, "place")
        .agg(F.sum("CMV").alias("CMV"), F.count("*").alias("size"))
    )
    rank_totals = rank_totals.withColumn(
        "uncapped",
        F.sum("CMV").over(
            cumulative_window(Window.partitionBy(*index_key).orderBy(F.desc("place")))
        ),
    )
    index_stats = rank_totals.groupBy(*index_key).agg(
        F.sum("size").alias("size"),
        F.max("uncapped").alias("total"),
        F.max((1 - (F.col("place") - 1) * cap) / F.col("uncapped")).alias("rate"),
    )
    equal_weight = 1 / F.col("size")
    weight = F.when(equal_weight >= cap, equal_weight).otherwise(
        F.least(F.lit(cap), F.col("rate") * F.col("CMV"))
    )
    return join_lookup(
        constituents, index_stats, index_key, spread_by="ts_code"
    ).select(
        "month_end",
        "ts_code",
        "industry",
        (F.col("CMV") / F.col("total")).alias("raw_weight"),
        weight.alias("weight"),
    )


def compute_index_weights(quotes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Apply `compute_capped_weights` to the point-in-time universe at each month end."""
    constituents = build_month_end_universe(quotes, snapshots).filter(
        "industry IS NOT NULL AND CMV > 0"
    )
    return compute_capped_weights(
        materialize(constituents.select("month_end", "ts_code", "industry", "CMV"))
    )


def industry_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily chain-linked index per industry, using constituents and weights as of the previous day."""
    return compute_chained_indices(
        read_quotes(spark, data_dir), read_snapshots(spark, data_dir)
    )


def capped_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly industry index weights by float market cap, capped at 15 percent per constituent."""
    return compute_index_weights(
        read_quotes(spark, data_dir), read_snapshots(spark, data_dir)
    )
