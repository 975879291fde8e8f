"""Quote audits: data quality violations and vendor revisions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.functions.numbers import varies
from barsmith.functions.text import all_matching_labels, any_of
from barsmith.operators.joins import join_lookup
from barsmith.operators.quotes import deduplicate_deliveries, typed_deliveries
from barsmith.operators.skew import with_range_bucket
from barsmith.schemas import DAY_KEY, MEASURES, PRICE_COLUMNS
from barsmith.session import get_shuffle_partitions
from barsmith.sources.tables import read_table
from barsmith.workspace import materialize

# Rounding tolerances between the feed's `change` and `pct_chg` and the values derived from its prices.
CHANGE_TOLERANCE = 0.0055
PCT_TOLERANCE = 0.01


def build_quality_rules() -> dict[str, Column]:
    """Build predicates that flag missing, invalid or inconsistent values. Comparisons with null never flag a row."""
    open_, high, low, close, pre_close = (
        F.col(name) for name in (*PRICE_COLUMNS, "pre_close")
    )
    change = close - pre_close
    pct_chg = F.try_divide(change, pre_close) * 100
    return {
        "missing": any_of(F.isnull(name) for name in MEASURES),
        "price_not_positive": F.least(open_, high, low, close, pre_close) <= 0,
        "range": (high < F.greatest(open_, close, low)) | (low > F.least(open_, close)),
        "negative_volume": F.least("vol", "amount") < 0,
        "change_mismatch": F.abs(change - F.col("change")) > CHANGE_TOLERANCE,
        "pct_mismatch": (pre_close > 0)
        & (F.abs(pct_chg - F.col("pct_chg")) > PCT_TOLERANCE),
    }


def _find_conflicting_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the distinct typed deliveries for the few (code, day) keys with conflicting values, detected by hash."""
    typed = typed_deliveries(deliveries)
    # Hashing skips nulls, so replace them with a sentinel that no typed measure can contain.
    fingerprint = F.xxhash64(
        *(F.coalesce(name, F.lit(float("inf"))) for name in MEASURES)
    )
    day_flags = (
        typed.withColumn("fingerprint", fingerprint)
        .groupBy(*DAY_KEY)
        .agg(varies("fingerprint").alias("contested"))
    )
    conflicting = join_lookup(
        typed,
        day_flags.filter("contested").select(*DAY_KEY),
        DAY_KEY,
        spread_by="row_id",
    )
    return conflicting.distinct()


def find_revised_days(deliveries: DataFrame) -> DataFrame:
    """Find the (code, day) keys where a delivery differs from the previous one.

    A key can have unbounded deliveries, so a single window per key risks skew. Instead, rows are split into
    equal-sized range buckets by `row_id`; each is aggregated separately, then compared at the bucket boundaries.
    """
    num_partitions = get_shuffle_partitions(deliveries.sparkSession)
    bucketed = with_range_bucket(
        materialize(_find_conflicting_deliveries(deliveries)), "row_id", num_partitions
    ).repartitionById(num_partitions, "stretch")
    measures = F.struct(*MEASURES)
    initial_runs = bucketed.select(
        *DAY_KEY,
        "stretch",
        F.struct("row_id", "pulled_at").alias("opened"),
        measures.alias("first"),
        measures.alias("last"),
        F.lit(1).alias("deliveries"),
        F.lit(0).alias("revisions"),
        F.lit(None).alias("revised"),
    )
    revised_days = _merge_runs(
        _merge_runs(initial_runs, [*DAY_KEY, "stretch"]), list(DAY_KEY)
    ).filter("revisions > 0")
    return revised_days.select(
        *DAY_KEY,
        "deliveries",
        "revisions",
        F.col("first.close").alias("first_close"),
        F.col("last.close").alias("last_close"),
        F.datediff("revised.pulled_at", "trade_date").alias("days_to_last_revision"),
    )


def _merge_runs(runs: DataFrame, key_cols: list[str]) -> DataFrame:
    """Merge each key's consecutive runs of deliveries into one. A value change between runs counts as a revision."""
    prev_values = F.lag("last").over(
        Window.partitionBy(*key_cols).orderBy("opened.row_id")
    )
    is_revision = prev_values.isNotNull() & ~prev_values.eqNullSafe(F.col("first"))
    return (
        runs.withColumn("seam", F.when(is_revision, F.col("opened")))
        .groupBy(*key_cols)
        .agg(
            F.min("opened").alias("opened"),
            F.min_by("first", "opened.row_id").alias("first"),
            F.max_by("last", "opened.row_id").alias("last"),
            F.sum("deliveries").alias("deliveries"),
            (F.sum("revisions") + F.count("seam")).alias("revisions"),
            F.max(F.coalesce("revised", "seam")).alias("revised"),
        )
    )


def quote_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every quality rule violation in the current quotes, to catch bad values before they distort a bar."""
    quotes = deduplicate_deliveries(read_table(spark, data_dir, "daily_quotes"))
    return quotes.select(
        *DAY_KEY,
        F.explode(all_matching_labels(build_quality_rules())).alias("rule"),
        "row_id",
    )


def quote_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trading days the vendor restated after first delivery, with the revision count and lag."""
    return find_revised_days(read_table(spark, data_dir, "daily_quotes"))
