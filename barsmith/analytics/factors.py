"""Cross-sectional factor research. Each cross-section spans the whole market, so all ranking is distributed."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.functions.dates import month_number, next_month_end
from barsmith.functions.numbers import clip, correlation, varies
from barsmith.operators import least_squares
from barsmith.operators.joins import join_lookup, join_calendar_lookup
from barsmith.operators.latest import get_latest_per_key
from barsmith.operators.quotes import compute_monthly_growth
from barsmith.operators.ranking import value_at, with_mean_rank, with_position
from barsmith.schemas import DAY_KEY
from barsmith.sources.tables import read_returns, read_snapshots
from barsmith.workspace import materialize

FACTORS = ("pb", "profit_yoy", "npr", "total_assets")
MIN_PAIRS = 20
FORMATION_MONTHS = 6

# Round growth before ranking so that floating-point error from multiplication order does not break ties.
RANK_DECIMALS = 8


def compute_momentum_quintiles(
    monthly_growth: DataFrame, formation_months: int = FORMATION_MONTHS
) -> DataFrame:
    """Build monthly quintile portfolios ranked by formation-period growth. `monthly_growth` is read twice.

    A security that stops trading stays in its quintile with a growth factor of 1.
    """
    code_window = Window.partitionBy("ts_code").orderBy("month_end")
    formation_start = F.lag(month_number("month_end"), formation_months - 1).over(
        code_window
    )
    has_next_month = F.lead("month_end").over(code_window) == next_month_end(
        "month_end"
    )
    candidates = monthly_growth.select(
        next_month_end("month_end").alias("month_end"),
        "ts_code",
        (month_number("month_end") - formation_start == formation_months - 1).alias(
            "unbroken"
        ),
        math.prod(
            F.lag("growth", offset).over(code_window)
            for offset in reversed(range(formation_months))
        ).alias("past"),
        F.when(has_next_month, F.lead("growth").over(code_window))
        .otherwise(1.0)
        .alias("held"),
    )
    members = join_calendar_lookup(
        candidates.filter("unbroken"),
        monthly_growth.select("month_end").distinct(),
        "month_end",
    )
    scored = members.withColumn("score", F.round("past", RANK_DECIMALS))
    ranked = with_position(scored, ["month_end"], ["score", "ts_code"])
    quintile = F.expr("1 + 5 * (position - 1) div group_size").cast("int")
    return ranked.groupBy("month_end", quintile.alias("quintile")).agg(
        F.count("*").alias("code_count"),
        F.avg("past").alias("past_growth"),
        F.avg("held").alias("held_growth"),
    )


def compute_industry_neutral_scores(
    snapshots: DataFrame, factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Winsorize each factor at its daily 1st and 99th percentiles, then compute z-scores within each industry."""
    factor_values = _unpivot_factors(
        snapshots.filter(F.isnotnull("industry")), [*DAY_KEY, "industry"], factors
    )
    group_key = ["trade_date", "factor"]
    ranked = with_position(factor_values, group_key, ["value", "ts_code"])
    tail_count = F.expr("group_size div 100")
    bounds = ranked.groupBy(*group_key).agg(
        value_at("value", 1 + tail_count).alias("low"),
        value_at("value", F.col("group_size") - tail_count).alias("high"),
    )
    with_bounds = join_calendar_lookup(ranked, bounds, group_key)
    winsorized = with_bounds.withColumn(
        "clipped", clip(F.col("value"), F.col("low"), F.col("high"))
    )

    industry_key = [*group_key, "industry"]
    industry_stats = winsorized.groupBy(*industry_key).agg(
        F.avg("clipped").alias("mean"),
        F.when(varies("clipped"), F.stddev_samp("clipped")).alias("deviation"),
    )
    z_score = F.try_divide(F.col("clipped") - F.col("mean"), F.col("deviation"))
    with_stats = join_lookup(
        winsorized, industry_stats, industry_key, spread_by="ts_code"
    )
    return with_stats.select(
        "trade_date", "ts_code", "factor", "industry", "clipped", z_score.alias("score")
    )


def join_growth_to_prior_snapshots(
    returns: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Join each security's monthly growth to its latest fundamentals snapshot from the previous calendar month."""
    prior_snapshots = snapshots.withColumn(
        "month_end", next_month_end("trade_date")
    ).repartition("ts_code")
    join_key = ["ts_code", "month_end"]
    return compute_monthly_growth(returns).join(
        get_latest_per_key(prior_snapshots, join_key, ["trade_date"]), join_key
    )


def compute_rank_correlations(
    factor_panel: DataFrame, factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Compute each factor's monthly Spearman correlation with the growth from `join_growth_to_prior_snapshots`."""
    rounded = factor_panel.withColumn("growth", F.round("growth", RANK_DECIMALS))
    pairs = _unpivot_factors(rounded, ["month_end", "ts_code", "growth"], factors)
    group_key = ["month_end", "factor"]
    rank_cols = ["value", "growth"]
    # Unpivot to rank both columns in a single sort, then pivot the ranks back.
    unpivoted = pairs.unpivot([*group_key, "ts_code"], rank_cols, "side", "figure")
    ranked = with_mean_rank(unpivoted, [*group_key, "side"], "figure", unique="ts_code")
    rank_pairs = ranked.groupBy(*group_key, "ts_code").agg(
        *(
            F.max(F.when(F.col("side") == name, F.col("rank"))).alias(name)
            for name in rank_cols
        )
    )
    monthly_ic = rank_pairs.groupBy(*group_key).agg(
        F.count("*").alias("code_count"),
        F.when(varies("value") & varies("growth"), correlation(*rank_cols)).alias(
            "rank_ic"
        ),
    )
    return monthly_ic.filter(
        (F.col("code_count") >= MIN_PAIRS) & F.isnotnull("rank_ic")
    )


def fit_cross_sectional_regressions(factor_panel: DataFrame) -> DataFrame:
    """Fit a monthly OLS regression of returns on size, value and profit growth.

    `factor_panel` is the output of `join_growth_to_prior_snapshots`.
    """
    exposures = {
        "size": F.log("total_assets"),
        "value": 1 / F.col("pb"),
        "profit": F.col("profit_yoy") / 100,
    }
    variables = {**exposures, "outcome": F.col("growth") - 1}
    observations = factor_panel.filter(
        "total_assets > 0 AND pb > 0 AND profit_yoy IS NOT NULL"
    ).withColumns(variables)
    monthly_stats = observations.groupBy("month_end").agg(
        F.count("*").alias("code_count"),
        ((F.count("*") >= MIN_PAIRS) & varies("outcome")).alias("informative"),
        F.array(*least_squares.covariances(list(variables))).alias("moments"),
        *(F.avg(name).alias(f"mean_{name}") for name in variables),
    )
    fitted = monthly_stats.filter("informative").withColumn(
        "fit", least_squares.fit("moments")
    )
    slopes = {name: F.col("fit.slopes")[index] for index, name in enumerate(exposures)}
    intercept = F.col("mean_outcome") - sum(
        slope * F.col(f"mean_{name}") for name, slope in slopes.items()
    )
    return fitted.filter(F.isnotnull("fit.slopes")).select(
        "month_end",
        "code_count",
        intercept.alias("intercept"),
        *(slope.alias(f"{name}_return") for name, slope in slopes.items()),
        "fit.r_squared",
    )


def _unpivot_factors(
    df: DataFrame, id_cols: Sequence[str], factors: Sequence[str]
) -> DataFrame:
    return df.unpivot(list(id_cols), list(factors), "factor", "value").filter(
        F.isnotnull("value")
    )


def momentum_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort securities into monthly quintiles by six-month momentum, and measure each quintile's next-month growth."""
    return compute_momentum_quintiles(
        materialize(compute_monthly_growth(read_returns(spark, data_dir)))
    )


def factor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw fundamentals into winsorized, industry-neutral z-scores for every snapshot date."""
    return compute_industry_neutral_scores(read_snapshots(spark, data_dir))


def factor_rank_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each factor's monthly rank information coefficient (IC) against the next month's returns."""
    return compute_rank_correlations(
        join_growth_to_prior_snapshots(
            read_returns(spark, data_dir), read_snapshots(spark, data_dir)
        )
    )


def factor_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly factor returns for size, value and profit growth."""
    return fit_cross_sectional_regressions(
        join_growth_to_prior_snapshots(
            read_returns(spark, data_dir), read_snapshots(spark, data_dir)
        )
    )
