"""Ranking of the universe by expected next-month return, using a model that is retrained monthly."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.analytics.timeframes import back_adjust_prices
from barsmith.functions.dates import next_month_end
from barsmith.functions.numbers import correlation
from barsmith.models.training import round_score
from barsmith.operators import least_squares
from barsmith.operators.bars import resample
from barsmith.operators.feeds import with_fundamentals
from barsmith.operators.joins import join_calendar_lookup
from barsmith.operators.master import on_screened_board, passes_screens
from barsmith.operators.ranking import with_position
from barsmith.operators.windows import before, code_history_window, cumulative_window
from barsmith.sources.tables import read_quotes, read_snapshots
from barsmith.workspace import Workspace, materialize

BAR_CYCLES = ("weekly", "monthly", "quarterly")
MIN_TRAINING_MONTHS = 3

# Monthly returns are mostly noise, so the standardised coefficients are strongly regularised.
RIDGE_PENALTY = 0.5


def _build_signal_columns() -> dict[str, Column]:
    """Build the signals, using tanh on a fixed scale to bound outliers independently of other rows. Nulls become 0."""
    scaled = {
        "week_return": F.col("weekly") / 10,
        "month_return": F.col("monthly") / 20,
        "quarter_return": F.col("quarterly") / 40,
        "month_range": (F.col("high") - F.col("low")) / F.col("close"),
        "size": F.log(F.col("total_assets") / 50) / 4,
        "book_to_price": F.try_divide(F.lit(1), "pb"),
        "earnings_to_price": F.try_divide(F.lit(10), "pe"),
        "profit_growth": F.col("profit_yoy") / 100,
        "net_margin": F.col("npr") / 20,
    }
    return {name: F.zeroifnull(F.tanh(value)) for name, value in scaled.items()}


def build_monthly_samples(quotes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Build one sample per universe member and month end, with its signals and the next month's `realised_return`.

    `month_end` is the end of that next month. Prices are back-adjusted so that a split is not counted as a loss.
    """
    bars = resample(back_adjust_prices(quotes.filter(on_screened_board())), BAR_CYCLES)
    window = code_history_window("cycle")
    has_next_month = F.lead("trade_date").over(window) == next_month_end("trade_date")
    bars = bars.withColumns(
        {
            "move": 100 * (F.col("close") / F.lag("close").over(window) - 1),
            "realised_return": F.when(
                has_next_month,
                100 * (F.lead("close").over(window) / F.col("close") - 1),
            ),
        }
    )
    is_monthly = F.col("cycle") == "monthly"
    as_of_window = cumulative_window(
        Window.partitionBy("ts_code").orderBy("trade_date", is_monthly)
    )
    latest_returns = {
        cycle: F.last(
            F.when(F.col("cycle") == cycle, F.col("move")), ignorenulls=True
        ).over(as_of_window)
        for cycle in BAR_CYCLES
    }
    fundamental_cols = ["name", "area", "total_assets", "pb", "pe", "profit_yoy", "npr"]
    universe = with_fundamentals(
        bars.withColumns(latest_returns).filter(is_monthly), snapshots, fundamental_cols
    ).filter(passes_screens())
    signals = [signal.alias(name) for name, signal in _build_signal_columns().items()]
    return universe.select(
        next_month_end("trade_date").alias("month_end"),
        "ts_code",
        *signals,
        "realised_return"
    )


def fit_walk_forward(samples: DataFrame) -> DataFrame:
    """Fit a ridge regression per month on all earlier months, returning its `slopes` and that month's signal `means`.

    Covariances are computed within each month, which removes the market return, and are additive. A single pass over
    the samples therefore trains every month's model without look-ahead bias.
    """
    signals = list(_build_signal_columns())
    moments = least_squares.covariances([*signals, "realised_return"])
    monthly_moments = (
        samples.filter(F.isnotnull("realised_return"))
        .groupBy("month_end")
        .agg(F.array(*(moment * F.count("*") for moment in moments)).alias("moments"))
    )
    monthly_means = samples.groupBy("month_end").agg(
        F.array(*map(F.avg, signals)).alias("means")
    )
    prior_months = before(Window.orderBy("month_end"))
    pooled = monthly_means.join(monthly_moments, "month_end", "left").select(
        "month_end",
        "means",
        F.count("moments").over(prior_months).alias("training_months"),
        F.array(
            *(
                F.sum(F.col("moments")[index]).over(prior_months)
                for index in range(len(moments))
            )
        ).alias("moments"),
    )
    return pooled.filter(F.col("training_months") >= MIN_TRAINING_MONTHS).select(
        "month_end",
        "training_months",
        F.lit(signals).alias("signals"),
        "means",
        least_squares.fit("moments", RIDGE_PENALTY)["slopes"].alias("slopes"),
    )


def rank_by_expected_return(samples: DataFrame, models: DataFrame) -> DataFrame:
    """Rank each month's universe members by descending expected excess return over the universe mean."""
    slopes, means = F.col("slopes"), F.col("means")
    excess = round_score(
        sum(
            slopes[index] * (F.col(name) - means[index])
            for index, name in enumerate(_build_signal_columns())
        )
    )
    predictions = join_calendar_lookup(
        samples, models.select("month_end", "means", "slopes"), "month_end"
    ).select(
        "month_end",
        "ts_code",
        excess.alias("expected_excess"),
        "realised_return",
        (-excess).alias("best_first"),
    )
    ranked = with_position(predictions, ["month_end"], ["best_first", "ts_code"])
    return ranked.select(
        "month_end",
        "ts_code",
        F.col("position").alias("place"),
        "expected_excess",
        "realised_return",
    )


def return_ranking_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain monthly on bars and fundamentals, and rank the universe by expected next-month return."""
    workspace = Workspace(spark, output, "return_ranking_model")
    samples = materialize(
        build_monthly_samples(
            read_quotes(spark, data_dir), read_snapshots(spark, data_dir)
        )
    )
    ranking = rank_by_expected_return(
        samples, workspace.save("models/return_ranking", fit_walk_forward(samples))
    )
    monthly_correlations = (
        ranking.dropna()
        .groupBy("month_end")
        .agg(correlation("expected_excess", "realised_return").alias("skill"))
    )
    metrics = monthly_correlations.agg(
        F.count("skill").alias("held_out_months"),
        F.avg("skill").alias("mean_correlation"),
        F.count_if(F.col("skill") > 0).alias("months_above_chance"),
    )
    workspace.report(
        "return_ranking", **metrics.first().asDict(), correlation_by_chance=0.0
    )
    return ranking
