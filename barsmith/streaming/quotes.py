"""Streaming jobs for quote deliveries: landing, a live quote board, price move alerts and feed monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.dates import compact_date
from barsmith.functions.numbers import finite, normalize_negative_zero
from barsmith.operators.latest import get_latest_per_key
from barsmith.operators.master import on_screened_board
from barsmith.operators.quotes import (
    get_invalid_date_rows,
    limit_direction,
    typed_deliveries,
)
from barsmith.operators.skew import deduplicate_locally
from barsmith.schemas import DAY_KEY, MEASURES
from barsmith.sources.keyed_table import KeyedTable
from barsmith.sources.tables import read_universe
from barsmith.streaming.arrivals import stream_table
from barsmith.streaming.jobs import (
    StreamJob,
    build_append_sink,
    build_sink_reader,
    build_merge_sink,
    quarantine,
)
from barsmith.workspace import Workspace, materialize


def quote_landing_job(deliveries: DataFrame, workspace: Workspace) -> StreamJob:
    """Build a job that deduplicates quotes by code, date and all nine measures. State retains every version."""
    measures = [normalize_negative_zero(F.col(name)).alias(name) for name in MEASURES]
    versions = deduplicate_locally(
        typed_deliveries(deliveries).select(*DAY_KEY, *measures)
    ).dropDuplicates()
    sinks = {
        "landed_quotes": build_append_sink(versions, workspace / "landed_quotes"),
        **quarantine(
            get_invalid_date_rows(deliveries), workspace, "landed_quotes_bad_dates"
        ),
    }
    return StreamJob(
        workspace, sinks, build_sink_reader(versions, workspace / "landed_quotes")
    )


def streaming_quote_landing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    watch_dir: str | None = None,
) -> DataFrame:
    """Append each distinct quote version once, skipping refetched duplicates but keeping corrections."""
    workspace = Workspace(spark, output, "streaming_quote_landing")
    return quote_landing_job(
        stream_table(spark, data_dir, "daily_quotes", watch_dir), workspace
    ).drain()


def quote_board_job(deliveries: DataFrame, workspace: Workspace) -> StreamJob:
    """Build a job that keeps the latest quote per code in state and upserts only the codes in each batch."""
    quotes = typed_deliveries(deliveries).select(
        *DAY_KEY, "row_id", F.struct(*MEASURES).alias("measures")
    )
    latest = get_latest_per_key(
        quotes,
        ["ts_code"],
        ["trade_date", "row_id"],
        F.min("trade_date").alias("first_date"),
    )
    board = latest.select(*DAY_KEY, "measures.*", "first_date")
    table = KeyedTable(
        workspace / "quote_board", board.schema, ["ts_code"], bucket_of="ts_code"
    ).open()
    return StreamJob(
        workspace, {"quote_board": build_merge_sink(board, table.upsert)}, table.read
    )


def streaming_quote_board(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    watch_dir: str | None = None,
) -> DataFrame:
    """Maintain the latest quote for each code. A late row with an earlier trade date does not overwrite it."""
    workspace = Workspace(spark, output, "streaming_quote_board")
    return quote_board_job(
        stream_table(spark, data_dir, "daily_quotes", watch_dir), workspace
    ).drain()


def move_alert_job(
    deliveries: DataFrame, universe: DataFrame, workspace: Workspace
) -> StreamJob:
    """Build the move alert job. Repeated polls are deduplicated first, so each alert joins the universe only once."""
    quotes = typed_deliveries(deliveries.filter(on_screened_board()))
    moves = quotes.select(*DAY_KEY, limit_direction().alias("direction")).dropna()
    alerts = (
        deduplicate_locally(moves)
        .dropDuplicates()
        .join(universe.select("ts_code", "name", "industry"), "ts_code")
    )
    folder = workspace / "move_alerts"
    return StreamJob(
        workspace,
        {"move_alerts": build_append_sink(alerts, folder)},
        build_sink_reader(alerts, folder),
    )


def streaming_move_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    watch_dir: str | None = None,
) -> DataFrame:
    """Emit one alert per code, date and direction for limit-sized price moves in the universe."""
    workspace = Workspace(spark, output, "streaming_move_alerts")
    universe = materialize(
        read_universe(spark, data_dir).select("ts_code", "name", "industry")
    )
    return move_alert_job(
        stream_table(spark, data_dir, "daily_quotes", watch_dir), universe, workspace
    ).drain()


def delivery_monitor_job(deliveries: DataFrame, workspace: Workspace) -> StreamJob:
    """Build the hourly metrics job. Duplicates share a `row_id`, so deduplication state only needs that key."""
    pull_date = F.col("pulled_at").cast("date")
    facts = deliveries.select(
        "row_id",
        pull_date.alias("pull_date"),
        F.hour("pulled_at").alias("pull_hour"),
        F.datediff(pull_date, compact_date("trade_date")).alias("lag_days"),
        finite(F.col("close")).isNull().alias("no_close"),
    )
    hour_key = ["pull_date", "pull_hour"]
    hourly_metrics = (
        deduplicate_locally(facts)
        .dropDuplicates(["row_id"])
        .groupBy(*hour_key)
        .agg(
            F.count("*").alias("delivery_count"),
            F.count_if(F.isnull("lag_days")).alias("bad_date_count"),
            F.count_if("no_close").alias("no_close_count"),
            F.count_if(F.col("lag_days") > 0).alias("late_count"),
            F.max("lag_days").alias("max_lag_days"),
        )
    )
    table = KeyedTable(
        workspace / "delivery_hours",
        hourly_metrics.schema,
        hour_key,
        month_of="pull_date",
    ).open()
    return StreamJob(
        workspace,
        {"delivery_hours": build_merge_sink(hourly_metrics, table.upsert)},
        table.read,
    )


def streaming_delivery_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    watch_dir: str | None = None,
) -> DataFrame:
    """Monitor the quote feed's hourly volume, late arrivals and invalid rows."""
    workspace = Workspace(spark, output, "streaming_delivery_monitor")
    return delivery_monitor_job(
        stream_table(spark, data_dir, "daily_quotes", watch_dir), workspace
    ).drain()
