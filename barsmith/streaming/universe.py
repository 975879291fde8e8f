"""Streaming job that maintains the universe of screened codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.feeds import get_latest_per_code
from barsmith.operators.master import on_screened_board, passes_screens
from barsmith.schemas import TEXT, layout
from barsmith.sources.keyed_table import KeyedTable
from barsmith.sources.tables import read_table
from barsmith.streaming.arrivals import stream_table
from barsmith.streaming.jobs import StreamJob, build_merge_sink
from barsmith.workspace import Workspace, materialize


def universe_job(
    fundamentals: DataFrame, full_names: DataFrame, workspace: Workspace
) -> StreamJob:
    """Build the universe job. State keeps the latest row even for excluded codes, so stale rows cannot re-add them."""
    latest = get_latest_per_code(
        "fundamentals", fundamentals.filter(on_screened_board())
    ).select(
        "ts_code",
        F.col("trade_date").alias("snapshot_date"),
        "name",
        "industry",
        "area",
    )
    schema = layout(latest.schema, fullname=TEXT)
    table = KeyedTable(
        workspace / "universe", schema, ["ts_code"], bucket_of="ts_code"
    ).open()

    def merge_batch(batch_df: DataFrame) -> None:
        table.replace(
            batch_df.select("ts_code"),
            batch_df.filter(passes_screens()).join(full_names, "ts_code", "left"),
        )

    return StreamJob(
        workspace, {"universe": build_merge_sink(latest, merge_batch)}, table.read
    )


def streaming_universe(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    watch_dir: str | None = None,
) -> DataFrame:
    """Update the universe as fundamentals arrive: remove codes that fail screening and re-add them once they pass."""
    workspace = Workspace(spark, output, "streaming_universe")
    listings = get_latest_per_code("listings", read_table(spark, data_dir, "listings"))
    full_names = materialize(listings.select("ts_code", "fullname"))
    return universe_job(
        stream_table(spark, data_dir, "fundamentals", watch_dir), full_names, workspace
    ).drain()
