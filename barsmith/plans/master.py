"""Jobs that build and publish the security master."""

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barsmith.defaults import RUN_DATE
from barsmith.functions.dates import format_yyyymmdd
from barsmith.operators.master import (
    build_master,
    build_priced_universe,
    repeated_codes,
    build_unscreened_master,
)
from barsmith.session import run_concurrently
from barsmith.sources.snapshots import SnapshotStore
from barsmith.sources.tables import read_feeds, read_table, read_universe
from barsmith.workspace import Workspace


def publish_master(data_dir: str, workspace: Workspace, run_date: date) -> DataFrame:
    """Write the run date's master snapshot and report duplicate codes in the reference feeds."""
    feeds = read_feeds(workspace.spark, data_dir)
    store = SnapshotStore(workspace / "master")
    observation = Observation()
    duplicate_count, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.save_and_count(
            f"reports/repeated_codes_{format_yyyymmdd(run_date)}", repeated_codes(feeds)
        ),
        lambda: store.publish(
            build_master(feeds).observe(observation, F.count("*").alias("row_count")),
            run_date,
        ),
    )
    workspace.report(
        f"master_{format_yyyymmdd(run_date)}",
        **observation.get,
        repeated_codes=duplicate_count,
    )
    return store.read(run_date)


def security_master(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Join the six feeds into the screened master with market caps, and save it as the run date's snapshot."""
    return publish_master(
        data_dir, Workspace(spark, output, "security_master"), run_date
    )


def master_raw_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all columns of the six landed feeds without screening, to trace a master value to its source."""
    return build_unscreened_master(read_feeds(spark, data_dir))


def universe_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes that pass the board, area and risk-flag screens, using only the fundamentals feed."""
    return read_universe(spark, data_dir).select("ts_code", "name", "industry", "area")


def market_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the universe's market caps with the underlying share counts and closing prices."""
    priced = build_priced_universe(
        read_universe(spark, data_dir), read_table(spark, data_dir, "daily_quotes")
    )
    return priced.select("ts_code", "total_share", "float_share", "close", "TMC", "CMV")
