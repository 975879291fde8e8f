"""Streaming jobs that incrementally update a bar table from quotes or dated bar files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.bars import (
    RETURN_COLUMNS,
    get_first_changed_days,
    recompute_affected_bars,
)
from barsmith.operators.joins import staged_lookup
from barsmith.operators.loads import get_accepted_lines, as_bars, get_rejected_lines
from barsmith.operators.quotes import (
    get_invalid_date_rows,
    deduplicate_days_by_code,
    typed_deliveries,
    deduplicate_hot_keys,
)
from barsmith.schemas import COUNT, TEXT
from barsmith.sources.dated_files import dated_files
from barsmith.sources.folders import Folder
from barsmith.sources.serving import ServingTable
from barsmith.sources.tables import has_table, read_initial_bars
from barsmith.streaming.arrivals import stream_table
from barsmith.streaming.files import csv_load_job
from barsmith.streaming.jobs import StreamJob, build_merge_sink, quarantine
from barsmith.workspace import Workspace, staged


def absorb_deliveries(table: ServingTable, deliveries: DataFrame) -> None:
    """Merge typed deliveries into a bar table whose daily rows keep their `row_id`.

    The table is the stream's only state. Each affected code's bars are recomputed from its first changed day onward,
    and only changed partitions are written. A bar left without a price by a correction is deleted.
    """
    with staged_lookup(
        get_first_changed_days(deliveries)
    ) as changes, table.days_behind(changes) as stored_days:
        with staged(_compute_bar_updates(stored_days, deliveries, changes)) as bars:
            corrected_days = (
                bars.filter("was_stored")
                .groupBy("ts_code")
                .agg(F.collect_list("trade_date").alias("days"))
            )
            with staged_lookup(corrected_days) as corrected_days:
                table.revise(changes, bars, corrected_days)


def _compute_bar_updates(
    stored_days: DataFrame, deliveries: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the recomputed period bars and the new or corrected daily bars. `was_stored` flags the corrections."""
    # Stored days are only inputs to period bars, which do not use the daily return columns.
    flagged_days = stored_days.drop(*RETURN_COLUMNS).withColumn("stored", F.lit(True))
    days = deduplicate_days_by_code(
        flagged_days.unionByName(
            deduplicate_hot_keys(deliveries), allowMissingColumns=True
        ),
        F.bool_or("stored").alias("was_stored"),
        F.max(F.when(F.col("stored"), F.col("row_id"))).alias("stored_id"),
    )
    bars = recompute_affected_bars(days.drop("stored"), changes)
    return bars.filter("was_stored IS NULL OR NOT row_id <=> stored_id").drop(
        "stored_id"
    )


def bar_refresh_job(deliveries: DataFrame, workspace: Workspace) -> StreamJob:
    """Build the job that maintains `live_bars`, which starts empty and matches a rebuild from all deliveries so far."""
    table = ServingTable(workspace / "live_bars", row_id=COUNT).open()
    sinks = {
        "live_bars": build_merge_sink(
            typed_deliveries(deliveries).drop("pulled_at"),
            partial(absorb_deliveries, table),
        ),
        **quarantine(
            get_invalid_date_rows(deliveries), workspace, "live_bars_bad_dates"
        ),
    }
    return StreamJob(workspace, sinks, lambda: table.read().drop("row_id"))


def streaming_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    watched: str | None = None,
) -> DataFrame:
    """Update bars for all five cycles as quotes stream in, handling late-arriving data and corrections."""
    workspace = Workspace(spark, output, "streaming_refresh")
    return bar_refresh_job(
        stream_table(spark, data_dir, "daily_quotes", watched), workspace
    ).drain()


def bar_load_job(
    lines: DataFrame, initial_bars: DataFrame, workspace: Workspace
) -> StreamJob:
    """Build the job that upserts bar lines, versioned by source file and line so only a later one replaces a bar."""
    version_columns = {"source_file": TEXT, "line_id": COUNT}
    table = ServingTable(workspace / "loaded_bars", **version_columns)
    table.open(
        initial_bars.withColumns(
            {
                name: F.lit(None).cast(data_type)
                for name, data_type in version_columns.items()
            }
        )
    )
    lines = dated_files(lines)
    bars = as_bars(get_accepted_lines(lines)).withColumnRenamed(
        "file_name", "source_file"
    )
    sinks = {
        "loaded_bars": build_merge_sink(
            bars, partial(table.upsert_newer, version=list(version_columns))
        ),
        **quarantine(get_rejected_lines(lines), workspace, "loaded_bars_bad_keys"),
    }
    return StreamJob(workspace, sinks, lambda: table.read().drop("line_id"))


def streaming_bar_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    watched: str | None = None,
) -> DataFrame:
    """Upsert incoming bar files into the serving table. An older file never overwrites bars from a newer one.

    Without a `bar_files` table, falls back to the dated CSV files in `data_dir`, as the batch loads do.
    """
    workspace = Workspace(spark, output, "streaming_bar_load")
    initial_bars = read_initial_bars(spark, data_dir)
    if not watched and not has_table(spark, data_dir, "bar_files"):
        return csv_load_job(Folder(spark, data_dir), initial_bars, workspace).drain()
    return bar_load_job(
        stream_table(spark, data_dir, "bar_files", watched), initial_bars, workspace
    ).drain()
