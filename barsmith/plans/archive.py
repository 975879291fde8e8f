"""Jobs that archive dated bar files as one snapshot per run date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.defaults import RUN_DATE
from barsmith.functions.text import non_empty
from barsmith.operators.loads import deduplicate_lines
from barsmith.sources.dated_files import dated_files, name_for, run_date_digits
from barsmith.sources.snapshots import SnapshotStore
from barsmith.sources.tables import read_bar_lines
from barsmith.workspace import Workspace


def archive_files(lines: DataFrame, workspace: Workspace) -> SnapshotStore:
    """Store each dated file's lines, unmodified, as the snapshot for the date in its file name."""
    store = SnapshotStore(workspace / "bar_files")
    store.publish_each(dated_files(lines).withColumn("run_date", run_date_digits()))
    return store


def dated_snapshots(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Archive the bar files, overwrite the run date's snapshot with its loadable lines, and summarize each snapshot."""
    workspace = Workspace(spark, output, "dated_snapshots")
    lines = read_bar_lines(spark, data_dir)
    store = archive_files(lines, workspace)
    loadable = deduplicate_lines(lines.filter(F.col("file_name") == name_for(run_date)))
    store.publish(loadable.select(*lines.columns), run_date, skip_empty=True)
    if store.has(run_date):
        workspace.report(
            "archive",
            run_date_rows=store.read(run_date).count(),
            newest_rows=store.read_latest().count(),
        )

    archived = store.read_all(lines.schema)
    summary = archived.groupBy("run_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct(non_empty(F.col("ts_code"))).alias("code_count"),
        F.max("line_id").alias("last_line_id"),
    )
    return summary.withColumn(
        "is_latest", F.col("run_date") == archived.agg(F.max("run_date")).scalar()
    )


def latest_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the bar files and read back the latest snapshot without scanning the others."""
    return archive_files(
        read_bar_lines(spark, data_dir), Workspace(spark, output, "latest_snapshot")
    ).read_latest()
