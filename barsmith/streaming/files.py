"""Streaming job that loads incoming dated CSV files, in the daily or bar schema, into a serving table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.bars import build_multi_cycle_bars
from barsmith.operators.latest import get_latest_per_key
from barsmith.operators.loads import is_valid_key_part
from barsmith.schemas import BAR_KEY, BARS_SCHEMA, DAILY_SCHEMA, TEXT
from barsmith.session import run_concurrently
from barsmith.sources import history_files
from barsmith.sources.folders import Folder
from barsmith.sources.serving import ServingTable
from barsmith.sources.tables import read_initial_bars
from barsmith.streaming.arrivals import stream_dated_file_names
from barsmith.streaming.jobs import StreamJob, build_merge_sink
from barsmith.workspace import Workspace, staged


def build_bars_from_files(parsed_lines: DataFrame) -> DataFrame:
    """Build bars tagged with their `source_file`. A daily file's period bars are aggregated from that file only."""
    df = get_latest_per_key(
        history_files.well_formed(parsed_lines), ["file_name", *BAR_KEY], ["line_id"]
    )
    # Temporarily use (file_name, ts_code) as a composite key, so one query plan converts any number of files.
    df = df.withColumn("ts_code", F.struct("file_name", "ts_code"))
    converted_bars = build_multi_cycle_bars(
        df.filter(F.isnull("cycle")).select(*DAILY_SCHEMA.names)
    )
    bars = converted_bars.union(
        df.filter(F.isnotnull("cycle")).select(*BARS_SCHEMA.names)
    )
    return bars.withColumns(
        {"source_file": F.col("ts_code.file_name"), "ts_code": F.col("ts_code.ts_code")}
    )


def csv_load_job(
    folder: Folder,
    initial_bars: DataFrame,
    workspace: Workspace,
    files_per_batch: int | None = None,
) -> StreamJob:
    """Build the job that upserts dated CSV files into the serving table.

    The stream emits file names, and each micro-batch reads those files in full, including folders of part files.
    Bars are versioned by source file, so only a file with a later date can replace them.
    """
    table = ServingTable(workspace / "file_bars", source_file=TEXT)
    table.open(initial_bars.withColumn("source_file", F.lit(None).cast(TEXT)))
    loaded_markers = workspace / "loaded_files"

    def write_quarantine(name: str, df: DataFrame, file_column: str) -> None:
        writer = df.write.partitionBy(file_column).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet((workspace / "quarantine" / name).path, mode="overwrite")

    def load_batch(batch_df: DataFrame) -> None:
        if not (
            new_files := [
                name
                for (name,) in batch_df.distinct().collect()
                if not loaded_markers.has(name)
            ]
        ):
            return
        lines = history_files.read_lines(folder, new_files)
        reason = F.when(~is_valid_key_part("ts_code"), "code_too_long").when(
            ~is_valid_key_part("cycle"), "cycle_too_long"
        )
        with staged(history_files.parse_lines(lines)) as parsed_lines, staged(
            build_bars_from_files(parsed_lines)
        ) as bars:
            run_concurrently(
                folder.spark,
                lambda: table.upsert_newer(
                    bars.filter(reason.isNull()), ["source_file"]
                ),
                lambda: write_quarantine(
                    "malformed_lines",
                    history_files.malformed(parsed_lines),
                    "file_name",
                ),
                lambda: write_quarantine(
                    "bad_keys",
                    bars.withColumn("reason", reason).dropna(subset="reason"),
                    "source_file",
                ),
            )
        for name in new_files:
            loaded_markers.write_text(name)

    return StreamJob(
        workspace,
        {
            "file_bars": build_merge_sink(
                stream_dated_file_names(folder, files_per_batch), load_batch
            )
        },
        table.read,
    )


def streaming_csv_to_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    watched: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Watch a folder for dated CSV files, convert daily histories to five cycles, and upsert all bars.

    Reads from `watched` if given, otherwise from `data_dir`. Source files are never modified.
    """
    workspace = Workspace(spark, output, "streaming_csv_to_store")
    initial_bars = read_initial_bars(spark, data_dir)
    return csv_load_job(
        Folder(spark, watched or data_dir), initial_bars, workspace, files_per_batch
    ).drain()
