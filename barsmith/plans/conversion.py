"""File-to-file jobs that parse dated history files and convert them to multi-cycle format."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.numbers import total
from barsmith.operators.bars import build_multi_cycle_bars
from barsmith.operators.counts import row_and_code_counts
from barsmith.operators.joins import union_all_by_name
from barsmith.schemas import BARS_SCHEMA
from barsmith.session import run_concurrently
from barsmith.sources import history_files
from barsmith.sources.dated_files import newest_name
from barsmith.sources.folders import Folder
from barsmith.sources.history_files import CYCLE_LAYOUT, Layout
from barsmith.sources.tables import read_history_lines
from barsmith.workspace import Workspace, materialize


def parse_and_quarantine(
    lines: DataFrame, workspace: Workspace, name: str = "malformed_lines"
) -> DataFrame:
    """Parse the lines once, quarantine malformed ones with their raw text and error, and return all lines."""
    parsed = materialize(history_files.parse_lines(lines))
    workspace.quarantine(name, history_files.malformed(parsed))
    return parsed


def convert_files(
    parsed: DataFrame,
    layouts: Mapping[str, Layout],
    target: Folder,
    in_place: bool = False,
) -> DataFrame:
    """Write each file to `target` in multi-cycle format under the same name, and return the union of their bars.

    Each bar is tagged with its `file_name` and `action`: 'kept' if the file already has cycles, otherwise
    'converted'. With `in_place`, the files are already in `target`, so 'kept' files are not rewritten.
    """

    def convert_file(name: str, layout: Layout) -> DataFrame:
        has_cycles = layout is CYCLE_LAYOUT
        bars = build_multi_cycle_bars(history_files.file_rows(parsed, name, layout))
        if not (has_cycles and in_place):
            history_files.write_bar_file(bars, target / name)
            bars = history_files.read_bar_file(target / name)
        return bars.withColumns(
            {
                "file_name": F.lit(name),
                "action": F.lit("kept" if has_cycles else "converted"),
            }
        )

    outputs = run_concurrently(
        target.spark,
        *(partial(convert_file, name, layout) for name, layout in layouts.items()),
    )
    if not outputs:
        return target.spark.createDataFrame(
            [], f"{BARS_SCHEMA.toDDL()}, file_name STRING, action STRING"
        )
    return union_all_by_name(outputs)


def convert_latest_file(lines: DataFrame, workspace: Workspace) -> DataFrame:
    """Convert the file with the latest date in its name and write it to `converted/`. No other file is parsed."""
    latest_lines = lines.filter(F.col("file_name") == newest_name(lines))
    parsed = parse_and_quarantine(latest_lines, workspace)
    return convert_files(
        parsed, history_files.layouts(latest_lines), workspace / "converted"
    ).select(*BARS_SCHEMA.names)


def history_csv_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse all dated history files into one typed table, recording the error for each malformed line."""
    workspace = Workspace(spark, output, "history_csv_scan")
    parsed = parse_and_quarantine(read_history_lines(spark, data_dir), workspace)
    workspace.save("history_rows", history_files.well_formed(parsed))
    return parsed.drop("line_text")


def bars_from_latest_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the latest history file to a CSV with all five cycles, leaving the input unchanged."""
    workspace = Workspace(spark, output, "bars_from_latest_file")
    return convert_latest_file(read_history_lines(spark, data_dir), workspace)


def bars_idempotent(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert every history file, then rerun on the outputs to show that the conversion is idempotent."""
    workspace = Workspace(spark, output, "bars_idempotent")
    target = workspace / "converted"

    def run_pass(pass_no: int, lines: DataFrame, in_place: bool) -> DataFrame:
        parsed = parse_and_quarantine(
            lines, workspace, f"malformed_lines_pass_{pass_no}"
        )
        bars = convert_files(parsed, history_files.layouts(lines), target, in_place)
        return bars.withColumn("pass_no", F.lit(pass_no))

    first_pass = run_pass(1, read_history_lines(spark, data_dir), in_place=False)
    second_pass = run_pass(2, history_files.read_lines(target), in_place=True)
    grouped = first_pass.unionByName(second_pass).groupBy(
        "pass_no", "file_name", "cycle", "action"
    )
    return grouped.agg(*row_and_code_counts(), total("vol").alias("vol_sum"))
