"""Readers for the input tables and their common views. Each table is a file or folder named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from barsmith.errors import MissingInputError
from barsmith.operators.feeds import FEEDS, deduplicate_snapshots, clean_feed
from barsmith.operators.master import build_screened_universe
from barsmith.operators.quotes import get_current_quotes, daily_returns
from barsmith.schemas import SERVED_BARS_SCHEMA, TABLE_SCHEMAS
from barsmith.session import configure_task_sizes
from barsmith.sources.folders import Folder
from barsmith.sources.history_files import as_bar_lines, read_lines
from barsmith.sources.serving import ServingTable


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Folder(spark, table_path(data_dir, name)).exists()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, and tune the session's task sizes to the table size."""
    configure_task_sizes(spark, Folder(spark, table_path(data_dir, name)).size())
    return (
        spark.read.schema(TABLE_SCHEMAS[name])
        .parquet(table_path(data_dir, name))
        .select(*TABLE_SCHEMAS[name].names)
    )


def read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {feed: read_table(spark, data_dir, feed) for feed in FEEDS}


def create_empty_feeds(spark: SparkSession) -> dict[str, DataFrame]:
    """Create an empty DataFrame per feed, for deriving an output schema without reading any data."""
    return {feed: spark.createDataFrame([], TABLE_SCHEMAS[feed]) for feed in FEEDS}


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current quote for each code and trading day."""
    return get_current_quotes(read_table(spark, data_dir, "daily_quotes"))


def read_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_returns(read_quotes(spark, data_dir))


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current fundamentals for each code and snapshot date."""
    return deduplicate_snapshots(read_table(spark, data_dir, "fundamentals"))


def read_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest fundamentals for the codes that pass the screens."""
    return build_screened_universe(read_table(spark, data_dir, "fundamentals"))


def read_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the code-to-industry mapping from the cleaned fundamentals, dropping codes with no industry."""
    return (
        clean_feed("fundamentals", read_table(spark, data_dir, "fundamentals"))
        .select("ts_code", "industry")
        .dropna()
    )


def read_initial_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bars that seed a new serving table: `bar_store` if it exists, otherwise an empty DataFrame."""
    if has_table(spark, data_dir, "bar_store"):
        return read_table(spark, data_dir, "bar_store")
    return spark.createDataFrame([], SERVED_BARS_SCHEMA)


def read_served_bars(
    spark: SparkSession, data_dir: str, table_dir: str | None
) -> DataFrame:
    """Read the serving table at `table_dir` if given, otherwise the `bar_store` input."""
    return (
        ServingTable(Folder(spark, table_dir)).read()
        if table_dir
        else read_table(spark, data_dir, "bar_store")
    )


def read_history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `history_lines` table, falling back to the lines of the dated CSV files in `data_dir`."""
    if has_table(spark, data_dir, "history_lines"):
        return read_table(spark, data_dir, "history_lines")
    return _read_dated_file_lines(spark, data_dir)


def read_bar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `bar_files` table, falling back to the lines of the dated CSV files in `data_dir`."""
    if has_table(spark, data_dir, "bar_files"):
        return read_table(spark, data_dir, "bar_files")
    return as_bar_lines(_read_dated_file_lines(spark, data_dir))


def _read_dated_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_lines(Folder(spark, data_dir))
    if not lines.inputFiles():
        raise MissingInputError(
            f"{data_dir} holds neither a table of lines nor dated CSV files."
        )
    return lines
