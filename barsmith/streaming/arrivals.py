"""Streaming file sources that read inputs in micro-batches of bounded size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from barsmith import session
from barsmith.schemas import TABLE_SCHEMAS
from barsmith.sources.dated_files import NAME_GLOB, name_in_path
from barsmith.sources.folders import Folder
from barsmith.sources.tables import table_path

_FILE_LISTING_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def stream_parquet_folder(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from the Parquet files arriving in `folder`, using the declared schema of `table`."""
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(TABLE_SCHEMAS[table])
        .parquet(folder)
    )


def stream_dated_file_names(
    folder: Folder, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the `file_name` of each dated CSV arriving in `folder`, once per part file, without reading its content."""
    listing = _build_stream_reader(folder.spark, files_per_batch).load(
        (folder / NAME_GLOB).path, "binaryFile", _FILE_LISTING_SCHEMA
    )
    return listing.select(name_in_path(F.col("path")).alias("file_name"))


def stream_table(
    spark: SparkSession, data_dir: str, table: str, watched: str | None = None
) -> DataFrame:
    """Stream from the `watched` folder if given, otherwise from the input table. A single file is one micro-batch."""
    path = watched or table_path(data_dir, table)
    session.configure_task_sizes(spark, Folder(spark, path).size())
    # Spark's streaming file source needs a directory or glob, so match a single file with a one-alternative glob.
    is_file = not watched and Folder(spark, path).is_file()
    return stream_parquet_folder(
        spark, table_path(data_dir, f"{{{table}}}") if is_file else path, table
    )


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    max_files = files_per_batch or session.get_files_per_batch(spark)
    return spark.readStream.option("recursiveFileLookup", True).option(
        "maxFilesPerTrigger", max_files
    )
