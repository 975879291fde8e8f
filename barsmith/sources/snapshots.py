"""Dataset snapshots, one per run date, stored as Parquet partitioned by `run_date`."""

from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barsmith.errors import MissingInputError
from barsmith.functions.dates import format_yyyymmdd
from barsmith.schemas import TEXT, layout
from barsmith.sources.folders import Folder

_PARTITION_PREFIX = "run_date="
_COMPLETE = "_COMPLETE"


def _format_run_date(run_date: date | str) -> str:
    """Format a run date as YYYYMMDD. Digit strings from file names pass through and need not be valid dates."""
    return run_date if isinstance(run_date, str) else format_yyyymmdd(run_date)


class SnapshotStore:
    """Stores snapshots committed by a completion marker, so partial output from an interrupted job is never read."""

    def __init__(self, root: Folder):
        self.root = root
        self.spark = root.spark

    def folder(self, run_date: date | str) -> Folder:
        return self.root / f"{_PARTITION_PREFIX}{_format_run_date(run_date)}"

    def has(self, run_date: date | str) -> bool:
        return self.folder(run_date).has(_COMPLETE)

    def run_dates(self) -> list[str]:
        """List the run dates of complete snapshots, oldest first, without reading any data files."""
        partition_dates = [
            name.removeprefix(_PARTITION_PREFIX)
            for name in self.root.names()
            if name.startswith(_PARTITION_PREFIX)
        ]
        return [run_date for run_date in partition_dates if self.has(run_date)]

    def publish(
        self, df: DataFrame, run_date: date | str, skip_empty: bool = False
    ) -> None:
        """Write or overwrite one date's snapshot. With `skip_empty`, an empty `df` only overwrites an existing one."""
        if self.publish_each(
            df.withColumn("run_date", F.lit(_format_run_date(run_date)))
        ):
            return
        if self.has(run_date) or not skip_empty:
            self.spark.createDataFrame([], df.schema).write.parquet(
                self.folder(run_date).path, mode="overwrite"
            )
            self.folder(run_date).write_text(_COMPLETE)

    def publish_each(self, df: DataFrame) -> list[str]:
        """Write or overwrite the snapshot of every `run_date` in `df` in one pass, and return those dates.

        An existing snapshot stays in place until every task writing its replacement has succeeded.
        """
        observation = Observation()
        writer = df.observe(
            observation, F.collect_set("run_date").alias("dates")
        ).write.partitionBy("run_date")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.root.path, mode="overwrite"
        )
        run_dates = sorted(observation.get["dates"])
        for run_date in run_dates:
            self.folder(run_date).write_text(_COMPLETE)
        return run_dates

    def read(self, run_date: date | str) -> DataFrame:
        if not self.has(run_date):
            raise MissingInputError(
                f"There is no snapshot for {_format_run_date(run_date)} in {self.root.path}."
            )
        return self.spark.read.parquet(self.folder(run_date).path)

    def read_latest(self) -> DataFrame:
        """Read the snapshot with the latest run date, regardless of write order."""
        run_dates = self.run_dates()
        if not run_dates:
            raise MissingInputError(f"There is no snapshot in {self.root.path}.")
        return self.read(run_dates[-1])

    def read_all(self, schema: StructType) -> DataFrame:
        """Read all complete snapshots, including the `run_date` partition column."""
        schema = layout(schema, run_date=TEXT)
        paths = [self.folder(run_date).path for run_date in self.run_dates()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.root.path)
            .parquet(*paths)
        )
