"""Nightly pipeline: feeds -> security master -> history -> bars -> serving table."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barsmith.defaults import HISTORY_START, RUN_DATE
from barsmith.functions.dates import PERIOD_CYCLES, format_yyyymmdd
from barsmith.operators.bars import as_daily_bars, build_multi_cycle_bars
from barsmith.operators.loads import is_valid_key_part
from barsmith.plans.history import publish_history
from barsmith.plans.loading import load_database, report_database_load
from barsmith.plans.master import publish_master
from barsmith.plans.pull import pull_inputs
from barsmith.session import run_concurrently
from barsmith.sources.database import TABLE, BarDatabase, login
from barsmith.sources.serving import ServingTable
from barsmith.sources.snapshots import SnapshotStore
from barsmith.sources.tables import read_initial_bars, read_table
from barsmith.sources.vendor import Vendor
from barsmith.workspace import Workspace


@dataclass(frozen=True)
class StageResult:
    """A stage's name, action ('built' or 'reused') and persisted output."""

    name: str
    action: str
    output: DataFrame


@dataclass(frozen=True)
class NightlyRun:
    """Resumable pipeline whose stages exchange data only through snapshots persisted under the run date.

    A stage with complete output is reused without checking its inputs, so an interrupted run resumes where it
    stopped. The load stage always runs, but rewrites only the partitions with new or changed bars.
    """

    data_dir: str
    workspace: Workspace
    run_date: date
    start_date: date = HISTORY_START
    database: BarDatabase | None = None

    def stages(self) -> Iterator[StageResult]:
        """Run the stages in order, yielding each result as it completes. Exceptions propagate and abort the run."""
        for name, build in (
            ("master", self.build_master),
            ("history", self.build_history),
            ("bars", self.build_bars),
        ):
            if self.store(name).has(self.run_date):
                yield StageResult(name, "reused", self.store(name).read(self.run_date))
            else:
                yield StageResult(name, "built", build())
        yield StageResult("load", "built", self.load())

    def store(self, stage: str) -> SnapshotStore:
        return SnapshotStore(self.workspace / stage)

    def build_master(self) -> DataFrame:
        return publish_master(self.data_dir, self.workspace, self.run_date)

    def build_history(self) -> DataFrame:
        master = self.store("master").read(self.run_date)
        deliveries = read_table(self.workspace.spark, self.data_dir, "daily_quotes")
        return publish_history(
            master,
            deliveries,
            self.workspace,
            self.run_date,
            self.start_date,
            skip_empty=False,
        )

    def build_bars(self) -> DataFrame:
        history = self.store("history").read(self.run_date)
        bars = as_daily_bars(history).unionByName(
            build_multi_cycle_bars(history, PERIOD_CYCLES)
        )
        self.store("bars").publish(bars, self.run_date)
        return self.store("bars").read(self.run_date)

    def load(self) -> DataFrame:
        spark = self.workspace.spark
        date_str = format_yyyymmdd(self.run_date)
        bars = self.store("bars").read(self.run_date)
        table = ServingTable(self.workspace / "serving")
        initial_bars = read_initial_bars(spark, self.data_dir)
        is_valid = is_valid_key_part("ts_code")
        observation = Observation()
        _, rejected_count = run_concurrently(
            spark,
            lambda: table.open(initial_bars).upsert_changed(
                bars.filter(is_valid), table.read()
            ),
            lambda: self.workspace.quarantine(
                f"bad_keys_{date_str}",
                bars.observe(observation, F.count("*")).filter(~is_valid),
            ),
        )
        (rows_read,) = observation.get.values()
        counts = {
            "rows_read": rows_read,
            "rejected": rejected_count,
            "table_rows": table.refresh_statistics(),
        }
        self.workspace.report(
            f"load_{date_str}", **counts, catalog_name=table.catalog_name
        )
        if self.database:
            self.database.create_if_absent()
            outcome_counts = load_database(
                bars, self.database, self.workspace, date_str
            )
            report_database_load(self.workspace, date_str, rows_read, **outcome_counts)
            self.database.refresh_statistics()
        return table.read()


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
    start_date: date = HISTORY_START,
    database_url: str | None = None,
    database_user: str | None = None,
    database_table: str = TABLE,
    database_properties: dict[str, str] | None = None,
    vendor: Vendor | None = None,
) -> DataFrame:
    """Run or resume the nightly pipeline and return the serving table.

    If `vendor` is given, the inputs are first pulled into `data_dir`. If `database_url` is given, the bars are also
    loaded into that database.
    """
    workspace = Workspace(spark, output, "full_refresh")
    if vendor:
        pull_inputs(spark, vendor, data_dir, run_date, start_date)
    database = None
    if database_url:
        database = BarDatabase(
            spark,
            database_url,
            database_table,
            login(database_user, database_properties),
        )
    stages = list(
        NightlyRun(data_dir, workspace, run_date, start_date, database).stages()
    )
    workspace.report(
        f"refresh_{format_yyyymmdd(run_date)}",
        **{stage.name: stage.action for stage in stages},
    )
    return stages[-1].output
