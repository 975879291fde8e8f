"""Storage for job outputs, rejected rows, reports and intermediate tables."""

import json
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barsmith.session import is_local_mode
from barsmith.sources.folders import Folder

log = logging.getLogger(__name__)

_SCRATCH_FOLDER_NAME = f"scratch-{uuid.uuid4().hex}"


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that every executor can reach and that outlives any of them: `spark.checkpoint.dir`."""
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path:
        if not is_local_mode(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="barsmith-"))
        path = spark.sparkContext.getCheckpointDir()
    return Folder(spark, path) / "barsmith"


def new_scratch_folder(spark: SparkSession) -> Folder:
    """Return a unique location in the shared folder for this process's temporary data."""
    return get_shared_folder(spark) / _SCRATCH_FOLDER_NAME / uuid.uuid4().hex


def release_scratch(spark: SparkSession) -> None:
    """Delete this process's intermediate tables. Results that were not written out become unreadable."""
    (get_shared_folder(spark) / _SCRATCH_FOLDER_NAME).remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared folder and read them back. This truncates lineage and survives executor loss."""
    return _write_and_reload(rows, new_scratch_folder(rows.sparkSession))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Folder]:
    """Yield a new scratch folder and delete it on exit, so long-running streams do not leak temporary files."""
    folder = new_scratch_folder(spark)
    try:
        yield folder
    finally:
        folder.remove()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the data when the context exits."""
    with scratch(rows.sparkSession) as folder:
        yield _write_and_reload(rows, folder, compression="zstd")


def _write_and_reload(
    rows: DataFrame,
    folder: Folder,
    mode: str = "errorifexists",
    compression: str | None = None,
) -> DataFrame:
    rows.write.parquet(folder.path, mode=mode, compression=compression)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class Workspace:
    """A job's output location. Defaults to a new subfolder of the shared folder if `output` is not set."""

    def __init__(self, spark: SparkSession, output: str | None, job: str):
        self.spark = spark
        self.root = (
            Folder(spark, output)
            if output
            else get_shared_folder(spark) / f"{job}-{uuid.uuid4().hex}"
        )
        log.info("%s writes to %s", job, self.root.path)

    def __truediv__(self, name: str) -> Folder:
        return self.root / name

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the Parquet output `name` with `rows` and read it back."""
        return _write_and_reload(rows, self / name, "overwrite")

    def save_and_count(self, name: str, rows: DataFrame) -> int:
        """Like `save`, but return the row count observed during the write."""
        observation = Observation()
        self.save(name, rows.observe(observation, F.count("*").alias("rows")))
        return observation.get["rows"]

    def publish(self, name: str, write_fn: Callable[[str], None]) -> Folder:
        """Run `write_fn` on a staging folder, then move it to `name`. Archive any previous output in `superseded`."""
        version = uuid.uuid4().hex
        write_fn((self / "incoming" / version).path)
        if self.root.has(name):
            (self / name).move_to(self / "superseded" / version / name)
        (self / "incoming" / version).move_to(self / name)
        return self / name

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append `rows` to the Parquet output `name` and read back the full output."""
        return _write_and_reload(rows, self / name, "append")

    def quarantine(self, name: str, rows: DataFrame) -> int:
        """Save rejected rows unmodified for manual inspection and return their count."""
        return self.save_and_count(f"quarantine/{name}", rows)

    def report(self, name: str, **metrics: Any) -> None:
        """Log job metrics and write them to `reports/<name>.json`."""
        metrics_json = json.dumps(metrics, default=str)
        log.info("%s: %s", name, metrics_json)
        (self / "reports").write_text(f"{name}.json", metrics_json)
