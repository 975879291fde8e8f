"""Landing zone that persists a pull's vendor calls, so a restarted pull makes only the outstanding ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from barsmith.operators.joins import join_lookup
from barsmith.operators.latest import get_latest_per_key
from barsmith.schemas import layout
from barsmith.sources.folders import Folder
from barsmith.sources.replies import with_payload
from barsmith.sources.requests import (
    CALLS_SCHEMA,
    FEED_KEY,
    REQUESTS_SCHEMA,
    ReplySource,
)

_LANDING_SCHEMA = layout(CALLS_SCHEMA, item_count=IntegerType(), attempt=IntegerType())
_COMPLETE = "_COMPLETE"


class LandingZone:
    """Stores calls in one folder per attempt. A completion marker commits the attempt, which is then immutable."""

    def __init__(self, root: Folder):
        self.root = root
        self.spark = root.spark

    def pull(self, source: ReplySource, requests: DataFrame) -> int:
        """Run the next attempt for the feeds in `requests` and return the attempt number.

        A history feed is retried in full until it returns at least one item. Other feeds resume from their failed
        calls. Retry state is derived entirely from the stored calls.
        """
        attempt = len(self._attempts()) + 1
        if attempt > 1:
            request_status = join_lookup(
                requests, self.progress(), FEED_KEY, spread_by="ts_code", how="left"
            )
            to_restart = request_status.filter(
                "finished IS NULL OR (ts_code IS NOT NULL AND NOT finished)"
            )
            failed_calls = self.last_calls().filter(
                "ts_code IS NULL AND item_count IS NULL"
            )
            to_resume = failed_calls.join(
                requests.select(*FEED_KEY).distinct(), FEED_KEY
            )
            requests = to_restart.select(*REQUESTS_SCHEMA.names).union(
                to_resume.select(*REQUESTS_SCHEMA.names)
            )
        calls = with_payload(source.call(requests), keep_body=True).withColumn(
            "attempt", F.lit(attempt)
        )
        folder = self.root / f"attempt_{attempt}"
        calls.select(*_LANDING_SCHEMA.names).write.parquet(
            folder.path, mode="overwrite"
        )
        folder.write_text(_COMPLETE)
        return attempt

    def calls(self) -> DataFrame:
        """Return all stored calls with their `attempt` and `item_count` (null for failed calls)."""
        paths = [(self.root / name).path for name in self._attempts()]
        return (
            self.spark.read.schema(_LANDING_SCHEMA).parquet(*paths)
            if paths
            else self.spark.createDataFrame([], _LANDING_SCHEMA)
        )

    def last_calls(self) -> DataFrame:
        """Return the latest call for each request."""
        return get_latest_per_key(
            self.calls(), [*FEED_KEY, "ts_code", "page_offset"], ["attempt"]
        )

    def progress(self) -> DataFrame:
        """Return `rows_landed` and a `finished` flag for each feed that has been called."""
        rows_landed = F.zeroifnull(F.sum("item_count"))
        is_finished = F.when(F.count("ts_code") > 0, rows_landed > 0).otherwise(
            F.every(F.isnotnull("item_count"))
        )
        return (
            self.last_calls()
            .groupBy(*FEED_KEY)
            .agg(rows_landed.alias("rows_landed"), is_finished.alias("finished"))
        )

    def _attempts(self) -> list[str]:
        return [name for name in self.root.names() if (self.root / name).has(_COMPLETE)]
