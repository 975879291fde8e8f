"""The serving table: bars keyed by code, date and cycle."""

import hashlib
import json
import math
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from barsmith.operators.bars import extract_daily_rows, has_all_prices
from barsmith.operators.joins import disable_broadcast, staged_lookup
from barsmith.schemas import BAR_KEY, SERVED_BARS_SCHEMA, layout
from barsmith.sources.folders import Folder
from barsmith.sources.keyed_table import KeyedTable, Partition

# Initial lookback window for a code's last priced day before its changed periods. Covers the longest market holidays.
_LOOKBACK_DAYS = 21


class ServingTable(KeyedTable):
    """Bar table partitioned by trade month and code bucket, so an update rewrites few partitions.

    `extra_columns` declares job-specific columns stored in addition to the twelve standard ones.
    """

    def __init__(self, root: Folder, **extra_columns: DataType):
        super().__init__(
            root,
            layout(SERVED_BARS_SCHEMA, **extra_columns),
            BAR_KEY,
            month_of="trade_date",
            bucket_of="ts_code",
        )

    def codes(self) -> DataFrame:
        return self.read().select("ts_code").distinct()

    def daily_rows(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        return extract_daily_rows(self.read(partitions))

    def partitions_from(self, codes: DataFrame, date_column: str) -> set[Partition]:
        """Return the stored partitions of the codes' buckets, from each bucket's earliest `date_column` month onward."""
        start_partitions = self.partitions_of(
            codes.select("ts_code", F.col(date_column).alias("trade_date"))
        )
        first_month_by_bucket = {
            bucket: month for month, bucket in sorted(start_partitions, reverse=True)
        }
        return {
            (month, bucket)
            for month, bucket in self.partitions()
            if month >= first_month_by_bucket.get(bucket, math.inf)
        }

    def bars_from(self, changes: DataFrame) -> DataFrame:
        """Return the stored bars that `changes` can affect: those on or after each code's first changed day."""
        bars = self.read(self.partitions_from(changes, "changed_from")).join(
            changes, "ts_code"
        )
        return bars.filter("trade_date >= changed_from").select(*self.schema.names)

    def revise(
        self, changes: DataFrame, bars: DataFrame, corrected_days: DataFrame
    ) -> None:
        """Merge in `bars`, replacing the period bars that `changes` can affect and the corrected daily bars.

        `corrected_days` holds a `days` array of corrected dates per code. Unchanged partitions are not rewritten.
        """

        def get_unaffected_bars(stored_bars: DataFrame) -> DataFrame:
            joined = stored_bars.join(corrected_days, "ts_code", "left").join(
                changes, "ts_code", "left"
            )
            is_affected = F.expr(
                "if(cycle = 'daily', array_contains(days, trade_date), trade_date >= changed_from)"
            )
            return joined.filter(~is_affected.eqNullSafe(True)).select(
                *self.schema.names
            )

        self.merge_changed(
            bars,
            self.bars_from(changes).filter("cycle <> 'daily'"),
            get_unaffected_bars,
            withdraw=True,
        )

    @contextmanager
    def days_behind(self, changes: DataFrame) -> Iterator[DataFrame]:
        """Yield the stored daily rows that `recompute_affected_bars` needs for `changes`.

        Nearly every code has a fully priced day just before its changed periods, so about a year of rows is enough.
        The rest (newly listed or long halted) need their full history, which is located by scanning only the key
        columns of their buckets' older partitions.
        """
        lookback_ranges = changes.withColumn(
            "read_from", F.date_sub("periods_from", _LOOKBACK_DAYS)
        )
        partitions_to_read = self.partitions_from(lookback_ranges, "read_from")
        priced_days = (
            disable_broadcast(self.daily_rows(partitions_to_read))
            .filter(has_all_prices())
            .join(lookback_ranges, "ts_code")
        )
        lookback_rows = priced_days.filter(
            "read_from <= trade_date AND trade_date < periods_from"
        )
        anchor_dates = lookback_rows.groupBy("ts_code").agg(
            F.max("trade_date").alias("anchor")
        )
        start_dates = changes.select("ts_code").join(anchor_dates, "ts_code", "left")
        observation = Observation()
        full_scan_buckets = F.collect_set(
            F.when(F.isnull("anchor"), self.partition_columns["bucket"])
        ).alias("buckets")
        with staged_lookup(
            start_dates.observe(observation, full_scan_buckets)
        ) as start_dates:
            full_scan_buckets = set(observation.get["buckets"])
            if older_partitions := {
                (month, bucket)
                for month, bucket in self.partitions() - partitions_to_read
                if bucket in full_scan_buckets
            }:
                partitions_to_read |= self.partitions_of(
                    self.read(older_partitions).join(
                        start_dates.filter("anchor IS NULL"), "ts_code", "semi"
                    )
                )
            days = disable_broadcast(self.daily_rows(partitions_to_read)).join(
                start_dates, "ts_code"
            )
            yield days.filter("anchor IS NULL OR trade_date >= anchor").drop("anchor")

    @property
    def catalog_name(self) -> str:
        """The table's name in the Spark catalog, derived from its location to avoid collisions."""
        return f"bars_{hashlib.sha256(self.root.uri().encode()).hexdigest()[:12]}"

    def rewrite(
        self,
        partitions: Collection[Partition],
        transform: Callable[[DataFrame], DataFrame],
        rebalance: bool = True,
    ) -> None:
        """Rewrite `partitions`, then refresh the catalog's file and partition metadata if the table is registered."""
        super().rewrite(partitions, transform, rebalance)
        if self.spark.catalog.tableExists(self.catalog_name):
            self.spark.catalog.recoverPartitions(self.catalog_name)

    def refresh_statistics(self, columns: Sequence[str] = BAR_KEY) -> int:
        """Register the table in the catalog if needed, recompute its optimizer statistics and return the row count.

        Only the key columns are analyzed by default, since joins and filters use them and the measures account for
        most of the bytes.
        """
        name = self.catalog_name
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({self.schema.toDDL()}, month INT, bucket INT) "
            "USING parquet PARTITIONED BY (month, bucket) LOCATION :location",
            args={"location": self.root.uri()},
        )
        self.spark.catalog.recoverPartitions(name)
        self.spark.sql(
            f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR COLUMNS {', '.join(columns)}"
        )
        (metadata_json,) = self.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()
        return json.loads(metadata_json)["statistics"]["num_rows"]
