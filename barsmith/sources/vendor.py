"""Client for calling a live data vendor from the executors.

Each public method returns a call log with the `vendor_replies` columns, which `barsmith.sources.replies` parses into
rows. Every Spark action on a log repeats the calls, so write it once and work from the stored copy.
"""

import itertools
import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date, datetime

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from barsmith.sources.requests import (
    CALLS_SCHEMA,
    PAGE_LIMIT,
    build_history_requests,
    build_page_requests,
)


@dataclass(frozen=True)
class Vendor:
    """Rate-limited vendor API client.

    `request(endpoint, **parameters)` must be picklable and return a pandas DataFrame, or None if there are no rows.
    At most `concurrent` tasks call it, and each sleeps for `pause_seconds` after every call.
    """

    request: Callable[..., pd.DataFrame | None]
    concurrent: int = 5
    pause_seconds: float = 0.4
    page_limit: int = PAGE_LIMIT

    def call(self, requests: DataFrame) -> DataFrame:
        """Execute `requests` and return the call log. Failed calls are logged and not retried."""

        def execute_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for request in itertools.chain.from_iterable(
                batch.to_pylist() for batch in batches
            ):
                yield from (
                    pa.RecordBatch.from_pylist([call], to_arrow_schema(CALLS_SCHEMA))
                    for call in self._calls(request)
                )

        call_log = requests.repartition(
            self.concurrent, "endpoint", "ts_code", "page_offset"
        ).mapInArrow(execute_requests, CALLS_SCHEMA)
        index_in_partition = F.monotonically_increasing_id() % (1 << 33)
        return call_log.withColumn(
            "call_id", index_in_partition * self.concurrent + F.spark_partition_id()
        )

    def call_per_code(
        self, codes: DataFrame, start_date: date, end_date: date, pull_id: int
    ) -> DataFrame:
        """Fetch the daily history of each code."""
        return self.call(build_history_requests(codes, start_date, end_date, pull_id))

    def call_pages(
        self, spark: SparkSession, endpoint: str, pull_id: int, **parameters
    ) -> DataFrame:
        """Fetch an endpoint's pages using `concurrent` parallel pagination sequences."""
        return self.call(
            build_page_requests(
                spark, endpoint, pull_id, self.page_limit, self.concurrent, **parameters
            )
        )

    def _calls(self, request: dict) -> Iterator[dict]:
        endpoint = request["endpoint"]
        parameters = json.loads(request["parameters"] or "{}")
        if request["ts_code"] is not None:
            parameters["ts_code"] = request["ts_code"]
        if request["page_offset"] is None:
            yield request | _attempt_call(self._ask, endpoint, **parameters).logged()
            return
        for offset in itertools.count(request["page_offset"], request["page_step"]):
            call = _attempt_call(self._ask_for_page, endpoint, offset, **parameters)
            yield request | call.logged() | {"page_offset": offset}
            if call.rows is None or call.rows.empty:
                return

    def _ask(self, endpoint: str, **parameters) -> pd.DataFrame:
        try:
            rows = self.request(endpoint, **parameters)
        finally:
            time.sleep(self.pause_seconds)
        return pd.DataFrame() if rows is None else rows

    def _ask_for_page(self, endpoint: str, offset: int, **parameters) -> pd.DataFrame:
        """Fetch one full page, making follow-up requests because the vendor may cap replies below the page limit."""
        page = chunk = self._ask(
            endpoint, offset=offset, limit=self.page_limit, **parameters
        )
        while not chunk.empty and len(page) < self.page_limit:
            chunk = self._ask(
                endpoint,
                offset=offset + len(page),
                limit=self.page_limit - len(page),
                **parameters,
            )
            page = page if chunk.empty else pd.concat([page, chunk])
        return page


@dataclass(frozen=True)
class _Call:
    called_at: datetime
    elapsed_ms: int
    rows: pd.DataFrame | None
    error_text: str | None

    def logged(self) -> dict:
        body = None
        if self.rows is not None:
            items = (
                self.rows.astype(object)
                .where(self.rows.notna(), None)
                .to_numpy()
                .tolist()
            )
            body = json.dumps(
                {"fields": list(self.rows.columns), "items": items},
                ensure_ascii=False,
                default=str,
            )
        return {
            "called_at": self.called_at,
            "elapsed_ms": self.elapsed_ms,
            "error_text": self.error_text,
            "body": body,
        }


def _attempt_call(
    request_fn: Callable[..., pd.DataFrame], *arguments, **parameters
) -> _Call:
    called_at = datetime.now()
    start_time = time.monotonic()
    try:
        rows, error_text = request_fn(*arguments, **parameters), None
    except Exception as error:
        rows, error_text = None, f"{type(error).__name__}: {error}"
    return _Call(
        called_at, int(1000 * (time.monotonic() - start_time)), rows, error_text
    )
