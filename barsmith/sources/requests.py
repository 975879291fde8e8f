"""Vendor requests as DataFrame rows, so the same code can run against a live vendor or a log of its replies.

A request with a `ts_code` fetches that code's history. One with a `page_offset` starts a pagination sequence, which
advances by `page_step` until a page is empty or fails. Any other request is a single call. A feed is identified by
`pull_id` and `endpoint`.
"""

import json
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.dates import format_yyyymmdd
from barsmith.schemas import COUNT, TABLE_SCHEMAS, TEXT, layout
from barsmith.sources.replies import HISTORY_ENDPOINT

PAGE_LIMIT = 5000

FEED_KEY = ["pull_id", "endpoint"]
REQUESTS_SCHEMA = layout(
    pull_id=COUNT,
    endpoint=TEXT,
    ts_code=TEXT,
    page_offset=COUNT,
    page_limit=COUNT,
    page_step=COUNT,
    parameters=TEXT,
)
# Each call stores its full request so that failed calls can be retried.
CALLS_SCHEMA = layout(TABLE_SCHEMAS["vendor_replies"], page_step=COUNT, parameters=TEXT)


class ReplySource(Protocol):
    def call(self, requests: DataFrame) -> DataFrame:
        """Execute `requests` (in `REQUESTS_SCHEMA`) and return one `CALLS_SCHEMA` row per resulting call."""


def as_requests(df: DataFrame) -> DataFrame:
    """Conform `df` to `REQUESTS_SCHEMA`, filling missing columns with null."""
    return df.withColumns(
        {name: F.lit(None) for name in REQUESTS_SCHEMA.names if name not in df.columns}
    ).to(REQUESTS_SCHEMA)


def build_history_requests(
    codes: DataFrame, start_date: date, end_date: date, pull_id: int
) -> DataFrame:
    date_range_json = json.dumps(
        {
            "start_date": format_yyyymmdd(start_date),
            "end_date": format_yyyymmdd(end_date),
        }
    )
    feed_columns = {
        "pull_id": F.lit(pull_id),
        "endpoint": F.lit(HISTORY_ENDPOINT),
        "parameters": F.lit(date_range_json),
    }
    return as_requests(codes.select("ts_code").distinct().withColumns(feed_columns))


def build_page_requests(
    spark: SparkSession,
    endpoint: str,
    pull_id: int,
    limit: int,
    parallelism: int,
    **parameters
) -> DataFrame:
    """Build one request per parallel pagination sequence. Sequence i fetches pages i, i + `parallelism`, and so on."""
    rows = [
        (
            pull_id,
            endpoint,
            None,
            i * limit,
            limit,
            parallelism * limit,
            json.dumps(parameters),
        )
        for i in range(parallelism)
    ]
    return spark.createDataFrame(rows, REQUESTS_SCHEMA)


def build_single_request(
    spark: SparkSession, endpoint: str, pull_id: int, **parameters
) -> DataFrame:
    return spark.createDataFrame(
        [(pull_id, endpoint, None, None, None, None, json.dumps(parameters))],
        REQUESTS_SCHEMA,
    )
