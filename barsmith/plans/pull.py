"""Resumable vendor feed ingestion. A restart does not repeat calls whose responses are already stored."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.defaults import HISTORY_START
from barsmith.errors import MissingInputError
from barsmith.functions.dates import format_yyyymmdd
from barsmith.functions.numbers import decimal_number
from barsmith.operators.feeds import FEEDS, PAGED_FEEDS
from barsmith.operators.joins import union_all_by_name
from barsmith.operators.master import build_screened_universe
from barsmith.plans.vendor import report_pull_outcomes
from barsmith.schemas import COUNT, NUMBER, TABLE_SCHEMAS
from barsmith.sources import replies
from barsmith.sources.landing import LandingZone
from barsmith.sources.logged_replies import LoggedReplies, extract_initial_requests
from barsmith.sources.requests import (
    FEED_KEY,
    build_history_requests,
    build_page_requests,
    build_single_request,
)
from barsmith.sources.tables import read_table
from barsmith.sources.vendor import Vendor
from barsmith.workspace import Workspace, materialize

_QUOTES_FEED = "daily_quotes"
_ENDPOINTS = {
    feed: replies.HISTORY_ENDPOINT if feed == _QUOTES_FEED else feed for feed in FEEDS
}

# Each run date has its own `row_id` range. The market-wide slice takes the lowest IDs, so that the per-code histories,
# which are fetched later, take precedence.
_IDS_PER_DAY = 1 << 47
_IDS_PER_MARKET_SLICE = 1 << 31


def pull_inputs(
    spark: SparkSession,
    vendor: Vendor,
    data_dir: str,
    run_date: date,
    start_date: date = HISTORY_START,
) -> None:
    """Ingest the nightly run's six input tables into `data_dir`, logging vendor calls in `calls/<run date>`.

    A failed or incomplete feed fails the job, since a partial feed would silently shrink the universe; a failed
    history request for a single code does not. A rerun for the same date requests only the missing data. A quote's
    `row_id` is greater than that of any quote pulled for an earlier run date.
    """
    workspace = Workspace(spark, data_dir, "pull_inputs")
    pull_id = int(format_yyyymmdd(run_date))
    feed_zone, history_zone = (
        LandingZone(workspace / "calls" / format_yyyymmdd(run_date) / name)
        for name in ("feeds", "histories")
    )
    feed_zone.pull(
        vendor,
        union_all_by_name(
            [_build_initial_requests(spark, vendor, feed, pull_id) for feed in FEEDS]
        ),
    )
    if failure := feed_zone.last_calls().filter(F.isnull("item_count")).first():
        raise MissingInputError(
            f"The vendor did not deliver all of {failure.endpoint}: {failure.error_text}"
        )
    for feed in FEEDS:
        if feed != _QUOTES_FEED:
            _save_table(workspace, feed, _read_feed_items(feed_zone, feed))

    codes = build_screened_universe(read_table(spark, data_dir, "fundamentals"))
    history_zone.pull(
        vendor, build_history_requests(codes, start_date, run_date, pull_id)
    )
    quotes = _read_feed_items(feed_zone, _QUOTES_FEED).unionByName(
        _read_history_items(history_zone)
    )
    row_id = F.col("row_id") + (run_date - date(1970, 1, 1)).days * _IDS_PER_DAY
    _save_table(
        workspace,
        _QUOTES_FEED,
        quotes.withColumn("row_id", row_id).withColumnRenamed("called_at", "pulled_at"),
    )
    if totals := report_pull_outcomes(history_zone.last_calls(), workspace).first():
        workspace.report("histories", **totals.asDict())


def vendor_pull_resume(
    spark: SparkSession, data_dir: str, output: str | None = None, attempts: int = 3
) -> DataFrame:
    """Replay a call log's feeds over several attempts, and count the requests that each attempt still needs.

    The first attempt receives each request's earliest logged reply, including failures. Retries receive the latest.
    """
    workspace = Workspace(spark, output, "vendor_pull_resume")
    call_log = read_table(spark, data_dir, "vendor_replies")
    landing = LandingZone(workspace / "calls")
    requests = materialize(extract_initial_requests(call_log))
    attempt_reports = []
    for attempt_index in range(attempts):
        attempt = landing.pull(
            LoggedReplies(call_log, earliest=attempt_index == 0), requests
        )
        call_stats = (
            landing.calls().filter(F.col("attempt") == attempt).groupBy(*FEED_KEY)
        )
        call_stats = call_stats.agg(
            F.count("*").alias("requests"),
            F.count_if(F.isnull("item_count")).alias("failures"),
        )
        feed_stats = (
            call_log.select(*FEED_KEY)
            .distinct()
            .join(call_stats, FEED_KEY, "left")
            .join(landing.progress(), FEED_KEY, "left")
        )
        attempt_reports.append(
            feed_stats.fillna(0)
            .fillna(False)
            .select(F.lit(attempt).alias("attempt"), "*")
        )
    return workspace.save("reports/attempts", union_all_by_name(attempt_reports))


def _build_initial_requests(
    spark: SparkSession, vendor: Vendor, feed: str, pull_id: int
) -> DataFrame:
    if feed in PAGED_FEEDS:
        return build_page_requests(
            spark,
            feed,
            pull_id,
            vendor.page_limit,
            vendor.concurrent,
            fields=_get_vendor_fields(feed),
        )
    return build_single_request(
        spark, _ENDPOINTS[feed], pull_id, fields=_get_vendor_fields(feed)
    )


def _read_feed_items(landing: LandingZone, feed: str) -> DataFrame:
    """Read the items of a completed feed, assigning `row_id` in the vendor's order."""
    calls = landing.calls().filter(
        (F.col("endpoint") == _ENDPOINTS[feed]) & (F.col("item_count") > 0)
    )
    items = replies.explode_items(
        replies.with_payload(calls),
        ["called_at", "page_offset"],
        _get_vendor_fields(feed),
    )
    return items.withColumn(
        "row_id", F.zeroifnull("page_offset") + F.col("item_no")
    ).drop("page_offset")


def _read_history_items(landing: LandingZone) -> DataFrame:
    calls = landing.calls().filter("item_count > 0")
    max_item_count = calls.agg(F.zeroifnull(F.max("item_count"))).first()[0]
    fields = [name for name in _get_vendor_fields(_QUOTES_FEED) if name != "ts_code"]
    items = replies.explode_items(
        replies.with_payload(calls), ["ts_code", "called_at", "call_id"], fields
    )
    row_id = (
        _IDS_PER_MARKET_SLICE + F.col("call_id") * max_item_count + F.col("item_no")
    )
    return items.withColumn("row_id", row_id).drop("call_id")


def _get_vendor_fields(table_name: str) -> list[str]:
    """Return the vendor-supplied columns of an input table."""
    return [
        name
        for name in TABLE_SCHEMAS[table_name].names
        if name not in ("row_id", "pulled_at")
    ]


def _save_table(workspace: Workspace, table_name: str, items: DataFrame) -> None:
    schema = TABLE_SCHEMAS[table_name]
    numeric_fields = [
        schema[name]
        for name in _get_vendor_fields(table_name)
        if schema[name].dataType in (NUMBER, COUNT)
    ]
    numeric_casts = {
        field.name: decimal_number(F.col(field.name)).try_cast(field.dataType)
        for field in numeric_fields
    }
    workspace.save(f"{table_name}.parquet", items.withColumns(numeric_casts).to(schema))
