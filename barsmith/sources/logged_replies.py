"""Reply source backed by a vendor call log, for replaying a past pull without calling the vendor."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.operators.joins import join_lookup
from barsmith.operators.latest import get_latest_per_key
from barsmith.sources.replies import HISTORY_ENDPOINT, with_payload
from barsmith.sources.requests import (
    CALLS_SCHEMA,
    FEED_KEY,
    PAGE_LIMIT,
    REQUESTS_SCHEMA,
    as_requests,
)
from barsmith.workspace import materialize

_REPLY_COLUMNS = ("call_id", "called_at", "elapsed_ms", "error_text", "body")


def extract_initial_requests(call_log: DataFrame) -> DataFrame:
    """Return each logged feed's initial requests: one per code for history feeds, otherwise the first page."""
    is_history = F.col("endpoint") == HISTORY_ENDPOINT
    history_codes = (
        call_log.filter(is_history & F.isnotnull("ts_code"))
        .select(*FEED_KEY, "ts_code")
        .distinct()
    )
    limit = F.when(F.max("page_limit") > 0, F.max("page_limit")).otherwise(PAGE_LIMIT)
    paginated_feeds = (
        call_log.filter(~is_history)
        .groupBy(*FEED_KEY)
        .agg(limit.alias("page_limit"), limit.alias("page_step"))
    )
    return as_requests(history_codes).union(
        as_requests(paginated_feeds.withColumn("page_offset", F.lit(0)))
    )


@dataclass(frozen=True)
class LoggedReplies:
    """Replays each request's latest logged reply, or the first if `earliest` is set. Unlogged requests fail.

    Supports history requests and one pagination sequence per paginated feed.
    """

    log: DataFrame
    earliest: bool = False

    def call(self, requests: DataFrame) -> DataFrame:
        history_calls = self._answered(
            requests.filter(F.isnull("page_offset")), "ts_code"
        )
        page_calls = self._walked(requests.filter(F.isnotnull("page_offset")))
        return history_calls.select(*CALLS_SCHEMA.names).union(
            page_calls.select(*CALLS_SCHEMA.names)
        )

    def _replies(self, key_column: str) -> DataFrame:
        sort_key = (
            -F.col("call_id").cast("decimal(20)") if self.earliest else F.col("call_id")
        ).alias("preference")
        replies = self.log.filter(F.isnotnull(key_column)).select(
            *FEED_KEY, key_column, *_REPLY_COLUMNS, sort_key
        )
        return get_latest_per_key(
            replies, [*FEED_KEY, key_column], ["preference"]
        ).drop("preference")

    def _answered(self, requests: DataFrame, key_column: str) -> DataFrame:
        return requests.join(self._replies(key_column), [*FEED_KEY, key_column], "left")

    def _walked(self, initial_requests: DataFrame) -> DataFrame:
        """Replay pagination from each initial request, up to and including the first empty, failed or missing page."""
        page_key = [*FEED_KEY, "page_offset"]
        start_offsets = initial_requests.withColumnRenamed("page_offset", "start")
        logged_replies = join_lookup(
            self._replies("page_offset"),
            start_offsets,
            FEED_KEY,
            spread_by="page_offset",
        )
        aligned_replies = logged_replies.filter(
            "page_offset >= start AND (page_offset - start) % page_step = 0"
        )
        pages = materialize(with_payload(aligned_replies, keep_body=True))
        next_pages = pages.filter("item_count > 0").withColumn(
            "page_offset", F.expr("page_offset + page_step")
        )
        expected_pages = initial_requests.union(
            next_pages.select(*REQUESTS_SCHEMA.names)
        )
        expected_pages = expected_pages.join(
            pages.select(*page_key, *_REPLY_COLUMNS, "item_count"), page_key, "left"
        )
        end_offsets = (
            expected_pages.filter(F.zeroifnull("item_count") == 0)
            .groupBy(*FEED_KEY)
            .agg(F.min("page_offset").alias("end"))
        )
        return join_lookup(
            expected_pages, end_offsets, FEED_KEY, spread_by="page_offset"
        ).filter("page_offset <= end")
