"""Parse a vendor call log into rows. The log can be read from storage or produced by `barsmith.sources.vendor`.

A reply's body is JSON of the form {"fields": [names], "items": [[values], ...]}, with the fields in any order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.dates import compact_date
from barsmith.functions.numbers import decimal_number
from barsmith.operators.evaluation import with_columns_no_pushdown
from barsmith.operators.joins import join_lookup
from barsmith.operators.latest import get_latest_per_key
from barsmith.schemas import MEASURES

HISTORY_ENDPOINT = "daily"

_PAGE_KEY = ("pull_id", "page_offset")
_ENVELOPE_SCHEMA = (
    "ARRAY<STRUCT<fields: ARRAY<STRING>, items: ARRAY<STRING>, seal: STRING>>"
)


def with_payload(replies: DataFrame, keep_body: bool = False) -> DataFrame:
    """Parse `body` into `fields`, `items` and `item_count`, which are null for failed calls and malformed bodies."""
    # Spark's JSON parser ignores anything after the first value. To detect trailing content, wrap the body in an array
    # followed by a sentinel element, which is reached only if the body is a single JSON value. The sentinel holds the
    # body's checksum, so the body itself cannot contain it.
    body = F.when(F.isnull("error_text"), F.col("body"))
    checksum = F.hex(F.xxhash64("body"))
    wrapped_body = F.concat(
        F.lit("["), body, F.lit(',{"seal":"'), checksum, F.lit('"}]')
    )
    parsed = F.from_json(wrapped_body, _ENVELOPE_SCHEMA, {"allowSingleQuotes": "false"})
    fields = F.get("parsed", 0)["fields"]
    items = F.get("parsed", 0)["items"]
    is_valid = (
        (F.get("parsed", 1)["seal"] == checksum)
        & fields.isNotNull()
        & items.isNotNull()
    )
    payload = {"fields": fields, "items": items, "item_count": F.size(items)}
    df = with_columns_no_pushdown(replies, {"parsed": parsed})
    df = df.withColumns(
        {name: F.when(is_valid, value) for name, value in payload.items()}
    ).drop("parsed")
    return df if keep_body else df.drop("body")


def explode_items(
    payloads: DataFrame, keep_columns: Sequence[str], field_names: Sequence[str]
) -> DataFrame:
    """Return one row per item, with `keep_columns`, a zero-based `item_no` and each of `field_names` as a string."""
    positions = [
        F.nullif(F.array_position("fields", name), F.lit(0)).cast("int").alias(name)
        for name in field_names
    ]
    with_positions = payloads.select(
        *keep_columns, F.struct(*positions).alias("places"), "items"
    )
    items = with_positions.select(
        *keep_columns, "places", F.posexplode("items").alias("item_no", "item")
    )
    values = [
        F.try_element_at("values", F.col("places")[name]).alias(name)
        for name in field_names
    ]
    return items.withColumn("values", F.from_json("item", "ARRAY<STRING>")).select(
        *keep_columns, "item_no", *values
    )


def get_latest_history_replies(replies: DataFrame) -> DataFrame:
    """Return the latest call for each pull and requested code, with its `outcome` and the code's `call_count`."""
    calls = replies.filter(
        (F.col("endpoint") == HISTORY_ENDPOINT) & F.isnotnull("ts_code")
    )
    latest_calls = get_latest_per_key(
        calls, ["pull_id", "ts_code"], ["call_id"], F.count("*").alias("call_count")
    )
    item_count = F.col("item_count")
    outcome = (
        F.when(item_count > 0, "succeeded")
        .when(item_count == 0, "empty")
        .otherwise("errored")
    )
    return with_payload(latest_calls).withColumn("outcome", outcome)


def fetched_history(history_replies: DataFrame) -> DataFrame:
    """Extract typed quotes from `get_latest_history_replies` output, using the requested code, not the returned one."""
    quotes = explode_items(
        history_replies, ["pull_id", "ts_code"], ["trade_date", *MEASURES]
    )
    measures = {name: decimal_number(F.col(name)) for name in MEASURES}
    return quotes.withColumns({"trade_date": compact_date("trade_date"), **measures})


def get_usable_pages(replies: DataFrame, endpoint: str) -> DataFrame:
    """Return the latest valid reply for each page of each pull, with the `step` between page offsets.

    The step is the pull's maximum page limit, even after a short page. Offsets not aligned to it are dropped.
    """
    calls = replies.filter((F.col("endpoint") == endpoint) & (F.col("page_limit") > 0))
    valid_replies = with_payload(calls).filter(F.isnotnull("item_count"))
    steps = valid_replies.groupBy("pull_id").agg(F.max("page_limit").alias("step"))
    with_step = join_lookup(valid_replies, steps, ["pull_id"], spread_by="call_id")
    pages = get_latest_per_key(
        with_step.filter("page_offset >= 0 AND page_offset % step = 0"),
        _PAGE_KEY,
        ["call_id"],
    )
    return pages.select(*_PAGE_KEY, "step", "fields", "items", "item_count")


def find_pull_end_offsets(pages: DataFrame, pulls: DataFrame) -> DataFrame:
    """Return each pull's `end_offset` and a `complete` flag, true if that page is empty rather than missing.

    The first page is expected, as is each page after a non-empty one. The pull ends at the lowest expected offset
    with no items, which two aggregations find without iterating over the pages in order.
    """
    offset = F.col("page_offset")
    next_pages = pages.filter("item_count > 0").select(
        "pull_id", (offset + F.col("step")).alias("page_offset")
    )
    expected_pages = next_pages.union(pulls.select("pull_id", F.lit(0)))
    all_pages = pages.select(*_PAGE_KEY, "item_count").unionByName(
        expected_pages, allowMissingColumns=True
    )
    page_sizes = all_pages.groupBy(*_PAGE_KEY).agg(
        F.max("item_count").alias("item_count")
    )
    return (
        page_sizes.filter(F.zeroifnull("item_count") == 0)
        .groupBy("pull_id")
        .agg(
            F.min(offset).alias("end_offset"),
            F.min_by(F.isnotnull("item_count"), offset).alias("complete"),
        )
    )


def extract_page_items(
    pages: DataFrame, end_offsets: DataFrame, field_names: Sequence[str]
) -> DataFrame:
    """Return the items of the pages before each pull's end offset, with their values as strings."""
    pages_in_range = join_lookup(
        pages, end_offsets, ["pull_id"], spread_by="page_offset"
    ).filter("page_offset < end_offset")
    return explode_items(pages_in_range, [*_PAGE_KEY, "complete"], field_names).select(
        *_PAGE_KEY, "item_no", *field_names, "complete"
    )
