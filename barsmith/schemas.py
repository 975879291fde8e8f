"""Explicit schemas for the input tables and bars. The library never uses schema inference."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
NUMBER = DoubleType()
COUNT = LongType()
DATE = DateType()
WALL_CLOCK = TimestampNTZType()

PRICE_COLUMNS = ("open", "high", "low", "close")
MEASURES = (*PRICE_COLUMNS, "pre_close", "change", "pct_chg", "vol", "amount")
DAY_KEY = ("ts_code", "trade_date")
BAR_KEY = (*DAY_KEY, "cycle")


def layout(
    base_fields: Iterable[StructField] = (), /, **columns: DataType
) -> StructType:
    """Build a schema from `base_fields` followed by `columns` as nullable fields, in the order given."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


_MEASURE_TYPES = dict.fromkeys(MEASURES, NUMBER)

DAILY_SCHEMA = layout(ts_code=TEXT, trade_date=DATE, **_MEASURE_TYPES)
BARS_SCHEMA = layout(DAILY_SCHEMA, cycle=TEXT)
SERVED_BARS_SCHEMA = layout(ts_code=TEXT, trade_date=DATE, cycle=TEXT, **_MEASURE_TYPES)

# Raw input schemas: dates are unparsed strings, and `row_id` or `line_id` gives the ingestion order.
TABLE_SCHEMAS = {
    "daily_quotes": layout(
        row_id=COUNT,
        ts_code=TEXT,
        trade_date=TEXT,
        **_MEASURE_TYPES,
        pulled_at=WALL_CLOCK,
    ),
    "fundamentals": layout(
        row_id=COUNT,
        trade_date=TEXT,
        ts_code=TEXT,
        industry=TEXT,
        area=TEXT,
        pe=NUMBER,
        float_share=NUMBER,
        total_share=NUMBER,
        total_assets=NUMBER,
        liquid_assets=NUMBER,
        fixed_assets=NUMBER,
        reserved=NUMBER,
        eps=NUMBER,
        bvps=NUMBER,
        pb=NUMBER,
        list_date=TEXT,
        undp=NUMBER,
        per_undp=NUMBER,
        rev_yoy=NUMBER,
        profit_yoy=NUMBER,
        gpr=NUMBER,
        npr=NUMBER,
        holder_num=COUNT,
        name=TEXT,
    ),
    "listings": layout(
        row_id=COUNT,
        ts_code=TEXT,
        symbol=TEXT,
        name=TEXT,
        area=TEXT,
        industry=TEXT,
        market=TEXT,
        list_date=TEXT,
        act_name=TEXT,
        act_ent_type=TEXT,
        fullname=TEXT,
        enname=TEXT,
        exchange=TEXT,
        is_hs=TEXT,
    ),
    "company_profiles": layout(
        row_id=COUNT,
        ts_code=TEXT,
        chairman=TEXT,
        manager=TEXT,
        reg_capital=NUMBER,
        province=TEXT,
        city=TEXT,
        website=TEXT,
        email=TEXT,
        business_scope=TEXT,
        employees=COUNT,
        introduction=TEXT,
        setup_date=TEXT,
        main_business=TEXT,
    ),
    "name_changes": layout(
        row_id=COUNT,
        ts_code=TEXT,
        name=TEXT,
        start_date=TEXT,
        end_date=TEXT,
        ann_date=TEXT,
        change_reason=TEXT,
    ),
    "ipos": layout(
        row_id=COUNT,
        ts_code=TEXT,
        name=TEXT,
        ipo_date=TEXT,
        issue_date=TEXT,
        amount=NUMBER,
        price=NUMBER,
        pe=NUMBER,
    ),
    "bar_store": SERVED_BARS_SCHEMA,
    "bar_files": layout(
        line_id=COUNT,
        file_name=TEXT,
        ts_code=TEXT,
        trade_date=TEXT,
        **_MEASURE_TYPES,
        cycle=TEXT,
    ),
    "history_lines": layout(line_id=COUNT, file_name=TEXT, line_text=TEXT),
    "vendor_replies": layout(
        call_id=COUNT,
        pull_id=COUNT,
        endpoint=TEXT,
        ts_code=TEXT,
        page_offset=COUNT,
        page_limit=COUNT,
        called_at=WALL_CLOCK,
        elapsed_ms=COUNT,
        error_text=TEXT,
        body=TEXT,
    ),
}
