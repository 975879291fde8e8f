"""Tests for the audit jobs, using small inputs with hand-computed results."""

import math
from datetime import date, datetime

from barsmith.audits.coverage import dataset_counts, trading_halts
from barsmith.audits.master import feed_conflicts, screen_audit
from barsmith.audits.quotes import quote_quality_audit, quote_revisions
from barsmith.audits.store import (
    bar_reconciliation,
    key_violations,
    restated_prices,
    store_coverage,
)
from barsmith.audits.vendor import refetch_plan, vendor_call_health
from barsmith.schemas import MEASURES
from tests.tables import make_quote, collect_sorted_rows, make_snapshot

THURSDAY, FRIDAY, MONDAY, TUESDAY = (date(2012, 3, day) for day in (1, 2, 5, 6))


def make_bar(ts_code: str, trade_date: date, cycle: str = "daily", **columns) -> dict:
    return {
        "ts_code": ts_code,
        "trade_date": trade_date,
        "cycle": cycle,
        **dict.fromkeys(MEASURES, 10.0),
        **columns,
    }


def test_revisions_count_reverted_values_but_not_duplicates(spark, tables):
    closes = {1: 10.0, 2: None, 3: math.nan, 4: 10.0, 5: 10.0}
    quotes = [
        make_quote(n, "A", "20120301", close=close, pulled_at=datetime(2012, 3, n))
        for n, close in closes.items()
    ]
    quotes += [
        quotes[1],
        make_quote(6, "B", "20120301"),
        make_quote(7, "B", "20120301"),
    ]
    assert collect_sorted_rows(quote_revisions(spark, tables(daily_quotes=quotes))) == [
        ("A", THURSDAY, 5, 2, 10, 10, 3)
    ]


def test_reports_all_key_violations(spark, tables):
    lines = [
        ("one", "A", "2012-03-01", "daily"),
        ("one", "A", "2012-03-01", "daily"),
        ("two", "A", "2012-03-01", "daily"),
        ("one", "", "2012-02-30", None),
        ("one", "x" * 11, None, "y" * 11),
        ("one", "股" * 10, "2012-03-01", "Daily"),
    ]
    columns = ("file_name", "ts_code", "trade_date", "cycle")
    rows = [
        dict(zip(columns, line), line_id=line_id) for line_id, line in enumerate(lines)
    ]
    assert collect_sorted_rows(
        key_violations(spark, tables(bar_files=rows)), "line_id", "rule"
    ) == [
        (0, "duplicate_key"),
        (1, "duplicate_key"),
        (3, "code_missing"),
        (3, "cycle_missing"),
        (3, "date_invalid"),
        (4, "code_too_long"),
        (4, "cycle_too_long"),
        (4, "date_missing"),
    ]


def test_quality_audit_validates_only_latest_quote_versions(spark, tables):
    invalid_values = [
        {"vol": None},
        {"low": 0},
        {"high": 9},
        {"amount": -1},
        {"change": 0.006},
        {"pct_chg": 0.02},
        {"vol": -1},
    ]
    quotes = [
        make_quote(n, str(n), "20120301", **{"change": 0, "pct_chg": 0, **overrides})
        for n, overrides in enumerate(invalid_values)
    ]
    quotes.append(make_quote(7, "6", "20120301", change=0.005, pct_chg=0.005))
    assert collect_sorted_rows(
        quote_quality_audit(spark, tables(daily_quotes=quotes)), "row_id", "rule"
    ) == list(
        enumerate(
            [
                "missing",
                "price_not_positive",
                "range",
                "negative_volume",
                "change_mismatch",
                "pct_mismatch",
            ]
        )
    )


def test_trading_halts_span_weekends_without_counting_them(spark, tables):
    days_by_code = {"A": [1, 2, 5, 6], "B": [1, 6], "C": [2, 15]}
    quotes = [
        make_quote(0, code, f"201203{day:02d}")
        for code in days_by_code
        for day in days_by_code[code]
    ]
    assert collect_sorted_rows(trading_halts(spark, tables(daily_quotes=quotes))) == [
        ("B", FRIDAY, MONDAY, 2, TUESDAY),
        ("C", MONDAY, TUESDAY, 2, None),
    ]


def test_screen_audit_reports_first_failed_screen(spark, tables):
    snapshots = [
        make_snapshot(1, "688", area=None),
        make_snapshot(2, "601", area="", name="ST"),
        make_snapshot(3, "602", name=None),
    ]
    snapshots += [
        make_snapshot(4, "603", name="*ST"),
        make_snapshot(5, "604", name="st"),
        make_snapshot(6, "604", "0", name="ST"),
    ]
    listings = [{"row_id": 1, "ts_code": "600"}, {"row_id": 2, "ts_code": "604"}]
    data_dir = tables(fundamentals=snapshots, listings=listings)
    assert collect_sorted_rows(screen_audit(spark, data_dir)) == [
        ("600", 1, "no_fundamentals"),
        ("601", 1, "no_area"),
        ("602", 1, "no_name"),
        ("603", 1, "flagged"),
        ("604", 2, "kept"),
        ("688", 1, "board"),
    ]
    assert collect_sorted_rows(dataset_counts(spark, data_dir)) == [
        ("fundamentals", 6, 5),
        ("listings", 2, 2),
    ]


def test_feed_conflicts_compare_raw_strings(spark, tables):
    listing = {
        "row_id": 1,
        "ts_code": "600",
        "name": "Alpha ",
        "area": "",
        "industry": "Steel",
    }
    assert collect_sorted_rows(
        feed_conflicts(
            spark, tables(fundamentals=[make_snapshot(1, "600")], listings=[listing])
        )
    ) == [
        ("600", "area", "North", None, "only_fundamentals"),
        ("600", "industry", None, "Steel", "only_listings"),
        ("600", "name", "Alpha", "Alpha ", "different"),
    ]


def test_period_bars_are_reconciled_against_stored_daily_bars(spark, tables):
    first_period_values = {"pre_close": 0, "pct_chg": 0}
    stored_bars = [
        make_bar("A", THURSDAY),
        make_bar("A", FRIDAY, "weekly", high=10.004, **first_period_values),
        make_bar("A", date(2012, 3, 9), "weekly"),
    ]
    stored_bars += [
        make_bar(
            "A", date(2012, 3, 31), "monthly", close=9, vol=None, **first_period_values
        )
    ]
    stored_bars += [
        make_bar("A", date(2012, 3, 31), "quarterly", **first_period_values)
    ]
    assert collect_sorted_rows(
        bar_reconciliation(spark, tables(bar_store=stored_bars)).drop(
            "ts_code", "trade_date"
        )
    ) == [
        ("monthly", "differs", "close,vol", 9, 10),
        ("weekly", "orphan", None, 10, None),
        ("yearly", "missing", None, None, 10),
    ]


def test_store_coverage_reports_first_failed_check_per_code(spark, tables):
    codes = ["601", "602", "603", "604"]
    data_dir = tables(
        fundamentals=[make_snapshot(n, code) for n, code in enumerate(codes)],
        daily_quotes=[
            make_quote(0, code, day)
            for code in codes
            for day in ("20120301", "20120302")
        ],
        bar_store=[
            make_bar("602", THURSDAY),
            make_bar("604", THURSDAY),
            *(make_bar(code, FRIDAY) for code in ("600", "603", "604")),
        ],
    )
    coverage_df = store_coverage(spark, data_dir)
    assert collect_sorted_rows(
        coverage_df, "ts_code", "status", "stored_days", "missing_days", "first_missing"
    ) == [
        ("600", "left_universe", 1, 0, None),
        ("601", "never_loaded", 0, 2, THURSDAY),
        ("602", "behind", 1, 1, FRIDAY),
        ("603", "holes", 1, 1, THURSDAY),
        ("604", "current", 2, 0, None),
    ]


def test_restated_prices_ignore_rounding_differences(spark, tables):
    quotes = [
        make_quote(1, "A", "20120301", 5.0),
        make_quote(2, "A", "20120302", 10.004),
        make_quote(3, "A", "20120305", 1.0),
    ]
    data_dir = tables(
        daily_quotes=quotes, bar_store=[make_bar("A", THURSDAY), make_bar("A", FRIDAY)]
    )
    assert collect_sorted_rows(restated_prices(spark, data_dir)) == [
        ("A", 2, 1, THURSDAY, THURSDAY, 0.5, 0.5)
    ]


def test_reports_pending_refetches_and_call_health_per_pull(spark, tables):
    valid_body = '{"fields": ["a"], "items": [["x"]]}'
    paginated_call = {"pull_id": 2, "endpoint": "ipos", "page_limit": 5}
    calls = [
        {"ts_code": "A", "error_text": "reset"},
        {"ts_code": "A"},
        {"ts_code": "B", "body": "{"},
    ]
    calls += [
        {**paginated_call, "page_offset": 0},
        {**paginated_call, "page_offset": 10},
    ]
    defaults = {"pull_id": 1, "endpoint": "daily", "body": valid_body}
    timestamps = [datetime(2012, 3, 1, 17, n // 2, n) for n in range(5)]
    call_log = [
        dict(defaults | call, call_id=n, called_at=timestamps[n], elapsed_ms=10 * n)
        for n, call in enumerate(calls)
    ]
    data_dir = tables(vendor_replies=call_log)
    assert collect_sorted_rows(
        refetch_plan(spark, data_dir), "pull_id", "ts_code", "page_offset"
    ) == [(1, "B", None), (2, None, 5)]
    health_columns = [
        "pull_id",
        "call_count",
        "failure_count",
        "mean_ms",
        "slowest_ms",
        "peak_calls_per_minute",
        "ended_at",
    ]
    assert collect_sorted_rows(
        vendor_call_health(spark, data_dir), *health_columns
    ) == [(1, 3, 1, 10, 20, 2, timestamps[2]), (2, 2, 0, 35, 40, 1, timestamps[4])]
