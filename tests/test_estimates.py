"""Tests that approximate aggregates match exact results within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from barsmith.analytics.sketches import (
    QUANTILES,
    approx_active_codes,
    approx_return_quantiles,
)
from barsmith.audits.coverage import approx_heavy_codes
from barsmith.audits.store import table_statistics
from barsmith.schemas import MEASURES
from barsmith.statements import load_statement
from tests.comparison import run_sql_to_pandas
from tests.tables import make_quote

FREQUENCIES = {
    "daily": "D",
    "weekly": "W-FRI",
    "monthly": "M",
    "quarterly": "Q",
    "yearly": "Y",
}


def group_by_period(pdf: pd.DataFrame, cycles) -> dict[tuple, pd.DataFrame]:
    return {
        (cycle, period.end_time.date()): group
        for cycle in cycles
        for period, group in pdf.groupby(
            pdf["trade_date"].dt.to_period(FREQUENCIES[cycle])
        )
    }


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_return_quantiles_are_within_error_bounds(spark, any_market):
    returns_by_period = group_by_period(
        run_sql_to_pandas(any_market, load_statement("daily_returns")),
        ["monthly", "quarterly", "yearly"],
    )
    actual = approx_return_quantiles(spark, any_market).collect()
    assert sorted(row[:2] for row in actual) == sorted(returns_by_period)
    for row in actual:
        returns = returns_by_period[row[:2]]["pct_chg"]
        estimates = [returns.min(), *(row[name] for name in QUANTILES), returns.max()]
        assert row.return_count == len(returns) and estimates == sorted(estimates)
        for name, probability in QUANTILES.items():
            assert (returns < row[name]).sum() <= (probability + 0.005) * len(
                returns
            ) + 1
            assert (returns <= row[name]).sum() >= (probability - 0.005) * len(
                returns
            ) - 1


def test_active_code_counts_are_within_error_bounds(spark, any_market):
    trades_pdf = (
        run_sql_to_pandas(any_market, load_statement("typed_deliveries"))
        .query("vol > 0")
        .dropna(subset="trade_date")
    )
    trades_by_period = group_by_period(trades_pdf, FREQUENCIES)
    first_trade_dates = trades_pdf.groupby("ts_code")["trade_date"].min().dt.date
    actual = approx_active_codes(spark, any_market).collect()
    assert sorted(row[:2] for row in actual) == sorted(trades_by_period)
    for row in actual:
        assert row.day_count == trades_by_period[row[:2]]["trade_date"].nunique()
        assert row.active_codes == approx_count(
            trades_by_period[row[:2]]["ts_code"].nunique()
        )
        assert row.codes_to_date == approx_count(
            (first_trade_dates <= row.period_end).sum()
        )


def assert_heavy_hitters(spark, data_dir):
    counts = run_sql_to_pandas(
        data_dir, "SELECT last_day(pulled_at) AS month_end, ts_code FROM daily_quotes"
    ).value_counts()
    totals = counts.groupby("month_end").transform("sum")
    actual = {
        (pd.Timestamp(row.month_end), row.ts_code): row
        for row in approx_heavy_codes(spark, data_dir).collect()
    }
    assert (
        set(counts[counts > 0.02 * totals].index)
        <= set(actual)
        <= set(counts[counts >= 0.015 * totals].index)
    )
    assert actual
    for key, row in actual.items():
        assert (
            row.month_rows == totals[key]
            and abs(row.row_estimate - counts[key]) <= 0.005 * totals[key]
        )


def test_heavy_hitters_are_within_error_bounds(spark, any_market):
    assert_heavy_hitters(spark, any_market)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tables):
    codes = np.random.default_rng(3).permutation(
        ["above"] * 2010 + ["below"] * 1490 + list(map(str, range(96_500)))
    )
    assert_heavy_hitters(
        spark,
        tables(
            daily_quotes=[
                make_quote(row_id, code, None) for row_id, code in enumerate(codes)
            ]
        ),
    )


def test_table_statistics_match_pandas(spark, any_market, output):
    bars_pdf = run_sql_to_pandas(any_market, "FROM bar_store").replace(
        [np.inf, -np.inf], np.nan
    )
    table_statistics(spark, any_market, output)
    actual = spark.read.parquet(f"{output}/statistics").collect()
    assert len(actual) == 11 * bars_pdf["cycle"].nunique()
    for row in actual:
        values = bars_pdf.loc[bars_pdf["cycle"] == row.cycle, row.column_name]
        assert (row.row_count, row.null_count) == (len(values), values.isna().sum())
        assert row.distinct_estimate == approx_count(values.nunique())
        assert (row.min_value, row.max_value) == (
            (values.min(), values.max())
            if row.column_name in MEASURES
            else (None, None)
        )
