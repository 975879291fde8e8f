"""Tests for the analytics jobs, using small inputs with hand-computed results."""

from datetime import date, timedelta
from math import sqrt

import pytest

from barsmith.functions.dates import format_yyyymmdd
from barsmith.jobs import discover_jobs
from tests.tables import approx_rows, make_quote, collect_sorted_rows, make_snapshot

JOBS = discover_jobs()
A, B, C = "600001.SH", "600002.SH", "600003.SH"
THURSDAY, FRIDAY, MONDAY, TUESDAY = (date(2012, 3, day) for day in (1, 2, 5, 6))
JANUARY_END = date(2012, 1, 31)
FEBRUARY_END = date(2012, 2, 29)
MARCH_END = date(2012, 3, 31)


@pytest.fixture
def run(spark, tables):
    """Return a function that runs a job on the given rows, assigning `row_id` in input order."""

    def run_job(name: str, options: dict | None = None, **rows_by_table: list[dict]):
        rows_with_ids = {
            table: [{**row, "row_id": n} for n, row in enumerate(rows)]
            for table, rows in rows_by_table.items()
        }
        return JOBS[name](spark, tables(**rows_with_ids), **options or {})

    return run_job


def make_quote_series(code: str, days, **columns: list) -> list[dict]:
    """Build quotes for one code on the given days. Each list in `columns` holds one value per day."""
    return [
        make_quote(0, code, format_yyyymmdd(day), **dict(zip(columns, values)))
        for day, *values in zip(days, *columns.values())
    ]


def make_date_range(start_date: date, num_days: int) -> list[date]:
    return [start_date + timedelta(offset) for offset in range(num_days)]


def test_two_for_one_split_halves_earlier_prices(run):
    quotes = make_quote_series(
        A,
        [THURSDAY, FRIDAY, MONDAY, TUESDAY],
        close=[20, 22, 0, 12],
        pre_close=[19, 20, 22, 11],
    )
    bars_df = run("adjusted_bars", daily_quotes=quotes).filter(
        "cycle IN ('daily', 'monthly')"
    )
    assert collect_sorted_rows(bars_df, "trade_date", "open", "close", "factor") == [
        (THURSDAY, 5, 10, 0.5),
        (FRIDAY, 5, 11, 0.5),
        (TUESDAY, 10, 12, 1),
        (MARCH_END, 5, 12, 1),
    ]


def test_detects_corporate_action_from_lowered_pre_close(run):
    quotes = make_quote_series(
        A, [THURSDAY, FRIDAY, MONDAY], close=[20, 11, 12], pre_close=[19, 10, 10.999]
    )
    assert collect_sorted_rows(run("corporate_actions", daily_quotes=quotes)) == [
        (A, FRIDAY, 20, 10, 0.5)
    ]


def test_weight_cap_is_reapplied_after_redistribution(run):
    shares = [100, 12, 2, 2, 2, 2, 1, 1]
    codes = [f"60000{n}.SH" for n in range(8)]
    weights_df = run(
        "capped_index_weights",
        daily_quotes=[make_quote(0, code, "20120301", 1.0) for code in codes],
        fundamentals=[
            make_snapshot(0, code, industry="Steel", float_share=count)
            for code, count in zip(codes, shares)
        ],
    )
    capped_weights = [0.15, 0.15, 0.14, 0.14, 0.14, 0.14, 0.07, 0.07]
    assert collect_sorted_rows(
        weights_df, "ts_code", "raw_weight", "weight"
    ) == approx_rows(zip(codes, [n / 122 for n in shares], capped_weights))


def test_momentum_uses_six_month_lookback_and_one_month_holding_period(run):
    months = [date(2011, month, 10) for month in range(1, 8)]
    quotes = make_quote_series(
        A, months, pct_chg=[100, 0, 0, 0, 0, 50, -10]
    ) + make_quote_series(B, months, pct_chg=[-50, 0, 0, 0, 0, 0])
    quotes += make_quote_series(C, months[1:], pct_chg=[5] * 6)
    assert collect_sorted_rows(
        run("momentum_portfolios", daily_quotes=quotes)
    ) == approx_rows(
        [(date(2011, 7, 31), 1, 1, 0.5, 1), (date(2011, 7, 31), 3, 1, 3, 0.9)]
    )


def test_exponential_smoothing_is_seeded_with_first_value(run):
    quotes = make_quote_series(
        A, [THURSDAY, FRIDAY, MONDAY, TUESDAY], close=[100, None, 451, 100]
    )
    macd = (154 - 108 / 13) - (126 - 52 / 27)
    assert collect_sorted_rows(
        run("smoothed_indicators", daily_quotes=quotes)
    ) == approx_rows(
        [
            (A, THURSDAY, 100, 100, 0, 0, None),
            (A, MONDAY, 154, 126, 28, 5.6, 100),
            (
                A,
                TUESDAY,
                154 - 108 / 13,
                126 - 52 / 27,
                macd,
                4.48 + macd / 5,
                1300 / 14,
            ),
        ]
    )


def test_moving_averages_and_bands_are_null_until_window_is_full(run):
    quotes = make_quote_series(A, make_date_range(THURSDAY, 20), close=[10] * 19 + [30])
    indicators_df = run("rolling_indicators", daily_quotes=quotes).filter(
        "cycle = 'daily' AND day(trade_date) IN (1, 4, 5, 20)"
    )
    assert collect_sorted_rows(
        indicators_df, "ma5", "ma20", "ma60", "band_upper", "prior_high", "breakout"
    ) == approx_rows(
        [
            (None, None, None, None, None, False),
            (None, None, None, None, 10, False),
            (10, None, None, None, 10, False),
            (14, 11, None, 11 + 2 * sqrt(20), 10, True),
        ]
    )


def test_trading_calendar_assigns_saturday_to_next_week(run):
    quotes = (
        make_quote_series(A, [FRIDAY, FRIDAY, date(2012, 3, 3), MONDAY])
        + make_quote_series(B, [FRIDAY])
        + [make_quote(0, A, "20120230")]
    )
    columns = [
        "day_no",
        "prev_date",
        "code_count",
        "week_end",
        "last_of_week",
        "last_of_month",
    ]
    assert collect_sorted_rows(
        run("trading_calendar", daily_quotes=quotes), *columns
    ) == [
        (1, None, 2, FRIDAY, True, False),
        (2, FRIDAY, 1, date(2012, 3, 9), False, False),
        (3, date(2012, 3, 3), 1, date(2012, 3, 9), True, True),
    ]


def test_ipo_is_tracked_only_if_trading_starts_within_a_month(run):
    ipos = [
        {"ts_code": code, "issue_date": day, "price": 8}
        for code, day in ((A, "20120302"), (B, "20120101"))
    ]
    quotes = make_quote_series(
        A, [THURSDAY, FRIDAY, MONDAY], close=[1, 12, 7]
    ) + make_quote_series(B, [FRIDAY])
    assert collect_sorted_rows(
        run("ipo_performance", ipos=ipos, daily_quotes=quotes)
    ) == [
        (A, FRIDAY, 8, 2, FRIDAY, 1.5, None, None, None, MONDAY),
        (B, date(2012, 1, 1), 8, 0, *[None] * 6),
    ]


def test_weekend_announcement_uses_monday_as_event_day_zero(run):
    quotes = make_quote_series(
        A, [FRIDAY, MONDAY, TUESDAY], pct_chg=[2, 6, -100]
    ) + make_quote_series(B, [FRIDAY, MONDAY], pct_chg=[0, 2])
    changes = [{"ts_code": A, "ann_date": "20120303", "change_reason": "merger"}] * 2
    assert collect_sorted_rows(
        run("name_change_event_study", daily_quotes=quotes, name_changes=changes)
    ) == [("merger", -1, 1, 1, 1), ("merger", 0, 1, 2, 3)]


def test_factor_scores_are_standardized_within_industry(run):
    fundamentals_by_code = {
        "a": ("Steel", 1),
        "b": ("Steel", 3),
        "c": ("Steel", 5),
        "d": ("Food", 9),
        "e": (None, 7),
    }
    snapshots = [
        make_snapshot(0, code, industry=industry, pb=pb)
        for code, (industry, pb) in fundamentals_by_code.items()
    ]
    assert collect_sorted_rows(
        run("factor_scores", fundamentals=snapshots),
        "ts_code",
        "factor",
        "clipped",
        "score",
    ) == approx_rows(
        [("a", "pb", 1, -1), ("b", "pb", 3, 0), ("c", "pb", 5, 1), ("d", "pb", 9, None)]
    )


def test_rank_ic_depends_only_on_rank_order(run):
    snapshots = [
        make_snapshot(
            0, str(n), "20120229", pb=n**3, npr=-n, profit_yoy=n ^ 1, total_assets=5
        )
        for n in range(20)
    ]
    quotes = [make_quote(0, str(n), "20120301", pct_chg=n) for n in range(20)]
    assert collect_sorted_rows(
        run("factor_rank_ic", fundamentals=snapshots, daily_quotes=quotes)
    ) == approx_rows(
        [
            (MARCH_END, "npr", 20, -1),
            (MARCH_END, "pb", 20, 1),
            (MARCH_END, "profit_yoy", 20, 1 - 6 / 399),
        ]
    )


def test_industry_index_weights_use_shares_as_of_previous_day(run):
    shares = [(A, "20120229", 3), (B, "20120229", 1), (B, "20120301", 3)]
    snapshots = [
        make_snapshot(0, code, day, industry="Steel", float_share=count)
        for code, day, count in shares
    ]
    quotes = make_quote_series(
        A, [THURSDAY, FRIDAY], pct_chg=[4, 4]
    ) + make_quote_series(B, [THURSDAY, FRIDAY], pct_chg=[8, 16])
    assert collect_sorted_rows(
        run("industry_index", fundamentals=snapshots, daily_quotes=quotes)
    ) == approx_rows(
        [("Steel", THURSDAY, 2, 40, 5, 1050), ("Steel", FRIDAY, 2, 60, 10, 1155)]
    )


def test_market_caps_use_latest_snapshot_without_forward_filling_nulls(run):
    snapshots = [
        make_snapshot(0, A, "20120302", total_share=0.125, float_share=2),
        make_snapshot(0, A, "20120305"),
    ]
    market_caps_df = run(
        "daily_market_caps",
        fundamentals=snapshots,
        daily_quotes=make_quote_series(A, [THURSDAY, FRIDAY, MONDAY]),
    )
    assert collect_sorted_rows(
        market_caps_df, "trade_date", "snapshot_date", "TMC", "CMV", "turnover_pct"
    ) == [
        (THURSDAY, None, None, None, None),
        (FRIDAY, FRIDAY, 1.2, 20, 0.0005),
        (MONDAY, MONDAY, None, None, None),
    ]


def test_market_cap_rollup_includes_subtotals_and_medians(run):
    fundamentals = [(A, "Steel", 1, 1), (B, "Steel", 3, 4), (C, None, None, -1)]
    snapshots = [
        make_snapshot(0, code, industry=industry, total_share=shares, pb=pb)
        for code, industry, shares, pb in fundamentals
    ]
    rollup_df = run(
        "market_cap_rollup",
        fundamentals=snapshots,
        daily_quotes=[make_quote(0, code, "20120301") for code in (A, B, C)],
    )
    assert collect_sorted_rows(rollup_df.drop("grouped_by", "cmv_sum")) == [
        ("(all)", "(all)", 3, 2, 40, 2.5, B),
        ("(all)", "(none)", 1, 0, 0, None, None),
        ("(all)", "Steel", 2, 2, 40, 2.5, B),
        ("North", "(all)", 3, 2, 40, 2.5, B),
        ("North", "(none)", 1, 0, 0, None, None),
        ("North", "Steel", 2, 2, 40, 2.5, B),
    ]


def test_streak_requires_two_consecutive_limit_moves_in_same_direction(run):
    quotes = make_quote_series(
        A, make_date_range(THURSDAY, 6), pct_chg=[10, 10, -10, 9.8, -10, -10]
    )
    assert collect_sorted_rows(
        run("limit_streaks", daily_quotes=quotes)
    ) == approx_rows(
        [
            (A, THURSDAY, FRIDAY, "up", 2, 1.21, -10),
            (A, MONDAY, TUESDAY, "down", 2, 0.81, None),
        ]
    )


def test_top_movers_keeps_top_ten_and_breaks_ties_by_lowest_code(run):
    returns_by_code = {
        f"6000{n:02d}.SH": pct_chg for n, pct_chg in enumerate([1] * 11 + [2, 0, -3])
    }
    movers_df = run(
        "top_movers",
        fundamentals=[make_snapshot(0, code) for code in returns_by_code],
        daily_quotes=[
            make_quote(0, code, "20120301", pct_chg=pct_chg)
            for code, pct_chg in returns_by_code.items()
        ],
    )
    gainers = [
        ("gainer", rank, f"6000{n:02d}.SH") for rank, n in enumerate([11, *range(9)], 1)
    ]
    assert collect_sorted_rows(movers_df, "side", "place", "ts_code") == [
        *gainers,
        ("loser", 1, "600013.SH"),
    ]


def test_market_breadth_reports_advances_declines_and_concentration(run):
    measures_by_code = {
        "a": (3, 60),
        "b": (1, 30),
        "c": (0, 10),
        "d": (-2, -5),
        "e": (None, None),
    }
    quotes = [
        make_quote(0, code, "20120301", pct_chg=pct_chg, amount=amount)
        for code, (pct_chg, amount) in measures_by_code.items()
    ]
    quotes += make_quote_series("a", [FRIDAY], pct_chg=[-1], amount=[None])
    assert collect_sorted_rows(run("market_breadth", daily_quotes=quotes)) == [
        (THURSDAY, 2, 1, 1, 1, 0.5, 100, 0.6),
        (FRIDAY, 0, 1, 0, 0, -1, 0, None),
    ]


def test_control_groups_link_companies_through_any_role(run):
    listings = [
        {"ts_code": code, "act_name": name}
        for code, name in (("a", "Kim"), ("d", ""), ("e", ""))
    ]
    profiles = [
        {"ts_code": "b", "chairman": "Kim", "manager": "Lee"},
        {"ts_code": "c", "chairman": "Lee"},
    ]
    assert collect_sorted_rows(
        run("control_groups", listings=listings, company_profiles=profiles)
    ) == [
        ("a", "a", 3, 2),
        ("b", "a", 3, 2),
        ("c", "a", 3, 2),
        ("d", "d", 1, 0),
        ("e", "e", 1, 0),
    ]


def test_peers_are_ranked_and_clustered_by_correlation(run):
    days = make_date_range(THURSDAY, 60)
    returns_by_code = {A: [1, -1, 1, -1], B: [7, -1, 1, -7], C: [-1, -1, 1, 1]}
    inputs = {
        "fundamentals": [
            make_snapshot(0, code, industry="Steel") for code in returns_by_code
        ],
        "daily_quotes": [
            row
            for code in returns_by_code
            for row in make_quote_series(code, days, pct_chg=returns_by_code[code] * 15)
        ],
    }
    assert collect_sorted_rows(
        run("correlated_peers", **inputs),
        "ts_code",
        "place",
        "peer_code",
        "correlation",
    ) == approx_rows(
        [
            (A, 1, B, 0.8),
            (A, 2, C, 0),
            (B, 1, A, 0.8),
            (B, 2, C, -0.6),
            (C, 1, A, 0),
            (C, 2, B, -0.6),
        ]
    )
    assert collect_sorted_rows(run("peer_clusters", **inputs).drop("industry")) == [
        (A, A, 2, 1),
        (B, A, 2, 1),
        (C, C, 1, 0),
    ]


def test_drawdown_is_measured_from_peak(run):
    quotes = make_quote_series(
        A, [date(2011, 12, 30), THURSDAY, FRIDAY, MONDAY], pct_chg=[-10, 50, -50, 0]
    )
    assert collect_sorted_rows(
        run("yearly_risk_profile", daily_quotes=quotes)
    ) == approx_rows(
        [
            (A, 2011, 1, 0.9, 0.9, None, -10),
            (A, 2012, 3, 0.75, 0.5, 50 * sqrt(252), -50),
        ]
    )


def test_beta_is_regression_slope_against_equal_weighted_market(run):
    days = make_date_range(date(2012, 2, 1), 60)
    quotes = make_quote_series(A, days, pct_chg=[4, -2] * 30) + make_quote_series(
        B, days, pct_chg=[-2, 0] * 30
    )
    assert collect_sorted_rows(run("market_beta", daily_quotes=quotes)) == approx_rows(
        [(A, MARCH_END, 60, 3, 1, 1), (B, MARCH_END, 60, -1, -1, -1)]
    )


def test_period_to_date_bars_have_no_lookahead(run):
    quotes = make_quote_series(
        A,
        [THURSDAY, FRIDAY, MONDAY],
        open=[None, 2, 3],
        high=[5, 4, 3],
        close=[1, None, 3],
    )
    weekly_df = run("period_to_date_bars", daily_quotes=quotes).filter(
        "cycle = 'weekly'"
    )
    assert collect_sorted_rows(
        weekly_df, "trade_date", "day_count", "open", "high", "close", "vol"
    ) == [
        (THURSDAY, 1, None, 5, 1, 10),
        (FRIDAY, 2, 2, 5, 1, 20),
        (MONDAY, 1, 3, 3, 3, 10),
    ]


def test_multi_cycle_panel_uses_only_completed_periods(run):
    panel_df = run(
        "multi_cycle_panel",
        daily_quotes=make_quote_series(
            A, [FEBRUARY_END, FRIDAY, MONDAY], close=[1, 2, 3]
        ),
    )
    assert collect_sorted_rows(
        panel_df,
        "close",
        "week_date",
        "week_close",
        "month_date",
        "month_close",
        "year_close",
    ) == [
        (1, None, None, None, None, None),
        (2, None, None, FEBRUARY_END, 1, None),
        (3, FRIDAY, 2, FEBRUARY_END, 1, None),
    ]


FLAGGED_IN_FEBRUARY = [
    make_snapshot(0, A, "20111231", total_share=2),
    make_snapshot(0, A, "20120131", total_share=3),
    make_snapshot(0, A, "20120215", name="ST Alpha"),
    make_snapshot(0, A, "20120331", total_share=4),
]


def test_point_in_time_universe_uses_snapshots_as_of_month_end(run):
    quotes = make_quote_series(
        A,
        [date(2012, 1, 10), date(2012, 2, 10), THURSDAY, FRIDAY],
        close=[1, 2, 3, None],
    )
    universe_df = run(
        "point_in_time_universe", fundamentals=FLAGGED_IN_FEBRUARY, daily_quotes=quotes
    )
    assert collect_sorted_rows(universe_df, "month_end", "close", "TMC") == [
        (JANUARY_END, 1, 3),
        (MARCH_END, 3, 12),
    ]


def test_failed_screen_ends_universe_membership_interval(run):
    assert collect_sorted_rows(
        run("universe_spells", fundamentals=FLAGGED_IN_FEBRUARY)
    ) == [
        (A, date(2011, 12, 31), JANUARY_END, 2, date(2012, 2, 15), "flagged"),
        (A, MARCH_END, MARCH_END, 1, None, None),
    ]


def test_name_history_merges_only_consecutive_duplicate_names(run):
    names_by_date = {
        "20120305": "Alpha",
        "20120131": "Alpha",
        "20120229": "Alpha",
        "20120302": "ST Alpha",
        "0": "Beta",
    }
    changes = [
        {"ts_code": A, "start_date": day, "name": name}
        for day, name in names_by_date.items()
    ]
    assert collect_sorted_rows(
        run("name_history", name_changes=changes),
        "version",
        "valid_from",
        "valid_to",
        "flagged",
    ) == [
        (1, JANUARY_END, THURSDAY, False),
        (2, FRIDAY, date(2012, 3, 4), True),
        (3, MONDAY, None, False),
    ]


def test_orders_fill_next_day_unless_blocked_by_price_limit(run):
    closes = [10, 11, 12, 13, 12, 11, 10, 11, 20, 30]
    returns = [0, 0, 10, 0, 0, -10, 0, 0, None, 0]
    quotes = make_quote_series(
        A,
        make_date_range(FEBRUARY_END, 10),
        close=closes,
        pct_chg=returns,
        pre_close=[None] * 10,
    )
    options = {"short_days": 1, "long_days": 2, "cost": 0.1}
    trades_df = run(
        "strategy_backtest",
        options,
        fundamentals=[make_snapshot(0, A, "20120229")],
        daily_quotes=quotes,
    )
    assert collect_sorted_rows(trades_df) == approx_rows(
        [
            (A, date(2012, 3, 3), TUESDAY, 3, 10 / 13 * 0.81),
            (A, date(2012, 3, 8), None, 1, 1.5 * 0.9),
        ]
    )


def test_value_at_risk_is_third_largest_loss_in_250_days(run):
    days = make_date_range(FEBRUARY_END - timedelta(250), 253)
    quotes = make_quote_series(
        A, days, pct_chg=[-50, -18, -12, -6] + [1] * 247 + [-6, -8]
    )
    quotes += make_quote_series(B, [FEBRUARY_END], pct_chg=[0])
    snapshots = [
        make_snapshot(0, code, "20120229", industry="Steel", float_share=1)
        for code in (A, B)
    ]
    assert collect_sorted_rows(
        run("value_at_risk_backtest", fundamentals=snapshots, daily_quotes=quotes)
    ) == approx_rows(
        [
            (FEBRUARY_END, "Steel", 2, 3, 6, 2, 1),
            (MARCH_END, "Steel", 1, 6, 20 / 3, 0, 0),
        ]
    )
