from datetime import date, datetime
from itertools import islice

import pytest
from pyspark.errors import AnalysisException
from barsmith.errors import DeliveryOrderError
from barsmith.operators.bars import get_first_changed_days, build_multi_cycle_bars
from barsmith.operators.quotes import get_current_quotes, typed_deliveries
from barsmith.operators.reconciliation import find_discrepancies
from barsmith.plans.bars import bars_all_cycles
from barsmith.plans.nightly import full_refresh
from barsmith.plans.refresh import (
    get_last_applied_row_id,
    apply_quotes,
    incremental_refresh,
    scheduled_refresh,
)
from barsmith.plans.repair import store_backfill, store_repair
from barsmith.schemas import COUNT
from barsmith.session import BUCKETS_SETTING, TASK_BYTES_SETTING
from barsmith.sources.folders import Folder
from barsmith.sources.serving import ServingTable
from barsmith.streaming.bars import absorb_deliveries
from tests.comparison import assert_same_rows
from tests.tables import (
    list_data_files,
    make_dataframe,
    make_quote,
    report,
    get_rewritten_partitions,
    collect_sorted_rows,
    make_snapshot,
)


def test_next_nightly_run_rewrites_only_changed_months(spark, tables, output):
    days = ["20111230", "20120131", "20120313", "20120314"]
    quotes = [
        make_quote(row_id, "600001.SH", day, 10.0 + row_id, vol=None)
        for row_id, day in enumerate(days)
    ]
    data_dir = tables(fundamentals=[make_snapshot(1, "600001.SH")], daily_quotes=quotes)
    full_refresh(spark, data_dir, output, date(2012, 3, 13))
    files_before = list_data_files(output, "serving")
    assert_same_rows(
        full_refresh(spark, data_dir, output, date(2012, 3, 14)),
        bars_all_cycles(spark, data_dir),
    )
    assert {
        month for month, _ in get_rewritten_partitions(files_before, output, "serving")
    } == {201203, 201212}


def test_failed_stage_aborts_run(spark, tmp_path, output):
    with pytest.raises(AnalysisException):
        full_refresh(spark, str(tmp_path / "absent"), output)
    assert not list_data_files(output)


def test_code_removed_from_universe_retains_partial_bars(spark, tables, output):
    first_run_date = date(2012, 3, 1)
    second_run_date = date(2012, 3, 2)
    data_dir = tables(
        fundamentals=[
            make_snapshot(1, "600001.SH", "20120229"),
            make_snapshot(2, "600002.SH", "20120229"),
            make_snapshot(3, "600002.SH", "20120302", name="ST"),
        ],
        daily_quotes=[
            make_quote(
                10 * day.day + number,
                f"60000{number}.SH",
                f"{day:%Y%m%d}",
                day.day,
                pulled_at=datetime(2012, 3, day.day, 23, 59),
            )
            for day in (first_run_date, second_run_date)
            for number in (1, 2)
        ],
    )
    bars_df = scheduled_refresh(
        spark, data_dir, output, [first_run_date, second_run_date]
    )
    assert collect_sorted_rows(
        bars_df.filter("cycle = 'monthly'"), "ts_code", "close", "run_date"
    ) == [("600001.SH", 2, second_run_date), ("600002.SH", 1, first_run_date)]
    rows_before = collect_sorted_rows(bars_df)
    assert (
        collect_sorted_rows(
            scheduled_refresh(spark, data_dir, output, [second_run_date])
        )
        == rows_before
    )


INITIAL_QUOTES = [
    make_quote(1, "A", "20111230", 8.0),
    make_quote(2, "A", "20120131", 9.0),
    make_quote(3, "A", "20120201", 10.0),
]
INCREMENTAL_QUOTES = [
    make_quote(4, "A", "20120131", 12.0),
    make_quote(5, "A", "20120301", 11.0),
]


@pytest.fixture
def inherited(spark, tables):
    return [
        row.asDict()
        for row in bars_all_cycles(spark, tables(daily_quotes=INITIAL_QUOTES)).collect()
    ]


def test_incremental_runs_match_full_rebuild(spark, tables, inherited, output):
    incremental_refresh(
        spark, tables(bar_store=inherited, daily_quotes=INCREMENTAL_QUOTES[:1]), output
    )
    january_files = list_data_files(output, "serving", "month=201201")
    bars_df = incremental_refresh(
        spark, tables(daily_quotes=INCREMENTAL_QUOTES), output
    )
    assert_same_rows(
        bars_df,
        bars_all_cycles(
            spark, tables(daily_quotes=INITIAL_QUOTES + INCREMENTAL_QUOTES)
        ),
    )
    assert get_last_applied_row_id(ServingTable(Folder(spark, output) / "serving")) == 5
    assert list_data_files(output, "serving", "month=201201") == january_files


def test_lookback_reads_only_history_needed_for_previous_close(spark, output):
    days_by_code = {
        "steady": ["20091110", "20111229", "20111230", "20120110"],
        "halted": ["20100510"],
        "idle": ["20090105"],
    }
    deliveries = [
        make_quote(0, code, day) for code in days_by_code for day in days_by_code[code]
    ]
    deliveries.append(make_quote(0, "halted", "20111230", open=None))
    bars_df = build_multi_cycle_bars(
        get_current_quotes(make_dataframe(spark, "daily_quotes", deliveries))
    )
    table = ServingTable(Folder(spark, output)).open(bars_df)
    new_quotes_df = make_dataframe(
        spark,
        "daily_quotes",
        [make_quote(1, code, "20120301") for code in ("steady", "halted", "new")],
    )
    with table.days_behind(
        get_first_changed_days(get_current_quotes(new_quotes_df))
    ) as lookback_df:
        assert [
            (code, f"{day:%Y%m%d}")
            for code, day in collect_sorted_rows(lookback_df, "ts_code", "trade_date")
        ] == [
            ("halted", "20100510"),
            ("halted", "20111230"),
            ("steady", "20111230"),
            ("steady", "20120110"),
        ]


def test_incremental_refresh_recovers_from_truncated_checkpoint(
    spark, tables, inherited, output
):
    data_dir = tables(bar_store=inherited, daily_quotes=INCREMENTAL_QUOTES)
    expected = collect_sorted_rows(incremental_refresh(spark, data_dir, output))
    (Folder(spark, output) / "serving").write_text("_applied_deliveries.json", '{"row_')
    assert collect_sorted_rows(incremental_refresh(spark, data_dir, output)) == expected


def test_incremental_refresh_rejects_new_deliveries_with_stale_row_ids(
    spark, tables, inherited, output
):
    incremental_refresh(
        spark, tables(bar_store=inherited, daily_quotes=INCREMENTAL_QUOTES), output
    )
    renumbered_quotes = [
        make_quote(row_id, "A", "20120315", pulled_at=datetime(2012, 3, 15, 17))
        for row_id in (5, 6)
    ]
    with pytest.raises(DeliveryOrderError, match="1 deliveries"):
        incremental_refresh(spark, tables(daily_quotes=renumbered_quotes), output)


@pytest.mark.parametrize("apply", [apply_quotes, absorb_deliveries])
def test_historical_correction_rewrites_only_affected_partitions(
    spark, output, setting, monkeypatch, apply
):
    def make_typed_df(deliveries):
        return typed_deliveries(make_dataframe(spark, "daily_quotes", deliveries)).drop(
            "pulled_at"
        )

    setting(BUCKETS_SETTING, "3")
    days = [f"{year}{month:02d}12" for year in (2010, 2011) for month in range(1, 13)]
    history = [make_quote(0, code, day) for code in "ABCDEFGH" for day in days]
    table = ServingTable(Folder(spark, output), row_id=COUNT).open(
        build_multi_cycle_bars(make_typed_df(history))
    )
    files_before = list_data_files(output)
    correction = make_quote(1, "A", "20100112", high=11.0)

    writes, original_write = [], table._write
    monkeypatch.setattr(
        table, "_write", lambda *args: writes.append(original_write(*args))
    )
    apply(table, make_typed_df([correction]))
    ((_, bucket),) = table.partitions_of(make_typed_df([correction]))
    assert len(writes) == 1 and get_rewritten_partitions(files_before, output) == {
        (201001, bucket),
        (201003, bucket),
        (201012, bucket),
    }
    assert_same_rows(
        table.read(), build_multi_cycle_bars(make_typed_df([correction, *history[1:]]))
    )


def test_batches_written_without_shuffle_match_full_rebuild(spark, output, setting):
    """The second batch adds a day, corrects another and sets February's only prices to null."""
    setting(TASK_BYTES_SETTING, "64")
    table = ServingTable(Folder(spark, output), row_id=COUNT).open()
    applied_quotes = []
    first_batch = [
        make_quote(1, code, day)
        for code in "ABC"
        for day in ("20120110", "20120210", "20120312")
    ]
    second_batch = [
        make_quote(2, "A", "20120210", None),
        make_quote(3, "B", "20120110", 11.0),
        make_quote(4, "B", "20120410"),
    ]
    for batch in (first_batch, second_batch):
        absorb_deliveries(
            table,
            typed_deliveries(make_dataframe(spark, "daily_quotes", batch)).drop(
                "pulled_at"
            ),
        )
        applied_quotes += batch
    assert_same_rows(
        table.read().drop("row_id"),
        build_multi_cycle_bars(
            get_current_quotes(make_dataframe(spark, "daily_quotes", applied_quotes))
        ),
    )


def test_backfill_fills_gaps_without_mixing_price_bases(spark, tables, output):
    """The vendor halved all prices for the second code but only corrected a volume for the first."""
    stable_code, split_code = "600001.SH", "600002.SH"
    original_quotes = [
        make_quote(1, stable_code, "20120131", 10.0),
        make_quote(2, split_code, "20120131", 20.0),
    ]
    current_quotes = [
        make_quote(3, stable_code, "20120131", 10.0, vol=99.0),
        make_quote(4, split_code, "20120131", 10.0),
    ]
    current_quotes += [
        make_quote(5, stable_code, "20120229", 11.0),
        make_quote(6, split_code, "20120229", 11.0),
    ]
    stored_bars = [
        row.asDict()
        for row in bars_all_cycles(
            spark, tables(daily_quotes=original_quotes)
        ).collect()
    ]
    data_dir = tables(
        bar_store=stored_bars,
        daily_quotes=current_quotes,
        fundamentals=[make_snapshot(1, stable_code), make_snapshot(2, split_code)],
    )
    for expected_changes in (1, 0):
        bars_df = store_backfill(spark, data_dir, output)
        assert collect_sorted_rows(
            bars_df.filter("cycle = 'monthly'"), "ts_code", "close", "pct_chg", "vol"
        ) == [
            (stable_code, 10, 0, 10),
            (stable_code, 11, 10, 11),
            (split_code, 10, 0, 10),
            (split_code, 11, 10, 11),
        ]
        assert report(output, "backfill") == {
            "days_added": expected_changes,
            "codes_reloaded": expected_changes,
        }


def test_backfill_matches_full_refresh_for_restated_codes(spark, market, output):
    result_dfs = [store_backfill(spark, market, output), full_refresh(spark, market)]
    reloaded_codes_df = spark.read.parquet(f"{output}/reports/reloaded_codes")
    assert reloaded_codes_df.count() > 40
    assert_same_rows(
        *(df.join(reloaded_codes_df, "ts_code", "left_semi") for df in result_dfs)
    )


def test_repair_resolves_all_discrepancies_and_archives_replaced_bars(
    spark, market, output
):
    assert find_discrepancies(store_repair(spark, market, output)).isEmpty()
    discrepancy_counts = report(output, "repair")
    store_repair(spark, market, output)
    assert report(output, "repair") == {}
    assert (
        spark.read.parquet(f"{output}/replaced_bars").count()
        == discrepancy_counts["orphan"] + discrepancy_counts["differs"]
    )
