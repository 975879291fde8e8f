import csv
import io
from datetime import date
from pathlib import Path

import pytest

from barsmith.errors import MissingInputError
from barsmith.operators.master import MASTER_COLUMNS
from barsmith.plans.feeds import land_base_feeds
from barsmith.plans.history import universe_history
from barsmith.plans.master import master_raw_join, security_master
from tests.tables import (
    list_data_files,
    make_quote,
    report,
    collect_sorted_rows,
    make_snapshot,
    write_tables,
)

FEEDS = {
    "fundamentals": [
        make_snapshot(1, "600001.SH", total_share=2.5, float_share=1.5),
        make_snapshot(2, "000002.SZ", total_share=1.0),
        make_snapshot(4, "300003.SZ", "20120229", name="ST Gamma"),
        make_snapshot(3, "300003.SZ", name="Gamma"),
        make_snapshot(5, "600005.SH", name="Best"),
        make_snapshot(7, "600007.SH", name="*ST Eta"),
        make_snapshot(8, "600008.SH", name="FIRST"),
        make_snapshot(9, "600009.SH", area=None),
        make_snapshot(11, "688011.SH"),
        make_snapshot(12, "430012.BJ"),
        make_snapshot(14, "830014.BJ"),
        make_snapshot(15, "600015.SH", name=None),
    ],
    "listings": [
        {
            "row_id": 1,
            "ts_code": "600005.SH",
            "name": "ST Best",
            "industry": "Steel",
            "fullname": "Best Ltd",
        },
        {"row_id": 2, "ts_code": "600009.SH", "area": "North"},
        {"row_id": 3, "ts_code": "600010.SH", "name": "Iota", "area": "North"},
    ],
    "name_changes": [
        {"row_id": row_id, "ts_code": "600001.SH", "ann_date": day}
        for row_id, day in enumerate(["20110101", "20100101", None])
    ],
    "company_profiles": [
        {"row_id": 2, "ts_code": "600001.SH", "city": "Later"},
        {"row_id": 1, "ts_code": "600001.SH"},
    ],
    "daily_quotes": [
        make_quote(1, "600001.SH", "20120314", 12.5),
        make_quote(2, "000002.SZ", "20120313"),
        make_quote(3, "830014.BJ", "20120315"),
    ],
}


@pytest.fixture(scope="module")
def feeds(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("feeds"), **FEEDS)


@pytest.fixture(scope="module")
def master(spark, feeds):
    return {row.ts_code: row for row in security_master(spark, feeds).collect()}


def test_membership_depends_only_on_latest_fundamentals(master):
    assert sorted(master) == ["000002.SZ", "300003.SZ", "600001.SH", "600005.SH"]
    assert tuple(master["600001.SH"].asDict()) == MASTER_COLUMNS


def test_market_caps_round_half_to_even(master):
    assert (master["600001.SH"].TMC, master["600001.SH"].CMV) == (31.2, 18.8)


def test_close_is_null_without_quote_on_latest_trade_date(master):
    assert (master["000002.SZ"].close, master["000002.SZ"].TMC) == (None, None)


def test_nulls_are_not_coalesced_across_feeds(master):
    row = master["600005.SH"]
    assert (row.name, row.industry, row.fullname) == ("Best", None, "Best Ltd")


def test_deduplicates_change_logs_by_date_and_reference_tables_by_row_id(master):
    assert (master["600001.SH"].ann_date, master["600001.SH"].city) == (
        date(2011, 1, 1),
        "Later",
    )


def test_raw_join_includes_all_eligible_codes(spark, feeds):
    names = {
        row.ts_code: (row.name, row.name_1)
        for row in master_raw_join(spark, feeds).collect()
    }
    assert names["600010.SH"] == (None, "Iota")
    assert "688011.SH" in names and "830014.BJ" not in names


def test_rerun_overwrites_only_its_own_snapshot(spark, feeds, tables, output):
    security_master(spark, feeds, output, date(2012, 3, 13))
    security_master(spark, feeds, output, date(2012, 3, 14))
    assert report(output, "master_20120314") == {"row_count": 4, "repeated_codes": 1}
    previous_day_files = list_data_files(output, "master", "run_date=20120313")

    rerun_df = security_master(
        spark,
        tables(fundamentals=[make_snapshot(1, "600099.SH")]),
        output,
        date(2012, 3, 14),
    )
    assert collect_sorted_rows(rerun_df, "ts_code") == [("600099.SH",)]
    assert (
        previous_day_files
        and list_data_files(output, "master", "run_date=20120313") == previous_day_files
    )


def test_history_uses_latest_master_snapshot(spark, feeds, tables, output):
    with pytest.raises(MissingInputError, match="no snapshot"):
        universe_history(spark, feeds, output)
    security_master(spark, feeds, output, date(2012, 3, 14))
    security_master(spark, tables(), output, date(2012, 3, 1))

    assert collect_sorted_rows(universe_history(spark, feeds, output), "ts_code") == [
        ("000002.SZ",),
        ("600001.SH",),
    ]
    assert report(output, "history_20120314") == {
        "row_count": 2,
        "codes_with_rows": 2,
        "codes_without_rows": 2,
        "total_codes": 4,
    }


def test_empty_history_is_not_written(spark, feeds, tables, output):
    security_master(spark, feeds, output)
    assert universe_history(spark, tables(), output).isEmpty()
    assert not Path(output, "history", "run_date=20120314").exists()


def test_landing_names_quote_output_by_trade_date_and_overwrites_on_rerun(
    spark, feeds, output
):
    first_run_summary = collect_sorted_rows(land_base_feeds(spark, feeds, output))
    assert ("daily_quotes", 3, 1, 1, 1) in first_run_summary
    assert (
        collect_sorted_rows(land_base_feeds(spark, feeds, output)) == first_run_summary
    )
    assert len(list(Path(output).glob("*.csv"))) == 6
    assert (
        list_data_files(output, "daily_quotes_20120314.csv")
        .pop()
        .read_text()
        .startswith("ts_code,trade_date,open,")
    )
