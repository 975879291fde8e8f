"""Tests for the live source using a fake vendor with synthetic data and simulated failures."""

import json
import sys
from datetime import date, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pandas as pd
import pytest
from pyspark import cloudpickle

from barsmith.errors import MissingInputError
from barsmith.plans.nightly import full_refresh
from barsmith.plans.pull import pull_inputs, vendor_pull_resume
from barsmith.plans.pull_loading import vendor_to_store
from barsmith.plans.refresh import incremental_refresh
from barsmith.plans.vendor import report_pull_outcomes, assemble_pages, land_histories
from barsmith.schemas import MEASURES
from barsmith.sources.replies import with_payload
from barsmith.sources.tables import read_table
from barsmith.sources.vendor import Vendor
from barsmith.workspace import Workspace, materialize
from tests.tables import list_data_files, report, collect_sorted_rows, make_snapshot

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIRST, LAST = date(2012, 3, 1), date(2012, 3, 14)


@pytest.fixture
def workspace(spark, output):
    return Workspace(spark, output, "test")


def codes(spark, *ts_codes):
    return spark.createDataFrame([(ts_code,) for ts_code in ts_codes], "ts_code STRING")


def make_paginated_vendor(total, cap=5, failing_offset=None):
    def request(endpoint, offset, limit):
        if offset == failing_offset:
            raise TimeoutError("too slow")
        return pd.DataFrame({"number": range(total)}).iloc[
            offset : offset + min(limit, cap)
        ]

    return Vendor(request, concurrent=2, pause_seconds=0, page_limit=5)


@pytest.mark.parametrize("total, cap", [(0, 5), (4, 5), (5, 5), (12, 5), (12, 3)])
def test_pagination_returns_every_row_once(spark, workspace, total, cap):
    call_log_df = materialize(
        make_paginated_vendor(total, cap).call_pages(spark, "numbers", pull_id=1)
    )
    items_df = assemble_pages(call_log_df, workspace, "numbers", ["number"])
    assert collect_sorted_rows(items_df) == [
        (1, number - number % 5, number % 5, str(number), True)
        for number in range(total)
    ]


def test_failed_page_stops_pagination_and_is_reported(spark, workspace, output):
    call_log_df = materialize(
        make_paginated_vendor(30, failing_offset=5).call_pages(
            spark, "numbers", pull_id=1
        )
    )
    items_df = assemble_pages(call_log_df, workspace, "numbers", ["number"])
    assert collect_sorted_rows(items_df, "page_offset", "complete") == [(0, False)] * 5
    assert report(output, "numbers") == {"unfinished_pulls": 1}


def histories(endpoint, ts_code, start_date, end_date):
    if ts_code == "600003.SH":
        raise ConnectionError("reset")
    if ts_code == "600001.SH":
        return pd.DataFrame(
            {
                "ts_code": "wrong",
                "trade_date": [start_date, end_date],
                **dict.fromkeys(MEASURES, [1.5, None]),
            }
        )
    return None


def test_fetch_continues_after_empty_responses_and_failed_requests(
    spark, workspace, output
):
    vendor = Vendor(histories, pause_seconds=0)
    call_log_df = vendor.call_per_code(
        codes(spark, "600001.SH", "600002.SH", "600003.SH"), FIRST, LAST, pull_id=1
    )
    call_log_df = materialize(
        call_log_df.union(
            vendor.call_per_code(codes(spark, "600002.SH"), FIRST, LAST, pull_id=2)
        )
    )

    for _ in range(2):
        landed_df = land_histories(call_log_df, workspace)
        assert collect_sorted_rows(landed_df, "ts_code", "trade_date", "close") == [
            ("600001.SH", FIRST, 1.5),
            ("600001.SH", LAST, None),
        ]
    assert not Path(output, "fetched_history", "pull_id=2").exists()
    assert collect_sorted_rows(report_pull_outcomes(call_log_df, workspace)) == [
        (1, 3, 1, 1, 1, 2, 2, 3),
        (2, 1, 0, 1, 0, 1, 0, 1),
    ]
    outcomes_df = spark.read.parquet(f"{output}/fetch_outcomes")
    assert ("600003.SH", "ConnectionError: reset") in collect_sorted_rows(
        outcomes_df, "ts_code", "error_text"
    )


def test_calls_respect_concurrency_and_rate_limits(spark):
    vendor = Vendor(histories, concurrent=2, pause_seconds=0.1)
    call_log_df = vendor.call_per_code(
        codes(spark, *"ABCDEFGH"), FIRST, LAST, pull_id=1
    )
    partitions = call_log_df.select("called_at").rdd.glom().collect()
    assert len(partitions) == 2 and sum(map(len, partitions)) == 8
    assert all(
        current_call.called_at - previous_call.called_at >= timedelta(seconds=0.1)
        for partition in partitions
        for previous_call, current_call in pairwise(partition)
    )


def make_multi_endpoint_vendor(failing_endpoint=None):
    def request(endpoint, fields=None, offset=0, limit=100, **history_params):
        if endpoint == failing_endpoint:
            raise PermissionError("no access")
        if history_params:
            return histories(endpoint, **history_params)
        base_columns = {
            "ts_code": ["600001.SH", "600002.SH", "600003.SH"],
            "trade_date": "20120314",
            "name": "Alpha",
            "area": "North",
        }
        return pd.DataFrame(
            {**base_columns, "close": 7.0, "employees": [12, None, 5]}
        ).iloc[offset : offset + limit]

    return Vendor(request, concurrent=2, pause_seconds=0, page_limit=2)


def test_full_refresh_reads_inputs_from_live_pull(spark, output):
    pull_inputs(spark, make_multi_endpoint_vendor(), output, LAST, FIRST)
    assert collect_sorted_rows(
        read_table(spark, output, "company_profiles"), "row_id", "employees"
    ) == [(0, 12), (1, None), (2, 5)]
    assert report(output, "histories")["failed_codes"] == 2
    serving_df = full_refresh(spark, output, run_date=LAST)
    assert collect_sorted_rows(
        serving_df.where("cycle = 'daily'"), "ts_code", "trade_date", "close"
    ) == [
        ("600001.SH", FIRST, 1.5),
        ("600001.SH", LAST, None),
        ("600002.SH", LAST, 7.0),
        ("600003.SH", LAST, 7.0),
    ]


@pytest.mark.parametrize("endpoint", ["listings", "company_profiles"])
def test_failed_feed_raises_missing_input_error(spark, output, endpoint):
    with pytest.raises(MissingInputError, match=endpoint):
        pull_inputs(spark, make_multi_endpoint_vendor(endpoint), output, LAST)


def test_restarted_run_skips_completed_calls(spark, tmp_path, output):
    def make_vendor(attempt: int) -> Vendor:
        def request(endpoint, **params):
            with open(tmp_path / f"calls_{attempt}", "a") as log_file:
                print(
                    endpoint, params.get("ts_code", params.get("offset")), file=log_file
                )
            if attempt == 1 and (endpoint, params.get("offset")) in (
                ("listings", None),
                ("ipos", 4),
            ):
                raise TimeoutError("too slow")
            return make_multi_endpoint_vendor().request(endpoint, **params)

        return Vendor(request, concurrent=2, pause_seconds=0, page_limit=2)

    with pytest.raises(MissingInputError):
        full_refresh(spark, output, output, LAST, vendor=make_vendor(1))
    spark.range(1).write.parquet(f"{output}/calls/20120314/feeds/attempt_2")
    assert full_refresh(spark, output, output, LAST, vendor=make_vendor(2)).count() > 0
    assert sorted((tmp_path / "calls_2").read_text().splitlines()) == [
        "daily 600001.SH",
        "daily 600002.SH",
        "daily 600003.SH",
        "ipos 4",
        "listings None",
    ]
    pull_inputs(spark, make_vendor(3), output, LAST)
    assert (
        not (tmp_path / "calls_3").exists()
        and read_table(spark, output, "ipos").count() == 3
    )


def test_incremental_refresh_after_second_pull_retains_all_quotes(spark, output):
    def make_vendor(close_by_date: dict[str, float]) -> Vendor:
        def request(endpoint, ts_code=None, offset=0, **_):
            if ts_code:
                return pd.DataFrame(
                    {
                        "trade_date": list(close_by_date),
                        **dict.fromkeys(MEASURES, list(close_by_date.values())),
                    }
                )
            return pd.DataFrame(
                {
                    "ts_code": ts_codes,
                    "trade_date": max(close_by_date),
                    "name": "A",
                    "area": "North",
                }
            )[offset:]

        return Vendor(request, concurrent=2, pause_seconds=0)

    ts_codes = [f"6000{number:02d}.SH" for number in range(20)]
    full_refresh(
        spark,
        output,
        output,
        date(2012, 3, 13),
        vendor=make_vendor({"20120301": 1.0, "20120313": 2.0}),
    )
    incremental_refresh(spark, output, output)
    pull_inputs(
        spark,
        make_vendor({"20120301": 1.5, "20120313": 2.0, "20120314": 3.0}),
        output,
        LAST,
    )
    daily_df = incremental_refresh(spark, output, output).where("cycle = 'daily'")
    assert collect_sorted_rows(daily_df, "ts_code", "close") == [
        (code, close) for code in ts_codes for close in (1.5, 2.0, 3.0)
    ]


def test_response_body_must_be_exactly_one_json_object(spark):
    valid_body = '{"fields":["a"],"items":[["x"]]}'
    bodies = [
        valid_body,
        f' {valid_body[:-1]},"seal":[1]}} ',
        valid_body + ',"x":1',
        valid_body + "]",
        f"[{valid_body}]",
        f"{valid_body},{valid_body}",
    ]
    bodies += [valid_body + ',{"seal":"0"}]', valid_body[:-1], "", None]
    rows = [(n, None, body) for n, body in enumerate(bodies)]
    call_log_df = spark.createDataFrame(rows, "n INT, error_text STRING, body STRING")
    assert [
        count
        for _, count in collect_sorted_rows(
            with_payload(call_log_df), "n", "item_count"
        )
    ] == [1, 1] + [None] * 8


def make_call_log_row(
    call_id: int, pull_id: int, items: list | None, day: int = 1, **request_params
) -> dict:
    """Build a call log row from (trade_date, price) pairs. Pass `items=None` for a failed call."""
    body = json.dumps(
        {
            "fields": ["trade_date", *MEASURES],
            "items": [[trade_date, *[price] * 9] for trade_date, price in items or []],
        }
    )
    call_metadata = {
        "call_id": call_id,
        "pull_id": pull_id,
        "endpoint": "daily",
        "called_at": datetime(2012, 3, day),
    }
    return {
        **call_metadata,
        "body": body,
        "error_text": "timeout" if items is None else None,
        **request_params,
    }


def test_replayed_pull_resumes_from_failed_page(spark, tables):
    item = ("20120301", 1)
    page_params = {"endpoint": "ipos", "page_limit": 2}
    call_log = [
        make_call_log_row(1, 1, [item] * 2, page_offset=0, **page_params),
        make_call_log_row(2, 1, None, page_offset=2, **page_params),
    ]
    call_log += [
        make_call_log_row(3, 1, [item], page_offset=2, **page_params),
        make_call_log_row(4, 1, [], page_offset=4, **page_params),
    ]
    call_log += [
        make_call_log_row(5, 2, None, ts_code="A"),
        make_call_log_row(6, 2, [], ts_code="B"),
        make_call_log_row(7, 2, [item], ts_code="A"),
    ]
    call_log += [make_call_log_row(8, 3, [item], page_offset=0, **page_params)]
    attempts = collect_sorted_rows(
        vendor_pull_resume(spark, tables(vendor_replies=call_log)).drop("endpoint")
    )
    assert attempts == [
        (1, 1, 2, 1, 2, False),
        (1, 2, 2, 1, 0, False),
        (1, 3, 2, 1, 1, False),
        (2, 1, 2, 0, 3, True),
        (2, 2, 2, 0, 1, True),
        (2, 3, 1, 1, 1, False),
        (3, 1, 0, 0, 3, True),
        (3, 2, 0, 0, 1, True),
        (3, 3, 1, 1, 1, False),
    ]


def test_successive_pulls_upsert_quotes_and_retain_history_for_failed_codes(
    spark, tables, output
):
    updated_code = "600001.SH"
    failing_code = "600002.SH"
    call_log = [
        make_call_log_row(1, 1, [("20120301", 1)], ts_code=updated_code),
        make_call_log_row(2, 1, [("20120301", 5)], ts_code=failing_code),
    ]
    call_log += [
        make_call_log_row(
            3,
            2,
            [("20120301", 2), ("20120302", 3), ("20120303", 9), ("0", 9)],
            2,
            ts_code=updated_code,
        )
    ]
    call_log += [make_call_log_row(4, 2, None, 2, ts_code=failing_code)]
    universe = [make_snapshot(1, updated_code), make_snapshot(2, failing_code)]
    vendor_to_store(
        spark, tables(vendor_replies=call_log[:2], fundamentals=universe), output
    )
    initial_files = list_data_files(output, "fetched")
    result_df = vendor_to_store(
        spark, tables(vendor_replies=call_log, fundamentals=universe), output
    )
    assert collect_sorted_rows(
        result_df.where("cycle IN ('daily', 'weekly')"),
        "ts_code",
        "cycle",
        "open",
        "close",
        "pull_id",
    ) == [
        (updated_code, "daily", 2, 2, 2),
        (updated_code, "daily", 3, 3, 2),
        (updated_code, "weekly", 2, 3, None),
        (failing_code, "daily", 5, 5, 1),
        (failing_code, "weekly", 5, 5, None),
    ]
    assert initial_files < list_data_files(output, "fetched")
    assert report(output, "fetch_20120302") == {"succeeded_codes": 1, "failed_codes": 1}
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/quarantine/unfit_20120302"), "reason"
    ) == [("bad_date",)]
