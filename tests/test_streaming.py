"""Test file-source streaming jobs with restarts, late data and replayed micro-batches."""

import random
from datetime import date, datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barsmith.functions.dates import format_yyyymmdd
from barsmith.jobs import discover_jobs
from barsmith.operators.bars import build_multi_cycle_bars
from barsmith.operators.quotes import get_current_quotes, typed_deliveries
from barsmith.schemas import COUNT, PRICE_COLUMNS
from barsmith.session import FILES_PER_BATCH_SETTING
from barsmith.sources.folders import Folder
from barsmith.sources.keyed_table import KeyedTable
from barsmith.sources.serving import ServingTable
from barsmith.statements import load_statement
from barsmith.streaming.arrivals import stream_parquet_folder
from barsmith.streaming.bars import absorb_deliveries, streaming_refresh
from barsmith.streaming.files import streaming_csv_to_store
from barsmith.streaming.outages import streaming_vendor_outages
from barsmith.streaming.quotes import (
    quote_board_job,
    streaming_move_alerts,
    streaming_quote_landing,
)
from barsmith.streaming.universe import streaming_universe
from barsmith.workspace import Workspace
from tests.awkward_market import generate_edge_case_market
from tests.comparison import assert_same_rows, run_sql
from tests.tables import (
    make_arrow_table,
    list_data_files,
    make_dataframe,
    make_quote,
    collect_sorted_rows,
    make_snapshot,
)


class StreamingFileSource:
    """Simulate a streaming source by adding Parquet files to one directory per input table."""

    def __init__(self, folder):
        self.folder = folder
        self.path = str(folder)
        self.numbers = count()

    def deliver(self, table_name: str, *rows: dict) -> str:
        (self.folder / f"{table_name}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, list(rows)),
            self.folder / f"{table_name}.parquet" / f"{next(self.numbers)}.parquet",
        )
        return self.path


@pytest.fixture(autouse=True)
def one_file_per_batch(setting):
    setting(FILES_PER_BATCH_SETTING, "1")


@pytest.fixture
def inbox(tmp_path):
    return StreamingFileSource(tmp_path)


@pytest.mark.parametrize(
    "name",
    [
        "streaming_refresh",
        "streaming_bar_load",
        "streaming_quote_board",
        "streaming_universe",
        "streaming_delivery_monitor",
        "streaming_vendor_outages",
    ],
)
def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, shuffled_market, output, monkeypatch, name
):
    job = discover_jobs()[name]
    original_rewrite = KeyedTable.rewrite
    call_counter = count(1)

    def fail_after_second_write(*args):
        original_rewrite(*args)
        if next(call_counter) == 2:
            raise RuntimeError("stopped")

    monkeypatch.setattr(KeyedTable, "rewrite", fail_after_second_write)
    with pytest.raises(StreamingQueryException, match="stopped"):
        job(spark, shuffled_market, output)
    assert_same_rows(
        job(spark, shuffled_market, output),
        run_sql(shuffled_market, load_statement(name)),
    )


@pytest.fixture(scope="module")
def shuffled_market(tmp_path_factory):
    """Split the randomly ordered edge-case rows across files so that they arrive out of order."""
    source = StreamingFileSource(tmp_path_factory.mktemp("shuffled"))
    for table_name, rows in generate_edge_case_market().items():
        for file_index in range(3):
            source.deliver(table_name, *rows[file_index::3])
    return source.path


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in discover_jobs()
        if name.startswith("streaming_") and "csv" not in name
    ],
)
def test_results_are_independent_of_arrival_order(spark, shuffled_market, name):
    assert_same_rows(
        discover_jobs()[name](spark, shuffled_market),
        run_sql(shuffled_market, load_statement(name)),
    )


@pytest.mark.parametrize("size", ["market", "odd_market"])
def test_csv_ingestion_handles_out_of_order_files_and_restart(
    spark, request, tmp_path, output, monkeypatch, size
):
    data_dir = request.getfixturevalue(size)
    source_dir = tmp_path / "watched"
    original_rewrite = KeyedTable.rewrite
    source_dir.mkdir()
    assert (
        streaming_csv_to_store(spark, data_dir, output, str(source_dir))
        .where("source_file IS NOT NULL")
        .isEmpty()
    )
    lines_pdf = (
        pq.read_table(f"{data_dir}/history_lines.parquet")
        .sort_by("line_id")
        .to_pandas()
    )
    for file_name, file_lines in reversed(list(lines_pdf.groupby("file_name"))):
        (source_dir / file_name).write_text("".join(file_lines["line_text"] + "\n"))

    def fail_after_write(*args):
        original_rewrite(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(KeyedTable, "rewrite", fail_after_write)
        streaming_csv_to_store(spark, data_dir, output, str(source_dir))
    result_df = streaming_csv_to_store(
        spark, data_dir, output, str(source_dir), files_per_batch=3
    )
    assert_same_rows(
        result_df, run_sql(data_dir, load_statement("streaming_csv_to_store"))
    )
    malformed_lines = run_sql(
        data_dir,
        f"FROM ({load_statement('history_csv_scan')}) WHERE problem IS NOT NULL",
    )
    assert (
        spark.read.parquet(f"{output}/quarantine/malformed_lines").count()
        == malformed_lines.num_rows
    )


def test_sparse_histories_match_full_rebuild_after_every_batch(spark, output):
    """Sparse dates around year ends and frequent null prices cover every lookback distance to the previous close."""
    rng = random.Random(3)
    days = [
        date(year, 1, 1) + timedelta(offset)
        for year in (2009, 2010, 2012)
        for offset in (-40, -8, -2, 0, 3, 95)
    ]
    table = ServingTable(Folder(spark, output), row_id=COUNT).open()
    row_ids = rng.sample(range(4000), 4000)
    applied_quotes = []
    for batch_index in range(4):
        batch = [
            make_quote(
                row_id, str(row_id % 331), format_yyyymmdd(rng.choice(days)), row_id
            )
            for row_id in row_ids[batch_index::4]
        ]
        for delivery in batch:
            delivery.update(
                {name: None for name in PRICE_COLUMNS if rng.random() < 0.2}
            )
        absorb_deliveries(
            table,
            typed_deliveries(make_dataframe(spark, "daily_quotes", batch)).drop(
                "pulled_at"
            ),
        )
        applied_quotes += batch
        expected_df = build_multi_cycle_bars(
            get_current_quotes(make_dataframe(spark, "daily_quotes", applied_quotes))
        )
        assert_same_rows(table.read().drop("row_id"), expected_df)


def test_correction_deletes_bar_and_updates_next_bar(spark, inbox, output):
    def refresh_monthly_bars(*deliveries):
        bars_df = streaming_refresh(
            spark, inbox.deliver("daily_quotes", *deliveries), output
        )
        return [
            row[1:]
            for row in collect_sorted_rows(
                bars_df.where("cycle = 'monthly'"), "trade_date", "close", "pre_close"
            )
        ]

    assert refresh_monthly_bars(
        make_quote(1, "A", "20091110", 8.0),
        make_quote(2, "A", "20120110", 9.0),
        make_quote(3, "A", "20120210", 10.0),
    ) == [(8, 0), (9, 8), (10, 9)]
    files_before = list_data_files(output, "live_bars", "month=200911")
    assert refresh_monthly_bars(
        make_quote(9, "A", "20120110", None), make_quote(10, "A", "0")
    ) == [(8, 0), (10, 8)]
    assert refresh_monthly_bars(make_quote(5, "A", "20120110", 7.0)) == [
        (8, 0),
        (10, 8),
    ]
    assert list_data_files(output, "live_bars", "month=200911") == files_before
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/quarantine/live_bars_bad_dates"), "row_id"
    ) == [(10,)]


def test_landing_is_append_only_and_deduplicates_across_restarts(spark, inbox, output):
    streaming_quote_landing(
        spark,
        inbox.deliver("daily_quotes", make_quote(1, "A", "20100104", 0.0)),
        output,
    )
    files_before = list_data_files(output, "landed_quotes")
    inbox.deliver(
        "daily_quotes",
        make_quote(2, "A", "20100104", -0.0),
        make_quote(3, "A", "20100104", 2.0),
    )
    assert collect_sorted_rows(
        streaming_quote_landing(spark, inbox.path, output), "close"
    ) == [(0.0,), (2.0,)]
    assert files_before < list_data_files(output, "landed_quotes")


def test_alert_is_emitted_once_and_never_retracted(spark, inbox, output):
    inbox.deliver("fundamentals", make_snapshot(1, "600001.SH"))
    for row_id, pct_chg in enumerate([9.9, 10.0, 1.0]):
        inbox.deliver(
            "daily_quotes", make_quote(row_id, "600001.SH", "20120301", pct_chg=pct_chg)
        )
        assert collect_sorted_rows(
            streaming_move_alerts(spark, inbox.path, output), "direction", "name"
        ) == [("up", "Alpha")]


def test_code_can_leave_and_reenter_universe(spark, inbox, output):
    def is_in_universe_after(snapshot):
        return (
            streaming_universe(
                spark, inbox.deliver("fundamentals", snapshot), output
            ).count()
            == 1
        )

    inbox.deliver("listings")
    assert is_in_universe_after(make_snapshot(1, "600001.SH", "20120131"))
    assert not is_in_universe_after(
        make_snapshot(2, "600001.SH", "20120229", name="ST Alpha")
    )
    assert not is_in_universe_after(make_snapshot(3, "600001.SH", "20111230"))
    assert is_in_universe_after(make_snapshot(4, "600001.SH", "20120314"))


def test_late_arriving_failure_merges_two_outages(spark, inbox, output):
    def detect_outages(*offsets_seconds):
        failure = {
            "pull_id": 1,
            "endpoint": "daily",
            "ts_code": "A",
            "error_text": "timeout",
        }
        failed_calls = [
            {
                **failure,
                "call_id": offset,
                "called_at": datetime(2012, 3, 14, 23, 59) + timedelta(seconds=offset),
            }
            for offset in offsets_seconds
        ]
        return collect_sorted_rows(
            streaming_vendor_outages(
                spark, inbox.deliver("vendor_replies", *failed_calls), output
            ),
            "failure_count",
            "code_count",
        )

    assert detect_outages(0, 120) == [(1, 1), (1, 1)]
    assert detect_outages(60) == [(3, 1)]


def test_running_query_publishes_quote_board_after_every_batch(spark, inbox, output):
    inbox.deliver("daily_quotes")
    job = quote_board_job(
        stream_parquet_folder(
            spark, f"{inbox.path}/daily_quotes.parquet", "daily_quotes"
        ),
        Workspace(spark, output, "test"),
    )
    (query,) = job.start(processingTime="100 milliseconds")
    try:
        for quote, expected in [
            (make_quote(1, "A", "20120302", 1.0), (1.0, date(2012, 3, 2))),
            (make_quote(2, "A", "20120301", 2.0), (1.0, date(2012, 3, 1))),
            (make_quote(3, "A", "20120302", 3.0), (3.0, date(2012, 3, 1))),
        ]:
            inbox.deliver("daily_quotes", quote)
            query.processAllAvailable()
            assert collect_sorted_rows(job.result(), "close", "first_date") == [
                expected
            ]
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
