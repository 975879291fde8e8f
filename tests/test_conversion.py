"""Tests for the file-based jobs, using CSV files on disk. The malformed lines are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from barsmith.audits.store import key_violations
from barsmith.errors import MissingInputError
from barsmith.plans.conversion import bars_from_latest_file, bars_idempotent
from barsmith.schemas import BARS_SCHEMA, DAILY_SCHEMA
from tests.tables import list_data_files, collect_sorted_rows

HEADER = ",".join(DAILY_SCHEMA.names)


def day(code: str, trade_date: str, price: object) -> str:
    return ",".join([code, trade_date, *[str(price)] * 9])


@pytest.fixture
def folder(tmp_path):
    lines_by_file = {
        "merged_stocks_data_20120106.csv": [
            f"{HEADER},cycle",
            day("A", "2012-01-06", 3) + ",weekly",
        ],
        "merged_stocks_data_20120314.csv": [
            HEADER,
            day("B", "20120313", 1),
            day("A", "20120314", 2),
            "",
            day("A", "20120313", "--"),
        ],
        "merged_stocks_data_20120315.csv.tmp": [HEADER, day("C", "20120315", 9)],
    }
    for file_name, lines in lines_by_file.items():
        (tmp_path / file_name).write_text("\r\n".join(lines))
    return str(tmp_path)


def test_converts_latest_file_in_cycle_order_with_iso_dates(
    spark, many_tasks, folder, output
):
    source_path = Path(folder, "merged_stocks_data_20120314.csv")
    original_bytes = source_path.read_bytes()
    bars_from_latest_file(spark, folder, output)

    lines = []
    for part_file in sorted(list_data_files(output, "converted", source_path.name)):
        header, *data_lines = part_file.read_text().splitlines()
        assert header == ",".join(BARS_SCHEMA.names)
        lines += data_lines
    assert lines[0] == day("A", "2012-03-14", 2.0) + ",daily"
    cycles = ("daily", "weekly", "monthly", "quarterly", "yearly")
    assert [(line.split(",")[-1], line[0]) for line in lines] == [
        (cycle, code) for cycle in cycles for code in "AB"
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/quarantine/malformed_lines"),
        "line_text",
        "problem",
    ) == [(day("A", "20120313", "--"), "number")]
    assert source_path.read_bytes() == original_bytes


def test_deduplication_keeps_last_line_when_file_spans_partitions(
    spark, setting, tmp_path
):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    lines = [HEADER, *(day("A", "20120314", price) for price in range(500, 0, -1))]
    (tmp_path / "merged_stocks_data_20120314.csv").write_text("\n".join(lines))
    assert set(
        collect_sorted_rows(bars_from_latest_file(spark, str(tmp_path)), "close")
    ) == {(1.0,)}


def test_both_conversion_passes_preserve_control_characters_in_codes(spark, tables):
    codes = ["\0", "a\0b", "a\rb", '"a"', "#a", "\ta", "a\\"]
    lines = [
        HEADER,
        *(day(code, "20120314", "" if code == "\0" else 1) for code in codes),
    ]
    file_name = "merged_stocks_data_20120314.csv"
    rows = [
        {"line_id": line_id, "file_name": file_name, "line_text": line}
        for line_id, line in enumerate(lines)
    ]
    data_dir = tables(history_lines=rows)
    assert {
        code
        for (code,) in collect_sorted_rows(
            bars_from_latest_file(spark, data_dir), "ts_code"
        )
    } == set(codes)
    assert (
        collect_sorted_rows(
            bars_idempotent(spark, data_dir).filter("cycle = 'daily'"), "code_count"
        )
        == [(len(codes),)] * 2
    )


def test_key_violations_raises_on_missing_input_directory(spark, tmp_path):
    with pytest.raises(MissingInputError, match="neither"):
        key_violations(spark, str(tmp_path / "absent"))
