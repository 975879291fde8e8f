import io
from datetime import date

import pyarrow.csv
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from barsmith.operators.bars import build_multi_cycle_bars
from barsmith.plans.bars import bars_all_cycles
from barsmith.plans.history import daily_normalized
from barsmith.schemas import BARS_SCHEMA
from barsmith.sources.tables import read_quotes
from tests.comparison import assert_same_rows
from tests.tables import list_data_files, make_quote, report, collect_sorted_rows

# The first code is in reverse date order and spans a year end and a leap day. The second has nulls, a week
# without a close and a Saturday quote. The third has an actual close of 0, as opposed to a missing one.
DAILY_BARS_CSV = """\
ts_code,trade_date,open,high,low,close,pre_close,change,pct_chg,vol,amount
600001.SH,2024-02-29,12,13,11,12.5,12,0.5,4.1667,60,750
600001.SH,2024-02-01,11.5,12.5,11,12,11.5,0.5,4.3478,50,600
600001.SH,2024-01-31,11,12,10.5,11.5,11,0.5,4.5455,40,460
600001.SH,2024-01-02,10.5,11.5,10,11,10.5,0.5,4.7619,30,330
600001.SH,2023-12-29,10,11,9.5,10.5,10,0.5,5,20,210
600001.SH,2023-12-28,9.5,10.5,9,10,9.5,0.5,5.2632,10,100
000002.SZ,2024-01-02,,8.5,7.5,8,,,,,
000002.SZ,2024-01-03,7.9,8.2,7.8,,,,,,
000002.SZ,2024-01-09,8,9,7,,,,,5,40
000002.SZ,2024-01-13,8,8.25,8,8.125,,,,7,57
300003.SZ,2024-01-05,1,1,0,0,,,,1,1
300003.SZ,2024-01-08,2,2,2,2,,,,1,2
"""

PERIOD_BARS_CSV = """\
ts_code,trade_date,cycle,open,high,low,close,pre_close,change,pct_chg,vol,amount
600001.SH,2023-12-29,weekly,9.5,11,9,10.5,0,10.5,0,30,310
600001.SH,2024-01-05,weekly,10.5,11.5,10,11,10.5,0.5,4.76,30,330
600001.SH,2024-02-02,weekly,11,12.5,10.5,12,11,1,9.09,90,1060
600001.SH,2024-03-01,weekly,12,13,11,12.5,12,0.5,4.17,60,750
600001.SH,2023-12-31,monthly,9.5,11,9,10.5,0,10.5,0,30,310
600001.SH,2024-01-31,monthly,10.5,12,10,11.5,10.5,1,9.52,70,790
600001.SH,2024-02-29,monthly,11.5,13,11,12.5,11.5,1,8.7,110,1350
600001.SH,2023-12-31,quarterly,9.5,11,9,10.5,0,10.5,0,30,310
600001.SH,2024-03-31,quarterly,10.5,13,10,12.5,10.5,2,19.05,180,2140
600001.SH,2023-12-31,yearly,9.5,11,9,10.5,0,10.5,0,30,310
600001.SH,2024-12-31,yearly,10.5,13,10,12.5,10.5,2,19.05,180,2140
000002.SZ,2024-01-05,weekly,7.9,8.5,7.5,8,0,8,0,0,0
000002.SZ,2024-01-19,weekly,8,8.25,8,8.125,8,0.12,1.56,7,57
000002.SZ,2024-01-31,monthly,7.9,9,7,8.125,0,8.12,0,12,97
000002.SZ,2024-03-31,quarterly,7.9,9,7,8.125,0,8.12,0,12,97
000002.SZ,2024-12-31,yearly,7.9,9,7,8.125,0,8.12,0,12,97
300003.SZ,2024-01-05,weekly,1,1,0,0,0,0,0,1,1
300003.SZ,2024-01-12,weekly,2,2,2,2,0,2,0,1,2
300003.SZ,2024-01-31,monthly,1,2,0,2,0,2,0,2,3
300003.SZ,2024-03-31,quarterly,1,2,0,2,0,2,0,2,3
300003.SZ,2024-12-31,yearly,1,2,0,2,0,2,0,2,3
"""


def parse_csv(spark, text):
    convert_options = pyarrow.csv.ConvertOptions(
        column_types=to_arrow_schema(BARS_SCHEMA)
    )
    return spark.createDataFrame(
        pyarrow.csv.read_csv(io.BytesIO(text.encode()), convert_options=convert_options)
    )


@pytest.fixture(scope="module")
def days(spark):
    return parse_csv(spark, DAILY_BARS_CSV)


def test_period_bars_match_hand_computed_values(spark, days):
    assert_same_rows(
        build_multi_cycle_bars(days).where("cycle <> 'daily'"),
        parse_csv(spark, PERIOD_BARS_CSV),
    )


def test_daily_rows_pass_through_unchanged(days):
    assert collect_sorted_rows(
        build_multi_cycle_bars(days).where("cycle = 'daily'").drop("cycle")
    ) == collect_sorted_rows(days)


def test_extra_columns_are_preserved_on_daily_rows_only(days):
    bars_df = build_multi_cycle_bars(
        days.withColumn("source", F.lit("feed")), ["daily", "yearly"]
    )
    assert set(collect_sorted_rows(bars_df, "cycle", "source")) == {
        ("daily", "feed"),
        ("yearly", None),
    }


def test_already_converted_input_is_returned_unchanged(days):
    bars_df = build_multi_cycle_bars(days)
    assert build_multi_cycle_bars(bars_df) is bars_df


def test_result_is_independent_of_input_row_order(spark, small_market):
    quotes = read_quotes(spark, small_market).toArrow()
    date_desc_df = spark.createDataFrame(quotes.sort_by([("trade_date", "descending")]))
    volume_sorted_df = spark.createDataFrame(quotes.sort_by("vol"))
    assert collect_sorted_rows(
        build_multi_cycle_bars(date_desc_df)
    ) == collect_sorted_rows(build_multi_cycle_bars(volume_sorted_df))


def test_deduplicates_to_latest_whole_row_and_quarantines_invalid_dates(
    spark, tables, output
):
    quotes = [
        make_quote(9, "A", "20120301", vol=None),
        make_quote(1, "A", "20120301", 7.0),
        make_quote(5, "B", "20120230"),
    ]
    bars_df = bars_all_cycles(spark, tables(daily_quotes=quotes), output)
    assert collect_sorted_rows(
        bars_df.where("cycle = 'daily'"), "trade_date", "close", "vol"
    ) == [(date(2012, 3, 1), 10.0, None)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/quarantine/bad_dates"), "row_id", "trade_date"
    ) == [(5, "20120230")]
    assert report(output, "all_cycles") == {"row_count": 5, "code_count": 1}


def test_bars_all_cycles_is_idempotent(spark, small_market, output):
    first_run_rows = collect_sorted_rows(bars_all_cycles(spark, small_market, output))
    assert (
        collect_sorted_rows(bars_all_cycles(spark, small_market, output))
        == first_run_rows
    )


def test_normalized_history_is_written_sorted_and_deduplicated(
    spark, small_market, output
):
    daily_normalized(spark, small_market, output)
    part_dfs = [
        spark.read.parquet(str(part_file))
        for part_file in sorted(list_data_files(output, "daily"))
    ]
    keys = [
        (row.ts_code, row.trade_date)
        for part_df in part_dfs
        for row in part_df.collect()
    ]
    assert keys and keys == sorted(set(keys))
