import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from barsmith.functions.dates import (
    compact_date,
    iso_date,
    period_end,
    strict_compact_date,
)
from barsmith.functions.numbers import decimal_number, finite, round_half_even
from tests.awkward_market import BAD_DATES, BAD_ISO_DATES


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame(
        list(enumerate(values)), f"place INT, value {data_type}"
    ).orderBy("place")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_compact_date_accepts_only_valid_yyyymmdd(spark):
    parsed = evaluate(spark, compact_date, ["20120229", "99991231", *BAD_DATES])
    assert parsed == [date(2012, 2, 29), date.max, *[None] * len(BAD_DATES)]


def test_iso_date_requires_exact_format(spark):
    parsed = evaluate(spark, iso_date, ["2012-02-29", *BAD_ISO_DATES])
    assert parsed == [date(2012, 2, 29), *[None] * len(BAD_ISO_DATES)]


def test_strict_parsing_error_includes_invalid_date(spark):
    assert evaluate(spark, strict_compact_date, ["20120229", None]) == [
        date(2012, 2, 29),
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="20110229"):
        evaluate(spark, strict_compact_date, ["20110229"])


@pytest.mark.parametrize(
    "cycle, frequency",
    [("weekly", "W-FRI"), ("monthly", "M"), ("quarterly", "Q"), ("yearly", "Y")],
)
def test_period_end_matches_pandas_over_fifty_years(spark, cycle, frequency):
    days = pd.date_range("1990-01-01", "2039-12-31")
    period_ends = evaluate(
        spark, lambda date_col: period_end(date_col, cycle), days.date, "date"
    )
    assert period_ends == list(days.to_period(frequency).end_time.date)


def test_period_end_rejects_unknown_cycle():
    with pytest.raises(ValueError, match="hourly"):
        period_end("trade_date", "hourly")


@pytest.mark.parametrize("places", [1, 2])
def test_round_half_even_matches_numpy(spark, places):
    values = np.arange(-20_000, 20_001) / 1000
    rounded = evaluate(
        spark, lambda value: round_half_even(value, places), values.tolist(), "double"
    )
    assert rounded == values.round(places).tolist()
    assert not any(value == 0 and math.copysign(1, value) < 0 for value in rounded)


def test_non_finite_numbers_become_null(spark):
    values = [1e308, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, finite, values, "double") == [1e308, None, None, None, None]


def test_decimal_number_parses_only_finite_decimal_strings(spark):
    assert evaluate(spark, decimal_number, ["-1.5", "+.5", "5.", "5.6e+04"]) == [
        -1.5,
        0.5,
        5.0,
        56000.0,
    ]
    assert not any(
        evaluate(
            spark,
            decimal_number,
            ["", ".", " 1", "1\n", "1d", "0x1p3", "NaN", "inf", "1e999", None],
        )
    )
