import math

import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows

ROWS = {"code": ["a", "b"], "close": [1.0, None]}


def test_ignores_row_and_column_order():
    assert_same_rows(
        pa.table(ROWS), pa.table({"close": [None, 1.0], "code": ["b", "a"]})
    )


@pytest.mark.parametrize(
    "changed",
    [
        {"code": ["a", "b "]},
        {"close": [1.0001, None]},
        {"close": [1.0, math.nan]},
        {"close": [1, None]},
        {"code": ["a"], "close": [1.0]},
    ],
)
def test_detects_value_type_and_row_count_mismatches(changed):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table(ROWS), pa.table({**ROWS, **changed}))
