"""Reconcile a table's stored period bars against bars recomputed from its daily rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.dates import PERIOD_CYCLES
from barsmith.functions.text import first_matching_label, non_empty
from barsmith.operators.bars import extract_daily_rows, build_multi_cycle_bars
from barsmith.operators.evaluation import with_columns_no_pushdown
from barsmith.operators.quotes import HALF_CENT, with_finite_measures
from barsmith.schemas import BAR_KEY, MEASURES


def find_discrepancies(bars: DataFrame) -> DataFrame:
    """Return period bars whose `finding` is 'missing', 'orphan' or 'differs', naming mismatches in `differing`.

    The `stored` and `expected` structs hold each side's measures, and are null when that side has no bar.
    """
    bars = with_finite_measures(bars)
    rebuilt = build_multi_cycle_bars(extract_daily_rows(bars), PERIOD_CYCLES)
    expected = rebuilt.select(*BAR_KEY, F.struct(*MEASURES).alias("expected"))
    stored = bars.filter(F.col("cycle").isin(*PERIOD_CYCLES)).select(
        *BAR_KEY, F.struct(*MEASURES).alias("stored")
    )

    def is_mismatch(name: str) -> Column:
        left = F.col("stored")[name]
        right = F.col("expected")[name]
        return (left.isNull() != right.isNull()) | (F.abs(left - right) > HALF_CENT)

    mismatches = non_empty(
        F.concat_ws(",", *(F.when(is_mismatch(name), name) for name in MEASURES))
    )
    both_exist = F.isnotnull("stored") & F.isnotnull("expected")
    compared = with_columns_no_pushdown(
        stored.join(expected, list(BAR_KEY), "full"),
        {"differing": F.when(both_exist, mismatches)},
    )
    findings = {
        "missing": F.isnull("stored"),
        "orphan": F.isnull("expected"),
        "differs": F.isnotnull("differing"),
    }
    return compared.withColumn("finding", first_matching_label(findings)).filter(
        F.isnotnull("finding")
    )
