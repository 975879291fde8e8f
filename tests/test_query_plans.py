"""Test the physical plan properties that determine whether a job scales on a cluster."""

import re

import pytest

from barsmith.analytics.events import name_change_event_study
from barsmith.analytics.indicators import rolling_indicators
from barsmith.analytics.moves import top_movers
from barsmith.analytics.risk import market_beta
from barsmith.analytics.timeframes import (
    adjusted_bars,
    multi_cycle_panel,
    period_to_date_bars,
)
from barsmith.operators.master import build_master
from barsmith.plans.bars import bars_weekly, period_returns
from barsmith.sources.folders import Folder
from barsmith.sources.serving import ServingTable
from barsmith.sources.tables import read_feeds, read_table


@pytest.fixture
def plan(capsys, setting):
    setting("spark.sql.maxMetadataStringLength", "1000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        bars_weekly,
        period_returns,
        adjusted_bars,
        period_to_date_bars,
        multi_cycle_panel,
        rolling_indicators,
    ],
)
def test_bar_jobs_use_one_scan_two_shuffles_and_no_python_udfs(
    spark, small_market, plan, job
):
    plan_text = plan(job(spark, small_market))
    assert (plan_text.count("FileScan"), plan_text.count("Exchange")) == (1, 2)
    assert not re.search("Python|Pandas|SinglePartition|Cartesian", plan_text)


def test_deliveries_are_partially_aggregated_before_shuffle(spark, small_market, plan):
    assert (
        "partial_max_by"
        in plan(bars_weekly(spark, small_market)).rpartition("Exchange")[2]
    )


@pytest.mark.parametrize("job", [market_beta, name_change_event_study])
def test_reused_quotes_are_scanned_once(spark, small_market, plan, job):
    result_df = job(spark, small_market)
    result_df.collect()
    final_plan = re.split(r"^\+- == Initial Plan", plan(result_df), flags=re.MULTILINE)[
        0
    ]
    assert len(re.findall("FileScan.*daily_quotes", final_plan)) == 1


def test_master_pushes_down_filters_and_prunes_columns(spark, small_market, plan):
    plan_text = plan(build_master(read_feeds(spark, small_market)))
    assert "StringStartsWith(ts_code,6)" in plan_text
    assert not re.search("website|enname|pct_chg|FullOuter|Window", plan_text)


def test_top_movers_applies_group_limit_before_shuffle(spark, small_market, plan):
    assert re.search(
        "WindowGroupLimit .* 10, Partial", plan(top_movers(spark, small_market))
    )


def test_serving_table_read_prunes_partitions(spark, small_market, output, plan):
    table = ServingTable(Folder(spark, output)).open(
        read_table(spark, small_market, "bar_store")
    )
    pruned_df = table.read({(201201, 0), (201202, 0)})
    assert re.search(
        r"PartitionFilters: \[[^]]*month[^]]*bucket[^]]* IN \(201201/0,201202/0\)",
        plan(pruned_df),
    )
