"""Scalability tests: the maximum rows per task and the number of rows each job shuffles or broadcasts."""

import random
import uuid
from datetime import date, datetime, timedelta
from typing import NamedTuple

import pytest
from barsmith.functions.dates import format_yyyymmdd
from barsmith.jobs import discover_jobs
from barsmith.operators.quotes import (
    deduplicate_days_by_code,
    typed_deliveries,
    deduplicate_hot_keys,
)
from barsmith.schemas import MEASURES
from barsmith.session import TASK_BYTES_SETTING, configure_task_sizes
from tests.tables import (
    make_dataframe,
    make_quote,
    collect_sorted_rows,
    make_snapshot,
    write_tables,
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
CODES = [f"{600000 + number}.SH" for number in range(400)]
TRADING_DAYS = [
    date(2011, 1, 3) + timedelta(offset) for offset in range(84) if offset % 7 < 5
]
QUOTE_COUNT = len(CODES) * len(TRADING_DAYS)


class JobMetrics(NamedTuple):
    task_rows: int
    shuffled_rows: int


@pytest.fixture(scope="module")
def wide_market(spark, tmp_path_factory):
    """Write synthetic quotes for many codes, split across eight files."""
    keys = [(code, format_yyyymmdd(day)) for day in TRADING_DAYS for code in CODES]
    rng = random.Random(1)
    quotes = [
        make_quote(
            row_id,
            *key,
            pulled_at=datetime(2011, 4, 1),
            **{name: rng.uniform(1, 99) for name in MEASURES},
        )
        for row_id, key in enumerate(keys)
    ]
    staging_dir = write_tables(tmp_path_factory.mktemp("whole"), daily_quotes=quotes)
    data_dir = write_tables(
        tmp_path_factory.mktemp("wide"),
        fundamentals=[make_snapshot(*row) for row in enumerate(CODES)],
    )
    writer = spark.read.parquet(f"{staging_dir}/daily_quotes.parquet").write.option(
        "maxRecordsPerFile", QUOTE_COUNT // 8
    )
    writer.parquet(f"{data_dir}/daily_quotes.parquet", mode="overwrite")
    return data_dir


@pytest.fixture
def cost(spark, wide_market):
    """Return a function that measures a job in a session that would otherwise put all input in one task."""

    def measure_job(job_name: str) -> JobMetrics:
        session = spark.newSession()
        sc = spark.sparkContext
        job_group = uuid.uuid4().hex
        session.conf.set("spark.sql.shuffle.partitions", 1)
        session.conf.set("spark.sql.files.minPartitionNum", 1)
        session.conf.set(TASK_BYTES_SETTING, 200_000)
        first_stage_id = _get_next_stage_id(sc, f"before {job_group}")
        discover_jobs()[job_name](session, wide_market).write.format("noop").mode(
            "overwrite"
        ).save()
        stage_ids = range(first_stage_id, _get_next_stage_id(sc, f"after {job_group}"))
        as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
        status_store = sc._jsc.sc().statusStore()
        optional_metrics = [
            task.taskMetrics()
            for stage_id in stage_ids
            for task in as_java(status_store.taskList(stage_id, 0, 1000))
        ]
        task_metrics = [
            option.get() for option in optional_metrics if option.isDefined()
        ]
        return JobMetrics(
            max(
                task.inputMetrics().recordsRead()
                + task.shuffleReadMetrics().recordsRead()
                for task in task_metrics
            ),
            sum(task.shuffleWriteMetrics().recordsWritten() for task in task_metrics),
        )

    return measure_job


def _get_next_stage_id(sc, job_group: str) -> int:
    """Run a marker job and return its stage ID once the metrics of all earlier stages are recorded."""
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    sc.parallelize([0], 1).collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    (job_id,) = sc.statusTracker().getJobIdsForGroup(job_group)
    return sc.statusTracker().getJobInfo(job_id).stageIds[0]


def _get_broadcast_row_counts(spark, description: str) -> list[int]:
    """Return the row count of each broadcast in the SQL executions with the given job description."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    status_store = spark._jsparkSession.sharedState().statusStore()
    row_counts = []
    for execution_id in (
        execution.executionId()
        for execution in as_java(status_store.executionsList())
        if execution.description() == description
    ):
        nodes = [
            node
            for node in as_java(status_store.planGraph(execution_id).allNodes())
            if node.name() == "BroadcastExchange"
        ]
        metrics = [metric for node in nodes for metric in as_java(node.metrics())]
        if accumulator_ids := {
            metric.accumulatorId()
            for metric in metrics
            if metric.name() == "number of output rows"
        }:
            metric_entries = as_java(
                status_store.executionMetrics(execution_id).toList()
            )
            row_counts += [
                int(entry._2().replace(",", ""))
                for entry in metric_entries
                if entry._1() in accumulator_ids
            ]
    return row_counts


def test_task_sizing_scales_with_largest_input_and_preserves_smaller_partition_size(
    spark,
):
    session = spark.newSession()
    session.conf.set(MAX_PARTITION_BYTES_KEY, "1m")
    original_conf = session.conf.getAll
    configure_task_sizes(session, 2**20)
    assert session.conf.getAll == original_conf
    for input_bytes, expected_partitions in (
        (2**30, "192"),
        (6 * 2**30, "1152"),
        (2**30, "1152"),
    ):
        configure_task_sizes(session, input_bytes)
        assert (
            session.conf.get(MAX_PARTITION_BYTES_KEY),
            session.conf.get(INITIAL_PARTITION_NUM_KEY),
        ) == ("1m", expected_partitions)


@pytest.mark.parametrize(
    "job",
    [
        "scheduled_refresh",
        "multi_cycle_panel",
        "rolling_indicators",
        "top_movers",
        "store_backfill",
        "adjusted_bars",
        "quote_quality_audit",
        "period_to_date_bars",
        "quote_anomaly_scores",
    ],
)
def test_large_input_is_distributed_across_tasks(cost, job):
    assert cost(job).task_rows < QUOTE_COUNT * 0.75


def test_streaming_refresh_shuffles_each_quote_once(cost):
    assert cost("streaming_refresh").shuffled_rows < QUOTE_COUNT * 1.5


def test_only_hot_keys_are_deduplicated_before_shuffle_by_code(spark):
    hot_key_quotes = [
        make_quote(row_id, "A", f"2012010{row_id % 2 + 1}") for row_id in range(6)
    ]
    deliveries_df = make_dataframe(
        spark,
        "daily_quotes",
        [
            *hot_key_quotes,
            make_quote(6, "B", "20120101"),
            make_quote(7, "B", "20120101", None),
        ],
    )
    reduced_df = deduplicate_hot_keys(typed_deliveries(deliveries_df), most=3)
    assert collect_sorted_rows(reduced_df, "row_id") == [(4,), (5,), (6,), (7,)]
    assert collect_sorted_rows(
        deduplicate_days_by_code(reduced_df), "row_id", "close"
    ) == [(4, 10), (5, 10), (7, None)]


def test_full_refresh_shuffles_quotes_only_for_history_and_bars(cost):
    assert cost("full_refresh").shuffled_rows < QUOTE_COUNT * 2.75
