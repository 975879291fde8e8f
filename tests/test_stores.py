from datetime import date
from itertools import count
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from barsmith.errors import MissingInputError
from barsmith.schemas import COUNT, DATE, TEXT, layout
from barsmith.session import BUCKETS_SETTING
from barsmith.sources.folders import Folder
from barsmith.sources.keyed_table import KeyedTable
from barsmith.sources.snapshots import SnapshotStore
from barsmith.workspace import Workspace, materialize, get_shared_folder, staged
from tests.tables import list_data_files, collect_sorted_rows

SCHEMA = layout(code=TEXT, day=DATE, value=COUNT)
JANUARY, FEBRUARY, MARCH = (date(2012, month, 1) for month in (1, 2, 3))
STORED_ROWS = [("a", JANUARY, 1), ("a", FEBRUARY, 2), ("b", FEBRUARY, 3)]


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA)


@pytest.fixture
def table(spark, output, rows):
    return KeyedTable(
        Folder(spark, output), SCHEMA, ["code", "day"], month_of="day"
    ).open(rows(*STORED_ROWS))


def test_upsert_inserts_updates_and_rewrites_only_affected_partitions(
    table, rows, output
):
    january_files = list_data_files(output, "month=201201")
    for _ in range(2):
        table.upsert(rows(("a", FEBRUARY, None), ("c", MARCH, 4)))
        assert collect_sorted_rows(table.read()) == [
            ("a", JANUARY, 1),
            ("a", FEBRUARY, None),
            ("b", FEBRUARY, 3),
            ("c", MARCH, 4),
        ]
    assert list_data_files(output, "month=201201") == january_files
    assert not list_data_files(output, "_incoming") and not list_data_files(
        output, "_superseded"
    )


def test_open_does_not_reseed_existing_table(table, rows):
    assert (
        collect_sorted_rows(table.open(rows(("z", JANUARY, 0))).read()) == STORED_ROWS
    )


def test_open_rejects_schema_mismatch(table):
    mismatched_table = KeyedTable(
        table.root, layout(code=TEXT, day=DATE), table.key, table.month_of
    )
    with pytest.raises(ValueError, match="has the columns code, day, value"):
        mismatched_table.open()


def test_failed_rewrite_does_not_revert_later_upsert(table, rows):
    with pytest.raises(ZeroDivisionError):
        table.rewrite([(201202,)], lambda _: 1 / 0)
    table.upsert(rows(("a", FEBRUARY, 9)))
    assert collect_sorted_rows(table.open().read(), "value") == [(1,), (3,), (9,)]


def test_upsert_newer_ignores_stale_versions(table, rows):
    table.upsert_newer(
        rows(("a", FEBRUARY, 1), ("b", FEBRUARY, 5), ("b", FEBRUARY, 4)),
        version=["value"],
    )
    assert collect_sorted_rows(table.read(), "value") == [(1,), (2,), (5,)]


def test_replace_can_empty_a_partition(table, rows):
    table.replace(rows(("a", JANUARY, 1)).select("day"), rows())
    assert collect_sorted_rows(table.read()) == STORED_ROWS[1:]


@pytest.mark.parametrize("renames", [0, 1, 2, 3])
def test_interrupted_partition_swap_is_completed_on_next_run(
    table, rows, monkeypatch, renames
):
    def reopen_table():
        return KeyedTable(table.root, SCHEMA, table.key, table.month_of).open()

    def move_or_interrupt(folder, target):
        if next(call_counter) == renames:
            raise KeyboardInterrupt
        original_move(folder, target)

    original_move = Folder.move_to
    call_counter = count()
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "move_to", move_or_interrupt)
        reopen_table().upsert(
            rows(("a", JANUARY, 8), ("a", FEBRUARY, 9), ("c", MARCH, 4))
        )

    assert collect_sorted_rows(reopen_table().read(), "value") == [
        (3,),
        (4,),
        (8,),
        (9,),
    ]
    reopen_table().upsert(rows(("a", FEBRUARY, 5)))
    assert collect_sorted_rows(reopen_table().read(), "value") == [
        (3,),
        (4,),
        (5,),
        (8,),
    ]


def test_superseded_files_from_previous_run_are_archived_by_rename(table, rows, output):
    original_file_names = {
        path.name for path in list_data_files(output, "month=201202")
    }
    KeyedTable(table.root, SCHEMA, table.key, table.month_of).open().upsert(
        rows(("a", FEBRUARY, 9))
    )
    assert {
        path.name for path in list_data_files(output, "_superseded")
    } == original_file_names


def test_bucket_count_is_fixed_at_table_creation(spark, rows, output, setting):
    codes_df = rows(*((str(number), JANUARY, number) for number in range(100)))
    for num_buckets in ("5", "2"):
        setting(BUCKETS_SETTING, num_buckets)
        table = KeyedTable(
            Folder(spark, output), SCHEMA, ["code"], bucket_of="code"
        ).open()
        table.upsert(codes_df)
        assert len(table.partitions()) == 5 and table.read().count() == 100


def test_append_new_inserts_only_new_keys_without_rewriting_files(table, rows, output):
    files_before = list_data_files(output)
    for _ in range(2):
        table.append_new(rows(STORED_ROWS[1], ("c", FEBRUARY, 4)))
    assert collect_sorted_rows(table.read()) == [
        *STORED_ROWS,
        ("c", FEBRUARY, 4),
    ] and files_before < list_data_files(output)


def test_publish_replaces_output_only_after_successful_write(spark, rows, output):
    workspace = Workspace(spark, output, "test")
    folder = workspace.publish("bars", rows(*STORED_ROWS).write.parquet)
    with pytest.raises(SparkRuntimeException):
        workspace.publish(
            "bars",
            rows(*STORED_ROWS)
            .filter(F.assert_true(F.col("value") < 3).isNull())
            .write.parquet,
        )
    assert collect_sorted_rows(spark.read.parquet(folder.path)) == STORED_ROWS
    workspace.publish("bars", rows(STORED_ROWS[0]).write.parquet)
    assert collect_sorted_rows(spark.read.parquet(folder.path)) == STORED_ROWS[:1]


@pytest.fixture
def store(spark, output, rows):
    store = SnapshotStore(Folder(spark, output))
    store.publish(rows(*STORED_ROWS), FEBRUARY)
    store.publish(rows(STORED_ROWS[0]), JANUARY)
    return store


def test_read_latest_scans_only_latest_snapshot(store):
    assert collect_sorted_rows(store.read_latest()) == STORED_ROWS
    assert all("run_date=20120201" in path for path in store.read_latest().inputFiles())


def test_incomplete_snapshot_is_ignored(store, rows):
    rows(STORED_ROWS[0]).write.parquet(store.folder(MARCH).path)
    assert store.run_dates() == ["20120101", "20120201"]
    with pytest.raises(MissingInputError, match="20120301"):
        store.read(MARCH)
    store.publish(rows(STORED_ROWS[1]), MARCH)
    assert collect_sorted_rows(store.read(MARCH)) == [STORED_ROWS[1]]


def test_failed_overwrite_preserves_existing_snapshot(store, rows):
    with pytest.raises(SparkRuntimeException):
        store.publish(
            rows(*STORED_ROWS).filter(F.assert_true(F.col("value") < 3).isNull()),
            FEBRUARY,
        )
    assert collect_sorted_rows(store.read(FEBRUARY)) == STORED_ROWS


def test_empty_dataframe_overwrites_existing_snapshot_despite_skip_empty(store, rows):
    store.publish(rows(), FEBRUARY, skip_empty=True)
    assert collect_sorted_rows(store.read_all(SCHEMA), "run_date") == [("20120101",)]


def test_intermediate_tables_are_written_to_shared_folder(spark, rows):
    shared_path = get_shared_folder(spark).uri().removeprefix("file:")
    assert all(
        shared_path in path for path in materialize(rows(*STORED_ROWS)).inputFiles()
    )
    with staged(rows(*STORED_ROWS)) as staged_df:
        assert collect_sorted_rows(staged_df) == STORED_ROWS
        staged_files = staged_df.inputFiles()
    assert not any(Folder(spark, path).exists() for path in staged_files)


def test_shared_folder_does_not_fall_back_to_local_path_on_cluster():
    conf = {"spark.master": "yarn"}
    cluster_session = SimpleNamespace(
        conf=conf, sparkContext=SimpleNamespace(getCheckpointDir=lambda: None)
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
    conf["spark.checkpoint.dir"] = "hdfs:///scratch"
    assert get_shared_folder(cluster_session).path == "hdfs:///scratch/barsmith"
