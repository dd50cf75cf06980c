"""Test table publishing, on-disk layout and the shared working directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from dockwind.errors import ConcurrentWriteError
from dockwind.store import Store, Table
from dockwind.workspace import (
    checkpointed,
    run_concurrently,
    get_shared_folder,
    written,
)
from tests.builders import create_df
from tests.compare import collect_sorted_tuples, collect_sorted_values

UNPARTITIONED_TABLE = Table("plain")
PARTITIONED_TABLE = Table("by_day", partition_by=("day",), cluster_by=("n",))
MONDAY = date(2026, 5, 18)
TUESDAY = date(2026, 5, 19)


def create_numbers_df(spark, *rows):
    return create_df(spark, "day date, n int", list(rows))


def test_tables_become_visible_atomically_on_publish(spark, store):
    store.replace(UNPARTITIONED_TABLE, create_numbers_df(spark, (MONDAY, 1)))
    store.replace(PARTITIONED_TABLE, create_numbers_df(spark, (MONDAY, 1)))
    assert UNPARTITIONED_TABLE not in Store(spark, store.root)
    store.publish()
    assert Store(spark, store.root).register_views() == ["by_day", "plain"]
    assert collect_sorted_tuples(spark.sql("SELECT * FROM by_day")) == [(MONDAY, 1)]


def test_failed_run_leaves_published_tables_unchanged(spark, store):
    with store:
        store.replace(UNPARTITIONED_TABLE, create_numbers_df(spark, (MONDAY, 1)))
    with pytest.raises(ZeroDivisionError), Store(spark, store.root) as failing_store:
        failing_store.replace(
            UNPARTITIONED_TABLE, create_numbers_df(spark, (MONDAY, 2))
        )
        failing_store.progress["step"] = 1
        raise ZeroDivisionError
    reopened_store = Store(spark, store.root)
    assert collect_sorted_values(reopened_store.read(UNPARTITIONED_TABLE), "n") == [1]
    assert reopened_store.progress == {}
    assert reopened_store.unused_folders() == []
    reopened_store.publish()
    assert len(reopened_store.unused_folders()) == 1


def test_partition_overwrite_leaves_other_partitions_unchanged(spark, store):
    store.replace(
        PARTITIONED_TABLE,
        create_numbers_df(spark, (MONDAY, 1), (TUESDAY, 2), (None, 3)),
    )
    monday_files = store.read(PARTITIONED_TABLE, [MONDAY]).inputFiles()
    store.replace_partitions(PARTITIONED_TABLE, create_numbers_df(spark, (TUESDAY, 4)))
    store.replace_partitions(PARTITIONED_TABLE, create_numbers_df(spark))
    store.append(PARTITIONED_TABLE, create_numbers_df(spark, (TUESDAY, 5)))
    assert collect_sorted_values(store.read(PARTITIONED_TABLE), "n") == [1, 3, 4, 5]
    assert store.read(PARTITIONED_TABLE, [MONDAY]).inputFiles() == monday_files

    store.replace_partitions(
        PARTITIONED_TABLE, create_numbers_df(spark), periods=[TUESDAY]
    )
    assert store.days(PARTITIONED_TABLE) == [MONDAY]


def test_small_appends_are_compacted_and_latest_release_is_found_without_listing(
    spark, store, monkeypatch
):
    monkeypatch.setattr("dockwind.store.MERGED_WRITES", 2)
    for n in range(7):
        with Store(spark, store.root) as batch_store:
            batch_store.append(
                PARTITIONED_TABLE,
                create_numbers_df(spark, (MONDAY, n), *[(TUESDAY, -1)] * (n == 0)),
            )
        assert (
            len(batch_store.folders(PARTITIONED_TABLE, [MONDAY])) == (n + 1).bit_count()
        )
    monkeypatch.delattr("dockwind.files.FileSystem.names")
    assert collect_sorted_values(
        Store(spark, store.root).read(PARTITIONED_TABLE), "n"
    ) == list(range(-1, 7))


def test_empty_table_preserves_schema(spark, store):
    store.replace(PARTITIONED_TABLE, create_numbers_df(spark))
    assert store.read(PARTITIONED_TABLE).dtypes == [("day", "date"), ("n", "int")]
    assert store.read(PARTITIONED_TABLE).isEmpty()


def test_clustered_files_are_sorted(spark, store):
    rows = [(day, n * 37 % 101) for n in range(101) for day in (MONDAY, TUESDAY)]
    store.replace(PARTITIONED_TABLE, create_numbers_df(spark, *rows))
    files = [
        pq.ParquetFile(path).read() for path in Path(store.root).rglob("*.parquet")
    ]
    assert [file["n"].to_pylist() for file in files] == [list(range(101))] * 2


def test_publish_raises_on_concurrent_write(spark, store):
    Store(spark, store.root).publish()
    with pytest.raises(ConcurrentWriteError):
        store.publish()


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in path for path in written(spark.range(3)).inputFiles())
    assert checkpointed(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
