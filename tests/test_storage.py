"""Tests for warehouse table storage and materialized intermediate results."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from settlebook.runtime.parallel import run_in_parallel
from settlebook.runtime.scratch import (
    materialize,
    materialize_steps,
    create_scratch_folder,
    scratch_scope,
)
from settlebook.sources import patched_table
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.sessions import stopped_at_commit


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key string, value int"
    ).coalesce(1)


@pytest.fixture
def table(warehouse, frame):
    table = warehouse.patched("table", "key")
    table.append(frame(("a", 1), ("a", 1), ("b", 1), (None, 1)), batch=0)
    return table


def test_upsert_replaces_all_rows_for_matching_keys_including_null(
    table, frame, warehouse
):
    table.upsert(frame(("a", 2), (None, 2), ("c", 2)))
    table.append(frame(("a", 3)))
    expected = [("a", 2), ("a", 3), ("b", 1), ("c", 2), (None, 2)]
    assert_same_rows(collect_rows(warehouse.patched("table").read()), expected)


def test_replace_deletes_keys_without_replacement_rows(table, frame):
    table.replace(frame(("a", 0), (None, 0)), frame(("b", 2)))
    assert_same_rows(collect_rows(table.read()), [("b", 1), ("b", 2)])


def test_replayed_batch_is_ignored_and_older_batch_is_rejected(table, frame):
    for _ in range(2):
        table.append(frame(("c", 5)), batch=5)
    with pytest.raises(ValueError, match="past batch 4"):
        table.append(frame(("c", 4)), batch=4)
    assert table.last_batch() == 5 and table.read().count() == 5


def test_interrupted_write_leaves_table_unchanged(table, frame):
    original_rows = collect_rows(table.read())
    with stopped_at_commit(1):
        table.upsert(frame(("a", 2)), batch=1)
    assert_same_rows(collect_rows(table.read()), original_rows)
    table.append(frame(("c", 3)), batch=1)
    assert_same_rows(collect_rows(table.read()), [*original_rows, ("c", 3)])


def test_small_batches_are_compacted_without_rewriting_large_snapshot(
    spark, warehouse, frame
):
    table = warehouse.patched("table", "key")
    root = Path(warehouse.path("table"))
    base_df = spark.range(100_000, numPartitions=1).selectExpr(
        "md5(string(id)) AS key", "0 AS value"
    )
    table.append(base_df, receipt={"base": "applied"})
    (snapshot,), max_folder_count = root.iterdir(), 0
    for batch_id in range(1, 51):
        batch_df = spark.sql(
            f"SELECT string({batch_id % 7}) AS key, {batch_id} AS value"
        )
        table.replace(
            batch_df,
            batch_df.filter("value % 5 > 0"),
            receipt={str(batch_id): "applied"},
        )
        max_folder_count = max(max_folder_count, len(list(root.iterdir())))
    assert list(root.glob("*_snapshot_*")) == [snapshot] and max_folder_count <= 26
    assert len(table.receipts()) == 51 and table.read().count() == 100_005
    expected = [(str(batch_id % 7), batch_id) for batch_id in (44, 46, 47, 48, 49)]
    assert_same_rows(collect_rows(table.read().filter("value > 0")), expected)


def test_batches_exceeding_base_size_are_compacted_into_snapshot(
    table, frame, monkeypatch
):
    monkeypatch.setattr(patched_table, "_MOST_LIVE_FOLDERS", 2)
    for value in (2, 3, 4):
        table.upsert(frame(("a", value)))
    assert_same_rows(collect_rows(table.read()), [("a", 4), ("b", 1), (None, 1)])
    superseded = table.superseded_folders()
    assert len(superseded) == 3 and all(Path(folder).is_dir() for folder in superseded)
    assert not any(
        folder in file for folder in superseded for file in table.read().inputFiles()
    )


def test_folders_from_previous_application_are_never_removed(
    table, frame, monkeypatch, warehouse
):
    (old_folder,) = Path(warehouse.path("table")).iterdir()
    monkeypatch.setattr(patched_table, "_written", {})
    for value in (2, 3, 4):
        table.upsert(frame(("a", value)))
        table.compact()
    assert (
        str(old_folder) in table.superseded_folders()
        and len(table.superseded_folders()) == 3
    )


def test_read_before_first_write_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.patched("table", "key").read()


def test_upsert_requires_key(warehouse, frame):
    with pytest.raises(ValueError, match="key"):
        warehouse.patched("table").upsert(frame(("a", 1)))


def test_replacing_partitioned_table_drops_old_partitions(warehouse, frame):
    warehouse.replace("layer/table", frame(("a", 1), (None, 2)), partition_by="key")
    assert collect_rows(warehouse.replace("layer/table", frame(("b", 3)), "key")) == [
        ("b", 3)
    ]


def test_materialize_writes_to_shared_checkpoint_dir(spark, frame):
    (file,) = materialize(frame(("a", 1))).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_scope_deletes_only_files_written_in_scope(spark, frame):
    def write_scratch_file() -> Path:
        return Path(urlparse(materialize(frame(("a", 1))).inputFiles()[0]).path)

    existing_file = write_scratch_file()
    with scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            *run_in_parallel(spark, write_scratch_file),
        ]
        assert all(file.exists() for file in scoped_files)
    assert existing_file.exists() and write_scratch_file().exists()
    assert not any(file.exists() for file in scoped_files)


def test_materialize_steps_keeps_only_final_result(spark, frame):
    intermediate_dfs = []

    def run_steps():
        intermediate_dfs.append(materialize(frame(("a", 1))))
        return intermediate_dfs[0].groupBy("key").count()

    assert collect_rows(materialize_steps(spark, run_steps)) == [("a", 1)]
    assert not Path(urlparse(intermediate_dfs[0].inputFiles()[0]).path).exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "step")


def test_run_in_parallel_preserves_result_order_and_propagates_errors(spark):
    assert run_in_parallel(spark, lambda: 1, lambda: 2) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda: 1, lambda: 1 / 0)
