"""Tests for versioned tables, leases and scratch storage."""

import os
import time
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from skyledger.storage.files import StoragePath
from skyledger.storage.lease import LeaseHeldError, LeaseExpiredError, lease
from skyledger.storage.scratch import materialize, materialized, scratch_path
from skyledger.storage.table import MAX_LAYERS, Table
from tests.comparing import assert_same_rows

SCHEMA = "key bigint, value string"


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), SCHEMA)


@pytest.fixture(params=["written", "adopted"])
def table(request, spark, tmp_path, rows) -> Table:
    """Return a table with keys 1, 2, 3 and 4 across three partitions."""
    initial_df = rows((1, "a"), (2, "b"), (3, "c"), (4, "d"))
    table = Table(spark, tmp_path / "t", SCHEMA, "key % 3")
    if request.param == "written":
        table.append(initial_df)
        return table
    initial_df.write.parquet(str(tmp_path / "existing"))
    return table.adopt(tmp_path / "existing")


def test_missing_table_reads_as_empty(spark, tmp_path):
    table = Table(spark, tmp_path / "absent", SCHEMA)
    assert not table.exists()
    assert (
        table.read().dtypes == [("key", "bigint"), ("value", "string")]
        and table.read().isEmpty()
    )
    with pytest.raises(FileNotFoundError):
        Table.open(spark, tmp_path / "absent")


def test_upsert_updates_and_inserts(table, rows):
    table.upsert(rows((1, "new"), (7, "added")), ["key"])
    assert_same_rows(
        table.read(), [(1, "new"), (2, "b"), (3, "c"), (4, "d"), (7, "added")]
    )
    assert_same_rows(table.read([1, 0]), [(1, "new"), (3, "c"), (4, "d"), (7, "added")])


def test_upsert_writes_only_changed_rows(spark, table, rows):
    files_before = set(table.read().inputFiles())
    table.upsert(rows((1, "new")), ["key"])
    [new_file] = set(table.read().inputFiles()) - files_before
    assert (
        Path(new_file).parent.name == "part=1"
        and spark.read.parquet(new_file).count() == 1
    )


def test_compaction_merges_small_layers_without_rewriting_large_layer(
    spark, tmp_path, rows
):
    table, expected = Table(spark, tmp_path, SCHEMA), {
        key: str(key) for key in range(30_000)
    }
    large_layer_files = set(
        table.append(
            spark.range(30_000).selectExpr("id AS key", "string(id) AS value")
        ).inputFiles()
    )
    for step in range(MAX_LAYERS + 2):
        if step % 3:
            table.upsert(
                rows((step % 5, f"step {step}"), (None, f"step {step}")), ["key"]
            )
            expected |= dict.fromkeys([step % 5, None], f"step {step}")
        else:
            deleted_values = [str(100 + step), f"step {step - 2}"]
            table.replace(rows(*enumerate(deleted_values)).select("value"), rows())
            expected = {
                key: value
                for key, value in expected.items()
                if value not in deleted_values
            }
    assert_same_rows(table.read(), expected.items())
    assert len(table.version().layers) < MAX_LAYERS and large_layer_files < set(
        table.read().inputFiles()
    )
    assert Table.open(spark, tmp_path).version().number == MAX_LAYERS + 3


def test_replace_with_empty_dataframe_empties_partition(table, rows):
    table.replace(rows((2, None)).select("key"), rows())
    assert_same_rows(table.read(), [(1, "a"), (3, "c"), (4, "d")])


def test_insert_missing_is_idempotent(table, rows):
    for _ in range(2):
        table.insert_missing(rows((4, "ignored"), (5, "e")), ["key"])
    assert_same_rows(table.read(), [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e")])


def test_overwrite_does_not_affect_existing_readers_or_old_versions(table, rows):
    snapshot_df = table.read()
    old_version = table.version().number
    table.overwrite(snapshot_df.filter("key = 1"))
    assert (
        table.read().count(),
        snapshot_df.count(),
        table.read(version=old_version).count(),
    ) == (1, 4, 4)


def test_failed_write_leaves_table_unchanged(table, rows):
    failing_df = table.read().withColumn(
        "value", F.when(F.col("key") == 4, F.raise_error("stop")).otherwise("x")
    )
    with pytest.raises(Exception, match="stop"):
        table.overwrite(failing_df)
    table.append(rows((5, "e")))
    assert_same_rows(table.read(), [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e")])


def test_reopened_table_keeps_original_partitioning(spark, table, rows):
    reopened = Table(spark, str(table), SCHEMA, "key % 2")
    reopened.upsert(rows((4, "new")), ["key"])
    assert_same_rows(reopened.read(), [(1, "a"), (2, "b"), (3, "c"), (4, "new")])


def test_full_compaction_preserves_rows_and_rewrites_all_files(table, rows):
    table.upsert(rows((1, "new")), ["key"])
    before_df = table.read()
    table.merge_layers()
    assert set(before_df.inputFiles()).isdisjoint(table.read().inputFiles())
    assert_same_rows(table.read(), before_df)


def test_adopt_raises_if_table_exists(table, tmp_path):
    with pytest.raises(FileExistsError):
        table.adopt(tmp_path / "other")


def test_superseded_directories_are_listed_but_not_deleted(spark, tmp_path, rows):
    table = Table(spark, tmp_path, SCHEMA, "key % 3")
    first_layer_dir = (
        Path(table.append(rows((1, "a"), (2, "b"))).inputFiles()[0]).parents[1].name
    )
    table.upsert(rows((1, "new")), ["key"])
    assert table.superseded() == []
    table.merge_layers()
    assert table.superseded(keep_versions=2) == []
    assert (
        len(table.superseded()) == 2
        and str(tmp_path / first_layer_dir) in table.superseded()
    )
    assert all(map(os.path.isdir, table.superseded()))


def test_concurrent_writer_is_rejected(spark, table, rows):
    second_writer = Table(spark, str(table), SCHEMA)
    with table.exclusive(), pytest.raises(LeaseHeldError):
        second_writer.append(rows((9, "z")))
    second_writer.append(rows((9, "z")))
    assert table.read().count() == 5


def test_orphaned_lease_expires_but_its_file_is_not_deleted(spark, tmp_path):
    lease_file = tmp_path / "left-behind"
    lease_file.touch()
    with pytest.raises(LeaseHeldError), lease(StoragePath(spark, tmp_path)):
        pass
    with lease(StoragePath(spark, tmp_path), wait=20, duration=1):
        assert lease_file.exists()


def test_lease_is_renewed_while_held(spark, tmp_path):
    with lease(StoragePath(spark, tmp_path), duration=2):
        time.sleep(3)
        with pytest.raises(LeaseHeldError), lease(
            StoragePath(spark, tmp_path), duration=2
        ):
            pass


def test_failed_lease_renewal_is_retried(spark, tmp_path):
    with lease(StoragePath(spark, tmp_path), duration=3) as active_lease:
        with mock.patch.object(
            StoragePath, "write_text", side_effect=OSError
        ) as mock_write_text:
            while not mock_write_text.called:
                time.sleep(0.05)
        time.sleep(3)
        active_lease.verify()


def test_writer_with_expired_lease_cannot_commit(table, rows):
    with table.exclusive(duration=1):
        with mock.patch.object(StoragePath, "write_text", side_effect=OSError):
            time.sleep(1.2)
        with pytest.raises(LeaseExpiredError):
            table.append(rows((9, "z")))
    assert table.read().count() == 4


def test_scratch_storage_uses_shared_checkpoint_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch_path(spark, "test").startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_materialized_deletes_its_files_on_exit(spark):
    with materialized(spark.range(3)) as df:
        files = [file.removeprefix("file://") for file in df.inputFiles()]
        assert df.count() == 3 and all(map(os.path.exists, files))
    assert not any(map(os.path.exists, files))
