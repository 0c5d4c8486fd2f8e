"""Tests for table storage and the shared working directory."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartwheel import workspace
from cartwheel.sources import keyed_tables
from cartwheel.sources.files import Files
from cartwheel.sources.keyed_tables import REMOVED
from cartwheel.sources.schemas import SchemaMismatchError
from cartwheel.sources.tables import TableNotFoundError
from tests.support import assert_rows_equal


@pytest.fixture
def table(warehouse):
    return warehouse.gold("figures")


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "key string, value int")


def test_reading_missing_table_raises_unless_schema_is_provided(table, rows):
    with pytest.raises(TableNotFoundError):
        table.read()
    assert_rows_equal(table.read(like=rows(("a", 1))), [])


def test_table_can_be_replaced_by_query_on_itself(table, rows):
    assert table.replace(rows(("a", 1), ("b", 2))) == 2
    assert table.replace(table.read().filter("value > 1")) == 1
    assert_rows_equal(table.read(), [("b", 2)])
    assert table.replace(table.read().filter("value > 2")) == 0
    assert_rows_equal(table.read(), [])


def test_failed_write_preserves_rows_and_leaves_no_orphan_files(table, rows):
    table.replace(rows(("a", 1)))
    original_paths = set(Path(table.path).parent.rglob("*"))
    failing_df = rows(("b", 2)).withColumn(
        "value", F.raise_error("disk on fire").cast("int")
    )
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(failing_df.coalesce(1))
    assert_rows_equal(table.read(), [("a", 1)])
    assert set(Path(table.path).parent.rglob("*")) == original_paths


@pytest.mark.parametrize("change", ["value AS amount", "bigint(value) AS value"])
def test_replace_rejects_schema_change_unless_allowed(table, rows, change):
    table.replace(rows(("a", 1)))
    changed_df = rows(("b", 2)).selectExpr("key", change)
    with pytest.raises(SchemaMismatchError):
        table.replace(changed_df)
    assert_rows_equal(table.read(), [("a", 1)])
    table.replace(changed_df, allow_schema_change=True)
    assert table.read().dtypes == changed_df.dtypes


def test_replaced_table_reads_as_plain_parquet_and_leaves_no_stale_files(
    spark, warehouse, table, rows
):
    path_counts = []
    for records in ([("a", 1)], [], [("b", 2)], [("c", 3)]):
        table.replace(rows(*records).coalesce(1))
        assert_rows_equal(spark.read.parquet(table.path), records)
        assert_rows_equal(
            spark.read.parquet(table.path, recursiveFileLookup=True), records
        )
        assert pq.read_table(table.path).column_names == ["key", "value"]
        path_counts.append(len(list(Path(warehouse.root).rglob("*"))))
    assert path_counts[0] == path_counts[-1]


def test_append_is_idempotent_after_compaction(table, rows):
    table.append(rows(("a", 1)), "one")
    table.compact()
    table.append(rows(("b", 2)), "one")
    table.append(rows(("c", 3)), "two/2")
    assert_rows_equal(table.read(), [("a", 1), ("c", 3)])


def test_interrupted_append_completes_on_retry(table, rows, monkeypatch):
    original_move = Files.move

    def fail_after_first_move(files, source, target):
        assert not table.exists(), "made-up crash"
        original_move(files, source, target)

    with monkeypatch.context() as patch, pytest.raises(AssertionError, match="crash"):
        patch.setattr(Files, "move", fail_after_first_move)
        table.append(rows(("a", 1), ("b", 2)).repartition(2), "one")
    table.append(rows(), "one")
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])


def test_merge_upserts_and_deletes_rows_by_key(spark, warehouse, rows):
    table = warehouse.current("figures", "key")
    table.load(rows(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))
    table.merge(rows(("a", 6), (None, 7), ("d", 8)), "one", remove=rows(("b", 0)))
    table.merge(rows(("b", 9), ("d", -1)), "two", remove=F.col("value") < 0)
    table.merge(rows(("a", 0)), "one")
    expected = [("a", 6), ("b", 9), ("c", 4), (None, 7)]
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(spark.read.parquet(table.path).drop("bucket"), expected)
    assert_rows_equal(table.read_batch("two"), [("b", 9)])
    assert_rows_equal(table.read_batch("two", REMOVED), [("d", 8)])
    with pytest.raises(ValueError, match="buckets"):
        warehouse.table("current", "figures").compact()
    table.merge(rows(), "three", remove=table.read())
    assert_rows_equal(spark.read.parquet(table.path), [])


def test_keyed_table_does_not_overwrite_unkeyed_table(warehouse, table, rows):
    table.replace(rows(("a", 1)))
    with pytest.raises(FileExistsError):
        warehouse.keyed("gold", "figures", "key").load(rows(("b", 2)))
    assert_rows_equal(table.read(), [("a", 1)])


def test_bucket_lost_during_partition_overwrite_is_restored(
    spark, warehouse, rows, tmp_path, monkeypatch
):
    table = warehouse.current("figures", "key")
    table.load(rows(("a", 1), ("a", 2)))

    def simulate_bucket_loss(*_):
        next(Path(table.path).glob("bucket=*")).rename(tmp_path / "lost")
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="crash"):
        patch.setattr(keyed_tables, "overwrite_partitions", simulate_bucket_loss)
        table.merge(rows(("a", 3)), "one", subkey=["value"])
    assert_rows_equal(table.read(), [("a", 1), ("a", 2), ("a", 3)])
    table.merge(rows(("b", 4)), "two")
    assert spark.read.parquet(table.path).count() == 4


def test_materialize_writes_to_configured_checkpoint_dir(spark, rows, tmp_path):
    spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    spark.conf.set("spark.checkpoint.dir", str(tmp_path))
    try:
        file_uris = workspace.materialize(rows(("a", 1)), "step").inputFiles()
    finally:
        spark.conf.unset("spark.checkpoint.dir")
    assert file_uris and all(str(tmp_path) in uri for uri in file_uris)


def test_temporary_work_cleans_up_only_its_own_directories(spark, rows):
    def write_intermediate(label):
        uri = workspace.materialize(rows(("a", 1)), label).inputFiles()[0]
        return Path(uri.removeprefix("file://"))

    existing_path = write_intermediate("before")
    with workspace.temporary_work():
        temp_paths = workspace.run_concurrently(
            spark, write_intermediate, ["one", "two"]
        ).values()
        assert all(path.exists() for path in temp_paths)
    assert existing_path.exists() and write_intermediate("after").exists()
    assert not any(path.exists() for path in temp_paths)


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(spark)
