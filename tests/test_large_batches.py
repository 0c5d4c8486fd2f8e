"""Tests for merges into tables whose buckets are too large to shuffle and rewrite per batch."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cartwheel.functions.ids import with_packed_ids
from cartwheel.skew.sieve import (
    split_by_candidate_keys,
    split_by_hot_keys,
    semi_join_keys,
    anti_join_keys,
)
from cartwheel.sources import keyed_tables
from cartwheel.sources.files import Files
from cartwheel.sources.keyed_tables import KEPT, REMOVED
from cartwheel.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, collect_sorted_tuples
from tests.traffic import (
    NO_BROADCAST_CONF,
    count_scanned_rows,
    measure_shuffle_write_bytes,
)

STORED_ROW_COUNT = 20_000


@pytest.fixture
def rows(spark):
    def make_rows(start, stop, value):
        range_df = spark.range(start, stop, numPartitions=2)
        return range_df.selectExpr(
            "md5(string(nullif(id, 0))) AS order_id", f"{value} AS value"
        )

    return make_rows


@pytest.fixture
def table(spark, tmp_path, rows, configure):
    configure(NO_BROADCAST_CONF)
    table = Warehouse(spark, str(tmp_path / "warehouse"), buckets=3).current(
        "orders", "order_id"
    )
    table.load(rows(0, STORED_ROW_COUNT, 1))
    return table


def test_merge_does_not_shuffle_unchanged_rows(spark, table, rows):
    assert (
        measure_shuffle_write_bytes(spark, lambda: table.merge(rows(0, 200, 2), "one"))
        < 8 * STORED_ROW_COUNT
    )
    assert_rows_equal(
        table.read(),
        collect_sorted_tuples(rows(0, 200, 2).union(rows(200, STORED_ROW_COUNT, 1))),
    )
    assert_rows_equal(
        table.read_batch("one", REMOVED), collect_sorted_tuples(rows(0, 200, 1))
    )
    assert_rows_equal(
        table.read_batch("one", KEPT),
        collect_sorted_tuples(rows(200, STORED_ROW_COUNT, 1)),
    )
    table.merge(rows(0, 0, 0), "two", remove=rows(1, STORED_ROW_COUNT, 0))
    assert_rows_equal(spark.read.parquet(table.path).drop("bucket"), [(None, 2)])


def test_inserting_new_keys_does_not_rewrite_existing_files(table, rows):
    files_before = set(table.read().inputFiles())
    table.merge(rows(STORED_ROW_COUNT, STORED_ROW_COUNT + 200, 1), "one")
    assert files_before < set(table.read().inputFiles())
    assert_rows_equal(
        table.read(), collect_sorted_tuples(rows(0, STORED_ROW_COUNT + 200, 1))
    )


def test_insert_only_merge_does_not_scan_existing_rows(spark, table, rows):
    new_df = rows(STORED_ROW_COUNT, STORED_ROW_COUNT + 200, 1).union(
        rows(STORED_ROW_COUNT, STORED_ROW_COUNT + 50, 1)
    )
    assert (
        0
        < count_scanned_rows(spark, lambda: table.merge(new_df, "one", all_new=True))
        < STORED_ROW_COUNT / 10
    )
    assert_rows_equal(table.read_batch("one"), collect_sorted_tuples(new_df))
    table.merge(rows(0, 0, 0), "two", all_new=True)
    table.merge(rows(0, 0, 0), "three", remove=rows(0, 10, 0), all_new=True)
    assert_rows_equal(
        table.read(), collect_sorted_tuples(rows(10, STORED_ROW_COUNT, 1).union(new_df))
    )


def test_small_files_are_compacted(table, rows, monkeypatch):
    monkeypatch.setattr(keyed_tables, "_MAX_SMALL_FILES", 2)
    for start in range(STORED_ROW_COUNT, STORED_ROW_COUNT + 150, 50):
        table.merge(rows(start, start + 50, 1), str(start))
        assert len(table.read().inputFiles()) <= 9
    assert_rows_equal(
        table.read(), collect_sorted_tuples(rows(0, STORED_ROW_COUNT + 150, 1))
    )


@pytest.mark.parametrize("moment", ["overwrite", "move"])
def test_interrupted_merge_is_atomic_and_completes_on_retry(
    spark, table, rows, tmp_path, monkeypatch, moment
):
    original_move = Files.move

    def remove_bucket_and_crash(*_):
        next(Path(table.path).glob("bucket=*")).rename(tmp_path / "lost")
        raise RuntimeError("made-up crash")

    def move_file_and_crash(files, source, target):
        original_move(files, source, target)
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="crash"):
        if moment == "overwrite":
            patch.setattr(keyed_tables, "overwrite_partitions", remove_bucket_and_crash)
        else:
            patch.setattr(Files, "move", move_file_and_crash)
        table.merge(rows(0, 200, 2), "one")
    expected = collect_sorted_tuples(
        rows(0, 200, 2).union(rows(200, STORED_ROW_COUNT, 1))
    )
    assert_rows_equal(table.read(), expected)
    table.merge(rows(0, 200, 2), "one")
    assert_rows_equal(spark.read.parquet(table.path).drop("bucket"), expected)


def test_deferred_batches_are_merged_on_read_until_compacted(spark, table, rows):
    files_before = set(Path(table.path).rglob("*"))
    table.defer(rows(0, 200, 2).union(rows(0, 50, 2)), "one", remove=rows(100, 400, 0))
    table.defer(rows(150, 300, 3), "two", remove=rows(100, 200, 0))
    assert set(Path(table.path).rglob("*")) == files_before
    assert table.last_batch() == "two"
    row_ranges = [(0, 50, 2), (0, 100, 2), (150, 300, 3), (400, STORED_ROW_COUNT, 1)]
    expected = [
        row
        for row_range in row_ranges
        for row in collect_sorted_tuples(rows(*row_range))
    ]
    assert_rows_equal(table.read(), expected)
    for _ in range(2):
        table.defer(rows(0, 200, 9), "one", remove=rows(0, 0, 0))
        table.settle()
    assert_rows_equal(spark.read.parquet(table.path).drop("bucket"), expected)


def test_deferred_batches_are_compacted_at_limit_or_before_merge(
    spark, table, rows, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "_MAX_DEFERRED", 1)
    for value in (2, 3, 4):
        table.defer(rows(0, 10, value), str(value), remove=rows(0, STORED_ROW_COUNT, 0))
    assert_rows_equal(
        spark.read.parquet(table.path).drop("bucket"),
        collect_sorted_tuples(rows(0, 10, 3)),
    )
    table.merge(rows(5, 10, 5), "5")
    assert_rows_equal(
        table.read(), collect_sorted_tuples(rows(0, 5, 4).union(rows(5, 10, 5)))
    )


def test_split_by_hot_keys_isolates_all_hot_key_rows(rows):
    hot_df, remaining_df = split_by_hot_keys(
        rows(0, STORED_ROW_COUNT, 1).union(rows(0, 100, 2)), "order_id", 1
    )
    assert_rows_equal(
        hot_df, collect_sorted_tuples(rows(0, 100, 1).union(rows(0, 100, 2)))
    )
    assert_rows_equal(
        remaining_df, collect_sorted_tuples(rows(100, STORED_ROW_COUNT, 1))
    )


def test_key_prefilter_has_no_false_negatives_and_few_false_positives(rows):
    stored_df = rows(0, STORED_ROW_COUNT, 1)
    keys_df = rows(0, 3_000, 1).select("order_id")
    assert (
        3_000
        <= split_by_candidate_keys(stored_df, keys_df, 3_000)[0].count()
        < 3_000 + STORED_ROW_COUNT / 20
    )
    assert_rows_equal(
        semi_join_keys(stored_df, keys_df, 3_000),
        collect_sorted_tuples(rows(0, 3_000, 1)),
    )
    assert_rows_equal(
        anti_join_keys(stored_df, keys_df, 3_000),
        collect_sorted_tuples(rows(3_000, STORED_ROW_COUNT, 1)),
    )


def test_packed_ids_round_trip_without_collisions(spark):
    # Synthetic IDs that are valid hex, almost valid hex, or the hex encoding of another ID.
    ids = [
        None,
        "",
        "0",
        "00",
        "\x00",
        "01",
        "\x01",
        "61",
        "a",
        "6100",
        "ab",
        "AB",
        "ff80",
        "ção",
    ]
    df = spark.createDataFrame([(value,) for value in ids * 2], "order_id string")
    counts_df = with_packed_ids(
        lambda packed_df: packed_df.groupBy("order_id").count(), df
    )
    assert_rows_equal(counts_df, [(value, 2) for value in ids])


def test_ids_ending_in_padding_bytes_do_not_collide(spark):
    # Synthetic IDs containing the padding bytes that packing appends.
    ids = [
        "\x02",
        "\x02\x02",
        "a\x02",
        "a\x02\x02",
        "a",
        "610202",
        "xy",
        "xy\x01",
        "0202",
        "0001",
    ]
    df = spark.createDataFrame([(value,) for value in ids * 2], "order_id string")
    counts_df = with_packed_ids(
        lambda packed_df: packed_df.groupBy("order_id").count(), df
    )
    assert_rows_equal(counts_df, [(value, 2) for value in ids])
