"""Tests that incremental tables apply the change log correctly across batches and crashes."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cartwheel.incremental import queries
from cartwheel.incremental.folding import IncompleteBatchError
from cartwheel.incremental.orders import CurrentLines, CurrentOrders
from cartwheel.incremental.summaries import CurrentCustomerSummary, CurrentSellerSummary
from cartwheel.sources.keyed_tables import KeyedTable
from cartwheel.sources.raw import RawTables
from cartwheel.sources.warehouse import Warehouse
from cartwheel.statements import load_statement
from tests.crashes import CrashingWarehouse
from tests.support import assert_matches_sql, assert_rows_equal, run_sql, select

SQL_NAME_BY_QUERY = {
    "orders_upsert": "updated_orders",
    "consolidated_incremental": "updated_lines",
    "customer_summary_incremental": "updated_customer_summary",
    "seller_summary_incremental": "seller_summary_with_late_reviews",
    "orders_change_report": "orders_change_report",
    "order_status_history": "order_status_history",
    "orders_as_of": "orders_as_of",
    "update_lateness": "update_lateness",
}


@pytest.mark.parametrize("name", SQL_NAME_BY_QUERY)
def test_query_matches_reference_sql(name, assert_query_matches, side_by_side):
    def check(name):
        assert_query_matches(
            getattr(queries, name), load_statement(SQL_NAME_BY_QUERY[name])
        )

    side_by_side(check)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (CurrentOrders, "updated_orders"),
        (CurrentLines, "updated_lines"),
        (CurrentCustomerSummary, "updated_customer_summary"),
    ],
)
def test_overlapping_out_of_order_batches_recover_from_crashes(
    spark, odd_dir, side_by_side, job, expected
):
    def check(job, expected):
        raw = RawTables(spark, odd_dir)
        warehouse = CrashingWarehouse.scratch(spark)
        job(warehouse, raw.source).load()
        for batch in ("updated_at >= '2024-02-06'", "updated_at < '2024-03-11'"):
            rows = raw.order_updates.filter(batch)
            warehouse.crash_after_every_write(
                lambda: job(warehouse, raw.source).apply(rows, batch)
            )
        columns, rows = run_sql(load_statement(expected), odd_dir)
        assert_rows_equal(
            job(warehouse, raw.source).table.read().select(*columns), rows
        )

    side_by_side(check)


def test_deferred_batches_recover_from_crashes(spark, odd_dir):
    raw = RawTables(spark, odd_dir)
    warehouse = CrashingWarehouse.scratch(spark)
    lines = CurrentLines(warehouse, raw.source)
    lines.load()
    for batch in ("updated_at < '2024-03-11'", "updated_at >= '2024-02-06'"):
        updates_df = raw.order_updates.filter(batch)
        warehouse.crash_after_every_write(
            lambda: lines.apply(updates_df, batch, defer=True)
        )
    columns, rows = run_sql(load_statement("updated_lines"), odd_dir)
    assert_rows_equal(lines.table.read().select(*columns), rows)
    with pytest.raises(RuntimeError, match="crash"):
        lines.table.settle()
    assert_rows_equal(lines.table.read().select(*columns), rows)
    warehouse.crash_after_every_write(lines.table.settle)
    assert_rows_equal(spark.read.parquet(lines.table.path).select(*columns), rows)


def test_review_batch_retries_are_idempotent(spark, odd_dir):
    raw = RawTables(spark, odd_dir)
    warehouse = CrashingWarehouse.scratch(spark)

    def source_without_reviews(name):
        return raw.source(name).filter(F.lit(name != "reviews"))

    summary = CurrentSellerSummary(warehouse, source_without_reviews)
    summary.load()
    for batch in ("review_id < 'r2'", "review_id >= 'r2'", "review_id < 'r2'"):
        warehouse.crash_after_every_write(
            lambda: summary.apply(raw.reviews.filter(batch), batch)
        )
    assert_matches_sql(summary.table.read(), load_statement("seller_summary"), odd_dir)

    with pytest.raises(RuntimeError, match="crash"):
        summary.apply(raw.reviews, "interrupted")
    with pytest.raises(IncompleteBatchError, match="interrupted"):
        summary.apply(raw.reviews, "next")


@pytest.mark.parametrize(
    "kind", [CurrentLines, CurrentCustomerSummary, CurrentSellerSummary]
)
def test_single_order_update_reads_and_writes_few_files(
    spark, sample_dir, tmp_path, monkeypatch, kind
):
    raw = RawTables(spark, sample_dir)
    original_scan = KeyedTable._scan
    scanned_files = set()
    job = kind(Warehouse(spark, str(tmp_path), buckets=32), raw.source)
    [(order_id,)] = select(
        """SELECT order_id FROM lines SEMI JOIN order_updates USING (order_id)
           SEMI JOIN raw_reviews USING (order_id) GROUP BY 1 ORDER BY count(*), 1 LIMIT 1""",
        sample_dir,
    )
    changes_df = raw.reviews if kind is CurrentSellerSummary else raw.order_updates
    job.load()
    job.apply(changes_df.limit(0), "nothing")

    def list_data_files() -> set[Path]:
        return set(tmp_path.glob("**/bucket=*/*.parquet"))

    def scan_spy(*args):
        scanned_files.update((df := original_scan(*args)).inputFiles())
        return df

    files_before = list_data_files()
    monkeypatch.setattr(KeyedTable, "_scan", scan_spy)
    monkeypatch.delattr(KeyedTable, "read")
    job.apply(changes_df.filter(F.col("order_id") == order_id), "one order")
    assert 0 < len(scanned_files) < len(files_before) / 10
    assert 0 < len(list_data_files() - files_before) < len(files_before) / 10
