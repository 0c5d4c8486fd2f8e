"""Tests for refresh and batch I/O costs: rows scanned, bytes shuffled and bytes written."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from cartwheel.functions import ids
from cartwheel.incremental.orders import CurrentLines
from cartwheel.incremental.summaries import CurrentCustomerSummary
from cartwheel.operators import sales
from cartwheel.operators.orders import clean_orders
from cartwheel.operators.payments import summarize_payments, summarize_payments_in_place
from cartwheel.operators.reviews import weight_by_reviews
from cartwheel.operators.summaries import build_standard_summaries
from cartwheel.plans import erasure
from cartwheel.plans.compaction import compact_lines
from cartwheel.plans.layers import (
    bronze_source,
    refresh_bronze,
    refresh_gold,
    refresh_silver,
)
from cartwheel.plans.refresh import BLOCKED, FAILED, refresh_all
from cartwheel.quality.rules import GateResult, check_gate
from cartwheel.sources.csv_files import read_csv, write_csv
from cartwheel.sources.files import Files
from cartwheel.sources.raw import RawTables
from cartwheel.sources.warehouse import Warehouse
from cartwheel.statements import load_statement
from cartwheel.streaming.sessions import BuyerSessions
from cartwheel.workspace import materialize, shared_folder
from tests.support import assert_matches_sql, assert_rows_equal, collect_sorted_tuples
from tests.traffic import (
    NO_BROADCAST_CONF,
    make_synthetic_source,
    count_scanned_rows,
    measure_shuffle_write_bytes,
)

ORDER_COUNT = 20_000


@pytest.fixture(autouse=True)
def large_joins(configure):
    configure(NO_BROADCAST_CONF)


@pytest.fixture(scope="module")
def stored(spark):
    warehouse = Warehouse.scratch(spark)
    refresh_bronze(warehouse, make_synthetic_source(spark, ORDER_COUNT))
    refresh_silver(warehouse)
    return warehouse


@pytest.fixture
def share_of_plain(spark, monkeypatch):
    """Return a helper that measures the ratio of shuffle bytes with packed IDs to string IDs."""

    def measure(action) -> float:
        packed_bytes = measure_shuffle_write_bytes(spark, action)
        monkeypatch.setattr(ids, "_packed", F.col)
        monkeypatch.setattr(ids, "_unpacked", F.col)
        return packed_bytes / measure_shuffle_write_bytes(spark, action)

    return measure


@pytest.fixture
def cancel_a_few(spark, stored, tmp_path):
    """Return a helper that loads a job and measures shuffle bytes for a batch of cancellations."""

    def measure(job_cls) -> int:
        source = bronze_source(stored)
        updated_at = F.expr("timestamp_ntz '2024-01-01'")
        job = job_cls(Warehouse(spark, str(tmp_path), buckets=2), source)
        job.load()
        update_columns = {
            "order_status": F.lit("canceled"),
            "update_id": F.expr("1L"),
            "updated_at": updated_at,
        }
        updates_df = (
            source("orders").filter("order_id LIKE '00%'").withColumns(update_columns)
        )
        shuffle_bytes = measure_shuffle_write_bytes(
            spark, lambda: job.apply(updates_df, "one")
        )
        assert (
            job.table.read().count() == ORDER_COUNT - updates_df.count() < ORDER_COUNT
        )
        return shuffle_bytes

    return measure


def test_stored_ids_are_smaller_than_plain_text(stored):
    assert stored.bronze("payments").size() < 24 * ORDER_COUNT


def test_silver_refresh_shuffles_packed_ids(stored, share_of_plain):
    assert share_of_plain(lambda: refresh_silver(stored)) < 0.85


def test_erasure_does_not_shuffle_retained_bronze_rows(spark, warehouse, monkeypatch):
    refresh_bronze(warehouse, make_synthetic_source(spark, ORDER_COUNT))
    expired_table = warehouse.table("state", "expired")
    expired_table.replace(
        erasure.find_expired(bronze_source(warehouse), date(2022, 7, 1))
    )
    for downstream_refresh in ("refresh_silver", "refresh_gold"):
        monkeypatch.setattr(erasure, downstream_refresh, lambda *_, **__: None)
    assert (
        measure_shuffle_write_bytes(
            spark, lambda: erasure._erase(warehouse, expired_table.read())
        )
        < 150 * ORDER_COUNT
    )
    for name in ("orders", "customers", "order_items", "payments", "reviews"):
        assert warehouse.bronze(name).read().count() == ORDER_COUNT * 7 // 8


def test_batch_does_not_shuffle_lines_of_unaffected_orders(cancel_a_few):
    assert cancel_a_few(CurrentLines) < 24 * ORDER_COUNT


def test_orders_without_duplicates_are_cleaned_without_shuffle(spark, stored):
    orders_df = bronze_source(stored)("orders")
    actual_rows = []
    canceled_df = orders_df.filter("order_id LIKE '00%'").withColumn(
        "order_status", F.lit("canceled")
    )
    cleaned_df = clean_orders(orders_df.union(canceled_df), in_place=True)
    assert (
        measure_shuffle_write_bytes(
            spark, lambda: actual_rows.extend(collect_sorted_tuples(cleaned_df))
        )
        < 20 * ORDER_COUNT
    )
    assert_rows_equal(clean_orders(orders_df.union(canceled_df)), actual_rows)


def test_single_payment_orders_are_aggregated_without_shuffle(spark):
    payments_df = spark.range(ORDER_COUNT + 100, numPartitions=2).selectExpr(
        f"md5(string(nullif(id % {ORDER_COUNT}, 0))) AS order_id",
        "int(nullif(id % 3, 0)) AS payment_sequential",
        "CASE id % 7 WHEN 0 THEN NULL WHEN 1 THEN 'voucher' ELSE 'bank_slip' END AS payment_type",
        "CAST(nullif(id % 11, 0) / 10 AS decimal(12,2)) AS payment_value",
    )
    summary_df = summarize_payments_in_place(payments_df)
    actual_rows = []
    assert (
        measure_shuffle_write_bytes(
            spark, lambda: actual_rows.extend(collect_sorted_tuples(summary_df))
        )
        < 20 * ORDER_COUNT
    )
    assert_rows_equal(summarize_payments(payments_df), actual_rows)
    assert summary_df.dtypes == summarize_payments(payments_df).dtypes


def test_compressed_csv_round_trip_preserves_records(spark, tmp_path):
    df = spark.range(100).selectExpr(
        "id", "concat('one, \"two\"', char(10), id) AS text"
    )
    write_csv(df, str(tmp_path / "rows.csv"), "gzip")
    assert list(tmp_path.glob("rows.csv/*.csv.gz"))
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "rows.csv"), df.schema),
        collect_sorted_tuples(df),
    )


def test_quality_gate_detects_violations_in_compressed_files(spark, tmp_path):
    df = spark.range(9).selectExpr(
        "string(nullif(id, 5)) AS order_id", "id - 2 AS payment_value"
    )
    write_csv(df, str(tmp_path / "rows.csv"), "gzip")
    assert (
        check_gate(read_csv(spark, str(tmp_path / "rows.csv"), df.schema)).violations
        == 3
    )


def test_quality_gate_scans_only_data_that_may_contain_violations(spark, warehouse):
    # Synthetic payments: valid, null value, null order ID, and two that violate both rules.
    payment_rows = [("o1", 0), ("o1", None), (None, None), (None, -1), (None, -1)]
    source = make_synthetic_source(spark, ORDER_COUNT)
    overrides = {
        "payments": spark.createDataFrame(
            payment_rows, "order_id string, payment_value int"
        ),
        "reviews": source("reviews").limit(0),
    }
    runs = []

    def read_source(name: str):
        return overrides[name] if name in overrides else source(name)

    baseline_rows_scanned = count_scanned_rows(
        spark, lambda: refresh_bronze(warehouse, read_source)
    )
    gated_rows_scanned = count_scanned_rows(
        spark, lambda: runs.append(refresh_all(warehouse, read_source, gate=True))
    )
    assert runs[0].gate == {
        "orders": GateResult(ORDER_COUNT, 0, {}),
        "order_items": GateResult(ORDER_COUNT, 0, {}),
        "payments": GateResult(5, 3, {"order_id_null": 3, "payment_value_negative": 2}),
        "reviews": GateResult(0, 0, {}),
    }
    failed_run = refresh_all(warehouse, {}.__getitem__, gate=True)
    assert [stage.status for stage in failed_run.stages.values()] == [
        FAILED,
        BLOCKED,
        BLOCKED,
    ]
    assert failed_run.gate == runs[0].gate
    assert gated_rows_scanned - baseline_rows_scanned < ORDER_COUNT / 10


def test_batch_does_not_shuffle_orders_of_unaffected_buyers(cancel_a_few):
    assert cancel_a_few(CurrentCustomerSummary) < 24 * ORDER_COUNT


def test_sessions_shuffle_packed_ids(spark, stored, share_of_plain):
    def apply_first_batch():
        source = bronze_source(stored)
        BuyerSessions(Warehouse.scratch(spark), source).apply(source("orders"), "one")

    assert share_of_plain(apply_first_batch) < 0.9


def test_gold_refresh_shuffles_packed_ids(stored, share_of_plain):
    assert share_of_plain(lambda: refresh_gold(stored)) < 0.85


def test_large_stored_sales_reduces_shuffle_in_review_join(spark, stored):
    lines_df = stored.silver("orders_consolidated").read()
    reviews_df = stored.bronze("reviews").read()

    def measure_shuffle(sales_cls) -> int:
        def run_weighting() -> None:
            weighted_df = weight_by_reviews(
                sales_cls(lines_df), reviews_df, "seller_id"
            )
            weighted_df.write.format("noop").mode("overwrite").save()

        return measure_shuffle_write_bytes(spark, run_weighting)

    assert measure_shuffle(sales.LargeStoredSales) < 0.7 * measure_shuffle(
        sales.StoredSales
    )


def test_summaries_match_when_bulk_orders_are_processed_separately(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(sales, "_BULK_LINES", 2)
    raw = RawTables(spark, odd_dir)
    lines_df = materialize(sales.consolidate_sources(raw.source), "lines")
    assert {
        count > 2
        for _, count in collect_sorted_tuples(lines_df.groupBy("order_id").count())
    } == {True, False}
    for name, summary_df in build_standard_summaries(
        sales.LargeStoredSales(lines_df), raw.reviews
    ).items():
        assert_matches_sql(summary_df, load_statement(name), odd_dir)


@pytest.mark.parametrize(("bulk_lines", "most_passes"), [(0, 6), (ORDER_COUNT // 5, 8)])
def test_summaries_share_one_scan_for_bulk_orders(
    spark, stored, warehouse, monkeypatch, bulk_lines, most_passes
):
    monkeypatch.setattr(sales, "_BULK_LINES", 100)
    lines_df = stored.silver("orders_consolidated").read()
    reviews_df = stored.bronze("reviews").read()
    bulk_order_df = lines_df.limit(1).crossJoin(spark.range(bulk_lines)).drop("id")
    null_key_df = lines_df.limit(2).withColumn("order_id", F.lit(None).cast("string"))
    table = warehouse.silver("orders_consolidated")
    line_count = table.replace(
        lines_df.union(bulk_order_df).union(null_key_df).fillna(1)
    )
    warehouse.bronze("reviews").replace(reviews_df.fillna(4))

    # Each pass scans either all lines or all reviews, and there are no more reviews than lines.
    assert (
        count_scanned_rows(spark, lambda: refresh_gold(warehouse))
        <= most_passes * line_count
    )
    expected_summaries = build_standard_summaries(
        sales.StoredSales(table.read()), warehouse.bronze("reviews").read()
    )
    for name, summary_df in expected_summaries.items():
        assert_rows_equal(
            warehouse.gold(name).read(), collect_sorted_tuples(summary_df)
        )
    work_dir = f"{shared_folder(spark)}/cartwheel"
    assert not Files(spark, work_dir).find(work_dir, "bulk-orders-*/data")


def test_compaction_shuffles_packed_ids(stored, share_of_plain):
    assert (
        share_of_plain(lambda: compact_lines(stored.silver("orders_consolidated")))
        < 0.85
    )
