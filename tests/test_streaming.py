"""Tests for streaming job output, state across micro-batches and restart recovery."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cartwheel.sources.raw import RawTables
from cartwheel.sources.schemas import ORDER_UPDATES, ORDERS, PURCHASED_AT, REVIEWS
from cartwheel.statements import load_statement
from cartwheel.streaming import queries
from cartwheel.streaming.delivery_reviews import DeliveryReviews
from cartwheel.streaming.intake import LandedText, UpdateLog
from cartwheel.streaming.monitoring import StalledOrders, StatusWindows
from cartwheel.streaming.orders import CurrentCleanOrders
from cartwheel.streaming.runner import read_inbox
from cartwheel.streaming.sessions import BuyerSessions
from cartwheel.streaming.summaries import CurrentCategorySummary, CurrentPaymentSummary
from tests.crashes import CrashingWarehouse
from tests.support import (
    assert_matches_sql,
    make_df,
    make_source,
    collect_sorted_tuples,
)

SQL_NAME_BY_QUERY = {
    "stream_updates_append": "distinct_updates",
    "stream_orders_upsert": "updated_clean_orders",
    "stream_status_windows": "status_windows",
    "stream_product_summary": "product_summary",
    "stream_payments_summary": "payments_summary",
    "stream_delivery_reviews": "delivery_reviews",
    "stream_stalled_orders": "stalled_orders",
    "stream_buyer_sessions": "buyer_sessions",
}


@pytest.mark.parametrize("name", SQL_NAME_BY_QUERY)
def test_query_matches_reference_sql(name, assert_query_matches, side_by_side):
    def check(name):
        assert_query_matches(
            getattr(queries, name), load_statement(SQL_NAME_BY_QUERY[name])
        )

    side_by_side(check)


def category_summary(warehouse, raw):
    job = CurrentCategorySummary(warehouse, raw.source)
    job.load()
    return job, raw.order_items


def clean_orders(warehouse, raw):
    job = CurrentCleanOrders(warehouse)
    job.load(raw.orders)
    return job, raw.order_updates


JOBS_AND_INPUTS = {
    "product_summary": category_summary,
    "updated_clean_orders": clean_orders,
    "payments_summary": lambda warehouse, raw: (
        CurrentPaymentSummary(warehouse),
        raw.payments,
    ),
    "status_windows": lambda warehouse, raw: (
        StatusWindows(warehouse),
        raw.order_updates,
    ),
    "stalled_orders": lambda warehouse, raw: (
        StalledOrders(warehouse),
        raw.order_updates,
    ),
    "buyer_sessions": lambda warehouse, raw: (
        BuyerSessions(warehouse, raw.source),
        raw.orders,
    ),
    "delivery_reviews": lambda warehouse, raw: (
        DeliveryReviews(warehouse),
        raw.order_updates,
        raw.reviews,
    ),
    "distinct_updates": lambda warehouse, raw: (
        UpdateLog(warehouse),
        raw.order_updates,
    ),
    "landed_text": lambda warehouse, raw: (LandedText(warehouse), raw.landing_files),
}


@pytest.mark.parametrize("name", JOBS_AND_INPUTS)
def test_exactly_once_processing_with_crashes_and_empty_batch(
    spark, odd_dir, side_by_side, name
):
    def check(name):
        warehouse = CrashingWarehouse.scratch(spark)
        job, *input_dfs = JOBS_AND_INPUTS[name](warehouse, RawTables(spark, odd_dir))
        inboxes = {
            f"{warehouse.root}/inbox{index}": df for index, df in enumerate(input_dfs)
        }
        for hash_bucket in (0, None, 1):
            for inbox, df in inboxes.items():
                batch_df = df.filter(
                    F.pmod(F.xxhash64(*df.columns), 2) == F.lit(hash_bucket)
                )
                batch_df.write.mode("append").parquet(inbox)
            streams = [
                read_inbox(spark, inbox, df.schema) for inbox, df in inboxes.items()
            ]
            warehouse.crash_after_every_write(
                lambda: job.start(*streams, partitions=2).awaitTermination()
            )
        if name == "landed_text":
            assert collect_sorted_tuples(job.counts()) == collect_sorted_tuples(
                queries.stream_landing_ingest(spark, odd_dir)
            )
        else:
            assert_matches_sql(job.table.read(), load_statement(name), odd_dir)

    side_by_side(check)


def day(offset_days: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(days=offset_days)


def update(update_id, order_id, status, updated_day, received=None):
    timestamps = {
        "updated_at": day(updated_day),
        "received_at": day(received or updated_day),
    }
    order = {"order_id": order_id, "customer_id": "c1", "order_status": status}
    return {"update_id": update_id, **order, **timestamps}


@pytest.fixture
def send(spark, tmp_path):
    """Return a helper that runs a job on one (schema, *rows) batch per input stream."""

    def process_batches(job, *batches):
        streams = []
        for index, (schema, *rows) in enumerate(batches):
            inbox = f"{tmp_path}/inbox{index}"
            make_df(spark, schema, *rows).write.mode("append").parquet(inbox)
            streams.append(read_inbox(spark, inbox, schema))
        job.start(*streams).awaitTermination()
        return job.table.read()

    return process_batches


def test_late_update_does_not_restore_canceled_order(spark, warehouse, send):
    job = CurrentCleanOrders(warehouse)
    job.load(
        make_df(
            spark, ORDERS, update(0, "o1", "shipped", 0), update(0, "o2", "shipped", 0)
        )
    )
    send(job, (ORDER_UPDATES, update(2, "o1", "canceled", 5)))
    orders_df = send(job, (ORDER_UPDATES, update(1, "o1", "delivered", 4, received=30)))
    assert collect_sorted_tuples(orders_df, "order_id", "last_update_id") == [
        ("o2", None)
    ]


def test_stalled_order_triggers_alert_and_late_update_retracts_it(warehouse, send):
    job = StalledOrders(warehouse)

    def send_and_get_alerts(*updates):
        return collect_sorted_tuples(
            send(job, (ORDER_UPDATES, *updates)), "order_id", "deadline"
        )

    assert (
        send_and_get_alerts(
            update(1, "o1", "approved", 0), update(2, "other", "created", 7)
        )
        == []
    )
    assert send_and_get_alerts() == []
    assert send_and_get_alerts(update(3, "other", "created", 7.5)) == [("o1", day(7))]
    assert send_and_get_alerts(update(4, "o1", "shipped", 7, received=20)) == []


def test_updates_are_deduplicated_across_batches(warehouse, send):
    job = UpdateLog(warehouse)
    first_update = update(1, "o1", "approved", 0)
    send(job, (ORDER_UPDATES, first_update))
    log_df = send(job, (ORDER_UPDATES, first_update, update(2, "o1", "shipped", 1)))
    assert collect_sorted_tuples(log_df, "update_id") == [(1,), (2,)]


def test_job_uses_rocksdb_state_store_regardless_of_session_config(
    spark, warehouse, send
):
    job = StalledOrders(warehouse)
    send(job, (ORDER_UPDATES, update(1, "o1", "approved", 0)))
    assert "RocksDB" in Path(job.progress, "offsets", "0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_updates_past_allowed_lateness_are_quarantined_once(warehouse, send):
    job = StatusWindows(warehouse)
    late_update = update(2, "o1", "shipped", 1, received=3.01)
    send(job, (ORDER_UPDATES, update(1, "o1", "shipped", 1, received=3), late_update))
    windows_df = send(job, (ORDER_UPDATES, late_update))
    assert collect_sorted_tuples(windows_df, "updates", "late_updates") == [(1, 1)] * 4
    assert collect_sorted_tuples(job.late.read(), "update_id") == [(2,)]


def test_unmatched_delivery_row_is_replaced_when_review_arrives(warehouse, send):
    def make_review(review_id, answered_day):
        return {
            "review_id": review_id,
            "order_id": "o1",
            "review_answer_timestamp": day(answered_day),
        }

    job = DeliveryReviews(warehouse)
    delivery = update(1, "o1", "delivered", 1)
    unmatched_df = send(
        job, (ORDER_UPDATES, delivery), (REVIEWS, make_review("early", 0.9))
    )
    assert collect_sorted_tuples(unmatched_df, "update_id", "review_id") == [(1, None)]
    matched_df = send(
        job,
        (ORDER_UPDATES,),
        (REVIEWS, make_review("last", 15), make_review("late", 15.1)),
    )
    assert collect_sorted_tuples(matched_df, "update_id", "review_id") == [(1, "last")]


def test_purchase_merges_adjacent_sessions_without_rewriting_earlier_ones(
    spark, warehouse, send
):
    def make_purchase(time):
        return {
            "order_id": time,
            "customer_id": "c1",
            PURCHASED_AT: f"2024-01-01 {time}:00",
        }

    source = make_source(
        spark, customers=[{"customer_id": "c1", "customer_unique_id": "b1"}]
    )
    job = BuyerSessions(warehouse, source)
    unmerged_df = send(job, (ORDERS, make_purchase("00:00"), make_purchase("01:00")))
    assert collect_sorted_tuples(unmerged_df, "order_count") == [(1,), (1,)]
    merged_df = send(job, (ORDERS, make_purchase("00:30"), make_purchase("01:00")))
    assert collect_sorted_tuples(merged_df) == [("b1", day(0), day(1 / 24), 3)]
    final_df = send(job, (ORDERS, make_purchase("06:00")))
    assert collect_sorted_tuples(final_df, "order_count") == [(1,), (3,)]
    assert collect_sorted_tuples(job.table.read_batch("stream-2"), "session_start") == [
        (day(0.25),)
    ]
