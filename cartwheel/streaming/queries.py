"""Queries that backfill each streaming job from raw extracts, restarting it between chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.sources.raw import RawTables
from cartwheel.sources.warehouse import Warehouse
from cartwheel.streaming.backfill import Backlog, backfill
from cartwheel.streaming.delivery_reviews import DeliveryReviews
from cartwheel.streaming.intake import LandedText, UpdateLog
from cartwheel.streaming.monitoring import StalledOrders, StatusWindows
from cartwheel.streaming.orders import CurrentCleanOrders
from cartwheel.streaming.sessions import BuyerSessions
from cartwheel.streaming.summaries import CurrentCategorySummary, CurrentPaymentSummary


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming CSV files into bronze and return file and record counts per source."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    job = LandedText(warehouse)
    backfill(job, Backlog.by_time(raw.landing_files, "arrived_at"))
    return job.counts()


def stream_updates_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the change stream, deduplicate redelivered updates, and return the stored log."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    job = UpdateLog(warehouse)
    backfill(job, Backlog.by_time(raw.order_updates, "received_at"))
    return job.table.read()


def stream_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change stream into the clean orders table and return that table."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    job = CurrentCleanOrders(warehouse)
    job.load(raw.orders)
    backfill(job, Backlog.by_time(raw.order_updates, "received_at"))
    return job.table.read()


def stream_status_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late updates per status in sliding 24-hour windows."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    job = StatusWindows(warehouse)
    backfill(job, Backlog.by_time(raw.order_updates, "received_at"))
    return job.table.read()


def stream_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the category summary from a stream of order items."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    job = CurrentCategorySummary(warehouse, raw.source)
    job.load()
    backfill(job, Backlog.evenly(raw.order_items))
    return job.table.read()


def stream_payments_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the payment summary from a stream of payments."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    job = CurrentPaymentSummary(warehouse)
    backfill(job, Backlog.evenly(raw.payments))
    return job.table.read()


def stream_delivery_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join deliveries to reviews answered within two weeks, keeping unreviewed deliveries."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    updates = Backlog.by_time(raw.order_updates, "received_at")
    reviews = Backlog.by_time(raw.reviews, "review_answer_timestamp")
    job = DeliveryReviews(warehouse)
    backfill(job, updates, reviews)
    return job.table.read()


def stream_stalled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on orders that were not shipped within seven days of approval."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    job = StalledOrders(warehouse)
    backfill(job, Backlog.by_time(raw.order_updates, "received_at"))
    return job.table.read()


def stream_buyer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each buyer's streaming orders into shopping sessions."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    job = BuyerSessions(warehouse, raw.source)
    backfill(job, Backlog.evenly(raw.orders))
    return job.table.read()
