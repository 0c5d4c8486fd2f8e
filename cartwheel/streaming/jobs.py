"""Streaming job registry. Streams are read from ``<inbox>/<table>``, static tables from bronze."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartwheel.landing.records import read_landing_folder
from cartwheel.plans.layers import bronze_source
from cartwheel.sources.schemas import ORDER_UPDATES, SOURCES
from cartwheel.sources.warehouse import Warehouse
from cartwheel.streaming.delivery_reviews import DeliveryReviews
from cartwheel.streaming.intake import LandedText, UpdateLog
from cartwheel.streaming.monitoring import StalledOrders, StatusWindows
from cartwheel.streaming.orders import CurrentCleanOrders
from cartwheel.streaming.runner import StreamJob, file_stream, read_inbox
from cartwheel.streaming.sessions import BuyerSessions
from cartwheel.streaming.summaries import CurrentCategorySummary, CurrentPaymentSummary


def _build_clean_orders_job(warehouse: Warehouse) -> StreamJob:
    job = CurrentCleanOrders(warehouse)
    if not job.table.exists():
        job.load(bronze_source(warehouse)("orders"))
    return job


def _build_category_summary_job(warehouse: Warehouse) -> StreamJob:
    job = CurrentCategorySummary(warehouse, bronze_source(warehouse))
    if not job.table.exists():
        job.load()
    return job


def _build_buyer_sessions_job(warehouse: Warehouse) -> StreamJob:
    return BuyerSessions(warehouse, bronze_source(warehouse))


# Maps each job name to its factory and input streams.
STREAM_JOBS: dict[str, tuple[Callable[[Warehouse], StreamJob], list[str]]] = {
    "landed_text": (LandedText, ["landing_files"]),
    "order_updates": (UpdateLog, ["order_updates"]),
    "orders_clean": (_build_clean_orders_job, ["order_updates"]),
    "status_windows": (StatusWindows, ["order_updates"]),
    "stalled_orders": (StalledOrders, ["order_updates"]),
    "delivery_reviews": (DeliveryReviews, ["order_updates", "reviews"]),
    "product_summary": (_build_category_summary_job, ["order_items"]),
    "payments_summary": (CurrentPaymentSummary, ["payments"]),
    "buyer_sessions": (_build_buyer_sessions_job, ["orders"]),
}


def start_job(
    name: str,
    warehouse: Warehouse,
    inbox: str,
    every: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start one of the `STREAM_JOBS`; see `StreamJob.start`.

    Input files are Parquet, except for the CSV files in ``<inbox>/landing_files/<source>``.
    """

    def read_stream(table: str) -> DataFrame:
        input_dir = f"{inbox}/{table}"
        if table == "landing_files":
            return read_landing_folder(file_stream(warehouse.spark), input_dir)
        return read_inbox(warehouse.spark, input_dir, SOURCES.get(table, ORDER_UPDATES))

    build_job, tables = STREAM_JOBS[name]
    return build_job(warehouse).start(
        *map(read_stream, tables), every=every, partitions=partitions
    )
