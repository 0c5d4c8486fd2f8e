"""Run the incremental jobs on a directory of raw extracts and its ``order_updates``."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.dates import start_of_day, month_of
from cartwheel.incremental.batches import assign_time_buckets, split_batches
from cartwheel.incremental.history import (
    measure_lateness,
    report_changes,
    build_status_history,
    compute_weekly_status_counts,
)
from cartwheel.incremental.layers import IncrementalLayers
from cartwheel.incremental.orders import CurrentLines, CurrentOrders
from cartwheel.incremental.summaries import CurrentCustomerSummary, CurrentSellerSummary
from cartwheel.plans.layers import LAYER_TABLES
from cartwheel.plans.sharing import union_summaries
from cartwheel.skew.joins import lookup
from cartwheel.sources.raw import RawTables
from cartwheel.sources.schemas import DELIVERED_AT, PURCHASED_AT
from cartwheel.sources.warehouse import Warehouse
from cartwheel.workspace import materialize


def _apply_monthly_batches(
    apply_batch: Callable[[DataFrame, str], None], updates: DataFrame
) -> None:
    for batch, batch_df in split_batches(updates, month_of("received_at")).items():
        apply_batch(batch_df, batch)


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated orders, then upsert the changes in monthly batches."""
    raw = RawTables(spark, data_dir)
    orders = CurrentOrders(Warehouse.scratch(spark), raw.source)
    orders.load()
    _apply_monthly_batches(orders.apply, raw.order_updates)
    return orders.table.read()


def consolidated_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the item-level table, then reprocess only the changed orders in monthly batches."""
    raw = RawTables(spark, data_dir)
    lines = CurrentLines(Warehouse.scratch(spark), raw.source)
    lines.load()
    _apply_monthly_batches(partial(lines.apply, defer=True), raw.order_updates)
    lines.table.settle()
    return lines.table.read().select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "customer_unique_id",
        "customer_state",
        "order_status",
        PURCHASED_AT,
        DELIVERED_AT,
        "product_category_name",
        "seller_state",
        "price",
        "freight_value",
        "last_update_id",
    )


def customer_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer summary, then recompute only the affected buyers in monthly batches."""
    raw = RawTables(spark, data_dir)
    summary = CurrentCustomerSummary(Warehouse.scratch(spark), raw.source)
    summary.load()
    _apply_monthly_batches(summary.apply, raw.order_updates)
    return summary.table.read()


def seller_summary_incremental(
    spark: SparkSession,
    data_dir: str,
    batch_starts: Sequence[date] = (date(2023, 12, 1), date(2024, 1, 1)),
) -> DataFrame:
    """Build the seller summary from the initial reviews, then merge in those answered later.

    Returns the final summary along with each seller's initial revenue and review score.
    """
    raw = RawTables(spark, data_dir)
    answered_at = F.col("review_answer_timestamp")
    batch_no = F.zeroifnull(
        sum((answered_at >= start_of_day(day)).cast("int") for day in batch_starts)
    )

    def read_initial_source(name: str) -> DataFrame:
        return (
            raw.reviews.filter(batch_no == 0) if name == "reviews" else raw.source(name)
        )

    summary = CurrentSellerSummary(Warehouse.scratch(spark), read_initial_source)
    summary.load()
    initial_summary = summary.table.read().select(
        "seller_id",
        F.col("total_revenue").alias("initial_revenue"),
        F.col("avg_review_score").alias("initial_review_score"),
    )
    initial_summary = materialize(initial_summary, "initial-summary")
    for index, day in enumerate(sorted(batch_starts), start=1):
        summary.apply(raw.reviews.filter(batch_no == index), batch=day.isoformat())
    return lookup(summary.table.read(), initial_summary, "seller_id")


def incremental_refresh(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Process the landing files through all three layers in batches; return the four summaries."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    layers = IncrementalLayers(warehouse)
    files = raw.landing_files
    layers.load(raw.source)
    for batch, batch_df in split_batches(
        files, assign_time_buckets(files, "arrived_at", batches)
    ).items():
        layers.apply(batch_df, batch)
    tables = {name: warehouse.gold(name) for name in LAYER_TABLES["gold"]}
    tables["payments_summary"] = warehouse.silver("payments_summary")
    renames = dict.fromkeys(("total_orders", "payment_count"), "total_count")
    renames |= dict.fromkeys(("total_revenue", "total_payment_value"), "total_amount")
    summaries = {
        name: table.read().withColumnsRenamed(renames) for name, table in tables.items()
    }
    return union_summaries(summaries, "table_name").drop("payment_types")


def orders_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean orders that the change log inserts, updates or deletes."""
    raw = RawTables(spark, data_dir)
    return report_changes(raw.orders, raw.order_updates)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 order status history table."""
    table = Warehouse.scratch(spark).silver("order_status_history")
    table.replace(build_status_history(RawTables(spark, data_dir).order_updates))
    return table.read()


def orders_as_of(
    spark: SparkSession,
    data_dir: str,
    first_snapshot: date = date(2024, 1, 1),
    weeks: int = 14,
) -> DataFrame:
    """Return weekly order counts per status, by arrival time (known) and event time (actual)."""
    raw = RawTables(spark, data_dir)
    return compute_weekly_status_counts(
        raw.orders, raw.order_updates, first_snapshot, weeks
    )


def update_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics on late, duplicate and out-of-order updates in the change log."""
    return measure_lateness(RawTables(spark, data_dir).order_updates)
