"""Resolve each order to its latest update, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.orders import filter_fulfilled
from cartwheel.sources.keyed_tables import KeyedTable
from cartwheel.sources.schemas import LONG, ORDERS, TIME


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Drop updates with a null ``customer_id``, matching the rule for raw orders."""
    return updates.filter(F.isnotnull("customer_id"))


def with_null_version_columns(orders: DataFrame) -> DataFrame:
    """Add the null version columns that mark rows from the initial load."""
    return orders.withColumns(
        {
            "last_update_id": F.lit(None).cast(LONG),
            "last_updated_at": F.lit(None).cast(TIME),
        }
    )


def clean_versioned_orders(orders: DataFrame) -> DataFrame:
    """Return the fulfilled orders, keeping ``last_update_id`` as the only version column."""
    return filter_fulfilled(orders).drop("last_updated_at")


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest version of each updated order, with its update ID and timestamp."""
    value_columns = ORDERS.names[1:]
    latest = F.max(F.struct("updated_at", "update_id", *value_columns))
    return (
        filter_valid_updates(updates)
        .groupBy("order_id")
        .agg(latest.alias("latest"))
        .select(
            "order_id",
            *(f"latest.{name}" for name in value_columns),
            F.col("latest.update_id").alias("last_update_id"),
            F.col("latest.updated_at").alias("last_updated_at"),
        )
    )


def _version() -> Column:
    return F.struct("last_updated_at", "last_update_id")


def merge_updates(orders: KeyedTable, updates: DataFrame, batch: str) -> DataFrame:
    """Upsert the updates that are newer than the version in ``orders``; return only those rows.

    Duplicate and stale updates fail the version check, so the resulting table is the same however
    the batches are split or ordered.
    """
    if not orders.has_batch(batch):
        incoming, existing = orders.meet(latest_updates(updates))
        previously_updated = existing.filter(F.isnotnull("last_update_id"))
        existing_versions = previously_updated.select(
            "order_id", _version().alias("held")
        )
        newer_updates = incoming.join(existing_versions, "order_id", "left").filter(
            F.isnull("held") | (_version() > F.col("held"))
        )
        orders.merge(newer_updates.drop("held"), batch)
    return orders.read_batch(batch)
