"""Audit raw orders for rows that cleaning drops and dates that it cannot parse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.dates import read_timestamp
from cartwheel.operators.orders import deduplicate, has_ids, is_fulfilled
from cartwheel.skew.expansion import explode_range
from cartwheel.skew.joins import lookup
from cartwheel.sources.schemas import (
    APPROVED_AT,
    DELIVERED_AT,
    DISPATCHED_AT,
    ORDER_DATES,
    PROMISED_AT,
    PURCHASED_AT,
)

# Maps each order date column to the date column that it must not precede.
_PRECEDING_DATE_COLUMN = {
    APPROVED_AT: PURCHASED_AT,
    DISPATCHED_AT: APPROVED_AT,
    DELIVERED_AT: DISPATCHED_AT,
    PROMISED_AT: PURCHASED_AT,
}


def _get_duplicate_rows(orders: DataFrame, retained_orders: DataFrame) -> DataFrame:
    """Return all rows for each order in ``retained_orders``, except the one retained row."""
    matching_rows = lookup(
        orders.filter(has_ids()),
        retained_orders.select("order_id"),
        "order_id",
        "left_semi",
    )
    duplicate_counts = (
        matching_rows.withColumn("rows", F.lit(1))
        .unionByName(retained_orders.select(*orders.columns, F.lit(-1).alias("rows")))
        .groupBy(*orders.columns)
        .agg(F.sum("rows").alias("rows"))
    )
    return explode_range(duplicate_counts, F.col("rows"), "copy_no").select(
        *orders.columns
    )


def find_rejected_orders(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return raw order rows excluded from the item-level table, with the first rejection reason."""
    missing_id_reason = F.when(F.isnull("order_id"), "null_order_id").otherwise(
        "null_customer_id"
    )
    missing_id_rows = orders.filter(~has_ids()).withColumn("reason", missing_id_reason)

    deduplicated = deduplicate(orders, F.count(F.lit(1)).alias("copies"))
    duplicates = _get_duplicate_rows(orders, deduplicated.filter(F.col("copies") > 1))

    orders_with_items = (
        items.select("order_id").distinct().withColumn("has_items", F.lit(True))
    )
    known_customers = customers.select("customer_id", F.lit(True).alias("has_customer"))
    reason = (
        F.when(~is_fulfilled(), "status")
        .when(F.isnull("has_items"), "no_items")
        .when(F.isnull("has_customer"), "unknown_customer")
    )
    excluded_orders = (
        lookup(
            deduplicated.join(orders_with_items, "order_id", "left"),
            known_customers,
            "customer_id",
        )
        .select(*orders.columns, reason.alias("reason"))
        .filter(F.isnotnull("reason"))
    )
    return missing_id_rows.union(
        duplicates.withColumn("reason", F.lit("duplicate"))
    ).union(excluded_orders)


def audit_dates(orders: DataFrame) -> DataFrame:
    """Count null, parsed, unparseable and out-of-sequence values per raw order date column."""

    def parsed_col(name: str) -> Column:
        return F.col(f"parsed_{name}")

    def build_metrics(name: str) -> Column:
        is_out_of_sequence = (
            parsed_col(name) < parsed_col(_PRECEDING_DATE_COLUMN[name])
            if name in _PRECEDING_DATE_COLUMN
            else F.lit(False)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.count(parsed_col(name)).alias("parsed_count"),
            (F.count(name) - F.count(parsed_col(name))).alias("unreadable_count"),
            F.count_if(is_out_of_sequence).alias("out_of_sequence"),
            F.min(parsed_col(name)).alias("earliest"),
            F.max(parsed_col(name)).alias("latest"),
        )

    timestamp_columns = {
        f"parsed_{name}": read_timestamp(F.col(name)) for name in ORDER_DATES
    }
    parsed_orders = orders.withColumns(timestamp_columns)
    return parsed_orders.agg(
        F.array(*map(build_metrics, ORDER_DATES)).alias("audit")
    ).select(F.inline("audit"))
