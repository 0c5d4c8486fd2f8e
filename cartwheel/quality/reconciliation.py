"""Reconcile revenue across layers, across the review join and against payments."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cartwheel.functions.money import line_revenue, safe_divide, sum_or_zero
from cartwheel.operators.orders import clean_orders, deduplicate, select_leading_columns
from cartwheel.operators.reviews import review_fanout_factor, weight_by_reviews
from cartwheel.operators.sales import Sales, StoredSales
from cartwheel.plans.layers import LAYER_TABLES, bronze_source
from cartwheel.skew.joins import lookup
from cartwheel.sources.raw import Source
from cartwheel.sources.schemas import PUBLISHED, require_schema
from cartwheel.sources.warehouse import Warehouse
from cartwheel.workspace import materialize

# Payments may differ from an order's value by this much and still match.
PAYMENT_TOLERANCE = Decimal("0.01")

CHECKPOINTS = (
    "raw_items",
    "clean_orders",
    "known_customers",
    "orders_consolidated",
    "product_summary",
    "review_join",
    "customer_summary",
    "seller_summary",
)
# Published tables. Each table's revenue must exactly match the preceding checkpoint.
RECONCILED_TABLES = (
    "orders_consolidated",
    "product_summary",
    "customer_summary",
    "seller_summary",
)


class ReconciliationError(ValueError):
    """Raised when a step unexpectedly changes the row count or revenue."""


def _checkpoint_totals(name: str, row_count: Column, revenue: Column) -> Column:
    return F.struct(
        F.lit(CHECKPOINTS.index(name) + 1).alias("step"),
        F.lit(name).alias("checkpoint"),
        sum_or_zero(row_count).alias("row_count"),
        sum_or_zero(revenue.cast("decimal(26,2)")).alias("revenue"),
    )


def _aggregate_checkpoints(df: DataFrame, *checkpoints: Column) -> DataFrame:
    return df.agg(F.array(*checkpoints).alias("steps"))


def _aggregate_source_checkpoints(source: Source) -> DataFrame:
    orders = clean_orders(select_leading_columns(source("orders")))
    known_customers = source("customers").select(
        "customer_id", F.lit(True).alias("is_known")
    )
    items = StoredSales(source("order_items")).per_order()
    checkpoint_filters = {
        "raw_items": F.lit(True),
        "clean_orders": F.isnotnull("customer_id"),
        "known_customers": F.isnotnull("customer_id") & F.col("is_known"),
    }
    return _aggregate_checkpoints(
        lookup(items.join(orders, "order_id", "left"), known_customers, "customer_id"),
        *(
            _checkpoint_totals(
                name,
                F.when(condition, F.col("line_count")),
                F.when(condition, F.col("revenue")),
            )
            for name, condition in checkpoint_filters.items()
        ),
    )


def reconcile_layers(source: Source, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report row counts and revenue at all `CHECKPOINTS`, showing each join's row loss or fan-out.

    ``tables`` must contain the `RECONCILED_TABLES`. Raises `SchemaMismatchError` if a table does not
    match its declared schema, or `ReconciliationError` if its totals do not reconcile.
    """
    for name in RECONCILED_TABLES:
        require_schema(name, PUBLISHED[name], tables[name].schema)
    sales = StoredSales(tables["orders_consolidated"])
    line_count = F.col("line_count")
    checkpoint_dfs = [
        _aggregate_source_checkpoints(source),
        _aggregate_checkpoints(
            weight_by_reviews(sales, source("reviews")),
            _checkpoint_totals("orders_consolidated", line_count, F.col("revenue")),
            _checkpoint_totals(
                "review_join",
                line_count * review_fanout_factor(),
                F.col("pair_revenue"),
            ),
        ),
        *(
            _aggregate_checkpoints(
                tables[name], _checkpoint_totals(name, F.lit(1), F.col("total_revenue"))
            )
            for name in RECONCILED_TABLES[1:]
        ),
    ]
    steps = reduce(DataFrame.union, checkpoint_dfs).agg(
        F.sort_array(F.flatten(F.collect_list("steps"))).alias("steps")
    )
    previous_revenue = F.get("steps", F.col("step") - 2)["revenue"]
    report = materialize(
        steps.select("steps", F.inline("steps")).select(
            "step",
            "checkpoint",
            "row_count",
            F.col("revenue").cast("double"),
            (F.col("revenue") - previous_revenue)
            .cast("double")
            .alias("revenue_change"),
        ),
        "reconciliation",
    )
    _require_reconciled({row.checkpoint: row for row in report.take(len(CHECKPOINTS))})
    return report


def reconcile_warehouse(warehouse: Warehouse) -> DataFrame:
    """Run `reconcile_layers` on the warehouse tables, which also detects stale layers."""
    tables = {name: warehouse.gold(name).read() for name in LAYER_TABLES["gold"]}
    tables["orders_consolidated"] = warehouse.silver("orders_consolidated").read()
    return reconcile_layers(bronze_source(warehouse), tables)


def _require_reconciled(steps: Mapping[str, Row]) -> None:
    errors = [
        f"revenue changes by {steps[name].revenue_change:.2f} in {name}"
        for name in RECONCILED_TABLES
        if steps[name].revenue_change
    ]
    row_count_diff = (
        steps["orders_consolidated"].row_count - steps["known_customers"].row_count
    )
    if row_count_diff:
        errors.append(
            f"the number of lines changes by {row_count_diff} in orders_consolidated"
        )
    if errors:
        raise ReconciliationError("; ".join(errors))


def measure_review_inflation(sales: Sales, reviews: DataFrame) -> DataFrame:
    """Measure how much the summary overstates revenue for sellers with multi-review orders."""
    true_revenue = sum_or_zero("revenue")
    reported_revenue = sum_or_zero("pair_revenue")
    return (
        weight_by_reviews(sales, reviews, "seller_id")
        .groupBy("seller_id")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum(F.col("line_count") * review_fanout_factor()).alias("joined_rows"),
            F.count_if(review_fanout_factor() > 1).alias("affected_orders"),
            true_revenue.cast("double").alias("true_revenue"),
            reported_revenue.cast("double").alias("reported_revenue"),
            safe_divide(reported_revenue, true_revenue).alias("inflation"),
        )
        .filter(F.col("affected_orders") > 0)
    )


def reconcile_payments(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return orders of any status whose payments do not match their items, with the mismatch type."""
    item_totals = items.groupBy("order_id").agg(
        (sum_or_zero("price") + sum_or_zero("freight_value")).alias("amount_due"),
        F.bool_or(line_revenue().isNull()).alias("unpriced"),
    )
    payment_totals = payments.groupBy("order_id").agg(
        sum_or_zero("payment_value").alias("amount_paid"),
        F.bool_or(F.isnull("payment_value")).alias("unvalued"),
    )
    difference = F.col("amount_paid") - F.col("amount_due")
    mismatch_type = (
        F.when(F.isnull("amount_due"), "no_items")
        .when(F.isnull("amount_paid"), "no_payments")
        .when(F.col("unpriced") | F.col("unvalued"), "incomplete")
        .when(difference > PAYMENT_TOLERANCE, "overpaid")
        .when(difference < -PAYMENT_TOLERANCE, "underpaid")
    )
    return (
        item_totals.join(payment_totals, "order_id", "full")
        .filter(mismatch_type.isNotNull())
        .join(deduplicate(select_leading_columns(orders)), "order_id", "left")
        .select(
            "order_id",
            "order_status",
            F.col("amount_due").cast("double"),
            F.col("amount_paid").cast("double"),
            difference.cast("double").alias("difference"),
            mismatch_type.alias("verdict"),
        )
    )
