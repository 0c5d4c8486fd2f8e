"""Control totals for warehouse tables, as a quick check on the output of a refresh."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.money import line_revenue
from cartwheel.plans.layers import LAYER_TABLES
from cartwheel.sources.warehouse import Warehouse

_INVENTORY_SCHEMA = (
    "layer string, table_name string, row_count bigint, column_count int, order_count bigint, "
    "total_amount double"
)


def _order_count(columns: list[str]) -> Column:
    if "total_orders" in columns:
        return F.sum("total_orders")
    return (
        F.count_distinct("order_id")
        if "order_id" in columns
        else F.lit(None).cast("bigint")
    )


def _amount(columns: list[str]) -> Column:
    if "price" in columns:
        return line_revenue()
    amount_columns = {
        "payment_value",
        "total_payment_value",
        "total_revenue",
    }.intersection(columns)
    return F.col(amount_columns.pop()) if amount_columns else F.lit(None)


def control_totals(layer: str, table_name: str, df: DataFrame) -> DataFrame:
    """Compute the `build_inventory` row for one table."""
    return df.agg(
        F.lit(layer).alias("layer"),
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        _order_count(df.columns).alias("order_count"),
        F.sum(_amount(df.columns).cast("decimal(28,2)"))
        .cast("double")
        .alias("total_amount"),
    )


def build_inventory(
    warehouse: Warehouse, layers: Iterable[str] = tuple(LAYER_TABLES)
) -> DataFrame:
    """Return the row, column and order counts and the total amount of each readable table.

    ``order_count`` counts distinct orders, or sums a summary's ``total_orders``. ``total_amount``
    sums line revenue, payments or a summary's revenue. Both are null where they do not apply.
    """
    totals = [
        control_totals(layer, name, table.read())
        for layer in layers
        for name in LAYER_TABLES[layer]
        if (table := warehouse.table(layer, name)).exists()
    ]
    if not totals:
        return warehouse.spark.createDataFrame([], _INVENTORY_SCHEMA)
    return reduce(DataFrame.unionByName, totals)
