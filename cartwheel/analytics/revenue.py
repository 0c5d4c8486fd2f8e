"""Revenue by month, customer state and category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.dates import month_of
from cartwheel.functions.money import safe_divide, sum_or_zero
from cartwheel.operators.sales import Sales
from cartwheel.sources.schemas import PURCHASED_AT
from cartwheel.workspace import materialize

# Cube dimensions, mapped to the bit each sets in ``level`` (the grouping ID) when rolled up.
_DIMENSIONS = {"purchase_month": 4, "customer_state": 2, "category": 1}
# Every subset of the dimensions is a prefix of one of these sort orders.
_SORT_ORDERS = (
    ("purchase_month", "customer_state", "category"),
    ("customer_state", "category"),
    ("category", "purchase_month"),
)


def compute_monthly_trend(sales: Sales) -> DataFrame:
    """Compute monthly revenue by category, with a running total and MoM and YoY ratios.

    Months without sales are zero-filled from the category's first sale to the latest sale overall.
    """
    monthly_sales = materialize(
        sales.per_order("category", PURCHASED_AT)
        .filter(F.isnotnull(PURCHASED_AT))
        .groupBy("category", month_of(PURCHASED_AT).alias("sold_in"))
        .agg(F.count(F.lit(1)).alias("orders"), sum_or_zero("revenue").alias("amount")),
        "monthly-revenue",
    )
    next_sale_month = F.lead("sold_in").over(
        Window.partitionBy("category").orderBy("sold_in")
    )
    fill_until = F.coalesce(
        F.add_months(next_sale_month, -1), monthly_sales.agg(F.max("sold_in")).scalar()
    )
    filled_months = monthly_sales.withColumn("until", fill_until).withColumn(
        "purchase_month",
        F.explode(F.sequence("sold_in", "until", F.expr("INTERVAL 1 MONTH"))),
    )

    def zero_fill(col_name: str) -> Column:
        return F.when(
            F.col("purchase_month") == F.col("sold_in"), F.col(col_name)
        ).otherwise(0)

    revenue = zero_fill("amount")
    category_window = Window.partitionBy("category").orderBy("purchase_month")
    return filled_months.select(
        "category",
        "purchase_month",
        zero_fill("orders").alias("total_orders"),
        revenue.cast("double").alias("revenue"),
        F.sum(revenue).over(category_window).cast("double").alias("running_revenue"),
        safe_divide(revenue, F.lag(revenue, 1).over(category_window)).alias(
            "month_ratio"
        ),
        safe_divide(revenue, F.lag(revenue, 12).over(category_window)).alias(
            "year_ratio"
        ),
    )


def _first_occurrence_flags() -> dict[int, Column]:
    """Return a flag for each cube level that marks a buyer's first row in each group."""
    flags = {}
    for sort_cols in _SORT_ORDERS:
        buyer_window = Window.partitionBy("customer_unique_id").orderBy(*sort_cols)
        previous_row = F.lag(F.struct(*sort_cols)).over(buyer_window)
        level = sum(_DIMENSIONS.values())
        is_first = previous_row.isNull()
        flags.setdefault(level, is_first)
        for name in sort_cols:
            level -= _DIMENSIONS[name]
            is_first |= ~previous_row[name].eqNullSafe(F.col(name))
            flags[level] = is_first
    return flags


def build_cube(sales: Sales) -> DataFrame:
    """Build a cube of line items, orders, buyers and revenue over month, state and category.

    Two exact distinct counts under ``cube`` would make Spark expand each line item 24 times.
    Instead, each order and buyer is flagged once per group, which turns both counts into sums, and
    only the pre-aggregated cells are cubed. Window partitions have at most one row per category or
    per cell.
    """
    order_window = Window.partitionBy("order_id").orderBy("category")
    measure_cols = ["line_count", "revenue", "whole_orders", "category_orders"]
    buyer_cells = (
        sales.per_order(
            "customer_unique_id", "customer_state", "category", PURCHASED_AT
        )
        .withColumns(
            {
                "purchase_month": month_of(PURCHASED_AT),
                "whole_orders": (F.row_number().over(order_window) == 1).cast("int"),
                "category_orders": F.lit(1),
            }
        )
        .groupBy("customer_unique_id", *_DIMENSIONS)
        .agg(*(F.sum(name).alias(name) for name in measure_cols))
    )
    flags = _first_occurrence_flags()
    buyer_flags = {
        f"buyers_{level}": flags[level].cast("int") for level in sorted(flags)
    }
    cells = (
        buyer_cells.withColumns(buyer_flags)
        .groupBy(*_DIMENSIONS)
        .agg(*(F.sum(name).alias(name) for name in (*measure_cols, *buyer_flags)))
    )
    level = F.grouping_id().cast("int")
    is_category_rollup = F.grouping("category") == 1
    order_count = F.when(is_category_rollup, F.sum("whole_orders")).otherwise(
        F.sum("category_orders")
    )
    cube = cells.cube(*_DIMENSIONS).agg(
        level.alias("level"),
        F.sum("line_count").alias("line_count"),
        order_count.alias("total_orders"),
        F.get(F.array(*map(F.sum, buyer_flags)), level).alias("buyers"),
        F.sum("revenue").cast("double").alias("revenue"),
    )
    return cube.select(
        "level", *_DIMENSIONS, "line_count", "total_orders", "buyers", "revenue"
    )


def get_top_categories_by_state(sales: Sales, top_n: int = 3) -> DataFrame:
    """Return each customer state's top categories by revenue, with their share of state revenue."""
    category_totals = (
        sales.per_order("customer_state", "category")
        .filter(F.isnotnull("revenue"))
        .groupBy("customer_state", "category")
        .agg(F.sum("revenue").alias("amount"), F.count(F.lit(1)).alias("total_orders"))
    )
    state_window = Window.partitionBy("customer_state")
    return category_totals.select(
        "customer_state",
        F.row_number()
        .over(state_window.orderBy(F.desc("amount"), "category"))
        .alias("rank"),
        "category",
        F.col("amount").cast("double").alias("revenue"),
        "total_orders",
        safe_divide(F.col("amount"), F.sum("amount").over(state_window)).alias(
            "state_share"
        ),
    ).filter(F.col("rank") <= top_n)
