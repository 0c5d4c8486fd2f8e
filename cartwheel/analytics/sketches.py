"""Approximate aggregations that use mergeable sketches to avoid large shuffles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.dates import month_of
from cartwheel.operators.sales import Sales
from cartwheel.skew.expansion import repartition_for_expansion
from cartwheel.skew.joins import lookup
from cartwheel.skew.running import group_size, with_window_measures, row_number
from cartwheel.sources.schemas import PURCHASED_AT

# 2^14 HyperLogLog registers: at most 16 KB per sketch, for a standard error of 0.8%.
HLL_PRECISION = 14
# 2^16 retained hashes: at most 1 MB per theta sketch, for a standard error of 0.4% of the union.
THETA_PRECISION = 16
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Counters per frequent-items sketch. The count error is less than 0.03% of the total row count.
MAX_TRACKED_IDS = 10_000

_LEVELS = ("state_month", "state", "month", "all")


def build_hll_sketches(sales: Sales) -> DataFrame:
    """Build buyer and order HLL sketches and line counts by customer state and purchase month."""
    return (
        sales.per_order("customer_unique_id", "customer_state", PURCHASED_AT)
        .groupBy("customer_state", month_of(PURCHASED_AT).alias("purchase_month"))
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_agg("customer_unique_id", HLL_PRECISION).alias("buyers"),
            F.hll_sketch_agg("order_id", HLL_PRECISION).alias("orders"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers and orders by state and month, with all totals."""
    estimates = sketches.cube("customer_state", "purchase_month").agg(
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
        F.get(F.lit(list(_LEVELS)), F.grouping_id().cast("int")).alias("level"),
    )
    return estimates.select("level", *estimates.columns[:-1])


def estimate_order_value_quantiles(sales: Sales) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value by customer state."""
    percents = (50, 90, 99)
    fractions = [percent / 100 for percent in percents]
    estimates = F.percentile_approx(
        F.col("revenue").cast("double"), fractions, QUANTILE_ACCURACY
    )
    return (
        sales.per_order("customer_state")
        .filter(F.isnotnull("revenue"))
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            *(estimates[i].alias(f"p{percent}") for i, percent in enumerate(percents)),
        )
    )


def find_heavy_hitters(items: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return products and sellers whose estimated share of item rows is at least ``min_share``.

    Each task keeps a fixed number of counters, and only those are shuffled.
    """
    max_candidates = min(int(2 / min_share), MAX_TRACKED_IDS)

    def estimate_top_k(dimension: str) -> DataFrame:
        entity_id = F.col(f"{dimension}_id")
        top_k = F.call_function(
            "approx_top_k", entity_id, F.lit(max_candidates), F.lit(MAX_TRACKED_IDS)
        )
        return (
            items.filter(entity_id.isNotNull())
            .agg(top_k.alias("top"), F.count(F.lit(1)).alias("total_rows"))
            .select(
                F.lit(dimension).alias("dimension"),
                F.inline("top").alias("entity_id", "approx_rows"),
                "total_rows",
            )
        )

    candidates = reduce(DataFrame.union, map(estimate_top_k, ("product", "seller")))
    return candidates.filter(F.col("approx_rows") >= F.col("total_rows") * min_share)


def estimate_category_overlap(sales: Sales) -> DataFrame:
    """Estimate the buyer intersection and union sizes for each pair of categories.

    Each category's buyers are aggregated into one theta sketch, so the comparison cost is bounded
    regardless of buyer count. Pairs come from a self-join on position that matches each category
    with those sorted after it.
    """
    # Hash the ID first so that empty strings are counted; the sketch would otherwise skip them.
    buyer_sketch = F.theta_sketch_agg(F.xxhash64("customer_unique_id"), THETA_PRECISION)
    sales_by_category = sales.per_order("customer_unique_id", "category").groupBy(
        "category"
    )
    sketches = with_window_measures(
        sales_by_category.agg(buyer_sketch.alias("audience")),
        [],
        ["category"],
        position=row_number(),
        last=group_size(),
    )
    right_position = F.explode(F.sequence(F.col("position") + 1, "last"))
    left = repartition_for_expansion(
        sketches.filter(F.col("position") < F.col("last")), "position"
    ).select(
        F.col("category").alias("category_a"),
        F.col("audience").alias("a"),
        right_position.alias("position"),
    )
    right = sketches.select(
        F.col("category").alias("category_b"), F.col("audience").alias("b"), "position"
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", THETA_PRECISION))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return lookup(left, right, "position").select(
        "category_a",
        "category_b",
        F.least(intersection_size, union_size).alias("approx_both"),
        union_size.alias("approx_either"),
    )
