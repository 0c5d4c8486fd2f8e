"""Analyses of the product co-purchase graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.baskets.copurchases import CoPurchases
from cartwheel.functions.money import safe_divide
from cartwheel.skew.joins import lookup
from cartwheel.solvers.components import connected_components
from cartwheel.solvers.linear import solve_system
from cartwheel.workspace import materialize

# Minimum shared orders for two products to count as related; a single one may be coincidence.
MIN_SHARED_ORDERS = 2


def find_cross_sell_partners(
    purchases: CoPurchases, min_orders: int = MIN_SHARED_ORDERS, top_n: int = 5
) -> DataFrame:
    """Return each product's most frequently co-purchased products, with confidence and lift."""
    basket_counts = purchases.baskets_per_product()
    partners = lookup(
        purchases.top_partners(min_orders, top_n), basket_counts, "product_id"
    )
    partners = lookup(
        partners, basket_counts.toDF("partner_id", "partner_baskets"), "partner_id"
    )
    confidence = safe_divide(F.col("pair_orders"), F.col("baskets"))
    return partners.select(
        "product_id",
        "rank",
        "partner_id",
        "pair_orders",
        confidence.alias("confidence"),
        safe_divide(
            confidence * purchases.basket_count, F.col("partner_baskets")
        ).alias("lift"),
    )


def find_product_families(
    purchases: CoPurchases, min_orders: int = MIN_SHARED_ORDERS
) -> DataFrame:
    """Group products into connected components of repeated co-purchases, keyed by lowest product id."""
    components = connected_components(purchases.spanning_links(min_orders))
    products = lookup(
        purchases.members.select("product_id").distinct(),
        components.withColumnRenamed("node", "product_id"),
        "product_id",
    )
    products = materialize(
        products.withColumn("component", F.coalesce("component", "product_id")),
        "components",
    )
    families = products.groupBy("component").agg(
        F.min("product_id").alias("family_id"), F.count(F.lit(1)).alias("family_size")
    )
    products = lookup(products, families, "component")
    return lookup(products, purchases.partner_counts(min_orders), "product_id").select(
        "product_id",
        "family_id",
        "family_size",
        F.zeroifnull("partners").alias("link_count"),
    )


def score_centrality(
    purchases: CoPurchases, damping: float = 0.85, max_relative_error: float = 5e-4
) -> DataFrame:
    """Compute weighted PageRank, normalized to mean 1, with shared order counts as edge weights.

    Given node strengths S and edge weights W, centrality is ``S x``, where ``x`` solves
    ``(S / damping - W) x = 1 / damping - 1``. The inverse of that matrix is non-negative, so a bound
    on every equation's residual, relative to its right-hand side, also bounds the relative error of
    every centrality.
    """
    multi_product_baskets = purchases.sizes.filter(F.col("size") > 1)
    products = materialize(
        lookup(purchases.members, multi_product_baskets, "order_id", "inner")
        .groupBy("product_id")
        .agg(F.sum(F.col("size") - 1).alias("strength"))
        .withColumn("id", F.monotonically_increasing_id()),
        "strengths",
    )
    target = 1 / damping - 1
    equation_columns = {
        "diagonal": F.col("strength") / damping,
        "target": F.lit(target),
    }
    try:
        solution = solve_system(
            products.withColumns(equation_columns),
            purchases.neighbour_sum(products),
            tolerance=target * max_relative_error,
        )
    finally:
        purchases.release()
    scored = products.join(solution, "id")
    return scored.join(purchases.partner_counts(1), "product_id").select(
        "product_id",
        F.col("partners").alias("neighbours"),
        "strength",
        (F.col("solution") * F.col("strength")).alias("centrality"),
    )
