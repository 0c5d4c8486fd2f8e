"""Outlier detection for item prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.skew.joins import lookup
from cartwheel.skew.quantiles import cumulative_distribution, median


def find_price_outliers(
    items: DataFrame, factor: int = 3, min_prices: int = 5
) -> DataFrame:
    """Return items priced more than ``factor`` times above or below their product's median price.

    The median is exact and computed over positive prices. Products with fewer than ``min_prices``
    positive prices are skipped. Zero and negative prices count as low outliers.
    """
    price = F.col("price")
    median_price = F.col("median_price")
    priced_items = items.filter(F.isnotnull("product_id") & price.isNotNull())
    product_medians = (
        cumulative_distribution(priced_items.filter(price > 0), ["product_id"], "price")
        .filter(F.col("population") >= min_prices)
        .groupBy("product_id")
        .agg(
            median("price").alias("median_price"),
            F.max("population").alias("priced_rows"),
        )
    )
    direction = F.when(price > median_price * factor, "high").when(
        price * factor < median_price, "low"
    )
    return (
        lookup(priced_items, product_medians, "product_id", "inner")
        .filter(direction.isNotNull())
        .select(
            "order_id",
            "order_item_id",
            "product_id",
            "seller_id",
            "price",
            median_price.cast("double"),
            "priced_rows",
            direction.alias("direction"),
        )
    )
