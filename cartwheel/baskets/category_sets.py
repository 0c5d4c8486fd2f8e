"""Frequent itemset mining over the product categories in each order."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.money import safe_divide
from cartwheel.operators.sales import Sales
from cartwheel.workspace import materialize_with_metrics


def find_frequent_itemsets(
    sales: Sales, min_orders: int = 5, support_denominator: int = 1_000
) -> DataFrame:
    """Find frequent category itemsets of any size.

    An itemset needs at least ``min_orders`` baskets and a support of ``1 / support_denominator``.

    FP-growth merges baskets into prefix trees before the shuffle and never enumerates a basket's
    subsets. Categories are unique within a basket, so the number of categories bounds its size.
    """
    baskets, metrics = materialize_with_metrics(
        sales.per_order("product_category_name")
        .filter(F.isnotnull("product_category_name"))
        .groupBy("order_id")
        .agg(F.collect_list("product_category_name").alias("items"))
        .select("items"),
        "category-baskets",
        baskets=F.count(F.lit(1)),
    )
    basket_count = metrics["baskets"]
    min_count = max(min_orders, math.ceil(basket_count / support_denominator))
    if basket_count < min_count:
        itemsets = baskets.limit(0).withColumn("freq", F.lit(0).cast("bigint"))
    else:
        # Subtract 0.5 so that floating-point error cannot raise the threshold by one.
        itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / basket_count)
            .fit(baskets)
            .freqItemsets
        )
    return itemsets.select(
        F.array_join(F.sort_array("items"), "|").alias("categories"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("order_count"),
        safe_divide(F.col("freq"), F.lit(basket_count)).alias("support"),
    )
