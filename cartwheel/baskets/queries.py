"""Market basket queries that run on a directory of raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.baskets.category_sets import find_frequent_itemsets
from cartwheel.baskets.copurchases import CoPurchases
from cartwheel.baskets.network import (
    find_cross_sell_partners,
    find_product_families,
    score_centrality,
)
from cartwheel.operators.sales import RawSales


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently co-purchased products for each product."""
    return find_cross_sell_partners(CoPurchases.of(RawSales.in_folder(spark, data_dir)))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families connected by repeated co-purchases."""
    return find_product_families(CoPurchases.of(RawSales.in_folder(spark, data_dir)))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank centrality in the co-purchase graph."""
    return score_centrality(CoPurchases.of(RawSales.in_folder(spark, data_dir)))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sets of categories that are frequently bought in the same order."""
    return find_frequent_itemsets(RawSales.in_folder(spark, data_dir))
