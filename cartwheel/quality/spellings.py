"""Canonicalize city name variants, which otherwise split customers and locations in aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.text import spelling_key


def map_city_spellings(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Map each city spelling to its most frequent variant within the same state.

    Rows are pre-aggregated by spelling, so each window partition holds only one city's variants.
    """
    locations = customers.select("customer_state", "customer_city").union(
        sellers.select("seller_state", "seller_city")
    )
    spelling_counts = (
        locations.toDF("state", "city")
        .filter(F.isnotnull("city"))
        .groupBy("state", "city")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("city_key", spelling_key(F.col("city")))
    )
    city_window = Window.partitionBy("state", "city_key")
    most_frequent = F.min_by("city", F.struct(-F.col("row_count"), "city"))
    return spelling_counts.select(
        "state",
        "city",
        "city_key",
        most_frequent.over(city_window).alias("canonical_city"),
        "row_count",
        F.count(F.lit(1)).over(city_window).alias("spellings"),
    )
