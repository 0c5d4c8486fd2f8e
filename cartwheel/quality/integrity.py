"""Referential integrity checks for the source tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.sources.raw import Source

# Maps each parent table to its key and the child tables that reference it.
RELATIONS = {
    "customers": ("customer_id", ["orders"]),
    "orders": ("order_id", ["order_items", "payments", "reviews"]),
    "products": ("product_id", ["order_items"]),
    "sellers": ("seller_id", ["order_items"]),
}


def check_relations(
    parent_name: str, parent_df: DataFrame, key: str, children: Mapping[str, DataFrame]
) -> DataFrame:
    """Report null keys, orphans, childless parents and maximum fan-out for each child table.

    Keys from all tables are unioned and counted in one aggregation. There is no join, so duplicate
    keys on both sides cannot cause a row explosion.
    """
    tables = {parent_name: parent_df, **children}
    key_dfs = (
        df.select(key, F.lit(name).alias("origin")) for name, df in tables.items()
    )
    key_counts = (
        reduce(DataFrame.unionByName, key_dfs)
        .groupBy(key)
        .agg(*(F.count_if(F.col("origin") == name).alias(name) for name in tables))
    )
    is_parent_key = F.isnotnull(key) & (F.col(parent_name) > 0)
    is_orphan_key = F.isnotnull(key) & (F.col(parent_name) == 0)

    def build_metrics(child_name: str) -> Column:
        child_count = F.col(child_name)
        return F.struct(
            F.lit(child_name).alias("child_table"),
            F.lit(parent_name).alias("parent_table"),
            F.zeroifnull(F.sum(child_count)).alias("child_rows"),
            F.zeroifnull(F.sum(F.when(F.isnull(key), child_count))).alias("null_keys"),
            F.zeroifnull(F.sum(F.when(is_orphan_key, child_count))).alias(
                "orphan_rows"
            ),
            F.count_if(is_orphan_key & (child_count > 0)).alias("orphan_keys"),
            F.count_if(is_parent_key & (child_count == 0)).alias("childless_parents"),
            F.zeroifnull(F.max(F.when(is_parent_key, child_count))).alias(
                "max_children"
            ),
        )

    return key_counts.agg(F.array(*map(build_metrics, children)).alias("found")).select(
        F.inline("found")
    )


def check_integrity(source: Source) -> DataFrame:
    """Run `check_relations` for every relationship between the source tables."""
    results = (
        check_relations(
            f"raw_{parent}",
            source(parent),
            key,
            {f"raw_{name}": source(name) for name in children},
        )
        for parent, (key, children) in RELATIONS.items()
    )
    return reduce(DataFrame.unionByName, results)
