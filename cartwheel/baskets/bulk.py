"""Product co-occurrence in bulk baskets, which are too large for pairwise expansion.

Two optimizations give exact results without enumerating all pairs. First, products that appear in
exactly the same bulk baskets are equivalent, so they are grouped into one ``bundle``. Second, a
bundle generates no candidate pairs from its largest basket (``home``), because a partner found only
there shares exactly one order with it. An order with a million products is therefore never
expanded. The remaining comparisons are partitioned into tiles, which output only counts, top
partners or spanning edges.
"""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.skew.expansion import repartition_for_expansion
from cartwheel.skew.joins import lookup
from cartwheel.solvers.components import build_spanning_forests
from cartwheel.workspace import materialize

# Approximate upper bound on the bundles per basket on each side of a tile.
_BUNDLES_PER_SLICE = 512
_TILE_KEYS = ("row", "column")


def get_top_pairs(pairs: DataFrame, partition_key: str, top_n: int) -> DataFrame:
    """Return the ``top_n`` rows per key by ``pair_orders``, breaking ties by lowest ``partner_id``.

    Spark also applies this limit before the shuffle, so hot keys do not cause skewed partitions.
    """
    window = Window.partitionBy(partition_key).orderBy(
        F.desc("pair_orders"), "partner_id"
    )
    return pairs.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= top_n
    )


class BulkBaskets:
    """Co-occurrence metrics over ``members``: rows of ``order_id``, ``product_id`` and basket ``size``."""

    def __init__(self, members: DataFrame):
        self.members = members

    @cached_property
    def _bundles(self) -> DataFrame:
        """Each product's largest basket (``home``) and ``bundle``, with the size of each.

        A bundle is identified by its lowest product id. Sets of baskets are compared by a 192-bit
        fingerprint, so they never have to be collected.
        """
        digests = {
            f"digest_{seed}": F.xxhash64(F.lit(seed), "order_id") for seed in range(3)
        }
        largest_basket = F.max(F.struct("size", "order_id"))
        products = self.members.groupBy("product_id").agg(
            largest_basket["order_id"].alias("home"),
            largest_basket["size"].alias("home_size"),
            F.count(F.lit(1)).alias("baskets"),
            *(F.bit_xor(digest).alias(name) for name, digest in digests.items()),
        )
        bundles = products.groupBy(*digests).agg(
            F.min("product_id").alias("bundle"), F.count(F.lit(1)).alias("bundle_size")
        )
        bundled = lookup(products, materialize(bundles, "bundles"), list(digests))
        return materialize(bundled.drop(*digests), "bundled-products")

    @cached_property
    def _tiles(self) -> DataFrame:
        """The probe bundles (``visitors``) and candidate partners (``members``) per tile and basket.

        Bundles are hashed into slices, and a tile pairs the probes of one slice with the members
        of another. It also receives the members of each probe's largest basket.
        """
        representatives = self._bundles.filter(F.col("product_id") == F.col("bundle"))
        basket_bundles = lookup(self.members, representatives, "product_id", "inner")
        basket_bundles = basket_bundles.select(
            "order_id", "bundle", "bundle_size", "home"
        )
        basket_bundles = materialize(basket_bundles, "present-bundles")
        max_bundles = (
            basket_bundles.groupBy("order_id").count().agg(F.max("count")).first()[0]
        )
        slice_id = F.pmod(F.hash("bundle"), math.ceil(max_bundles / _BUNDLES_PER_SLICE))
        members = basket_bundles.withColumn("column", slice_id)
        probes = basket_bundles.filter(F.col("order_id") != F.col("home")).withColumn(
            "row", slice_id
        )
        tile_columns = members.groupBy("order_id").agg(
            F.collect_set("column").alias("columns")
        )
        required_baskets = probes.select(
            F.explode(F.array("order_id", "home")).alias("order_id"), "row"
        )
        tile_rows = required_baskets.groupBy("order_id").agg(
            F.collect_set("row").alias("rows")
        )
        probes = lookup(probes, tile_columns, "order_id").withColumn(
            "column", F.explode("columns")
        )
        members = lookup(members, tile_rows, "order_id").withColumn(
            "row", F.explode("rows")
        )
        entries = probes.select(
            *_TILE_KEYS, "order_id", F.struct("bundle", "home").alias("visitor")
        )
        partner = F.expr(
            "struct(bundle AS partner_bundle, bundle_size AS partner_size) AS member"
        )
        entries = entries.unionByName(
            members.select(*_TILE_KEYS, "order_id", partner), True
        )
        aggs = (
            F.collect_list(name).alias(f"{name}s") for name in ("visitor", "member")
        )
        return (
            repartition_for_expansion(entries, *_TILE_KEYS)
            .groupBy(*_TILE_KEYS, "order_id")
            .agg(*aggs)
        )

    def _meetings(self) -> DataFrame:
        """Count each bundle's co-occurrences per partner outside its largest basket, as ``away``.

        ``at_home`` is 1 if the partner also appears in the largest basket. These pairs exist only
        within their tile's task, and are reduced before the next shuffle.
        """
        # A sentinel probe with a null bundle represents the basket itself and flags its members.
        sentinel = F.struct(
            F.lit(None).alias("bundle"), F.col("order_id").alias("home")
        )
        membership_window = Window.partitionBy(*_TILE_KEYS, "home", "partner_bundle")
        return (
            self._tiles.select(
                *_TILE_KEYS, "members", F.inline(F.array_append("visitors", sentinel))
            )
            .select(*_TILE_KEYS, "bundle", "home", F.inline("members"))
            .groupBy(*_TILE_KEYS, "bundle", "home", "partner_bundle", "partner_size")
            .agg(F.count(F.lit(1)).alias("away"))
            .withColumn(
                "at_home", F.max(F.isnull("bundle").cast("int")).over(membership_window)
            )
            .filter(F.isnotnull("bundle"))
        )

    def with_shared_orders(self, pairs: DataFrame) -> DataFrame:
        """Add ``bulk_orders``, the number of bulk baskets with both ``product_id`` and ``partner_id``.

        The join starts from the less frequent product and checks its baskets for the other one.
        """
        pair_keys = ["product_id", "partner_id"]
        members = self.members.select("order_id", "product_id")
        basket_counts = members.groupBy("product_id").count()
        candidates = pairs.select(*pair_keys)
        for key in pair_keys:
            candidates = lookup(
                candidates, basket_counts.toDF(key, f"{key}_baskets"), key, "inner"
            )
        sides = [
            F.expr(f"struct({key}_baskets AS baskets, {key} AS id)")
            for key in pair_keys
        ]
        candidates = candidates.withColumns(
            {"rare": F.least(*sides)["id"], "other": F.greatest(*sides)["id"]}
        )
        matches = lookup(candidates, members.toDF("order_id", "rare"), "rare", "inner")
        matches = lookup(
            matches,
            members.toDF("order_id", "other"),
            ["order_id", "other"],
            "left_semi",
        )
        shared_counts = matches.groupBy(*pair_keys).agg(
            F.count(F.lit(1)).alias("bulk_orders")
        )
        return pairs.join(shared_counts, pair_keys, "left").fillna({"bulk_orders": 0})

    def partner_counts(self, min_orders: int) -> DataFrame:
        """Count the ``partners`` that share at least ``min_orders`` bulk baskets with each product."""
        if min_orders == 1:
            base_count = F.col("home_size") - 1
            other_pairs = self._meetings().filter("at_home = 0")
        else:
            base_count = F.lit(0)
            other_pairs = self._linked(min_orders)
        is_self_pair = (F.col("bundle") == F.col("partner_bundle")).cast("int")
        counts = other_pairs.groupBy("bundle").agg(
            F.sum(F.col("partner_size") - is_self_pair).alias("others")
        )
        partner_count = (base_count + F.zeroifnull("others")).alias("partners")
        return lookup(self._bundles, counts, "bundle").select(
            "product_id", partner_count
        )

    def best_partners(self, min_orders: int, top_n: int) -> DataFrame:
        """Return a superset of each product's top pairs by shared bulk baskets (see `get_top_pairs`)."""
        # Products in a bundle tie, so only those with the lowest ids can rank in the top N. Keep one
        # extra in case the product itself is among them.
        top_members = self._bundles.select("bundle", "product_id").toDF(
            "partner_bundle", "partner_id"
        )
        top_members = get_top_pairs(
            top_members.withColumn("pair_orders", F.lit(0)), "partner_bundle", top_n + 1
        )
        top_members = top_members.select("partner_bundle", "partner_id")
        bundle_pairs = self._linked(min_orders).withColumn(
            "partner_id", F.col("partner_bundle")
        )
        top_bundles = get_top_pairs(bundle_pairs, "bundle", top_n + 1).drop(
            "partner_id"
        )
        candidates = lookup(top_bundles, top_members, "partner_bundle", "inner")
        return (
            lookup(
                self._bundles,
                get_top_pairs(candidates, "bundle", top_n + 1),
                "bundle",
                "inner",
            )
            .filter(F.col("product_id") != F.col("partner_id"))
            .select("product_id", "partner_id", "pair_orders")
        )

    def spanning_links(self, min_orders: int) -> DataFrame:
        """Return enough edges to connect all products sharing at least ``min_orders`` bulk baskets."""
        bundle_edges = build_spanning_forests(
            self._linked(min_orders).select("bundle", "partner_bundle")
        )
        member_edges = self._bundles.filter(F.col("baskets") >= min_orders)
        return bundle_edges.union(member_edges.select("product_id", "bundle"))

    def _linked(self, min_orders: int) -> DataFrame:
        if min_orders < 2:
            raise ValueError(
                "Pairs that share a single bulk order can be counted, not listed."
            )
        bundle_pairs = self._meetings().withColumn(
            "pair_orders", F.col("away") + F.col("at_home")
        )
        return bundle_pairs.filter(F.col("pair_orders") >= min_orders)
