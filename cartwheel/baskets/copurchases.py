"""Exact co-purchase metrics for product pairs, for orders of any size.

Pairwise expansion is only practical for small baskets. Larger ones are handled by `BulkBaskets`,
which also gives exact results.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cache, cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.baskets.bulk import BulkBaskets, get_top_pairs
from cartwheel.functions.ids import with_packed_ids
from cartwheel.operators.sales import Sales
from cartwheel.skew.expansion import repartition_for_expansion
from cartwheel.skew.joins import lookup
from cartwheel.workspace import materialize, materialize_with_metrics

# Baskets with more distinct products are treated as bulk. This caps the pairs generated per line.
MAX_PAIRED_BASKET = 128
# Products with more partners are hubs (hot keys), with too many pairs for a single task.
_HUB_PARTNERS = 1 << 18

_PAIR_KEYS = ("product_id", "partner_id")


class CoPurchases:
    """Co-purchase metrics over ``members``, which has one row per ``order_id`` and ``product_id``."""

    def __init__(self, members: DataFrame, max_paired_basket: int = MAX_PAIRED_BASKET):
        self.members = materialize(
            members.dropna(subset=["order_id", "product_id"]), "baskets"
        )
        is_bulk = F.col("size") > max_paired_basket
        self.sizes, metrics = materialize_with_metrics(
            self.members.groupBy("order_id").agg(F.count(F.lit(1)).alias("size")),
            "basket-sizes",
            baskets=F.count(F.lit(1)),
            bulk_baskets=F.count_if(is_bulk),
        )
        self.basket_count = metrics["baskets"]
        self._max_paired_basket = max_paired_basket
        self._cached: list[DataFrame] = []
        self._recurring_pairs = cache(self._pair_recurring_products)
        self._ordinary = self.members.select("order_id", "product_id")
        self._bulk = None
        if metrics["bulk_baskets"]:
            bulk_sizes = materialize(self.sizes.filter(is_bulk), "bulk-baskets")
            self._bulk = BulkBaskets(
                materialize(
                    lookup(self._ordinary, bulk_sizes, "order_id", "inner"),
                    "bulk-members",
                )
            )
            self._ordinary = lookup(self._ordinary, bulk_sizes, "order_id", "left_anti")

    @classmethod
    def of(cls, sales: Sales) -> CoPurchases:
        """Create an instance from all orders in ``sales``."""
        return cls(sales.per_order("product_id").select("order_id", "product_id"))

    def baskets_per_product(self) -> DataFrame:
        """Count the ``baskets`` that contain each ``product_id``."""
        return self.members.groupBy("product_id").agg(
            F.count(F.lit(1)).alias("baskets")
        )

    def partner_counts(self, min_orders: int) -> DataFrame:
        """Count the ``partners`` that share at least ``min_orders`` orders with each product.

        Products with no such partners are omitted.
        """
        partial_counts = self._listed_pairs(min_orders).filter(
            F.col("bulk_orders") < min_orders
        )
        partial_counts = partial_counts.select("product_id", F.lit(1).alias("partners"))
        if self._bulk:
            partial_counts = partial_counts.union(self._bulk.partner_counts(min_orders))
        counts = partial_counts.groupBy("product_id").agg(
            F.sum("partners").alias("partners")
        )
        return counts.filter(F.col("partners") > 0)

    def top_partners(self, min_orders: int, top_n: int) -> DataFrame:
        """Return each product's ``top_n`` partners by ``pair_orders``, breaking ties by lowest id."""
        top_pairs = get_top_pairs(
            self._listed_pairs(min_orders).drop("bulk_orders"), "product_id", top_n
        )
        if not self._bulk:
            return top_pairs
        candidates = top_pairs.drop("rank").union(
            self._bulk.best_partners(min_orders, top_n)
        )
        candidates = candidates.groupBy(*_PAIR_KEYS).agg(
            F.max("pair_orders").alias("pair_orders")
        )
        return get_top_pairs(candidates, "product_id", top_n)

    def spanning_links(self, min_orders: int) -> DataFrame:
        """Return enough edges to connect all products sharing at least ``min_orders`` orders."""
        edges = self._listed_pairs(min_orders).select(*_PAIR_KEYS)
        return (
            edges.union(self._bulk.spanning_links(min_orders)) if self._bulk else edges
        )

    def neighbour_sum(self, numbers: DataFrame) -> Callable[[DataFrame], DataFrame]:
        """Build a function that sends each product's ``value`` to its neighbours, once per shared order.

        ``numbers`` maps each ``product_id`` to a numeric ``id``, which is far cheaper to shuffle in
        every iteration. The function takes rows of ``id`` and ``value`` and returns messages with
        the same columns, which the caller must sum. For a bulk basket, values are summed once and
        each member receives the total minus its own value.

        Edges are partitioned by ``id`` and cached until `release`, so a call shuffles only the values.
        """
        numbers = numbers.select("product_id", "id")
        edges = with_packed_ids(
            _to_indexed_edges, self._ordinary_pairs, numbers, ids=_PAIR_KEYS
        )
        edges = materialize(edges, "pairs")
        hubs = edges.groupBy("id").count().filter(F.col("count") > _HUB_PARTNERS)
        hubs, metrics = materialize_with_metrics(
            hubs.select("id"), "hubs", hubs=F.count(F.lit(1))
        )
        non_hub_edges = repartition_for_expansion(
            lookup(edges, hubs, "id", "left_anti"), "id"
        ).sortWithinPartitions("id")
        self._cached.append(non_hub_edges.persist())
        edge_dfs = (
            [non_hub_edges, lookup(edges, hubs, "id", "left_semi")]
            if metrics["hubs"]
            else [non_hub_edges]
        )
        bulk_members = self._bulk and materialize(
            lookup(self._bulk.members, numbers, "product_id"), "bulk"
        )
        value = F.col("value")

        def propagate_values(values: DataFrame) -> DataFrame:
            joined = reduce(
                DataFrame.union,
                (df.hint("merge").join(values, "id") for df in edge_dfs),
            )
            messages = joined.select("receiver", F.col("orders") * value)
            if self._bulk:
                members = bulk_members.join(values, "id")
                totals = members.groupBy("order_id").agg(F.sum(value).alias("total"))
                members = lookup(members, totals, "order_id", "inner")
                messages = messages.union(members.select("id", F.col("total") - value))
            return messages.toDF("id", "value")

        return propagate_values

    def release(self) -> None:
        """Unpersist the DataFrames cached by `neighbour_sum`."""
        while self._cached:
            self._cached.pop().unpersist()

    def companions(self, min_share: float, lone_baskets: int) -> DataFrame:
        """Return the pairs whose transition probability, ``share``, is at least ``min_share``.

        ``share`` is the probability of reaching the partner by picking one of the product's baskets,
        then another product in it, smoothed by adding ``lone_baskets`` single-product baskets. A
        product's shares sum to less than 1, so few partners can qualify. Bulk baskets contribute so
        little that they are checked only for pairs already near or above the threshold.
        """
        max_bulk_share = 1 / self._max_paired_basket
        if min_share <= max_bulk_share:
            # Bulk baskets alone could reach min_share, so raise the size limit for ordinary baskets.
            with_higher_limit = CoPurchases(self.members, math.ceil(2 / min_share))
            return with_higher_limit.companions(min_share, lone_baskets)
        share = (F.col("attention") / (F.col("baskets") + lone_baskets)).cast("double")
        pairs = lookup(
            self._ordinary_pairs.drop("orders"),
            self.baskets_per_product(),
            _PAIR_KEYS[0],
        )
        if self._bulk:
            candidates = pairs.filter(share >= min_share - max_bulk_share)
            members = self._bulk.members
            partners = members.select(
                "order_id", F.col("product_id").alias("partner_id")
            )
            bulk_pairs = lookup(members, candidates, "product_id", "inner")
            bulk_pairs = lookup(bulk_pairs, partners, partners.columns, "left_semi")
            bulk_pairs = bulk_pairs.withColumn(
                "attention", _basket_weight(F.col("size"))
            )
            pairs = candidates.union(bulk_pairs.select(*candidates.columns)).groupBy(
                *_PAIR_KEYS, "baskets"
            )
            pairs = pairs.agg(F.sum("attention").alias("attention"))
        return pairs.filter(share >= min_share).select(
            *_PAIR_KEYS, share.alias("share")
        )

    @cached_property
    def _ordinary_pairs(self) -> DataFrame:
        """Pairs from ordinary (non-bulk) baskets, in both directions, with their ``orders`` counts."""
        return materialize(
            _count_pairs_with_packed_ids(self._ordinary), "ordinary-pairs"
        )

    def _pair_recurring_products(self, min_orders: int) -> DataFrame:
        """Return ordinary pairs, excluding products that appear in fewer than ``min_orders`` baskets."""
        if min_orders <= 1:
            return self._ordinary_pairs
        frequent_products = self.baskets_per_product().filter(
            F.col("baskets") >= min_orders
        )
        members = lookup(self._ordinary, frequent_products, "product_id", "left_semi")
        return materialize(
            _count_pairs_with_packed_ids(members).drop("attention"), "recurring-pairs"
        )

    def _listed_pairs(self, min_orders: int) -> DataFrame:
        """Return ordinary pairs that meet ``min_orders``, with total ``pair_orders`` and ``bulk_orders``."""
        pairs = self._recurring_pairs(min_orders)
        if self._bulk:
            pairs = self._bulk.with_shared_orders(pairs)
        else:
            pairs = pairs.withColumn("bulk_orders", F.lit(0))
        total = (F.col("orders") + F.col("bulk_orders")).alias("pair_orders")
        return pairs.select(*_PAIR_KEYS, total, "bulk_orders").filter(
            F.col("pair_orders") >= min_orders
        )


def _to_indexed_edges(pairs: DataFrame, numbers: DataFrame) -> DataFrame:
    pairs = lookup(pairs, numbers, "product_id")
    pairs = lookup(pairs, numbers.toDF("partner_id", "receiver"), "partner_id")
    return pairs.select("id", "receiver", "orders")


def _count_pairs_with_packed_ids(members: DataFrame) -> DataFrame:
    return with_packed_ids(_count_pairs, members, ids=["order_id", *_PAIR_KEYS])


def _count_pairs(members: DataFrame) -> DataFrame:
    return (
        members.groupBy("order_id")
        .agg(F.collect_list("product_id").alias("basket"))
        .withColumn("size", F.size("basket"))
        .withColumn("product_id", F.explode("basket"))
        .withColumn("partner_id", F.explode("basket"))
        .filter(F.col("product_id") != F.col("partner_id"))
        .groupBy(*_PAIR_KEYS)
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(_basket_weight(F.col("size"))).alias("attention"),
        )
    )


def _basket_weight(size: Column) -> Column:
    """Return the weight of each partner in a basket, as a decimal so that sums are deterministic."""
    return (1 / (size - 1)).cast("decimal(13,12)")
