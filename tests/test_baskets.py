"""Test co-purchase analysis against brute-force enumeration of product pairs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby, permutations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartwheel.baskets import queries
from cartwheel.baskets.copurchases import CoPurchases
from cartwheel.baskets.network import find_cross_sell_partners, find_product_families
from cartwheel.statements import load_statement
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    select,
    collect_sorted_tuples,
)

BULK_THRESHOLD = 6


@pytest.mark.parametrize(
    "name", ["products_bought_together", "product_families", "frequent_category_sets"]
)
def test_query_matches_reference_sql(name, assert_query_matches, side_by_side):
    def check(name):
        assert_query_matches(getattr(queries, name), load_statement(name))

    side_by_side(check)


def test_centrality_solves_pagerank_equations(spark, on_all_data):
    def check(data_dir):
        pairs = select("FROM shared_orders", data_dir, "shared_orders")
        index = {product: i for i, product in enumerate({pair[0] for pair in pairs})}
        weights = np.zeros((len(index), len(index)))
        for product, partner, order_count in pairs:
            weights[index[product], index[partner]] = order_count
        weighted_degrees = weights.sum(axis=0)
        coefficients = np.eye(len(index)) - 0.85 * weights / weighted_degrees
        exact_scores = np.linalg.solve(coefficients, np.full(len(index), 0.15))
        expected = sorted(
            zip(index, (weights > 0).sum(axis=0), weighted_degrees, exact_scores)
        )
        actual = collect_sorted_tuples(queries.product_centrality(spark, data_dir))
        assert [row[:3] for row in actual] == [row[:3] for row in expected]
        assert [row[3] for row in actual] == pytest.approx(
            [row[3] for row in expected], rel=5e-4
        )

    on_all_data(check)


@pytest.fixture(scope="module")
def baskets() -> list[list[str]]:
    """Return small baskets plus duplicate, nested and overlapping bulk baskets."""
    rng = random.Random(3)
    products = [f"p{i:02d}" for i in range(90)]
    small = [
        rng.sample(products[:70], rng.randint(1, BULK_THRESHOLD)) for _ in range(50)
    ]
    medium = [
        rng.sample(products[:50], rng.randint(BULK_THRESHOLD + 1, 12)) for _ in range(6)
    ]
    return [
        *small,
        *medium,
        products[10:80],
        products[72:85],
        products[72:85],
        products[83:],
        products[60:68],
    ]


@pytest.fixture(scope="module")
def purchases(spark, baskets) -> CoPurchases:
    order_items = [
        (f"o{i}", product) for i, basket in enumerate(baskets) for product in basket
    ]
    return CoPurchases(
        spark.createDataFrame(order_items, ["order_id", "product_id"]), BULK_THRESHOLD
    )


@pytest.fixture(scope="module")
def shared(baskets) -> Counter:
    return Counter(pair for basket in baskets for pair in permutations(basket, 2))


@pytest.mark.parametrize("min_orders", [1, 2, 3])
def test_partner_counts_include_bulk_baskets(purchases, shared, min_orders):
    expected = Counter(
        product
        for (product, _), order_count in shared.items()
        if order_count >= min_orders
    )
    assert_rows_equal(purchases.partner_counts(min_orders), expected.items())


def test_top_partners_include_bulk_baskets(purchases, shared):
    ranked = sorted(
        (a, -order_count, b)
        for (a, b), order_count in shared.items()
        if order_count >= 2
    )
    expected = [
        (product, partner, -negated_count, rank)
        for product, partners in groupby(ranked, key=lambda entry: entry[0])
        for rank, (_, negated_count, partner) in zip((1, 2, 3), partners)
    ]
    assert_rows_equal(purchases.top_partners(2, 3), expected)


def test_spanning_links_preserve_connected_components(purchases, shared):
    def find_components(edges) -> set[frozenset]:
        components = set()
        for edge in edges:
            overlapping = {
                component for component in components if component.intersection(edge)
            }
            components = components - overlapping | {
                frozenset(edge).union(*overlapping)
            }
        return {component for component in components if len(component) > 1}

    expected = find_components(
        pair for pair, order_count in shared.items() if order_count >= 2
    )
    assert len(expected) > 1
    assert (
        find_components(collect_sorted_tuples(purchases.spanning_links(2))) == expected
    )


def test_neighbour_sum_includes_bulk_baskets(spark, purchases, shared):
    vertex_ids = {product: int(product[1:]) for product, _ in shared}
    expected = Counter()
    for (product, partner), order_count in shared.items():
        expected[vertex_ids[partner]] += order_count * vertex_ids[product] / 2
    vertices_df = spark.createDataFrame(list(vertex_ids.items()), ["product_id", "id"])
    contributions_df = purchases.neighbour_sum(vertices_df)(
        vertices_df.selectExpr("id", "id / 2 AS value")
    )
    assert_rows_equal(contributions_df.groupBy("id").sum("value"), expected.items())


@pytest.mark.parametrize("hub_partners", [1, 1_000])
def test_pairs_stay_cached_until_released(spark, monkeypatch, hub_partners):
    monkeypatch.setattr("cartwheel.baskets.copurchases._HUB_PARTNERS", hub_partners)
    order_items = [("o1", "hub"), ("o1", "a"), ("o2", "hub"), ("o2", "b")]
    purchases = CoPurchases(
        spark.createDataFrame(order_items, ["order_id", "product_id"])
    )
    vertices_df = spark.createDataFrame(
        [("hub", 1), ("a", 2), ("b", 3)], ["product_id", "id"]
    )
    contributions_df = purchases.neighbour_sum(vertices_df)(
        vertices_df.selectExpr("id", "id AS value")
    )
    assert "InMemoryTableScan" in get_physical_plan(contributions_df)
    assert_rows_equal(
        contributions_df.groupBy("id").sum("value"), [(1, 5), (2, 1), (3, 1)]
    )
    purchases.release()
    assert "InMemoryTableScan" not in get_physical_plan(contributions_df.select("id"))


@pytest.mark.parametrize("least", [0.1675, 0.0313])
def test_companion_shares_include_bulk_baskets(purchases, baskets, least):
    basket_counts = Counter(product for basket in baskets for product in basket)
    shares = Counter()
    for basket in baskets:
        for product, partner in permutations(basket, 2):
            shares[product, partner] += 1 / (len(basket) - 1) / basket_counts[product]
    expected = [(*pair, share) for pair, share in shares.items() if share >= least]
    assert len(expected) > 10
    assert_rows_equal(purchases.companions(least, lone_baskets=0), expected)


def test_full_catalogue_orders_avoid_pair_explosion(spark):
    products_df = spark.range(100_000).select(
        F.format_string("p%06d", "id").alias("product_id")
    )
    purchases = CoPurchases(
        products_df.withColumn("order_id", F.explode(F.lit(["o1", "o2"])))
    )
    families_df = find_product_families(purchases).drop("product_id").distinct()
    assert collect_sorted_tuples(families_df) == [("p000000", 100_000, 99_999)]
    assert find_cross_sell_partners(purchases).count() == 500_000


def test_products_bought_once_are_not_paired(spark, tmp_path, monkeypatch):
    order_items = [(f"o{i // 100}", f"p{i:04d}") for i in range(1_000)]
    order_items += [(order, product) for order in ("o0", "o1") for product in "ab"]
    monkeypatch.setattr("cartwheel.workspace.shared_folder", lambda _: str(tmp_path))

    purchases = CoPurchases(
        spark.createDataFrame(order_items, ["order_id", "product_id"])
    )
    assert_rows_equal(
        purchases.top_partners(2, 5), [("a", "b", 2, 1), ("b", "a", 2, 1)]
    )
    parquet_files = tmp_path.rglob("*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in parquet_files) < 2 * len(
        order_items
    )


def test_overlapping_bulk_orders_are_compared_without_materializing_pairs(
    spark, tmp_path, monkeypatch
):
    incidence = (np.arange(1, 2_048)[:, None] >> np.arange(11)) & 1
    order_items = [(f"o{order}", f"p{i:04d}") for i, order in np.argwhere(incidence)]
    cooccurrence = incidence @ incidence.T * ~np.eye(len(incidence), dtype=bool)
    monkeypatch.setattr("cartwheel.workspace.shared_folder", lambda _: str(tmp_path))

    purchases = CoPurchases(
        spark.createDataFrame(order_items, ["order_id", "product_id"])
    )
    expected_partners = [
        (f"p{i:04d}", f"p{partner:04d}", row[partner], rank)
        for i, row in enumerate(cooccurrence)
        for rank, partner in enumerate(np.argsort(-row, kind="stable")[:5], start=1)
        if row[partner] >= 2
    ]
    assert_rows_equal(purchases.top_partners(2, 5), expected_partners)
    partner_counts, edge_counts = (
        (cooccurrence >= min_orders).sum(axis=1) for min_orders in (1, 2)
    )
    assert_rows_equal(
        purchases.partner_counts(1),
        [(f"p{i:04d}", n) for i, n in enumerate(partner_counts)],
    )
    expected_families = [
        (f"p{i:04d}", (edge_counts > 0).sum() if n else 1, n)
        for i, n in enumerate(edge_counts)
    ]
    assert_rows_equal(
        find_product_families(purchases).drop("family_id"), expected_families
    )
    parquet_files = tmp_path.rglob("*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in parquet_files) < 6 * len(
        order_items
    )
