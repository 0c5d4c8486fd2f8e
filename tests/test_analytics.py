"""Test exact analytics against reference SQL, and estimates and samples against error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cartwheel.analytics import queries, sketches
from cartwheel.analytics.orders import draw_audit_sample
from cartwheel.catalog import get_package_queries
from cartwheel.operators.sales import RawSales, StoredSales
from cartwheel.sources.raw import RawTables
from cartwheel.statements import load_statement
from tests.support import assert_matches_sql, keyed, select, collect_sorted_tuples

EXACT_QUERIES = [
    name
    for name in get_package_queries("analytics")
    if not name.startswith(("approx", "order_audit"))
]
SLICED_QUERIES = [
    "buyer_rfm",
    "delivery_lane_performance",
    "price_outliers",
    "repurchase_intervals",
    "seller_dispatch_lateness",
    "seller_leaderboard",
    "seller_payment_allocation",
    "seller_revenue_concentration",
]


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(name, assert_query_matches, side_by_side):
    def check(name):
        assert_query_matches(getattr(queries, name), load_statement(name))

    side_by_side(check)


@pytest.mark.parametrize("name", SLICED_QUERIES)
def test_query_matches_reference_sql_when_groups_span_partitions(
    spark, odd_dir, many_partitions, name, side_by_side
):
    def check(name):
        assert_matches_sql(
            getattr(queries, name)(spark, odd_dir), load_statement(name), odd_dir
        )

    side_by_side(check)


def test_distinct_buyers_and_orders_are_within_five_percent(spark, on_all_data):
    sql = """
        SELECT ['state_month', 'state', 'month', 'all']
                   [grouping(customer_state, purchase_month) + 1],
               customer_state, purchase_month,
               count(*), count(DISTINCT customer_unique_id), count(DISTINCT order_id)
        FROM lines GROUP BY CUBE (customer_state, purchase_month) HAVING count(*) > 0
    """

    def check(data_dir):
        actual = {
            row[:3]: row[3:]
            for row in collect_sorted_tuples(
                queries.approx_distinct_buyers(spark, data_dir)
            )
        }
        expected = {row[:3]: row[3:] for row in select(sql, data_dir)}
        assert actual.keys() == expected.keys()
        for group, (line_count, *distinct_counts) in expected.items():
            assert actual[group][0] == line_count
            assert list(actual[group][1:]) == pytest.approx(
                distinct_counts, rel=0.05, abs=2
            )

    on_all_data(check)


def test_order_value_quantile_rank_error_is_within_half_a_percent(
    spark, odd_dir, large_sample_dir
):
    sql = "SELECT customer_state, sum(amount)::DOUBLE AS value FROM lines GROUP BY order_id, 1"
    for data_dir in (odd_dir, large_sample_dir):
        values_by_state = defaultdict(list)
        for state, value in select(f"{sql} HAVING value IS NOT NULL", data_dir):
            values_by_state[state].append(value)
        actual = keyed(
            queries.approx_order_value_quantiles(spark, data_dir), "customer_state"
        )
        assert actual.keys() == values_by_state.keys()
        for state, values in values_by_state.items():
            assert actual[state]["order_count"] == len(values)
            for percentile in (50, 90, 99):
                estimate, tolerance = (
                    actual[state][f"p{percentile}"],
                    0.005 * len(values) + 1,
                )
                assert (
                    sum(v < estimate for v in values)
                    <= percentile / 100 * len(values) + tolerance
                )
                assert (
                    sum(v <= estimate for v in values)
                    >= percentile / 100 * len(values) - tolerance
                )


def assert_heavy_hitters(items_df):
    actual = keyed(sketches.find_heavy_hitters(items_df), "dimension", "entity_id")
    for dimension in ("product", "seller"):
        counts = Counter(
            entity_id
            for (entity_id,) in collect_sorted_tuples(
                items_df.select(f"{dimension}_id").dropna()
            )
        )
        total = counts.total()
        for entity_id, row_count in counts.items():
            if heavy_hitter := actual.pop((dimension, entity_id), None):
                assert (
                    row_count >= 0.001 * total and heavy_hitter["total_rows"] == total
                )
                assert abs(heavy_hitter["approx_rows"] - row_count) <= 0.001 * total
            else:
                assert row_count < 0.002 * total
    assert not actual


def test_finds_heavy_hitters(spark, on_all_data):
    on_all_data(
        lambda data_dir: assert_heavy_hitters(RawTables(spark, data_dir).order_items)
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    items_df = spark.range(100_000, numPartitions=2).selectExpr(
        "if(id % 490 = 0, 'steady', string(id)) AS product_id",
        "if(id >= 99800, 'sudden', string(id)) AS seller_id",
    )
    assert_heavy_hitters(items_df)


def assert_overlaps(sales):
    buyers_by_category = defaultdict(set)
    for category, buyer in collect_sorted_tuples(
        sales.lines("category", "customer_unique_id")
    ):
        buyers_by_category[category].add(buyer)
    actual = keyed(
        sketches.estimate_category_overlap(sales), "category_a", "category_b"
    )
    assert set(actual) == set(combinations(sorted(buyers_by_category), 2))
    for (a, b), row in actual.items():
        union_size = len(buyers_by_category[a] | buyers_by_category[b])
        intersection_size = len(buyers_by_category[a] & buyers_by_category[b])
        assert abs(row["approx_either"] - union_size) <= max(0.05 * union_size, 2)
        assert abs(row["approx_both"] - intersection_size) <= max(0.02 * union_size, 2)
        assert 0 <= row["approx_both"] <= row["approx_either"]


def test_category_overlaps_are_within_error_bounds(spark, on_all_data):
    on_all_data(lambda data_dir: assert_overlaps(RawSales.in_folder(spark, data_dir)))


def test_category_overlaps_are_within_error_bounds_above_sketch_capacity(spark):
    lines_df = spark.range(400_000).selectExpr(
        "string(id) AS order_id",
        "string(id % 300000) AS customer_unique_id",
        "CASE WHEN id < 50 THEN 'rare' WHEN id < 200000 THEN 'common' END AS product_category_name",
    )
    unused_columns = (
        "order_item_id",
        "price",
        "freight_value",
        "shipping_limit_date",
        "seller_id",
    )
    assert_overlaps(
        StoredSales(lines_df.withColumns(dict.fromkeys(unused_columns, F.lit(1))))
    )


def test_audit_sample_draws_unbiased_five_percent_per_state(
    spark, odd_dir, large_sample_dir
):
    sql = "SELECT DISTINCT order_id, customer_state, purchase_month FROM lines"
    for data_dir in (odd_dir, large_sample_dir):
        orders = {
            order_id: (state, month) for order_id, state, month in select(sql, data_dir)
        }
        stratum_sizes = Counter(state for state, _ in orders.values())
        sample_sizes = {
            state: math.ceil(size / 20) for state, size in stratum_sizes.items()
        }
        sample = keyed(queries.order_audit_sample(spark, data_dir), "order_id")
        draw_counts = Counter(
            (row["customer_state"], row["draw_no"]) for row in sample.values()
        )
        assert draw_counts == Counter(
            (state, i + 1) for state in sample_sizes for i in range(sample_sizes[state])
        )
        for order_id, row in sample.items():
            state = orders[order_id][0]
            assert (row["customer_state"], row["stratum_orders"]) == (
                state,
                stratum_sizes[state],
            )
            assert row["weight"] == stratum_sizes[state] / sample_sizes[state]
        actual = Counter(orders[order_id][1] for order_id in sample)
        expected = Counter()
        for state, month in orders.values():
            expected[month] += sample_sizes[state] / stratum_sizes[state]
        for month, mean in expected.items():
            assert abs(actual[month] - mean) <= 4 * mean**0.5 + 2


def test_audit_sample_does_not_depend_on_row_order(spark, sample_dir, many_partitions):
    raw = RawTables(spark, sample_dir)
    shuffled = RawSales(lambda name: raw.source(name).repartition(5))
    assert collect_sorted_tuples(draw_audit_sample(shuffled)) == collect_sorted_tuples(
        draw_audit_sample(RawSales(raw.source))
    )
