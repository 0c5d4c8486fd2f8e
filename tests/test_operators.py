"""Tests for the cleaning, join and aggregation operators."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from cartwheel.catalog import get_package_queries
from cartwheel.operators import queries
from cartwheel.operators.orders import clean_orders, deduplicate_with_counts
from cartwheel.operators.payments import summarize_payments
from cartwheel.operators.report import compute_headline_metrics
from cartwheel.operators.sales import RawSales, StoredSales, consolidate_sources
from cartwheel.operators.summaries import build_standard_summaries
from cartwheel.sources.raw import RawTables
from cartwheel.sources.schemas import ORDERS, PAYMENTS, PUBLISHED, PURCHASED_AT
from cartwheel.statements import load_statement
from cartwheel.workspace import materialize
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    get_physical_plan,
    make_source,
    collect_sorted_tuples,
)


def order(order_id, customer_id="c1", status="delivered", bought=None):
    return dict(zip(ORDERS.names, (order_id, customer_id, status, bought)))


def make_order_item(order_id, price, freight=1, **overrides):
    amounts = {"price": Decimal(price), "freight_value": freight and Decimal(freight)}
    return {
        "order_id": order_id,
        "order_item_id": 1,
        "seller_id": "s1",
        **amounts,
        **overrides,
    }


CUSTOMER = {"customer_id": "c1", "customer_unique_id": "b1"}


@pytest.mark.parametrize("name", get_package_queries("operators"))
def test_query_matches_reference_sql(name, assert_query_matches, side_by_side):
    def check(name):
        assert_query_matches(getattr(queries, name), load_statement(name))

    side_by_side(check)


@pytest.mark.parametrize("name", PUBLISHED)
def test_published_tables_match_declared_schemas(spark, odd_dir, name):
    actual_schema = getattr(queries, name)(spark, odd_dir).schema
    assert actual_schema.simpleString() == PUBLISHED[name].simpleString()


def test_summaries_from_stored_lines_match_raw_tables(spark, odd_dir):
    raw = RawTables(spark, odd_dir)
    sales = StoredSales(consolidate_sources(raw.source))
    for name, summary_df in build_standard_summaries(sales, raw.reviews).items():
        assert_matches_sql(summary_df, load_statement(name), odd_dir)


def test_deduplication_keeps_one_intact_row_ordered_nulls_last(spark):
    versions = [
        order("o1", "c2", "approved", "a"),
        order("o1", "c1", None, "b"),
        order("o1", "c1", "shipped", "z"),
        order("o1", "c1", "shipped", "z"),
        order("o1", None),
        order(None),
    ]
    deduplicated_df = deduplicate_with_counts(make_df(spark, ORDERS, *versions))
    columns = (*ORDERS.names[:4], "copies", "versions")
    assert collect_sorted_tuples(deduplicated_df, *columns) == [
        ("o1", "c1", "shipped", "z", 4, 3)
    ]


def test_clean_orders_filters_status_after_deduplication(spark):
    orders = [
        order("o1", status="canceled"),
        order("o1"),
        order("o2", status="Delivered"),
        order("o3", status=None),
        order("o4", status="shipped", bought="2023-02-30"),
        order("o5", bought=" 2023-02-03T04:05:06 "),
    ]
    cleaned_df = clean_orders(make_df(spark, ORDERS, *orders))
    expected = [("o4", None), ("o5", datetime(2023, 2, 3, 4, 5, 6))]
    assert collect_sorted_tuples(cleaned_df, "order_id", PURCHASED_AT) == expected


def test_consolidation_requires_matching_customer_but_not_product_or_seller(spark):
    source = make_source(
        spark,
        orders=[order("o1"), order("o2", "stranger"), order("no items")],
        order_items=[make_order_item("o1", 5, product_id="gone")] * 2
        + [make_order_item("o2", 7), make_order_item("no order", 9)],
        customers=[CUSTOMER],
    )
    lines = collect_sorted_tuples(
        consolidate_sources(source), "order_id", "product_id", "seller_state"
    )
    assert lines == [("o1", "gone", None)] * 2


def test_lines_count_once_per_review_except_in_category_summary(spark):
    scores = [("o1", 5), ("o1", None), ("o1", 2), ("o2", 1)]
    source = make_source(
        spark,
        orders=[order("o1"), order("o2"), order("o3")],
        order_items=[
            make_order_item("o1", 9),
            make_order_item("o1", 50, None),
            make_order_item("o2", 19),
            make_order_item("o3", 99),
        ],
        customers=[CUSTOMER],
        reviews=[
            {"order_id": order_id, "review_score": score} for order_id, score in scores
        ],
    )
    summaries = build_standard_summaries(RawSales(source), source("reviews"))
    assert_rows_equal(
        summaries["customer_summary"], [("b1", None, None, 3, 150.0, 50.0, 3.0)]
    )
    assert_rows_equal(summaries["seller_summary"], [("s1", None, None, 3, 150.0, 3.0)])
    assert_rows_equal(
        summaries["product_summary"], [("uncategorized", 4, 130.0, 3, 1.0)]
    )


def test_payment_types_keep_duplicates_and_skip_nulls(spark):
    rows = [
        ("o1", 1, "voucher", 1, Decimal(5)),
        ("o1", None, "voucher", 1, Decimal(-2)),
        ("o1", 2, "VOUCHER", 1, None),
        ("o2", None, None, 1, None),
    ]
    summary_df = summarize_payments(spark.createDataFrame(rows, PAYMENTS))
    assert_rows_equal(
        summary_df,
        [("o1", 3.0, 2, ["VOUCHER", "voucher", "voucher"]), ("o2", None, 0, [])],
    )


def test_headline_metrics_break_ties_by_label_and_exclude_low_volume_sellers(spark):
    def make_summary_df(name, *rows):
        return spark.createDataFrame(list(rows), PUBLISHED[name])

    customers = [("b1", "x", state, 2, 0.1, 0.05, None) for state in ("ZN", "QR", None)]
    revenues = [("b", 5.0), ("a", 5.0), ("c", None), ("d", -1.0)]
    ratings = [("s0", 9, 5.0), ("s2", 10, 4.0), (None, 12, 4.0), ("s1", 11, None)]
    metrics_df = compute_headline_metrics(
        make_summary_df("customer_summary", *customers),
        make_summary_df(
            "product_summary",
            *((name, 1, revenue, 1, 0.0) for name, revenue in revenues),
        ),
        make_summary_df(
            "seller_summary",
            *(
                (seller_id, "x", "QR", count, 1.0, score)
                for seller_id, count, score in ratings
            ),
        ),
    )
    assert_rows_equal(
        metrics_df,
        [
            ("total_customers", 1, None, 3.0, None),
            ("total_revenue", 1, None, 0.3, None),
            ("top_category", 1, "a", 5.0, None),
            ("top_category", 2, "b", 5.0, None),
            ("top_category", 3, "d", -1.0, None),
            ("top_state", 1, "QR", 2.0, None),
            ("best_seller", 1, "s2", 4.0, 10),
        ],
    )


def test_customer_summary_prunes_unused_tables_and_columns(spark, sample_dir):
    plan = get_physical_plan(queries.customer_summary(spark, sample_dir))
    assert "IsNotNull(customer_id)" in plan
    for unused_name in (
        "raw_products",
        "raw_sellers",
        PURCHASED_AT,
        "review_comment_message",
    ):
        assert unused_name not in plan


@pytest.mark.parametrize(
    ("name", "from_raw", "from_stored"),
    [("customer_summary", 6, 4), ("product_summary", 8, 2), ("seller_summary", 9, 5)],
)
def test_summaries_have_expected_shuffle_count_and_scan_lines_once(
    spark, odd_dir, configure, name, from_raw, from_stored
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    raw = RawTables(spark, odd_dir)
    stored_sales = StoredSales(
        materialize(consolidate_sources(raw.source), "stored-lines")
    )
    for sales, expected_exchanges in (
        (RawSales(raw.source), from_raw),
        (stored_sales, from_stored),
    ):
        plan = get_physical_plan(build_standard_summaries(sales, raw.reviews)[name])
        assert plan.count(") Exchange") == expected_exchanges
    assert plan.count("stored-lines") == 1
