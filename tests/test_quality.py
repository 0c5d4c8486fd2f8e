"""Tests for data quality rules, quality gates, profiling and reconciliation."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwheel.catalog import get_package_queries
from cartwheel.operators import queries as core
from cartwheel.quality import queries
from cartwheel.quality.reconciliation import (
    RECONCILED_TABLES,
    ReconciliationError,
    reconcile_layers,
)
from cartwheel.quality.rules import PublishBlockedError, publish
from cartwheel.sources.raw import RawTables
from cartwheel.sources.schemas import PAYMENTS, SchemaMismatchError
from cartwheel.statements import load_statement
from tests.support import make_df, collect_sorted_tuples


@pytest.mark.parametrize("name", get_package_queries("quality"))
def test_query_matches_reference_sql(name, assert_query_matches, side_by_side):
    def check(name):
        assert_query_matches(getattr(queries, name), load_statement(name))

    side_by_side(check)


def test_blocked_publish_reports_violated_rules_and_keeps_previous_version(
    spark, warehouse
):
    table = warehouse.table("published", "payments")
    publish(table, make_df(spark, PAYMENTS, {"order_id": "o1"}))
    refund = {"payment_value": Decimal(-1)}
    candidate_df = make_df(
        spark, PAYMENTS, {"order_id": "o2"}, {"order_id": "o3", **refund}, refund
    )
    with pytest.raises(PublishBlockedError, match="payment_value_negative") as exc_info:
        publish(table, candidate_df)
    assert exc_info.value.result.violations == 2
    assert exc_info.value.result.broken_rules == {
        "order_id_null": 1,
        "payment_value_negative": 2,
    }
    assert collect_sorted_tuples(table.read(), "order_id") == [("o1",)]


@pytest.fixture
def reconcile_with(spark, odd_dir):
    def reconcile(table_name: str, corrupt):
        tables = {
            name: getattr(core, name)(spark, odd_dir) for name in RECONCILED_TABLES
        }
        tables[table_name] = corrupt(tables[table_name])
        return reconcile_layers(RawTables(spark, odd_dir).source, tables)

    return reconcile


def test_reconciliation_detects_one_cent_mismatch(reconcile_with):
    revenue = F.col("total_revenue") + F.when(
        F.col("seller_id") == "s1", 0.01
    ).otherwise(0)
    with pytest.raises(ReconciliationError, match="by 0.01 in seller_summary"):
        reconcile_with(
            "seller_summary", lambda df: df.withColumn("total_revenue", revenue)
        )


def test_reconciliation_detects_missing_lines_with_null_price(reconcile_with):
    with pytest.raises(ReconciliationError, match="number of lines"):
        reconcile_with("orders_consolidated", lambda df: df.dropna(subset="price"))


def test_reconciliation_rejects_schema_mismatch(reconcile_with):
    with pytest.raises(SchemaMismatchError, match="product_summary"):
        reconcile_with("product_summary", lambda df: df.drop("total_orders"))
