"""Data quality jobs that run on a directory of raw extracts."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.orders import clean_orders
from cartwheel.operators.sales import RawSales, StoredSales, consolidate_sources
from cartwheel.operators.summaries import build_standard_summaries
from cartwheel.quality.integrity import check_integrity
from cartwheel.quality.orders import audit_dates, find_rejected_orders
from cartwheel.quality.profile import profile_columns
from cartwheel.quality.reconciliation import (
    measure_review_inflation,
    reconcile_layers,
    reconcile_payments,
)
from cartwheel.quality.repeats import measure_duplicates
from cartwheel.quality.rules import PublishBlockedError, publish, store_rule_report
from cartwheel.quality.spellings import map_city_spellings
from cartwheel.sources.raw import RawTables
from cartwheel.sources.schemas import SOURCES
from cartwheel.sources.warehouse import Warehouse
from cartwheel.workspace import run_concurrently, materialize

log = logging.getLogger(__name__)


def orders_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected raw order rows with their rejection reason and return that table."""
    raw = RawTables(spark, data_dir)
    table = Warehouse.scratch(spark).quarantine("orders")
    table.replace(find_rejected_orders(raw.orders, raw.order_items, raw.customers))
    return table.read()


def order_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, unparseable and out-of-sequence values per order date column."""
    return audit_dates(RawTables(spark, data_dir).orders)


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the violation report for all declared rules."""
    return store_rule_report(
        Warehouse.scratch(spark), RawTables(spark, data_dir).source
    )


def quality_gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order tables that pass the hard rules and return each table's publish status."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    source_names = ("orders", "order_items", "payments", "reviews")
    candidates = {f"raw_{name}": raw.source(name) for name in source_names}
    candidates["orders_clean"] = clean_orders(raw.orders)

    def try_publish(name: str) -> DataFrame:
        table = warehouse.table("published", name)
        try:
            rows_checked, violations = publish(table, candidates[name]), 0
        except PublishBlockedError as exc:
            log.warning("%s", exc)
            rows_checked, violations = exc.result.rows_checked, exc.result.violations
        return table.read(like=candidates[name]).agg(
            F.lit(name).alias("table_name"),
            F.lit(rows_checked).cast("bigint").alias("rows_checked"),
            F.lit(violations).cast("bigint").alias("violations"),
            F.lit(table.exists()).alias("published"),
            F.count(F.lit(1)).alias("published_rows"),
        )

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, try_publish, candidates).values()
    )


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphans, childless parents and join fan-out for each raw table relationship."""
    return check_integrity(RawTables(spark, data_dir).source)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality, range and most frequent value of every raw column."""
    raw = RawTables(spark, data_dir)
    tables = {f"raw_{name}": raw.source(name) for name in SOURCES}
    return profile_columns(tables).drop("total_chars")


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and revenue from raw items to summaries, raising on a mismatch."""
    raw = RawTables(spark, data_dir)
    order_lines = materialize(consolidate_sources(raw.source), "lines")
    summaries = build_standard_summaries(StoredSales(order_lines), raw.reviews)
    return reconcile_layers(
        raw.source, {"orders_consolidated": order_lines, **summaries}
    )


def review_fanout_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much fan-out in the review join overstates each seller's revenue."""
    raw = RawTables(spark, data_dir)
    return measure_review_inflation(RawSales(raw.source), raw.reviews)


def repeated_rows_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much exact duplicate items and payments add to the reported amounts."""
    return measure_duplicates(RawTables(spark, data_dir).source)


def city_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a city to its most common spelling within the state."""
    raw = RawTables(spark, data_dir)
    return map_city_spellings(raw.customers, raw.sellers)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payments do not match their item totals."""
    raw = RawTables(spark, data_dir)
    return reconcile_payments(raw.orders, raw.order_items, raw.payments)
