"""Standalone layer jobs that load a directory of raw extracts into a scratch warehouse."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.landing.ingest import read_checked
from cartwheel.landing.records import BAD_VALUE, BROKEN_FILE, FIELD_COUNT
from cartwheel.operators.sales import RawSales, consolidate_sources
from cartwheel.plans.erasure import erase_inactive_buyers
from cartwheel.plans.inventory import build_inventory
from cartwheel.plans.layers import (
    LAYER_TABLES,
    with_quarantine,
    refresh_bronze,
    refresh_gold,
    refresh_silver,
    store_summaries,
)
from cartwheel.plans.refresh import refresh_all
from cartwheel.plans.sharing import export_summaries, read_exports, report_headlines
from cartwheel.sources.raw import RawTables
from cartwheel.sources.schemas import DELIVERED_SOURCES
from cartwheel.sources.warehouse import Warehouse
from cartwheel.workspace import materialize, new_folder


def _build_summary_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    store_summaries(warehouse, RawSales(raw.source), raw.reviews)
    return warehouse


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from persisted bronze tables and return its control totals."""
    warehouse = Warehouse.scratch(spark)
    input_tables = [name for name in LAYER_TABLES["bronze"] if name != "reviews"]
    refresh_bronze(warehouse, RawTables(spark, data_dir).source, input_tables)
    refresh_silver(warehouse)
    return build_inventory(warehouse, ["silver"]).drop("layer")


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from persisted order lines and reviews and return its control totals."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    refresh_bronze(warehouse, raw.source, ["reviews"])
    warehouse.silver("orders_consolidated").replace(consolidate_sources(raw.source))
    refresh_gold(warehouse)
    return build_inventory(warehouse, ["gold"]).select(
        "table_name",
        "row_count",
        "column_count",
        F.col("order_count").alias("total_orders"),
        F.col("total_amount").alias("total_revenue"),
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all layers from Parquet extracts and return the control totals of every table."""
    warehouse = Warehouse.scratch(spark)
    refresh_all(warehouse, RawTables(spark, data_dir).source).raise_if_failed()
    return build_inventory(warehouse)


def refresh_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all layers from malformed files and return totals and quarantine counts per table."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    landing_source = with_quarantine(
        warehouse, lambda name: read_checked(raw.landing_files, name)
    )

    def read_source(name: str) -> DataFrame:
        return landing_source(name) if name in DELIVERED_SOURCES else raw.source(name)

    refresh_all(warehouse, read_source, repeated_customers=True).raise_if_failed()
    reasons = {
        "broken_files": BROKEN_FILE,
        "field_count_records": FIELD_COUNT,
        "bad_value_records": BAD_VALUE,
    }
    rejected_dfs = (
        warehouse.quarantine(f"rejected_{name}").read() for name in DELIVERED_SOURCES
    )
    rejected_counts = (
        reduce(DataFrame.union, rejected_dfs)
        .groupBy(F.col("source_name").alias("table_name"))
        .agg(
            *(
                F.count_if(F.col("reason") == reason).alias(name)
                for name, reason in reasons.items()
            )
        )
    )
    inventory = (
        build_inventory(warehouse)
        .join(rejected_counts, "table_name", "left")
        .fillna(0, list(reasons))
    )
    return inventory.select(
        "layer", "table_name", "row_count", "total_amount", *reasons
    )


def buyer_erasure(
    spark: SparkSession, data_dir: str, cutoff: date = date(2022, 7, 1)
) -> DataFrame:
    """Refresh all layers, erase long-inactive buyers and return row counts before and after."""
    warehouse = Warehouse.scratch(spark)
    refresh_all(warehouse, RawTables(spark, data_dir).source).raise_if_failed()
    before = build_inventory(warehouse).selectExpr(
        "layer", "table_name", "row_count AS rows_before"
    )
    before = materialize(before, "inventory")
    erase_inactive_buyers(warehouse, cutoff)
    after = build_inventory(warehouse).withColumnRenamed("row_count", "rows_after")
    return before.join(
        after.drop("column_count", "order_count"), ["layer", "table_name"]
    )


def gold_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the summaries, overwrite them with a second export and read the result back."""
    warehouse = _build_summary_warehouse(spark, data_dir)
    output_dir = new_folder(spark, "exports")
    export_summaries(warehouse, output_dir)
    return read_exports(warehouse, export_summaries(warehouse, output_dir))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summaries and return the headline metrics computed from them."""
    return report_headlines(_build_summary_warehouse(spark, data_dir))
