"""Rebuild the raw (bronze), cleaned (silver) and summary (gold) layers.

Each refresh reads only persisted upstream tables, overwrites the tables of its own layer and
returns the number of records written per table.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.ids import with_packed_ids
from cartwheel.landing.ingest import validate_values
from cartwheel.landing.records import (
    is_accepted,
    get_rejected_records,
    split_large_files,
)
from cartwheel.operators.payments import summarize_payments_in_place
from cartwheel.operators.sales import LargeStoredSales, Sales, consolidate_sources
from cartwheel.operators.summaries import build_standard_summaries
from cartwheel.sources.csv_files import read_csv
from cartwheel.sources.raw import Source
from cartwheel.sources.schemas import LOAD_TIME, SOURCES
from cartwheel.sources.warehouse import Warehouse
from cartwheel.workspace import run_concurrently, temporary_work

LAYER_TABLES = {
    "bronze": tuple(SOURCES),
    "silver": ("orders_consolidated", "payments_summary"),
    "gold": ("customer_summary", "product_summary", "seller_summary"),
}
# Tables that allow schema evolution between refreshes. All others reject schema changes.
EVOLVING_TABLES = ("customer_summary",)

log = logging.getLogger(__name__)


def csv_source(
    spark: SparkSession,
    input_dir: str,
    file_names: Mapping[str, str] | None = None,
    infer_schema: bool = False,
) -> Source:
    """Return a source that reads ``<input_dir>/<table>.csv``, or the given ``file_names``."""

    def read(name: str) -> DataFrame:
        schema = None if infer_schema else SOURCES[name]
        return read_csv(spark, _csv_path(input_dir, file_names, name), schema)

    return read


def _csv_path(input_dir: str, file_names: Mapping[str, str] | None, name: str) -> str:
    return f"{input_dir}/{(file_names or {}).get(name, f'{name}.csv')}"


def validated_csv_source(
    spark: SparkSession, input_dir: str, file_names: Mapping[str, str] | None = None
) -> Source:
    """Read the same files as `csv_source`, with per-record validation results for `with_quarantine`."""

    def read(name: str) -> DataFrame:
        path = _csv_path(input_dir, file_names, name)
        return validate_values(split_large_files(spark, path, name), name)

    return read


def with_quarantine(warehouse: Warehouse, validated_source: Source) -> Source:
    """Wrap a source so that each read returns accepted records and quarantines rejected ones."""

    def read(name: str) -> DataFrame:
        records = validated_source(name)
        rejected_count = warehouse.quarantine(f"rejected_{name}").replace(
            get_rejected_records(records)
        )
        log.info("Set %d files or records of %s aside", rejected_count, name)
        return records.filter(is_accepted()).select(*SOURCES[name].names)

    return read


def bronze_source(warehouse: Warehouse) -> Source:
    """Return a source that reads bronze tables without their load timestamp."""
    return lambda name: warehouse.bronze(name).read().drop(LOAD_TIME)


def _store(
    warehouse: Warehouse,
    layer: str,
    table_names: Iterable[str],
    get_df: Callable[[str], DataFrame],
) -> dict[str, int]:
    def write_table(name: str) -> int:
        table = warehouse.table(layer, name)
        row_count = table.replace(
            get_df(name), allow_schema_change=name in EVOLVING_TABLES
        )
        log.info("Stored %d records in %s/%s", row_count, layer, name)
        return row_count

    return run_concurrently(warehouse.spark, write_table, table_names)


def refresh_bronze(
    warehouse: Warehouse,
    source: Source,
    table_names: Iterable[str] = LAYER_TABLES["bronze"],
) -> dict[str, int]:
    """Write the source tables to bronze as is, adding a load timestamp.

    A table that fails to load keeps its previous data. The error is raised after the other tables
    have been written.
    """

    def read_with_load_time(name: str) -> DataFrame:
        return source(name).withColumn(LOAD_TIME, F.current_timestamp())

    return _store(warehouse, "bronze", table_names, read_with_load_time)


def refresh_silver(
    warehouse: Warehouse, repeated_customers: bool = False
) -> dict[str, int]:
    """Rebuild the item-level table and the payment summary from bronze."""
    source = bronze_source(warehouse)
    tables = {
        "orders_consolidated": consolidate_sources(source, repeated_customers),
        "payments_summary": with_packed_ids(
            summarize_payments_in_place, source("payments")
        ),
    }
    return _store(warehouse, "silver", tables, tables.get)


def store_summaries(
    warehouse: Warehouse, sales: Sales, reviews: DataFrame
) -> dict[str, int]:
    """Write the customer, category and seller summaries of ``sales`` to gold."""
    tables = build_standard_summaries(sales, reviews)
    return _store(warehouse, "gold", tables, tables.get)


def refresh_gold(warehouse: Warehouse) -> dict[str, int]:
    """Rebuild the three summaries. If an input is missing, none of them is modified."""
    inputs = warehouse.silver("orders_consolidated").read(), bronze_source(warehouse)(
        "reviews"
    )
    summaries: dict[str, DataFrame] = {}

    def get_summary(name: str, order_lines: DataFrame, reviews: DataFrame) -> DataFrame:
        # Plan all three together so that bulk order detection runs only once.
        if not summaries:
            summaries.update(
                build_standard_summaries(LargeStoredSales(order_lines), reviews)
            )
        return summaries[name]

    with temporary_work():
        table_names = LAYER_TABLES["gold"]
        tables = {
            name: with_packed_ids(partial(get_summary, name), *inputs)
            for name in table_names
        }
        return _store(warehouse, "gold", tables, tables.get)
