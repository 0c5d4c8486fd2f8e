"""Erase long-inactive buyers to comply with the data retention policy."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.dates import start_of_day
from cartwheel.functions.ids import with_packed_ids
from cartwheel.operators.orders import has_ids, parse_dates
from cartwheel.operators.sales import join_dimension
from cartwheel.plans.layers import bronze_source, refresh_gold, refresh_silver
from cartwheel.skew.joins import lookup
from cartwheel.skew.sieve import anti_join_keys
from cartwheel.sources.raw import Source
from cartwheel.sources.schemas import PURCHASED_AT
from cartwheel.sources.warehouse import Warehouse
from cartwheel.workspace import run_concurrently

_PERSONAL_DATA_TABLES = ("orders", "customers", "order_items", "payments", "reviews")


def find_expired(source: Source, cutoff: date) -> DataFrame:
    """Return the IDs to erase. Each row holds either a ``customer_id`` or an ``order_id``.

    A buyer has expired if their latest parseable purchase timestamp, across all versions of all
    orders, is before ``cutoff``. An order has expired if all its versions with a customer ID belong
    to expired buyers.
    """
    orders = parse_dates(source("orders"))
    customers = source("customers").select("customer_id", "customer_unique_id")
    return with_packed_ids(partial(_expired_ids, cutoff=cutoff), orders, customers)


def _expired_ids(orders: DataFrame, customers: DataFrame, cutoff: date) -> DataFrame:
    inactive_buyers = (
        join_dimension(orders, customers, "customer_id", "inner")
        .groupBy("customer_unique_id")
        .agg(F.max(PURCHASED_AT).alias("last_purchase"))
        .filter(F.col("last_purchase") < start_of_day(cutoff))
    )
    expired_customers = join_dimension(
        customers, inactive_buyers, "customer_unique_id", "left_semi"
    ).select("customer_id")
    expired_orders = (
        lookup(
            orders.filter(has_ids()),
            expired_customers.withColumn("expired", F.lit(True)),
            "customer_id",
        )
        .groupBy("order_id")
        .agg(F.bool_and(F.isnotnull("expired")).alias("abandoned"))
        .filter("abandoned")
    )
    return expired_customers.unionByName(
        expired_orders.select("order_id"), allowMissingColumns=True
    )


def erase_inactive_buyers(warehouse: Warehouse, cutoff: date) -> None:
    """Delete the rows matching `find_expired` from bronze, then rebuild silver and gold.

    The IDs are persisted until all three layers are rewritten, so an interrupted erasure resumes
    first with the same buyers, even if bronze can no longer identify them. Exports and tables
    outside these layers are their owners' responsibility.
    """
    pending_table = warehouse.table("state/erasure", "pending")
    if pending_table.exists() and not pending_table.read().isEmpty():
        _erase(warehouse, pending_table.read())
    if pending_table.replace(find_expired(bronze_source(warehouse), cutoff)):
        _erase(warehouse, pending_table.read())
        pending_table.replace(pending_table.read().limit(0))


def _erase(warehouse: Warehouse, ids: DataFrame) -> None:
    key_counts = ids.agg(*(F.count(key).alias(key) for key in ids.columns)).first()

    def rewrite_table(name: str) -> None:
        df = warehouse.bronze(name).read()
        for key in set(ids.columns).intersection(df.columns):
            df = anti_join_keys(df, ids.select(key).dropna(), key_counts[key])
        warehouse.bronze(name).replace(df)

    run_concurrently(warehouse.spark, rewrite_table, _PERSONAL_DATA_TABLES)
    refresh_silver(warehouse, repeated_customers=True)
    refresh_gold(warehouse)
