"""Incremental warehouse jobs that initialize from the bronze layer and read batches from a path."""

from __future__ import annotations

from cartwheel.incremental.orders import CurrentLines, CurrentOrders
from cartwheel.incremental.summaries import CurrentCustomerSummary, CurrentSellerSummary
from cartwheel.plans.layers import bronze_source
from cartwheel.sources.keyed_tables import KeyedTable
from cartwheel.sources.schemas import ORDER_UPDATES, REVIEWS
from cartwheel.sources.warehouse import Warehouse

# Maps each table name to its job class and input batch schema.
INCREMENTAL_JOBS = {
    "orders": (CurrentOrders, ORDER_UPDATES),
    "orders_consolidated": (CurrentLines, ORDER_UPDATES),
    "customer_summary": (CurrentCustomerSummary, ORDER_UPDATES),
    "seller_summary": (CurrentSellerSummary, REVIEWS),
}


def apply_changes(
    table_name: str, warehouse: Warehouse, changes_path: str, batch: str
) -> KeyedTable:
    """Merge Parquet changes into ``current/<table_name>``, running the initial load if needed."""
    job_class, schema = INCREMENTAL_JOBS[table_name]
    job = job_class(warehouse, bronze_source(warehouse))
    if not job.table.exists():
        job.load()
    job.apply(warehouse.spark.read.schema(schema).parquet(changes_path), batch)
    return job.table
