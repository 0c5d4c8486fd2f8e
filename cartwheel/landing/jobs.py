"""Landing job that validates a delivery of CSV files and loads it into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartwheel.landing.ingest import validate_values, store_records, parse_reviews
from cartwheel.landing.inspection import check_file_metadata
from cartwheel.landing.records import read_delivery_metadata, split_delivery_files
from cartwheel.sources.warehouse import Warehouse


def load_delivery(warehouse: Warehouse, folder: str, batch: str) -> DataFrame:
    """Check all ``<folder>/<source>/*.csv`` files and load the order items and reviews.

    The header check results are appended to ``quality/landed_headers`` and returned. Files of any
    size are read in parallel, so only the name and one record of a malformed file are quarantined.
    """
    spark = warehouse.spark
    header_checks = check_file_metadata(read_delivery_metadata(spark, folder))
    warehouse.table("quality", "landed_headers").append(header_checks, batch)
    items, reviews = (
        split_delivery_files(spark, folder, name) for name in ("order_items", "reviews")
    )
    store_records(
        warehouse, "order_items", validate_values(items, "order_items"), batch
    )
    store_records(warehouse, "reviews", parse_reviews(reviews), batch)
    return header_checks
