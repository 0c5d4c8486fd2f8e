"""Landing jobs that run on the ``landing_files`` extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.landing.ingest import read_items, read_reviews, store_records
from cartwheel.landing.inspection import check_headers, infer_types
from cartwheel.landing.records import OK
from cartwheel.sources.raw import RawTables
from cartwheel.sources.schemas import LOAD_TIME, ORDER_ITEMS
from cartwheel.sources.warehouse import Warehouse


def csv_reviews_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest review files with embedded line breaks and quotes, and return the stored reviews."""
    records = read_reviews(RawTables(spark, data_dir).landing_files)
    bronze, _ = store_records(Warehouse.scratch(spark), "reviews", records, batch="all")
    return bronze.read().drop(LOAD_TIME)


def csv_items_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order item files and return accepted and quarantined records with their status."""
    records = read_items(RawTables(spark, data_dir).landing_files)
    warehouse = Warehouse.scratch(spark)
    bronze, quarantine = store_records(warehouse, "order_items", records, batch="all")
    accepted = bronze.read().select(
        "file_name", F.lit(OK).alias("verdict"), *ORDER_ITEMS.names
    )
    rejected = quarantine.read().select("file_name", F.col("reason").alias("verdict"))
    return accepted.unionByName(rejected, allowMissingColumns=True)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type and report where casting would drop leading zeros."""
    return infer_types(RawTables(spark, data_dir).landing_files)


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's schema drift and the earlier file it duplicates, if any."""
    return check_headers(RawTables(spark, data_dir).landing_files)
