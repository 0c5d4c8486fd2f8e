"""Helpers for reading corpus tables and joining results back to their documents."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark's default batches of thousands of rows are too large when one row can hold an entire book.
BATCH_LIMITS = {
    "spark.sql.parquet.columnarReaderBatchSize": 64,
    "spark.sql.execution.arrow.maxBytesPerBatch": 2**22,
    "parquet.read.allocation.size": 2**18,
}


def apply_batch_limits(spark: SparkSession) -> None:
    """Apply each setting in `BATCH_LIMITS` unless it is already set on the session."""
    for name, value in BATCH_LIMITS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages`` with batch limits applied."""
    apply_batch_limits(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast ``column`` to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a composite key from ``doc_id`` and a text hash, as ids may be null or duplicated."""
    return F.struct(
        F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash")
    ).alias("row_key")


def temp_column_name() -> str:
    """Generate a unique column name that does not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any of the same name."""
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance to avoid one small file per task when rows are much smaller than their texts."""
    return df.hint("rebalance")


def without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``documents`` against ``rejected`` on `row_key`."""
    temp_name = temp_column_name()
    rejected_keys = rejected.select(F.col("row_key").alias(temp_name))
    return documents.join(rejected_keys, row_key() == F.col(temp_name), "left_anti")


def hash_to_unit_interval(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return F.pmod(F.xxhash64(*columns), F.lit(2**40)) / 2**40
