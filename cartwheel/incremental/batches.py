"""Split historical data into batches to replay it as a scheduled job would have received it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.dates import time_bucket
from cartwheel.sources.files import Files
from cartwheel.sources.tables import table_writer
from cartwheel.workspace import new_folder


def assign_time_buckets(df: DataFrame, timestamp_col: str, num_buckets: int) -> Column:
    """Assign each row to one of ``num_buckets`` equal-width time buckets. Nulls go to bucket 0."""
    seconds = time_bucket(F.col(timestamp_col), 1)
    start, end = df.agg(
        F.zeroifnull(F.min(seconds)), F.zeroifnull(F.max(seconds))
    ).first()
    return F.zeroifnull(F.floor((seconds - start) * num_buckets / (end - start + 1)))


def split_batches(df: DataFrame, label: Column) -> dict[str, DataFrame]:
    """Partition ``df`` by ``label`` in one pass; return the batches in lexicographic label order."""
    spark = df.sparkSession
    folder = new_folder(spark, "batches")
    reader = spark.read.schema(df.schema)
    table_writer(df.withColumn("batch", label)).partitionBy("batch").parquet(folder)
    partition_paths = Files(spark, folder).find(folder, "batch=*")
    return {path.rpartition("=")[2]: reader.parquet(path) for path in partition_paths}
