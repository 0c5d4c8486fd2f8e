"""Exact column profiling in a single scan of each table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)


def _typed_cell(position: int, field: StructField) -> Column:
    """Wrap a value in a struct with one field per type, preserving its type's sort order."""
    field_types = {
        "whole": "bigint",
        "amount": "double",
        "moment": "timestamp_ntz",
        "text": "string",
    }
    if isinstance(field.dataType, IntegralType):
        target_field = "whole"
    elif isinstance(field.dataType, FractionalType):
        target_field = "amount"
    elif isinstance(field.dataType, (TimestampType, TimestampNTZType)):
        target_field = "moment"
    else:
        target_field = "text"
    values = (
        (F.col(field.name) if name == target_field else F.lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in field_types.items()
    )
    return F.struct(F.lit(position).alias("position"), *values)


def _format_value(struct_name: str) -> Column:
    """Format integers as plain digits, amounts to two decimals and timestamps to the second."""
    return F.coalesce(
        F.col(f"{struct_name}.text"),
        F.col(f"{struct_name}.whole").cast("string"),
        F.col(f"{struct_name}.amount").try_cast("decimal(38,2)").cast("string"),
        F.substring_index(F.col(f"{struct_name}.moment").cast("string"), ".", 1),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the completeness, cardinality, range and most frequent value per table and column.

    Counting by distinct value first distributes even a single column across the cluster and
    pre-aggregates skewed values before the shuffle. ``total_chars`` is the total number of code
    points in a string column. Ties for the most frequent value resolve to the smallest value.
    """
    column_metadata, unpivoted_dfs = [], []
    for name, df in tables.items():
        indexed_fields = list(enumerate(df.schema, start=len(column_metadata)))
        unpivoted_dfs.append(
            df.select(
                F.inline(F.array(*(_typed_cell(*entry) for entry in indexed_fields)))
            )
        )
        column_metadata += [
            F.struct(
                F.lit(position).alias("position"),
                F.lit(name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(isinstance(field.dataType, StringType)).alias("is_text"),
            )
            for position, field in indexed_fields
        ]
    value_fields = ["whole", "amount", "moment", "text"]
    value_counts = (
        reduce(DataFrame.unionByName, unpivoted_dfs)
        .groupBy("position", *value_fields)
        .count()
    )
    has_value = reduce(
        Column.__or__, (F.isnotnull(field_name) for field_name in value_fields)
    )
    value = F.struct(*value_fields)
    count = F.col("count")
    stats = value_counts.groupBy("position").agg(
        F.sum(count).alias("row_count"),
        F.sum(F.when(~has_value, count)).alias("null_count"),
        F.count_if(has_value).alias("distinct_count"),
        F.sum(F.length("text") * count).alias("total_chars"),
        F.min(F.when(has_value, value)).alias("least"),
        F.max(F.when(has_value, value)).alias("greatest"),
        F.min(
            F.when(has_value, F.struct((-count).alias("rarity"), *value_fields))
        ).alias("top"),
    )
    metadata_df = value_counts.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*column_metadata))
    )
    return metadata_df.join(stats, "position", "left").select(
        "table_name",
        "column_name",
        *(
            F.zeroifnull(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ),
        _format_value("least").alias("min_value"),
        _format_value("greatest").alias("max_value"),
        _format_value("top").alias("top_value"),
        F.zeroifnull(-F.col("top.rarity")).alias("top_count"),
        F.when(F.col("is_text"), F.zeroifnull("total_chars")).alias("total_chars"),
    )
