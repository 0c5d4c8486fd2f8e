"""Inspect landing files before ingestion: header validation and type inference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.csv_text import first_line, strip_quotes
from cartwheel.functions.dates import read_exact_timestamp
from cartwheel.landing.records import is_accepted, split_files
from cartwheel.skew.joins import lookup
from cartwheel.sources.schemas import SOURCES
from cartwheel.workspace import materialize


def _format_name_difference(names: Column, excluded_names: Column) -> Column:
    return F.array_join(F.sort_array(F.array_except(names, excluded_names)), ",")


def check_headers(files: DataFrame) -> DataFrame:
    """Compare each file's header with its source schema and detect duplicate files.

    ``duplicate_of`` is the earliest file to arrive from the same source with identical content.
    File contents are read once and compared by SHA-256, so they are never shuffled.
    """
    text = F.col("csv_text")
    metadata_columns = {"first_line": first_line(text), "digest": F.sha2(text, 256)}
    return check_file_metadata(files.withColumns(metadata_columns))


def check_file_metadata(files: DataFrame) -> DataFrame:
    """Like `check_headers`, but use precomputed ``first_line`` and ``digest`` columns."""
    empty_array = F.array().cast("array<string>")
    columns_by_source = F.map_from_arrays(
        F.lit([*SOURCES]), F.lit([schema.names for schema in SOURCES.values()])
    )
    header_names = F.transform(F.split("first_line", ","), strip_quotes)
    header = F.col("header")
    expected = F.col("expected")
    status = (
        F.when(F.size(header) == 0, "empty")
        .when(header == expected, "ok")
        .when(F.sort_array(header) == F.sort_array(expected), "reordered")
        .otherwise("changed")
    )
    checked_files = materialize(
        files.withColumn("header", F.coalesce(header_names, empty_array))
        .withColumn(
            "expected",
            F.coalesce(F.try_element_at(columns_by_source, "source_name"), empty_array),
        )
        .select(
            "file_name",
            "source_name",
            status.alias("header_status"),
            _format_name_difference(expected, header).alias("missing_columns"),
            _format_name_difference(header, expected).alias("extra_columns"),
            "arrived_at",
            "digest",
        ),
        "checked-files",
    )
    dedup_keys = ["source_name", "digest"]
    original_files = checked_files.groupBy(*dedup_keys).agg(
        F.min(F.struct("arrived_at", "file_name"))["file_name"].alias("original")
    )
    return (
        lookup(checked_files, original_files, dedup_keys)
        .withColumn("duplicate_of", F.nullif("original", "file_name"))
        .drop("arrived_at", "digest", "original")
    )


def infer_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values per source and column, with counts per type.

    ``leading_zero_count`` counts values, such as zip codes, that an integer cast would corrupt.
    Malformed files and records with the wrong number of fields are excluded.
    """
    cells = (
        split_files(files)
        .filter(is_accepted())
        .select(
            "source_name",
            F.inline(F.arrays_zip("header", "fields")).alias("column_name", "text"),
        )
    )
    text = F.col("text")
    value_type = (
        F.when(text == "", "empty")
        .when(text.rlike(r"\A-?\d{1,18}\z"), "integer")
        .when(text.rlike(r"\A-?\d++\.\d++\z"), "decimal")
        .when(read_exact_timestamp(text).isNotNull(), "timestamp")
        .otherwise("string")
    )
    has_leading_zero = (
        (F.col("kind") == "integer") & text.startswith("0") & (text != "0")
    )
    counts = (
        cells.withColumn("kind", value_type)
        .groupBy("source_name", "column_name")
        .agg(
            F.count_if(F.col("kind") != "empty").alias("value_count"),
            *(
                F.count_if(F.col("kind") == type_name).alias(f"{type_name}_count")
                for type_name in ("empty", "integer", "decimal", "timestamp")
            ),
            F.count_if(has_leading_zero).alias("leading_zero_count"),
        )
    )
    value_count = F.col("value_count")
    inferred_type = (
        F.when(value_count == 0, "string")
        .when(value_count == F.col("integer_count"), "integer")
        .when(value_count == F.col("integer_count") + F.col("decimal_count"), "double")
        .when(value_count == F.col("timestamp_count"), "timestamp")
        .otherwise("string")
    )
    return counts.select(
        *counts.columns[:2], inferred_type.alias("inferred_type"), *counts.columns[2:]
    )
