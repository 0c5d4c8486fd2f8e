"""Ingest landing files, validating them against their schema and quarantining invalid records."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cartwheel.functions.dates import read_exact_timestamp
from cartwheel.landing.records import (
    BAD_VALUE,
    get_field,
    is_accepted,
    get_rejected_records,
    split_files,
)
from cartwheel.sources.schemas import INT, LOAD_TIME, MONEY, SOURCES, TIME
from cartwheel.sources.tables import Table
from cartwheel.sources.warehouse import Warehouse
from cartwheel.workspace import run_concurrently

ColumnParser = Callable[[Column], Column]


def _make_regex_parser(pattern: str, data_type: DataType) -> ColumnParser:
    return lambda text: F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


# Strict parsers for non-string types. Values are not trimmed before parsing.
_PARSERS = {
    INT: _make_regex_parser(r"\d{1,9}", INT),
    MONEY: _make_regex_parser(r"-?\d{1,10}(?:\.\d{1,2})?", MONEY),
    TIME: read_exact_timestamp,
}


def _with_typed_columns(
    records: DataFrame, source: str, parsers: Mapping[DataType, ColumnParser]
) -> DataFrame:
    def parse_field(name: str, data_type: DataType) -> Column:
        return (
            parsers[data_type](get_field(name))
            if data_type in parsers
            else get_field(name)
        )

    return records.withColumns(
        {f.name: parse_field(f.name, f.dataType) for f in SOURCES[source]}
    )


def _get_source_records(files: DataFrame, source: str) -> DataFrame:
    return split_files(files.filter(F.col("source_name") == source))


def validate_values(records: DataFrame, source: str) -> DataFrame:
    """Add the source's typed columns and flag records with a malformed value as 'bad_value'."""
    typed_columns = (
        field.name for field in SOURCES[source] if field.dataType in _PARSERS
    )
    parse_failures = (
        get_field(name).isNotNull() & F.isnull(name) for name in typed_columns
    )
    has_bad_value = is_accepted() & reduce(Column.__or__, parse_failures, F.lit(False))
    return _with_typed_columns(records, source, _PARSERS).withColumn(
        "verdict", F.when(has_bad_value, BAD_VALUE).otherwise(F.col("verdict"))
    )


def read_checked(files: DataFrame, source: str) -> DataFrame:
    """Read the records from one source's files and validate their values."""
    return validate_values(_get_source_records(files, source), source)


def read_items(files: DataFrame) -> DataFrame:
    """Read order items, flagging malformed amounts as 'bad_value' as they would distort revenue."""
    return read_checked(files, "order_items")


def parse_reviews(records: DataFrame) -> DataFrame:
    """Add typed review columns. Malformed scores and timestamps become null, so the text is kept."""
    return _with_typed_columns(
        records, "reviews", {**_PARSERS, INT: _make_regex_parser(r"-?\d{1,9}", INT)}
    )


def read_reviews(files: DataFrame) -> DataFrame:
    """Read review records and add the typed columns from `parse_reviews`."""
    return parse_reviews(_get_source_records(files, "reviews"))


def store_records(
    warehouse: Warehouse, source: str, records: DataFrame, batch: str
) -> tuple[Table, Table]:
    """Append accepted records to ``bronze/landed_<source>`` and the rest to its quarantine table.

    Returns both tables. Writes are idempotent per ``batch``.
    """
    table_name = f"landed_{source}"
    bronze = warehouse.bronze(table_name)
    quarantine = warehouse.quarantine(table_name)
    records_by_table = {
        bronze: records.filter(is_accepted()).select(
            "file_name", *SOURCES[source].names
        ),
        quarantine: get_rejected_records(records),
    }

    def append_records(table: Table) -> None:
        table.append(
            records_by_table[table].withColumn(LOAD_TIME, F.current_timestamp()), batch
        )

    run_concurrently(warehouse.spark, append_records, records_by_table)
    return bronze, quarantine
