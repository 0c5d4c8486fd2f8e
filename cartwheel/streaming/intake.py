"""Exactly-once streaming ingestion into the bronze layer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.incremental.folding import insert_new_rows
from cartwheel.landing.records import (
    BROKEN_FILE,
    FIELD_COUNT,
    OK,
    get_field,
    is_accepted,
    get_rejected_records,
    split_files,
)
from cartwheel.sources.schemas import LOAD_TIME, SOURCES
from cartwheel.sources.tables import Table
from cartwheel.sources.warehouse import Warehouse
from cartwheel.streaming.runner import StreamJob
from cartwheel.workspace import run_concurrently

# Fallback table for records from sources without a declared schema.
OTHER_SOURCES = "other"
# Update IDs are increasing; ranges of this many consecutive IDs are stored together.
UPDATE_RUN = 1 << 20


class UpdateLog(StreamJob):
    """Ingest the order change log, deduplicating redelivered updates."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "order_updates")
        self.table = warehouse.keyed("bronze", "order_updates", "update_id", UPDATE_RUN)

    def apply(self, updates: DataFrame, batch: str) -> None:
        """Insert the updates that are not already in the log."""
        insert_new_rows(self.table, updates, batch)


class LandedText(StreamJob):
    """Ingest CSV files as text records into one table per source: ``bronze/<source>_text``."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "landed_text")
        self.tables = {
            name: warehouse.bronze(f"{name}_text") for name in (*SOURCES, OTHER_SOURCES)
        }
        self.files = warehouse.bronze("landed_files")
        self.quarantine = warehouse.quarantine("landed_text")

    def apply(self, files: DataFrame, batch: str) -> None:
        """Log the files, append their records by header name, and quarantine malformed input."""
        source = F.col("source_name")
        target = F.when(source.isin(*SOURCES), source).otherwise(OTHER_SOURCES)
        self.files.append(files.select("file_name", "source_name", "arrived_at"), batch)
        batch_targets = files.select(target).distinct().take(len(self.tables))
        records_by_table = {self.quarantine: get_rejected_records(split_files(files))}
        for (name,) in batch_targets:
            records_by_table[self.tables[name]] = self._records(files, name)

        def append_records(table: Table) -> None:
            table.append(
                records_by_table[table].withColumn(LOAD_TIME, F.current_timestamp()),
                batch,
            )

        run_concurrently(files.sparkSession, append_records, records_by_table)

    @staticmethod
    def _records(files: DataFrame, source_name: str) -> DataFrame:
        if source_name == OTHER_SOURCES:
            files = files.filter(~F.col("source_name").isin(*SOURCES))
            columns = ["header", "fields"]
        else:
            files = files.filter(F.col("source_name") == source_name)
            columns = [
                get_field(column).alias(column) for column in SOURCES[source_name].names
            ]
        return (
            split_files(files)
            .filter(is_accepted())
            .select("source_name", "file_name", *columns)
        )

    def counts(self) -> DataFrame:
        """Count total and broken files and loaded and rejected records per source, as stored."""
        existing_tables = filter(Table.exists, self.tables.values())
        entries = [
            self.files.read().select("source_name", F.lit("file").alias("kind")),
            self.quarantine.read().select("source_name", "reason"),
            *(
                table.read().select("source_name", F.lit(OK))
                for table in existing_tables
            ),
        ]
        kinds = {
            "file_count": "file",
            "broken_files": BROKEN_FILE,
            "loaded_records": OK,
            "rejected_records": FIELD_COUNT,
        }
        return (
            reduce(DataFrame.union, entries)
            .groupBy("source_name")
            .agg(
                *(
                    F.count_if(F.col("kind") == kind).alias(name)
                    for name, kind in kinds.items()
                )
            )
        )
