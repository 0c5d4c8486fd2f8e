"""The folder layout of warehouse tables: ``<root>/<layer>/table=<name>``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from cartwheel.sources.keyed_tables import KeyedTable
from cartwheel.sources.tables import Table
from cartwheel.workspace import new_folder


@dataclass(frozen=True)
class Warehouse:
    """Tables by layer: bronze (raw), silver (cleaned), gold (aggregated), and supporting tables.

    ``buckets`` sets the bucket count for new keyed tables and defaults to one per core.
    """

    spark: SparkSession
    root: str
    buckets: int | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared workspace for a one-off run."""
        return cls(spark, new_folder(spark, "warehouse"))

    def table(self, layer: str, name: str) -> Table:
        return Table(self.spark, f"{self.root}/{layer}", name)

    def keyed(
        self, layer: str, name: str, key: str, key_range_size: int | None = None
    ) -> KeyedTable:
        """Return a table bucketed by ``key`` for incremental upserts."""
        num_buckets = self.buckets or self.spark.sparkContext.defaultParallelism
        return KeyedTable(self.table(layer, name), key, num_buckets, key_range_size)

    def bronze(self, name: str) -> Table:
        return self.table("bronze", name)

    def silver(self, name: str) -> Table:
        return self.table("silver", name)

    def gold(self, name: str) -> Table:
        return self.table("gold", name)

    def current(self, name: str, key: str) -> KeyedTable:
        """Return an incrementally updated table, stored separately from full-refresh tables."""
        return self.keyed("current", name, key)

    def quarantine(self, name: str) -> Table:
        """Return a table of rejected rows and their rejection reasons."""
        return self.table("quarantine", name)

    def state(
        self, job: str, name: str, key: str, key_range_size: int | None = None
    ) -> KeyedTable:
        """Return a table that persists an incremental job's state between batches."""
        return self.keyed(f"state/{job}", name, key, key_range_size)

    def progress(self, job: str) -> str:
        """Return a stream's checkpoint location, which must be kept with its output tables."""
        return f"{self.root}/progress/{job}"
