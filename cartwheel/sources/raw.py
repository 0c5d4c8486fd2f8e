"""Readers for a folder of raw Parquet extracts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartwheel.sources import schemas

# Returns one of the seven source tables by name, regardless of where it is stored.
Source = Callable[[str], DataFrame]


@dataclass(frozen=True)
class RawTables:
    """Lazy access to ``raw_<source>.parquet`` and the other extracts in ``folder``.

    An extract may be a single file or a folder of files. Schemas are explicit, so no Spark job is
    triggered for schema inference.
    """

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def source(self, name: str) -> DataFrame:
        """Read one of the seven source tables by its name in `schemas.SOURCES`."""
        return self._read(f"raw_{name}", schemas.SOURCES[name])

    @property
    def orders(self) -> DataFrame:
        return self.source("orders")

    @property
    def order_items(self) -> DataFrame:
        return self.source("order_items")

    @property
    def customers(self) -> DataFrame:
        return self.source("customers")

    @property
    def products(self) -> DataFrame:
        return self.source("products")

    @property
    def sellers(self) -> DataFrame:
        return self.source("sellers")

    @property
    def payments(self) -> DataFrame:
        return self.source("payments")

    @property
    def reviews(self) -> DataFrame:
        return self.source("reviews")

    @property
    def order_updates(self) -> DataFrame:
        return self._read("order_updates", schemas.ORDER_UPDATES)

    @property
    def landing_files(self) -> DataFrame:
        return self._read("landing_files", schemas.LANDING_FILES)

    @property
    def category_translations(self) -> DataFrame:
        return self._read("category_translations", schemas.CATEGORY_TRANSLATIONS)
