"""Tables stored as plain Parquet folders at stable paths that any reader can open.

Spark's static overwrite deletes a table before rewriting it, so a failed write loses the data. Each
table is therefore stored as the partition ``table=<name>`` of its layer's folder. Dynamic partition
overwrite stages the new files and swaps that one folder once they are complete.
Concurrent writes to a table are not supported.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwheel.sources.files import Files
from cartwheel.sources.schemas import require_schema


class TableNotFoundError(FileNotFoundError):
    """Raised when a table has no committed write."""


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with ``schema`` that is not backed by any file."""
    return spark.range(0).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


def table_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Zstandard writer, since Spark's default, Snappy, cannot compress random IDs."""
    return df.write.option("compression", "zstd")


def overwrite_partitions(df: DataFrame, partition_col: str, folder: str) -> None:
    """Overwrite only the ``<partition_col>=<value>`` partitions present in ``df``."""
    writer = (
        table_writer(df)
        .partitionBy(partition_col)
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.mode("overwrite").parquet(folder)


def batch_file_name(batch: str) -> str:
    """Hash a batch label, which may contain any characters, into a safe file name."""
    return hashlib.sha256(batch.encode()).hexdigest()[:32]


def _visible_schema(schema: StructType) -> StructType:
    return StructType([field for field in schema if not field.name.startswith("_")])


class Table:
    """A Parquet table called ``name``, stored under ``folder``.

    Columns prefixed with an underscore are internal and used only for file layout.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        if not re.fullmatch(r"[\w.-]+", name):
            raise ValueError(f"{name!r} cannot be the name of a table")
        self.spark = spark
        self.path = f"{folder}/table={name}"
        self.batches_path = f"{folder}/_batches/{name}"
        self._folder = folder
        self._name = name
        self._files = Files(spark, folder)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._files.any_file(self.path) is not None

    def size(self) -> int:
        """Return the total size of the table's files in bytes."""
        return self._files.size(self.path)

    def read(
        self, *, like: DataFrame | None = None, with_layout: bool = False
    ) -> DataFrame:
        """Read the current rows. The DataFrame is valid until the table is overwritten.

        If the table does not exist and ``like`` is given, return an empty DataFrame with the
        schema of ``like``.
        """
        if (file := self._files.any_file(self.path)) is None:
            if like is None:
                raise TableNotFoundError(f"No table is stored at {self.path}")
            return empty_dataframe(self.spark, like.schema)
        schema = self._files.parquet_schema(file)
        schema = schema if with_layout else _visible_schema(schema)
        return self.spark.read.schema(schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def replace(self, df: DataFrame, *, allow_schema_change: bool = False) -> int:
        """Overwrite the table with ``df`` and return the row count. ``df`` may read from the table.

        Different column names or types raise `SchemaMismatchError` unless ``allow_schema_change``
        is set. A schema mismatch or failed write leaves the table unchanged.
        """
        self._check(df, allow_schema_change)
        observation = Observation()
        observed_df = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        overwrite_partitions(
            observed_df.withColumn("table", F.lit(self._name)), "table", self._folder
        )
        if not observation.get["rows"]:
            empty_dataframe(self.spark, df.schema).write.mode("overwrite").parquet(
                self.path
            )
        return observation.get["rows"]

    def compact(
        self,
        apply_layout: Callable[[DataFrame], DataFrame] = lambda df: df.hint(
            "rebalance"
        ),
    ) -> int:
        """Rewrite the table as repartitioned by ``apply_layout`` and return the row count."""
        return self.replace(apply_layout(self.read()))

    def append(self, df: DataFrame, batch: str) -> None:
        """Append ``df`` idempotently, so retries of the same ``batch`` add no duplicates.

        Files are staged in a folder named after the batch label and then moved into the table.
        The emptied folder remains as the batch's commit marker.
        """
        staging_dir = f"{self.batches_path}/{batch_file_name(batch)}"
        if not self._files.is_folder(staging_dir):
            self._check(df, allow_schema_change=False)
            with self._files.draft(staging_dir) as temp_dir:
                df.write.parquet(f"{temp_dir}/rows")
                self._files.move(f"{temp_dir}/rows", staging_dir)
        self._files.make_folder(self.path)
        for file in self._files.find(staging_dir, "part-*"):
            self._files.move(file, f"{self.path}/{file.rpartition('/')[2]}")

    def _check(self, df: DataFrame, allow_schema_change: bool) -> None:
        if "table" in map(str.lower, df.columns):
            raise ValueError(
                "A column cannot be called 'table', which names the table's folder"
            )
        if (file := self._files.any_file(self.path)) is None:
            return
        if file.split("/")[-2] != f"table={self._name}":
            raise ValueError(
                f"{self.path} is kept in buckets, and changes only batch by batch"
            )
        if not allow_schema_change:
            stored_schema = self._files.parquet_schema(file)
            require_schema(
                self.path, _visible_schema(stored_schema), _visible_schema(df.schema)
            )
