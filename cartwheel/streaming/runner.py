"""File stream readers and base classes for streaming jobs with exactly-once writes."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cartwheel.sources.warehouse import Warehouse
from cartwheel.workspace import materialize, temporary_work

# Approximate micro-batch size limit for a backlog, which bounds the work redone after a failure.
MAX_BATCH_BYTES = 256 << 30

# State never expires, so keep it on disk in RocksDB and upload only the changelog after each batch.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = threading.Lock()


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a rate-limited stream reader that processes each new file once."""
    return spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)


def read_inbox(spark: SparkSession, input_dir: str, schema: StructType) -> DataFrame:
    """Stream Parquet files from ``input_dir`` and its subdirectories."""
    return (
        file_stream(spark).schema(schema).parquet(input_dir, recursiveFileLookup=True)
    )


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, settings: dict
) -> StreamingQuery:
    """Start the query with ``settings`` temporarily applied to the session.

    These can only be set through the session config, which the query copies when it starts.
    """
    with _start_lock:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            return writer.start()
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


class StreamJob(ABC):
    """Base class that pairs a streaming transformation with table writes for each micro-batch."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.progress = warehouse.progress(name)

    def plan(self, stream: DataFrame) -> DataFrame:
        """Define the streaming transformation. Aggregations emit the groups updated by a batch."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: str) -> None:
        """Write one micro-batch of `plan` output. Must be idempotent for a given ``batch``."""

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the job, resuming from its checkpoint.

        If ``every`` is a trigger interval such as '5 minutes', the query runs until stopped;
        otherwise it stops after processing all available data. After a crash, Spark replays the
        uncommitted batch with the same batch ID, which the tables use to apply every row exactly
        once.

        ``partitions`` sets the number of state partitions and cannot be changed after the first
        start. It defaults to the session's number of shuffle partitions.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.plan(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: self._store(batch_df, f"stream-{batch_id}")
            )
            .option("checkpointLocation", self.progress)
            .trigger(**trigger)
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": partitions} if partitions else {}
        )
        return _start_query(
            streams[0].sparkSession, writer, {**_STATE_STORE_SETTINGS, **shuffle_conf}
        )

    def _store(self, batch_df: DataFrame, batch: str) -> None:
        with temporary_work():
            self.apply(batch_df, batch)


class StatefulJob(StreamJob):
    """A job whose `plan` keeps state in Spark's state store.

    Evaluating a batch updates that state, so each batch must be fully evaluated exactly once, even
    if it is already committed to the tables. It is therefore materialized before `apply` is called.
    """

    def _store(self, batch_df: DataFrame, batch: str) -> None:
        with temporary_work():
            self.apply(materialize(batch_df, "stream-batch"), batch)
