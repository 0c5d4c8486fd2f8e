"""Backfill a streaming job from historical data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.incremental.batches import assign_time_buckets
from cartwheel.sources.files import Files
from cartwheel.streaming.runner import StreamJob, read_inbox
from cartwheel.workspace import new_folder

BACKFILL_CHUNKS = 3
# Bytes of historical data per state partition. A job gets at least one partition per core.
_BYTES_PER_PARTITION = 256 << 20


class Backlog:
    """Historical rows replayed through a file stream source one chunk at a time."""

    def __init__(self, rows: DataFrame, chunk_col: Column):
        spark = rows.sparkSession
        folder = new_folder(spark, "backlog")
        self._waiting = f"{folder}/waiting"
        self._inbox = f"{folder}/inbox"
        self._files = Files(spark, folder)
        rows.withColumn("portion", chunk_col).write.partitionBy("portion").parquet(
            self._waiting
        )
        chunk_paths = self._files.find(self._waiting, "portion=*")
        self.portions = sorted(int(path.rpartition("=")[2]) for path in chunk_paths)
        if not self.portions:
            # Write an empty batch so the job still creates its tables.
            rows.write.parquet(f"{self._waiting}/portion=0")
            self.portions = [0]
        self.size = self._files.size(self._waiting)
        self._files.make_folder(self._inbox)
        self.stream = read_inbox(spark, self._inbox, rows.schema)

    @classmethod
    def by_time(
        cls, rows: DataFrame, time_col: str, num_chunks: int = BACKFILL_CHUNKS
    ) -> Backlog:
        """Split rows into equal time ranges, oldest first. Null timestamps come first."""
        return cls(rows, assign_time_buckets(rows, time_col, num_chunks))

    @classmethod
    def evenly(cls, rows: DataFrame, num_chunks: int = BACKFILL_CHUNKS) -> Backlog:
        """Hash rows into chunks of similar size, for data without an arrival timestamp."""
        return cls(rows, F.pmod(F.xxhash64(*rows.columns), F.lit(num_chunks)))

    def release(self, chunk_id: int) -> None:
        """Move one chunk into the stream's input folder."""
        if chunk_id in self.portions:
            self._files.move(
                f"{self._waiting}/portion={chunk_id}", f"{self._inbox}/{chunk_id}"
            )


def backfill(job: StreamJob, *backlogs: Backlog) -> None:
    """Process ``backlogs``, one per input stream of the job, as a scheduled run would.

    For each chunk, the query resumes from its checkpoint, processes the available data and stops.
    """
    streams = [backlog.stream for backlog in backlogs]
    cores = streams[0].sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        sum(backlog.size for backlog in backlogs) // _BYTES_PER_PARTITION, cores
    )
    for chunk_id in sorted(
        {chunk_id for backlog in backlogs for chunk_id in backlog.portions}
    ):
        for backlog in backlogs:
            backlog.release(chunk_id)
        job.start(*streams, partitions=num_partitions).awaitTermination()
