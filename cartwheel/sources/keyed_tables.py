"""Hash-bucketed tables with incremental upserts that write only the affected buckets.

Rows are partitioned into ``bucket=<n>`` folders by key hash and sorted by key within each file. A
batch stages the rows it inserts or may replace. Insert-only buckets just have a file appended.
Buckets with updates or deletes are overwritten with their staged rows; their unaffected rows are
first copied, without a shuffle, to pending files that are moved in afterwards. An interrupted
commit is recovered from the staged rows and pending files. Only the latest batch stays staged, so
staging data does not accumulate.

A large batch replaces rows in every bucket and therefore rewrites the whole table. Frequent batches
can be deferred: each writes only its changes, and all are later merged in a single rewrite.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwheel.functions.ids import with_packed_ids
from cartwheel.skew.joins import lookup
from cartwheel.skew.sieve import split_by_candidate_keys, semi_join_keys, anti_join_keys
from cartwheel.sources.files import Files
from cartwheel.sources.schemas import require_schema
from cartwheel.sources.tables import (
    Table,
    TableNotFoundError,
    batch_file_name,
    empty_dataframe,
    overwrite_partitions,
    table_writer,
)
from cartwheel.workspace import materialize_with_metrics

# Change types for rows in the buckets affected by a batch, stored in the "fate" column.
ADDED, KEPT, REMOVED = "added", "kept", "removed"

# Up to this many buckets, a load skips the shuffle and each task writes to every bucket.
_MAX_DIRECT_BUCKETS = 32
# A bucket is compacted if its files are tiny on average, or if it has too many small files.
_TINY_FILE_BYTES = 8 << 10
_SMALL_FILE_BYTES = 1 << 20
_MAX_SMALL_FILES = 32
# Every read scans the deferred batches, so limit how many can remain unmerged.
_MAX_DEFERRED = 16


@dataclass(frozen=True)
class _LastBatch:
    """Metadata for a table's layout and the buckets ``touched`` by its latest batch.

    Of those buckets, ``filled`` are overwritten with staged rows, ``extended`` keep their existing
    files, and the rest are truncated. Pending files are then moved into all of them. ``deferred``
    lists the labels of the batches deferred since then, oldest first.
    """

    label: str
    buckets: int
    touched: list[int]
    filled: list[int]
    schema: StructType
    extended: Sequence[int] = ()
    has_files: bool = False
    deferred: Sequence[str] = ()


class KeyedTable:
    """A table bucketed by the ``key`` column. Null and duplicate keys are allowed.

    The first write fixes the number of ``buckets``. For a monotonically increasing key, ``run``
    consecutive values share a bucket, so a batch of recent keys affects only a few buckets.
    """

    def __init__(self, table: Table, key: str, buckets: int, run: int | None = None):
        self.spark = table.spark
        self.path = table.path
        self.key = key
        self.buckets = buckets
        self._run = run
        self._batches = table.batches_path
        self._files = Files(self.spark, self.path)
        self._staged = Table(self.spark, self._batches, "staged")
        self._waiting = f"{self._batches}/waiting"

    def exists(self) -> bool:
        """Return whether a load or batch has been recorded for the table."""
        return self._last() is not None

    def last_batch(self) -> str | None:
        """Return the label of the latest batch or load."""
        last = self._last()
        return last and [last.label, *last.deferred][-1]

    def has_batch(self, batch: str) -> bool:
        """Return whether ``batch`` has been fully written, either merged or deferred."""
        if self._files.is_folder(f"{self._batches}/{batch_file_name(batch)}"):
            return True
        return (last := self._last()) is not None and batch in last.deferred

    def read(self) -> DataFrame:
        """Return a consistent snapshot with no partial batches, valid until the next batch."""
        if (last := self._last()) is None:
            raise TableNotFoundError(f"No table is stored at {self.path}")
        if self.has_batch(last.label):
            df = self.spark.read.schema(last.schema).parquet(self.path).drop("bucket")
            if not last.deferred:
                return df
            added_df, keys_df, key_count = self._deferred_changes(last)
            return anti_join_keys(df, keys_df, key_count).union(added_df)
        return self._after(last, range(last.buckets))

    def meet(
        self, rows: DataFrame, *, unique: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Materialize ``rows`` and return them along with the stored rows that match their keys.

        Only the buckets for those keys are scanned. If the table does not exist yet, the matches
        are empty and have the schema of ``rows``. Set ``unique`` to skip a shuffle when ``rows``
        has no duplicate keys.
        """
        self.settle()
        last = self._last()
        rows, metrics = materialize_with_metrics(rows, "batch", **self._extent(last))
        stored_df = self._scan(metrics["buckets"], last.schema if last else rows.schema)
        keys_df = rows.select(self.key)
        return rows, semi_join_keys(
            stored_df, keys_df if unique else keys_df.distinct(), metrics["count"]
        )

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``rows``."""
        return self.meet(rows.select(self.key).distinct(), unique=True)[1]

    def read_batch(self, batch: str, *change_types: str) -> DataFrame:
        """Return rows in the latest batch's buckets with the given change types (default: added).

        Deferred batches must first be merged with `settle`. They then count as a single batch
        under the last label.
        """
        if (last := self._last()) is None or last.label != batch or last.deferred:
            raise TableNotFoundError(f"{batch} is not the last batch of {self.path}")
        if KEPT not in change_types:
            return self._staged_rows(*change_types or [ADDED])
        df = self._after(last, last.touched)
        df = df if ADDED in change_types else df.exceptAll(self._staged_rows(ADDED))
        return df.union(self._staged_rows(REMOVED)) if REMOVED in change_types else df

    def load(self, rows: DataFrame, label: str = "initial load") -> None:
        """Overwrite the table with a full load of ``rows``. An interrupted load must be rerun."""
        if self._files.find(self.path, "part-*"):
            raise FileExistsError(
                f"{self.path} holds a table that is not kept in buckets"
            )
        apply_layout = (
            self._sorted if self.buckets <= _MAX_DIRECT_BUCKETS else self._arranged
        )
        _write_buckets(apply_layout(rows, None), self.path)
        metadata = _LastBatch(label, self.buckets, [], [], rows.schema)
        self._complete(metadata)
        self._note(metadata)

    def merge(
        self,
        rows: DataFrame,
        batch: str,
        remove: DataFrame | Column | None = None,
        subkey: Sequence[str] = (),
        *,
        all_new: bool = False,
    ) -> None:
        """Upsert ``rows``, replacing all stored rows that match on the key and ``subkey`` columns.

        ``remove`` specifies keys to delete, either as a DataFrame or as a condition on ``rows``.
        The merge is idempotent: a ``batch`` label that has already been written is skipped.

        With ``all_new``, the caller guarantees that ``rows`` match no stored rows. The lookup of
        existing rows is then skipped, unless ``remove`` is given.
        """
        self.settle()
        if not self.has_batch(batch):
            self._merge(
                rows, batch, remove, subkey, only_adds=all_new and remove is None
            )

    def defer(self, rows: DataFrame, batch: str, remove: DataFrame) -> None:
        """Upsert like `merge` without a subkey, but write only the changes (merge-on-read).

        `read` includes the batch immediately. Direct Parquet readers see it after `settle`.
        """
        self._finish()
        if self.has_batch(batch):
            return
        if (last := self._last()) is None:
            raise TableNotFoundError(f"No table is stored at {self.path}")
        require_schema(self.path, last.schema, rows.schema)
        changes_df = rows.withColumn("fate", F.lit(ADDED))
        changes_df = changes_df.unionByName(
            remove.select(self.key), allowMissingColumns=True
        )
        table_writer(changes_df).mode("overwrite").parquet(
            self._deferred_path(len(last.deferred))
        )
        self._note(replace(last, deferred=[*last.deferred, batch]))
        if len(last.deferred) >= _MAX_DEFERRED:
            self.settle()

    def settle(self) -> None:
        """Recover any interrupted commit and merge deferred batches into the buckets."""
        self._finish()
        if (last := self._last()) and last.deferred:
            for batch in last.deferred[:-1]:
                self._files.make_folder(f"{self._batches}/{batch_file_name(batch)}")
            added_df, keys_df, _ = self._deferred_changes(last)
            self._merge(added_df, last.deferred[-1], keys_df, ())

    def _deferred_path(self, number: int) -> str:
        return f"{self._batches}/deferred/{number}"

    def _deferred_changes(self, last: _LastBatch) -> tuple[DataFrame, DataFrame, int]:
        """Return the deferred rows not yet superseded, the changed keys, and the key count."""
        batch_dfs = (
            self.spark.read.parquet(self._deferred_path(n)).withColumn(
                "_batch", F.lit(n)
            )
            for n in range(len(last.deferred))
        )
        changes_df = reduce(DataFrame.union, batch_dfs)
        batch_numbers = F.collect_set("_batch")
        earlier_batches = F.array_remove(batch_numbers, F.max("_batch")).alias(
            "_earlier"
        )
        keys_df = changes_df.groupBy(self.key).agg(earlier_batches)
        keys_df, metrics = materialize_with_metrics(
            keys_df, "keys", count=F.count(F.lit(1))
        )
        stale_df = keys_df.select(self.key, F.explode("_earlier").alias("_batch"))
        added_df = anti_join_keys(
            changes_df.filter(F.col("fate") == ADDED), stale_df, metrics["count"]
        )
        return (
            added_df.select(*last.schema.names),
            keys_df.select(self.key),
            metrics["count"],
        )

    def _merge(
        self,
        rows: DataFrame,
        batch: str,
        remove: DataFrame | Column | None,
        subkey: Sequence[str],
        only_adds: bool = False,
    ) -> None:
        if last := self._last():
            require_schema(self.path, last.schema, rows.schema)
        merge_keys = [self.key, *subkey]
        bucket = self._bucket(last)
        change_type = F.col("fate")
        is_delete = remove if isinstance(remove, Column) else F.lit(False)
        changes_df = rows.withColumn(
            "fate", F.when(is_delete, REMOVED).otherwise(ADDED)
        )
        if isinstance(remove, DataFrame):
            changes_df = changes_df.unionByName(
                remove.select(*merge_keys), allowMissingColumns=True
            )
        changes_df, metrics = materialize_with_metrics(
            changes_df, "changes", **self._extent(last)
        )
        compact_buckets = set(filter(self._is_tidy, metrics["buckets"]))
        stored_df = self._scan(set(metrics["buckets"]) - compact_buckets, rows.schema)
        keys_df = changes_df.select(*merge_keys)
        if only_adds:
            stored_df = stored_df.withColumn("fate", F.lit(KEPT))
        else:
            if compact_buckets:
                stored_df = stored_df.union(
                    split_by_candidate_keys(
                        self._scan(compact_buckets, rows.schema),
                        keys_df,
                        metrics["count"],
                    )[0]
                )
            replaced_keys_df = keys_df.distinct().withColumn("fate", F.lit(REMOVED))
            stored_df = lookup(stored_df, replaced_keys_df, merge_keys).fillna(
                {"fate": KEPT}
            )
        staged_df = stored_df.unionByName(changes_df.filter(change_type == ADDED))
        observation = Observation()
        bucket_sets = (
            F.collect_set(F.when(change_type == t, bucket)).alias(t)
            for t in (ADDED, KEPT, REMOVED)
        )
        self._staged.replace(
            staged_df.observe(observation, *bucket_sets), allow_schema_change=True
        )

        append_buckets = compact_buckets - set(observation.get[REMOVED])
        overwrite_buckets = {
            *observation.get[ADDED],
            *observation.get[KEPT],
        } - append_buckets
        pending_dfs = []
        if append_buckets:
            added_df = self._staged_rows(ADDED).filter(bucket.isin(append_buckets))
            pending_dfs.append(self._arranged(added_df, last).drop("bucket"))
        if compact_buckets - append_buckets:
            _, unaffected_df = split_by_candidate_keys(
                self._scan(compact_buckets - append_buckets, rows.schema),
                keys_df,
                metrics["count"],
            )
            pending_dfs.append(unaffected_df)
        if pending_dfs:
            _write_buckets(
                self._sorted(reduce(DataFrame.union, pending_dfs), last), self._waiting
            )
        layout = (
            last.buckets if last else self.buckets,
            metrics["buckets"],
            sorted(overwrite_buckets),
        )
        self._note(
            _LastBatch(
                batch, *layout, rows.schema, sorted(append_buckets), bool(pending_dfs)
            )
        )
        self._finish()

    def _finish(self) -> None:
        """Commit the staged batch to its buckets, unless it is already committed."""
        last = self._last()
        if not last or self.has_batch(last.label):
            return
        if not self._is_overwritten(last):
            if last.filled:
                df = self._arranged(self._filling(last, last.filled), last)
                overwrite_partitions(df, "bucket", self.path)
            for folder in self._existing(
                set(last.touched) - {*last.filled, *last.extended}
            ):
                self._empty(folder, last.schema)
        if last.has_files:
            self._files.make_folder(f"{self._waiting}/_overwritten")
            for file in self._files.find(self._waiting, "bucket=*/part-*"):
                self._files.move(file, "/".join([self.path, *file.split("/")[-2:]]))
        self._complete(last)

    def _complete(self, last: _LastBatch) -> None:
        """Write the batch's commit marker."""
        # An empty table still needs a file so that other readers can infer its schema.
        if not self._files.any_file(self.path):
            self._empty(f"{self.path}/bucket=0", last.schema)
        self._files.make_folder(f"{self._batches}/{batch_file_name(last.label)}")

    def _empty(self, folder: str, schema: StructType) -> None:
        empty_dataframe(self.spark, schema).write.mode("overwrite").parquet(folder)

    def _is_overwritten(self, last: _LastBatch) -> bool:
        """Return whether pending files may have been moved in; a new overwrite would lose them."""
        return last.has_files and self._files.is_folder(f"{self._waiting}/_overwritten")

    def _after(self, last: _LastBatch, buckets: Iterable[int]) -> DataFrame:
        """Return the post-commit rows of ``buckets``, which must include all affected buckets."""
        if self.has_batch(last.label):
            return self._scan(buckets, last.schema)
        stale_buckets = (
            set()
            if self._is_overwritten(last)
            else set(last.touched) - set(last.extended)
        )
        df = self._scan(set(buckets) - stale_buckets, last.schema).union(
            self._filling(last, stale_buckets)
        )
        files = last.has_files and self._files.find(self._waiting, "bucket=*/part-*")
        return (
            df.union(self.spark.read.schema(last.schema).parquet(*files))
            if files
            else df
        )

    def _staged_rows(self, *change_types: str) -> DataFrame:
        return (
            self._staged.read().filter(F.col("fate").isin(*change_types)).drop("fate")
        )

    def _filling(self, last: _LastBatch, buckets: Iterable[int]) -> DataFrame:
        return self._staged_rows(ADDED, KEPT).filter(
            self._bucket(last).isin(list(buckets))
        )

    def _is_tidy(self, bucket: int) -> bool:
        """Return whether a bucket has files and they are large enough not to need compaction."""
        folder = f"{self.path}/bucket={bucket}"
        file_count = len(self._files.find(folder, "part-*"))
        size = file_count and self._files.size(folder)
        max_files = min(
            size / _TINY_FILE_BYTES, _MAX_SMALL_FILES + size / _SMALL_FILE_BYTES
        )
        return 0 < file_count <= max_files

    def _extent(self, last: _LastBatch | None) -> dict[str, Column]:
        return {
            "buckets": F.collect_set(self._bucket(last)),
            "count": F.count(F.lit(1)),
        }

    def _last(self) -> _LastBatch | None:
        if not self._files.is_file(f"{self._batches}/last.json"):
            return None
        metadata = json.loads(self._files.read_text(f"{self._batches}/last.json"))
        return _LastBatch(
            **{**metadata, "schema": StructType.fromJson(metadata["schema"])}
        )

    def _note(self, last: _LastBatch) -> None:
        metadata = {**vars(last), "schema": last.schema.jsonValue()}
        self._files.replace_text(f"{self._batches}/last.json", json.dumps(metadata))

    def _bucket(self, last: _LastBatch | None) -> Column:
        value = F.floor(F.col(self.key) / self._run) if self._run else F.col(self.key)
        # Hash the key as a string so its bucket does not depend on the batch's numeric type.
        return F.pmod(
            F.xxhash64(value.cast("string")), last.buckets if last else self.buckets
        )

    def _sorted(self, rows: DataFrame, last: _LastBatch | None) -> DataFrame:
        """Sort without a shuffle, so each task writes one sorted file per bucket."""
        rows = rows.withColumn("bucket", self._bucket(last))
        return rows.sortWithinPartitions("bucket", self.key)

    def _arranged(self, rows: DataFrame, last: _LastBatch | None) -> DataFrame:
        """Rebalance and sort to write few files per bucket. AQE splits buckets with hot keys."""
        rows = rows.withColumn("bucket", self._bucket(last))
        rows = with_packed_ids(
            lambda packed_df: packed_df.hint("rebalance", "bucket"), rows
        )
        return rows.sortWithinPartitions("bucket", self.key)

    def _existing(self, buckets: Iterable[int]) -> list[str]:
        return list(
            filter(self._files.is_folder, (f"{self.path}/bucket={n}" for n in buckets))
        )

    def _scan(self, buckets: Iterable[int], schema: StructType) -> DataFrame:
        if folders := self._existing(buckets):
            return self.spark.read.schema(schema).parquet(*folders)
        return empty_dataframe(self.spark, schema)


def _write_buckets(rows: DataFrame, folder: str) -> None:
    writer = table_writer(rows).option("partitionOverwriteMode", "static")
    writer.partitionBy("bucket").mode("overwrite").parquet(folder)
