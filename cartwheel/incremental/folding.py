"""Merge a batch into a keyed table by incrementing its totals or inserting new rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.skew.joins import lookup
from cartwheel.sources.keyed_tables import KeyedTable


class IncompleteBatchError(RuntimeError):
    """Raised when an earlier batch was written to only some of a job's tables."""


def is_batch_pending(
    batch: str, first_table: KeyedTable, last_table: KeyedTable
) -> bool:
    """Return whether a job has yet to apply ``batch``, given the first and last table it writes."""
    if last_table.has_batch(batch):
        return False
    last_started = first_table.last_batch()
    if last_started not in (None, batch) and not last_table.has_batch(last_started):
        raise IncompleteBatchError(
            f"Batch {last_started} was interrupted; apply it again before {batch}"
        )
    return True


def null_safe_add(current: Column, increment: Column) -> Column:
    """Add two columns with SQL SUM semantics: the result is null only if both are null."""
    return F.coalesce(current + increment, current, increment)


def merge_increments(
    table: KeyedTable, increments: DataFrame, batch: str, subkey: Sequence[str] = ()
) -> DataFrame:
    """Add ``increments`` (one row per key and ``subkey``) to the table; return the updated rows."""
    if not table.has_batch(batch):
        join_keys = [table.key, *subkey]
        increments, existing = table.meet(increments)
        value_fields = [
            field for field in existing.schema if field.name not in join_keys
        ]
        existing_values = existing.select(
            *join_keys, F.struct(*(field.name for field in value_fields)).alias("held")
        )
        sums = {
            field.name: null_safe_add(
                F.col("held")[field.name], F.col(field.name)
            ).cast(field.dataType)
            for field in value_fields
        }
        updated_rows = (
            lookup(increments, existing_values, join_keys)
            .withColumns(sums)
            .select(*existing.columns)
        )
        table.merge(updated_rows, batch, subkey=subkey)
    return table.read_batch(batch)


def insert_new_rows(
    table: KeyedTable, df: DataFrame, batch: str, subkey: Sequence[str] = ()
) -> DataFrame:
    """Insert and return the rows whose key and ``subkey`` are not yet in the table.

    Rows sharing a key and ``subkey`` must be exact duplicates. Deduplicating against the table
    itself catches duplicates however late they arrive, unlike state that expires with a watermark.
    """
    if not table.has_batch(batch):
        join_keys = [table.key, *subkey]
        df, existing = table.meet(df.distinct())
        new_rows = lookup(df, existing.select(*join_keys), join_keys, "left_anti")
        table.merge(new_rows, batch, subkey=subkey, all_new=True)
    return table.read_batch(batch)
