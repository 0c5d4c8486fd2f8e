"""Clean and deduplicate raw orders into one row per order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.dates import read_timestamp
from cartwheel.functions.ids import with_packed_ids
from cartwheel.skew.sieve import split_by_hot_keys
from cartwheel.sources.schemas import ORDER_DATES, ORDERS

# Order statuses that count as a sale.
FULFILLED_STATUSES = ("delivered", "shipped")


def is_fulfilled(statuses: Sequence[str] = FULFILLED_STATUSES) -> Column:
    """Check whether ``order_status`` exactly matches one of ``statuses``; false for null."""
    return F.coalesce(F.col("order_status").isin(*statuses), F.lit(False))


def has_ids() -> Column:
    """Check whether both ``order_id`` and ``customer_id`` are non-null."""
    return F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()


def select_leading_columns(orders: DataFrame, *columns: str) -> DataFrame:
    """Select raw order columns up to the last requested one, always including the ids and status.

    Versions of an order are compared from left to right, so trailing columns cannot change what
    `deduplicate` returns in the leading ones. Spark cannot prune them itself, and would read and
    shuffle them all.
    """
    required = {"order_status", *columns}
    last_index = max(
        index for index, name in enumerate(ORDERS.names) if name in required
    )
    return orders.select(*ORDERS.names[: last_index + 1])


def least_rows(
    versions: DataFrame, key: str, columns: Sequence[str], *counts: Column
) -> DataFrame:
    """Return the first row per ``key``, ordered by ``columns`` ascending with nulls last.

    The aggregates in ``counts`` are computed over all rows for the key.
    """
    value_columns = [name for name in columns if name != key]
    sort_keys = [
        expr for name in value_columns for expr in (F.isnull(name), F.col(name))
    ]
    min_rows = versions.groupBy(key).agg(
        F.min(F.struct(*sort_keys)).alias("least"), *counts
    )
    return min_rows.select(
        key, *(f"least.{name}" for name in value_columns), *min_rows.columns[2:]
    )


def deduplicate(orders: DataFrame, *counts: Column) -> DataFrame:
    """Drop rows missing either id and return one row per order, plus any aggregates in ``counts``.

    The data does not indicate which of two conflicting versions is newer. For determinism, the row
    that sorts first is kept, comparing column by column with nulls last. Partial aggregation
    collapses duplicates before the shuffle, however many there are.
    """
    return least_rows(orders.filter(has_ids()), "order_id", orders.columns, *counts)


def deduplicate_low_shuffle(orders: DataFrame) -> DataFrame:
    """Return the same rows as `deduplicate`, without shuffling orders that have no duplicates.

    Scans ``orders`` three times. Use it when downstream steps do not need the data partitioned by
    ``order_id``.
    """
    duplicates, unique = split_by_hot_keys(
        orders.filter(has_ids()), "order_id", more_than=1
    )
    return with_packed_ids(deduplicate, duplicates, ids=["order_id"]).unionByName(
        unique
    )


def deduplicate_with_counts(orders: DataFrame) -> DataFrame:
    """Return the same rows as `deduplicate`, with each order's total and distinct row counts."""
    versions = orders.filter(has_ids()).groupBy(*orders.columns).count()
    return least_rows(
        versions,
        "order_id",
        orders.columns,
        F.sum("count").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
    )


def parse_dates(orders: DataFrame) -> DataFrame:
    """Parse any order date columns present as timestamps; unparseable values become null."""
    return orders.select(
        *(
            (
                read_timestamp(F.col(name).cast("string")).alias(name)
                if name in ORDER_DATES
                else name
            )
            for name in orders.columns
        )
    )


def filter_fulfilled(
    orders: DataFrame, statuses: Sequence[str] = FULFILLED_STATUSES
) -> DataFrame:
    """Filter already deduplicated orders to the fulfilled ones and parse their dates."""
    return parse_dates(orders.filter(is_fulfilled(statuses)))


def clean_orders(
    orders: DataFrame,
    statuses: Sequence[str] = FULFILLED_STATUSES,
    *,
    in_place: bool = False,
) -> DataFrame:
    """Return one row per delivered or shipped order, with dates parsed as timestamps.

    The status filter runs after deduplication, so only the retained version's status counts. If
    ``in_place`` is set, deduplication uses `deduplicate_low_shuffle`.
    """
    deduplicated = deduplicate_low_shuffle(orders) if in_place else deduplicate(orders)
    return filter_fulfilled(deduplicated, statuses)
