"""Incrementally refresh the bronze, silver and gold layers from batches of CSV files."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.ids import with_packed_ids
from cartwheel.functions.money import safe_divide
from cartwheel.incremental.folding import (
    merge_increments,
    insert_new_rows,
    is_batch_pending,
)
from cartwheel.landing.ingest import validate_values, read_checked
from cartwheel.landing.records import (
    is_accepted,
    get_rejected_records,
    split_delivery_files,
)
from cartwheel.operators.payments import summarize_payments
from cartwheel.operators.reviews import weight_by_reviews
from cartwheel.operators.sales import (
    SELLER_LOCATION_COLUMNS,
    StoredSales,
    consolidate_sources,
)
from cartwheel.operators.summaries import BUYER_LOCATION_COLUMNS
from cartwheel.plans.layers import LAYER_TABLES
from cartwheel.skew.sieve import anti_join_keys
from cartwheel.sources.keyed_tables import ADDED, REMOVED
from cartwheel.sources.raw import Source
from cartwheel.sources.schemas import (
    DELIVERED_SOURCES,
    LOAD_TIME,
    PUBLISHED,
    SOURCE_KEYS,
    SOURCES,
)
from cartwheel.sources.warehouse import Warehouse
from cartwheel.workspace import run_concurrently, materialize

# Grouping keys of each summary, followed by their generic names in the shared totals table.
_SUMMARY_GROUP_KEYS = {
    "customer_summary": BUYER_LOCATION_COLUMNS,
    "product_summary": ("category",),
    "seller_summary": SELLER_LOCATION_COLUMNS,
}
_GROUP_COLUMNS = ("entity", "city", "state")
_ADDITIVE_COLUMNS = (
    "unit_count",
    "freight_total",
    "freight_count",
    "pair_score_sum",
    "pair_score_count",
)
# Raw tables whose affected rows are materialized because several steps of a batch read them.
_REUSED_SOURCES = ("orders", "order_items", "reviews")


class IncrementalLayers:
    """Maintain bronze, silver and gold as keyed tables that always match a full rebuild from bronze.

    A batch reprocesses the orders it references, directly or through their customer. Group totals
    are adjusted by the delta between those orders' new and previous contributions, so even the
    largest seller or category is never fully re-aggregated.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        keyed = warehouse.keyed
        self._bronze = {
            name: keyed("bronze", name, key) for name, key in SOURCE_KEYS.items()
        }
        self._silver = {
            name: keyed("silver", name, "order_id") for name in LAYER_TABLES["silver"]
        }
        self._gold = {
            name: keyed("gold", name, PUBLISHED[name].names[0])
            for name in _SUMMARY_GROUP_KEYS
        }
        self._placed = warehouse.state("layers", "placed_orders", "customer_id")
        self._totals = warehouse.state("layers", "totals", "entity")
        self._last_written = self._gold["seller_summary"]

    def is_loaded(self) -> bool:
        """Return whether `load` has completed."""
        return self._last_written.exists()

    def load(self, source: Source) -> None:
        """Run the initial load of all twelve tables, before any batch is applied."""
        self._for_each(
            lambda name: self._bronze[name].load(_with_load_time(source(name))), SOURCES
        )
        self._placed.load(_get_distinct_placed_orders(source("orders")))
        silver = _build_silver_tables(
            lambda name: self._bronze[name].read().drop(LOAD_TIME)
        )
        self._for_each(lambda name: self._silver[name].load(silver[name]), silver)
        lines = self._silver["orders_consolidated"].read()
        contributions = _compute_order_contributions(
            lines, self._bronze["reviews"].read()
        )
        self._totals.load(
            _sum_contributions(contributions.withColumn("sign", F.lit(1)))
        )
        for name, table in self._gold.items():
            table.load(_summary(name, self._totals.read()))

    def apply(self, files: DataFrame, batch: str) -> None:
        """Propagate the valid records in ``files`` through all layers and quarantine the rest."""
        self._apply(partial(read_checked, files), batch)

    def apply_folder(self, folder: str, batch: str) -> None:
        """Like `apply`, but read files of any size from ``<folder>/<source>/*.csv``."""
        spark = self._warehouse.spark
        self._apply(
            lambda name: validate_values(
                split_delivery_files(spark, folder, name), name
            ),
            batch,
        )

    def _apply(self, read_records: Source, batch: str) -> None:
        if not all(
            is_batch_pending(batch, self._bronze[name], self._last_written)
            for name in DELIVERED_SOURCES
        ):
            return
        self._for_each(
            lambda name: self._land(read_records(name), name, batch), DELIVERED_SOURCES
        )
        order_ids = self._affected_orders(batch)
        source = self._rows_of(order_ids)
        silver = _build_silver_tables(lambda name: source(name).drop(LOAD_TIME))
        self._for_each(
            lambda name: self._silver[name].merge(silver[name], batch, order_ids),
            silver,
        )
        deltas = self._differences(source("reviews"), batch)
        totals = merge_increments(
            self._totals, deltas, batch, ["summary", *_GROUP_COLUMNS[1:]]
        )
        for name, table in self._gold.items():
            has_no_orders = F.col("total_orders") == 0
            table.merge(
                _summary(name, totals),
                batch,
                remove=has_no_orders,
                subkey=_SUMMARY_GROUP_KEYS[name][1:],
            )

    def _for_each(self, action: Callable[[str], None], names: Iterable[str]) -> None:
        run_concurrently(self._warehouse.spark, action, names)

    def _land(self, records: DataFrame, name: str, batch: str) -> None:
        self._warehouse.quarantine(f"landed_{name}").append(
            _with_load_time(get_rejected_records(records)), batch
        )
        accepted = _with_load_time(
            records.filter(is_accepted()).select(*SOURCES[name].names)
        )
        # No existing row has this load time, so the merge is insert-only.
        self._bronze[name].merge(accepted, batch, subkey=[LOAD_TIME], all_new=True)

    def _affected_orders(self, batch: str) -> DataFrame:
        batch_rows = {
            name: self._bronze[name].read_batch(batch) for name in DELIVERED_SOURCES
        }
        insert_new_rows(
            self._placed,
            _get_distinct_placed_orders(batch_rows["orders"]),
            batch,
            ["order_id"],
        )
        batch_rows["customers"] = self._placed.matching(batch_rows["customers"])
        order_ids = reduce(
            DataFrame.union, (df.select("order_id") for df in batch_rows.values())
        )
        return materialize(order_ids.distinct(), "affected-orders")

    def _rows_of(self, order_ids: DataFrame) -> Source:
        @cache
        def read_affected_rows(name: str) -> DataFrame:
            referenced_by = {
                "customers": "orders",
                "products": "order_items",
                "sellers": "order_items",
            }
            keys = (
                read_affected_rows(referenced_by[name])
                if name in referenced_by
                else order_ids
            )
            df = self._bronze[name].matching(keys)
            if name == "reviews":
                df = df.select("order_id", "review_score", LOAD_TIME)
            return (
                materialize(df, f"affected-{name}") if name in _REUSED_SOURCES else df
            )

        return read_affected_rows

    def _differences(self, reviews: DataFrame, batch: str) -> DataFrame:
        """Compute the batch's delta to each group's totals, given all ``reviews`` of its orders.

        Previous contributions come from the lines the batch replaced and the reviews loaded earlier.
        """
        lines_table = self._silver["orders_consolidated"]
        # Within a batch, all records from a source share the same load time.
        load_time = (
            self._bronze["reviews"].read_batch(batch).select(LOAD_TIME).distinct()
        )
        previous_reviews = anti_join_keys(reviews, load_time, count=1)
        added = _compute_order_contributions(
            lines_table.read_batch(batch, ADDED), reviews
        )
        removed = _compute_order_contributions(
            lines_table.read_batch(batch, REMOVED), previous_reviews
        )
        signed_contributions = added.withColumn("sign", F.lit(1)).union(
            removed.withColumn("sign", F.lit(-1))
        )
        return _sum_contributions(signed_contributions)


def _with_load_time(df: DataFrame) -> DataFrame:
    return df.withColumn(LOAD_TIME, F.current_timestamp())


def _get_distinct_placed_orders(orders: DataFrame) -> DataFrame:
    customer_orders = orders.select("customer_id", "order_id").dropna()
    return with_packed_ids(lambda df: df.distinct(), customer_orders)


def _build_silver_tables(source: Source) -> dict[str, DataFrame]:
    return {
        "orders_consolidated": consolidate_sources(source, repeated_customers=True),
        "payments_summary": with_packed_ids(summarize_payments, source("payments")),
    }


def _compute_order_contributions(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each order's contribution per summary group, as additive, retractable measures."""

    def apply_review_weights(
        name: str, lines: DataFrame, reviews: DataFrame
    ) -> DataFrame:
        return weight_by_reviews(
            StoredSales(lines), reviews, *_SUMMARY_GROUP_KEYS[name]
        )

    def compute_contributions(name: str) -> DataFrame:
        revenue = F.col("revenue" if name == "product_summary" else "pair_revenue")
        padded_keys = [
            *map(F.col, _SUMMARY_GROUP_KEYS[name]),
            *[F.lit(None).cast("string")] * 2,
        ]
        return with_packed_ids(
            partial(apply_review_weights, name), lines, reviews
        ).select(
            "order_id",
            F.lit(name).alias("summary"),
            *(
                column.alias(alias)
                for column, alias in zip(padded_keys, _GROUP_COLUMNS)
            ),
            F.lit(1).alias("orders"),
            revenue.isNotNull().cast("int").alias("priced_orders"),
            revenue.cast("decimal(28,2)").alias("revenue"),
            *_ADDITIVE_COLUMNS,
        )

    return reduce(DataFrame.union, map(compute_contributions, _SUMMARY_GROUP_KEYS))


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    measures = ("orders", "priced_orders", "revenue", *_ADDITIVE_COLUMNS)
    sums = (F.sum(F.col("sign") * F.col(name)).alias(name) for name in measures)
    return contributions.groupBy("summary", *_GROUP_COLUMNS).agg(*sums)


def _summary(name: str, totals: DataFrame) -> DataFrame:
    revenue = F.when(F.col("priced_orders") > 0, F.col("revenue"))
    columns = PUBLISHED[name].names
    expressions: dict[str, Column] = {
        **dict(
            zip(columns, map(F.col, _GROUP_COLUMNS[: len(_SUMMARY_GROUP_KEYS[name])]))
        ),
        "total_orders": F.col("orders"),
        "total_units_sold": F.col("unit_count"),
        "total_revenue": revenue.cast("double"),
        "avg_order_value": safe_divide(revenue, F.col("orders")),
        "avg_freight_value": safe_divide(
            F.col("freight_total"), F.col("freight_count")
        ),
        "avg_review_score": safe_divide(
            F.col("pair_score_sum"), F.col("pair_score_count")
        ),
    }
    summary_totals = totals.filter(F.col("summary") == name)
    return summary_totals.select(
        *(expressions[column].alias(column) for column in columns)
    )
