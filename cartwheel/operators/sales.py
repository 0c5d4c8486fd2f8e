"""Sales line items: order items joined with their order, customer, product and seller."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.ids import with_packed_ids
from cartwheel.functions.money import LINE_REVENUE
from cartwheel.operators.orders import clean_orders, select_leading_columns, least_rows
from cartwheel.skew.joins import lookup
from cartwheel.skew.sieve import split_by_hot_keys
from cartwheel.sources.raw import RawTables, Source
from cartwheel.sources.schemas import CUSTOMERS, ORDERS, PRODUCTS, SELLERS
from cartwheel.workspace import materialize_with_metrics

# Default category for unknown products and products with a null category.
UNCATEGORIZED = "uncategorized"

SELLER_LOCATION_COLUMNS = ("seller_id", "seller_city", "seller_state")

# Aggregate expressions over an order's line items. Spark prunes the unused ones.
LINE_MEASURES = {
    "line_count": "count(*)",
    "unit_count": "count(order_item_id)",
    "revenue": f"sum({LINE_REVENUE})",
    "freight_total": "sum(freight_value)",
    "freight_count": "count(freight_value)",
    "first_deadline": "min(shipping_limit_date)",
    "first_seller": "min(struct(order_item_id IS NULL, order_item_id, seller_id)).seller_id",
    "seller_count": "count(DISTINCT seller_id)",
}

# Skew threshold: an order with more line items than this is not shuffled to a single task in full.
_BULK_LINES = 10_000

_LINE_IDS = ("seller_id", "product_id", "customer_id", "order_id")
_ORDER_COLUMNS = {*ORDERS.names, *CUSTOMERS.names}
_PRODUCT_COLUMNS = {*PRODUCTS.names, "category"} - {"product_id"}
_SELLER_COLUMNS = {*SELLERS.names} - {"seller_id"}


def category() -> Column:
    """Return the product's category, defaulting to 'uncategorized'."""
    return F.coalesce("product_category_name", F.lit(UNCATEGORIZED)).alias("category")


def join_dimension(
    rows: DataFrame, dimension: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join the customer, product or seller dimension on ``key``. Null keys never match."""
    return lookup(rows, dimension.filter(F.col(key).isNotNull()), key, how)


def consolidate(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
) -> DataFrame:
    """Build the denormalized item-level table for clean orders with a known customer.

    Line items with an unknown product or seller are kept, with nulls in those columns. The wide
    order and customer columns are joined last, so they pass through one shuffle at order grain
    instead of several at item grain. Products are joined before sellers: a product has few sellers,
    so its line items stay co-located in the next shuffle, where its columns compress well.
    """
    return with_packed_ids(_join_lines, orders, items, customers, products, sellers)


def _join_lines(*tables: DataFrame) -> DataFrame:
    orders, items, customers, products, sellers = tables
    lines = join_dimension(
        join_dimension(items, products, "product_id"), sellers, "seller_id"
    )
    enriched_orders = join_dimension(orders, customers, "customer_id", "inner")
    value_columns = [
        name for table in tables for name in table.columns if name not in _LINE_IDS
    ]
    return lookup(lines, enriched_orders, "order_id", "inner").select(
        *_LINE_IDS, *value_columns
    )


def _resolve_columns(names: Sequence[str]) -> list[Column | str]:
    return [category() if name == "category" else name for name in names]


def _roll_up(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    measures = (
        F.expr(f"{measure} AS {name}") for name, measure in LINE_MEASURES.items()
    )
    return lines.groupBy("order_id", *_resolve_columns(columns)).agg(*measures)


def _order_hash() -> Column:
    return F.xxhash64(F.col("order_id").cast("string")).alias("_order")


class Sales(ABC):
    """Interface to the item-level table, whether stored or derived on the fly.

    Columns are those of `consolidate`, plus ``category``.
    """

    # Seller columns available on the line items without a join.
    seller_columns: tuple[str, ...]

    @abstractmethod
    def lines(self, *columns: str) -> DataFrame:
        """Return one row per line item, with the given columns."""

    @abstractmethod
    def per_order(self, *columns: str, attach: Sequence[DataFrame] = ()) -> DataFrame:
        """Aggregate line items by ``order_id`` and the given columns.

        Counting rows per value of ``columns`` therefore counts distinct orders. Each row has the
        `LINE_MEASURES` of its line items. The tables in ``attach`` are left-joined on ``order_id``
        and must have at most one row per order.
        """

    @abstractmethod
    def seller_places(self) -> DataFrame:
        """Return ``seller_id``, ``seller_city`` and ``seller_state``, one row per seller."""


class StoredSales(Sales):
    """Sales read from an existing item-level table."""

    seller_columns = SELLER_LOCATION_COLUMNS

    def __init__(self, lines: DataFrame):
        self._lines = lines

    def lines(self, *columns: str) -> DataFrame:
        return self._lines.select(*_resolve_columns(columns))

    def per_order(self, *columns: str, attach: Sequence[DataFrame] = ()) -> DataFrame:
        totals = _roll_up(self._lines, columns)
        is_order_grain = _ORDER_COLUMNS.issuperset(columns)
        for table in attach:
            # With one row per order there is no hot key to split, and a shuffle can be reused.
            join_fn = DataFrame.join if is_order_grain else lookup
            totals = join_fn(totals, table, "order_id", "left")
        return totals

    def seller_places(self) -> DataFrame:
        return self._lines.select(*SELLER_LOCATION_COLUMNS).distinct()


class LargeStoredSales(StoredSales):
    """Stored sales that are aggregated per order and joined to the attached tables in one shuffle.

    To avoid skew, bulk orders are split off and pre-aggregated before the shuffle. They are
    detected once, on first use; each aggregation needs a second scan only if any exist.
    """

    def per_order(self, *columns: str, attach: Sequence[DataFrame] = ()) -> DataFrame:
        if not attach:
            return super().per_order(*columns)

        def aggregate_and_join(lines: DataFrame) -> DataFrame:
            totals = _roll_up(lines.repartition("order_id"), columns)
            for table in attach:
                totals = totals.join(table, "order_id", "left")
            return totals

        if self._bulk_orders is None:
            return aggregate_and_join(self._lines)
        bulk_lines, regular_lines = self._split(self._lines)
        bulk_tables = [self._split(table)[0] for table in attach]
        bulk_totals = StoredSales(bulk_lines).per_order(*columns, attach=bulk_tables)
        return aggregate_and_join(regular_lines).unionByName(bulk_totals)

    @cached_property
    def _bulk_orders(self) -> DataFrame | None:
        """The hashed ids of the bulk orders, or None if there are none."""
        bulk = (
            self._lines.groupBy(_order_hash())
            .count()
            .filter(F.col("count") > _BULK_LINES)
        )
        bulk, metrics = materialize_with_metrics(
            bulk, "bulk-orders", orders=F.count(F.lit(1))
        )
        return bulk if metrics["orders"] else None

    def _split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those that may belong to a bulk order and the rest."""
        hashed = rows.select("*", _order_hash())
        bulk, regular = split_by_hot_keys(
            hashed, "_order", more_than=0, counted=self._bulk_orders
        )
        return bulk.drop("_order"), regular.drop("_order")


class RawSales(Sales):
    """Sales derived from the source tables, which ``source`` returns by name.

    Products and sellers are joined only when their columns are requested. Items are aggregated per
    order before the join to orders, so an order with many items is reduced before any shuffle.
    """

    seller_columns = ("seller_id",)

    def __init__(self, source: Source):
        self._source = source

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> RawSales:
        """Create an instance from a directory of raw extracts."""
        return cls(RawTables(spark, data_dir).source)

    def lines(self, *columns: str) -> DataFrame:
        orders = self._with_customer(self._orders(columns))
        return lookup(self._items(columns), orders, "order_id", "inner").select(
            *_resolve_columns(columns)
        )

    def per_order(self, *columns: str, attach: Sequence[DataFrame] = ()) -> DataFrame:
        item_columns = [name for name in columns if name not in _ORDER_COLUMNS]
        totals = _roll_up(self._items(item_columns), item_columns)
        # Tables at order grain are already partitioned by order_id, so they join without a shuffle.
        orders = self._orders(columns)
        for table in attach:
            orders = orders.join(table, "order_id", "left")
        # Sellers and products per order are unbounded and can skew the join; categories are not.
        if set(item_columns) - {"category"}:
            joined = lookup(totals, self._with_customer(orders), "order_id", "inner")
        else:
            joined = self._with_customer(totals.join(orders, "order_id"))
        keys = ["order_id", *columns]
        measures = (
            name
            for table in (totals, *attach)
            for name in table.columns
            if name not in keys
        )
        return joined.select(*keys, *measures)

    def seller_places(self) -> DataFrame:
        return self._source("sellers").select(*SELLER_LOCATION_COLUMNS)

    def _orders(self, columns: Sequence[str]) -> DataFrame:
        return clean_orders(select_leading_columns(self._source("orders"), *columns))

    def _with_customer(self, orders: DataFrame) -> DataFrame:
        return join_dimension(orders, self._source("customers"), "customer_id", "inner")

    def _items(self, columns: Sequence[str]) -> DataFrame:
        items = self._source("order_items")
        if _SELLER_COLUMNS.intersection(columns):
            items = join_dimension(items, self._source("sellers"), "seller_id")
        if _PRODUCT_COLUMNS.intersection(columns):
            items = join_dimension(items, self._source("products"), "product_id")
        return items


def consolidate_sources(source: Source, repeated_customers: bool = False) -> DataFrame:
    """Clean the raw orders and `consolidate` them with the other source tables.

    Set ``repeated_customers`` to deduplicate customers by id, keeping the row that sorts first.
    """
    customers = source("customers")
    if repeated_customers:
        deduplicate_customers = partial(
            least_rows, key="customer_id", columns=customers.columns
        )
        customers = with_packed_ids(
            deduplicate_customers, customers, ids=["customer_id"]
        )
    return consolidate(
        clean_orders(source("orders"), in_place=True),
        source("order_items"),
        customers,
        source("products"),
        source("sellers"),
    )
