"""Sessionization of each buyer's purchases by inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.dates import read_timestamp, time_bucket
from cartwheel.functions.ids import with_packed_ids
from cartwheel.incremental.folding import insert_new_rows
from cartwheel.incremental.indexes import SourceIndex
from cartwheel.operators.sales import join_dimension
from cartwheel.skew.joins import lookup
from cartwheel.sources.keyed_tables import ADDED, KEPT
from cartwheel.sources.raw import Source
from cartwheel.sources.schemas import PURCHASED_AT
from cartwheel.sources.warehouse import Warehouse
from cartwheel.streaming.runner import StreamJob

SESSION_GAP = timedelta(minutes=30)

_BUYER_KEY = "customer_unique_id"


def sessionize(purchases: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per buyer and session. Inactivity longer than ``gap`` starts a new session.

    Purchases in the same time bucket of length ``gap`` always share a session, so the window runs
    over buckets. This bounds each window partition by the time range, regardless of how many
    purchases a buyer has. Duplicate purchases do not affect the result.
    """
    bucketed = purchases.withColumn(
        "slot", time_bucket(F.col("bought_at"), int(gap.total_seconds()))
    )
    buyer_window = Window.partitionBy(_BUYER_KEY).orderBy("slot")
    idle_time = F.col("first") - F.lag("last").over(buyer_window)
    new_session_start = F.when(
        idle_time.isNull() | (idle_time > F.lit(gap)), F.col("first")
    )
    session_starts = (
        bucketed.groupBy(_BUYER_KEY, "slot")
        .agg(F.min("bought_at").alias("first"), F.max("bought_at").alias("last"))
        .withColumn("opening", new_session_start)
        .select(
            _BUYER_KEY,
            "slot",
            F.max("opening").over(buyer_window).alias("session_start"),
        )
    )
    return (
        lookup(bucketed, session_starts, [_BUYER_KEY, "slot"])
        .groupBy(_BUYER_KEY, "session_start")
        .agg(
            F.max("bought_at").alias("last_purchase"),
            F.count_distinct("order_id").alias("order_count"),
        )
    )


def _purchases(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return (
        join_dimension(orders, customers, "customer_id", "inner")
        .select(
            _BUYER_KEY,
            "order_id",
            read_timestamp(F.col(PURCHASED_AT)).alias("bought_at"),
        )
        .dropna(subset=["order_id", "bought_at"])
    )


class BuyerSessions(StreamJob):
    """Maintain buyer sessions from a stream of raw orders of any status.

    Each batch recomputes its buyers' sessions from the earliest one it can affect. A late purchase
    can therefore extend a session or merge two without resessionizing the buyer's full history.
    """

    def __init__(
        self, warehouse: Warehouse, source: Source, gap: timedelta = SESSION_GAP
    ):
        super().__init__(warehouse, "buyer_sessions")
        self.table = warehouse.current("buyer_sessions", _BUYER_KEY)
        self._purchases = warehouse.state("buyer_sessions", "purchases", _BUYER_KEY)
        self._index = SourceIndex(warehouse, "buyer_sessions", source)
        self._gap = gap

    def apply(self, orders: DataFrame, batch: str) -> None:
        """Store new purchases and replace the sessions they may affect."""
        purchases = with_packed_ids(
            _purchases, orders, self._index.matching("customers", orders)
        )
        new_purchases = insert_new_rows(
            self._purchases, purchases, batch, ["order_id", "bought_at"]
        )
        session_starts = self._open_starts(new_purchases)
        stored_purchases = self._purchases.read_batch(batch, ADDED, KEPT)
        sessions = with_packed_ids(
            self._sessions_since, stored_purchases, session_starts
        )
        self.table.merge(
            sessions, batch, remove=session_starts, subkey=["session_start"]
        )

    def _sessions_since(
        self, purchases: DataFrame, session_starts: DataFrame
    ) -> DataFrame:
        cutoffs = session_starts.groupBy(_BUYER_KEY).agg(
            F.min("session_start").alias("since")
        )
        buyer_purchases = lookup(purchases, cutoffs, _BUYER_KEY, "inner")
        return sessionize(
            buyer_purchases.filter(F.col("bought_at") >= F.col("since")), self._gap
        )

    def _open_starts(self, new_purchases: DataFrame) -> DataFrame:
        """Return each buyer's first new purchase time and starts of sessions not closed by then."""
        new_starts = new_purchases.groupBy(_BUYER_KEY).agg(
            F.min("bought_at").alias("session_start")
        )
        if not self.table.exists():
            return new_starts
        new_starts, sessions = self.table.meet(new_starts)
        sessions = lookup(sessions, new_starts.toDF(_BUYER_KEY, "first"), _BUYER_KEY)
        affected = sessions.filter(
            F.col("last_purchase") + F.lit(self._gap) >= F.col("first")
        )
        return affected.select(*new_starts.columns).union(new_starts)
