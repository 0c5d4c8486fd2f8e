"""Monitoring jobs for the order change stream: windowed status counts and stalled order alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.incremental.folding import merge_increments, insert_new_rows
from cartwheel.sources.warehouse import Warehouse
from cartwheel.streaming.intake import UPDATE_RUN
from cartwheel.streaming.runner import StatefulJob, StreamJob

# Statuses that mean an approved order is no longer awaiting shipment.
RESOLVING_STATUSES = ("shipped", "delivered", "canceled", "unavailable")


class StatusWindows(StreamJob):
    """Count updates per status in sliding event-time windows.

    Lateness is computed per update from its ``received_at`` and ``updated_at``. A watermark depends
    on which other rows have arrived, so it would make the counts vary with batch boundaries.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        length: str = "24 hours",
        slide: str = "6 hours",
        max_delay: timedelta = timedelta(hours=48),
    ):
        super().__init__(warehouse, "status_windows")
        self.table = warehouse.current("status_windows", "window_start")
        self.late = warehouse.quarantine("late_updates")
        self._seen = warehouse.state(
            "status_windows", "updates", "update_id", UPDATE_RUN
        )
        self._length = length
        self._slide = slide
        self._max_delay = max_delay

    def apply(self, updates: DataFrame, batch: str) -> None:
        """Add new updates to the window counts and quarantine the late ones."""
        new_updates = insert_new_rows(self._seen, updates, batch)
        is_late = F.col("received_at") - F.col("updated_at") > F.lit(self._max_delay)
        self.late.append(new_updates.filter(is_late), batch)
        counts = (
            new_updates.withColumn(
                "span", F.window("updated_at", self._length, self._slide)
            )
            .groupBy(
                F.col("span.start").alias("window_start"),
                F.col("span.end").alias("window_end"),
                "order_status",
            )
            .agg(
                F.count_if(~is_late).alias("updates"),
                F.count_if(is_late).alias("late_updates"),
            )
        )
        merge_increments(self.table, counts, batch, ["window_end", "order_status"])


class StalledOrders(StatefulJob):
    """Alert on orders that are not resolved within ``timeout`` of approval.

    The current event time is the maximum ``updated_at`` seen so far. Pending orders are kept in a
    state table, so an order with no further updates triggers an alert as soon as another order's
    update advances event time past its deadline. A late update corrects or retracts an alert. Each
    batch processes only its own orders and the pending ones, which were all approved within the
    last ``timeout``.
    """

    def __init__(self, warehouse: Warehouse, timeout: timedelta = timedelta(days=7)):
        super().__init__(warehouse, "stalled_orders")
        self.table = warehouse.current("stalled_orders", "order_id")
        self._waiting = warehouse.table("state/stalled_orders", "waiting")
        self._clock = warehouse.table("state/stalled_orders", "clock")
        self._allowance = timeout

    def plan(self, updates: DataFrame) -> DataFrame:
        """Aggregate milestones per order. The rollup row (null ``order_id``) tracks event time."""

        def min_updated_at(*statuses: str) -> Column:
            return F.min(
                F.when(F.col("order_status").isin(*statuses), F.col("updated_at"))
            )

        return updates.rollup("order_id").agg(
            min_updated_at("approved").alias("approved_at"),
            (min_updated_at("approved") + F.lit(self._allowance)).alias("deadline"),
            min_updated_at(*RESOLVING_STATUSES).alias("resolved_at"),
            F.max("updated_at").alias("last_update"),
        )

    def apply(self, milestones: DataFrame, batch: str) -> None:
        """Check the deadlines of changed and pending orders against the current event time.

        Event time is persisted because an empty batch has no timestamps. Replaying a batch leaves
        both the event time and the pending orders unchanged.
        """
        event_times = milestones.select("last_update")
        event_times = event_times.union(self._clock.read(like=event_times))
        self._clock.replace(event_times.agg(F.max("last_update").alias("last_update")))
        max_event_time = self._clock.read().scalar()
        changed = milestones.filter(F.isnotnull("order_id")).drop("last_update")
        unchanged_pending = self._waiting.read(like=changed).join(
            changed, "order_id", "anti"
        )
        deadline = F.col("deadline")
        unresolved_by_deadline = F.isnull("resolved_at") | (
            F.col("resolved_at") > deadline
        )
        at_risk = unchanged_pending.union(changed.filter(unresolved_by_deadline))
        self.table.merge(
            at_risk.filter(deadline < max_event_time), batch, remove=changed
        )
        self._waiting.replace(at_risk.filter(deadline >= max_event_time))
