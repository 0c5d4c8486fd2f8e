"""Change log reports: order diffs, status history, weekly snapshots and late-arrival metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    day_of,
    seconds_between,
)
from cartwheel.functions.money import sum_or_zero
from cartwheel.incremental.updates import latest_updates, filter_valid_updates
from cartwheel.operators.orders import (
    clean_orders,
    deduplicate,
    filter_fulfilled,
    select_leading_columns,
)
from cartwheel.skew.joins import lookup
from cartwheel.skew.running import (
    group_size,
    with_window_measures,
    previous_row,
    row_number,
    running_min,
)
from cartwheel.sources.schemas import ORDERS
from cartwheel.workspace import materialize


def diff_orders(old_orders: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Return the inserts, deletes and updates between two versions of the clean orders table."""
    value_columns = ORDERS.names[1:]
    joined = old_orders.select("order_id", F.struct(*value_columns).alias("old")).join(
        new_orders.select("order_id", F.struct(*value_columns).alias("new")),
        "order_id",
        "full",
    )
    changed_columns = (
        F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), name)
        for name in value_columns
    )
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return joined.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        "order_id",
        change_type.alias("change_type"),
        F.col("old.order_status").alias("old_status"),
        F.col("new.order_status").alias("new_status"),
        F.when(change_type == "update", F.concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
    )


def report_changes(raw_orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Diff the clean orders before and after ``updates``, skipping orders with no updates."""
    latest = materialize(latest_updates(updates), "latest-updates")
    affected_orders = lookup(
        raw_orders, latest.select("order_id"), "order_id", "left_semi"
    )
    return diff_orders(clean_orders(affected_orders), filter_fulfilled(latest))


def build_status_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per continuous period an order spent in a status."""
    status_updates = (
        updates.filter(F.isnotnull("order_status"))
        .select("order_id", "updated_at", "update_id", "order_status")
        .distinct()
    )
    numbered = with_window_measures(
        status_updates,
        ["order_id"],
        ["updated_at", "update_id"],
        update_no=row_number(),
        updates=group_size(),
        before=previous_row("order_status"),
    )
    period_starts = numbered.filter(
        ~F.col("order_status").eqNullSafe(F.col("before.order_status"))
    )
    periods = with_window_measures(
        period_starts.drop("before", "update_id"),
        ["order_id"],
        [F.desc("update_no")],
        from_end=row_number(),
        periods=group_size(),
        following=previous_row("updated_at", "update_no"),
    )
    next_update_no = F.coalesce("following.update_no", F.col("updates") + 1)
    return periods.select(
        "order_id",
        (F.col("periods") - F.col("from_end") + 1).cast("int").alias("period_no"),
        "order_status",
        F.col("updated_at").alias("valid_from"),
        F.col("following.updated_at").alias("valid_to"),
        F.isnull("following").alias("is_current"),
        (next_update_no - F.col("update_no")).alias("update_count"),
    )


def compute_weekly_status_counts(
    raw_orders: DataFrame, updates: DataFrame, first_snapshot: date, weeks: int
) -> DataFrame:
    """Count orders per status at the start of each week, by arrival time and by event time.

    An update counts as ``known`` from the first snapshot after it arrived, and as ``actual`` from
    the first snapshot after it occurred. Only the latest update per order and snapshot week
    matters, so the window receives at most two rows per order and week, and orders are never
    exploded to one row per snapshot.
    """

    def build_event(timestamp_col: str, known: Column, actual: Column) -> Column:
        days = F.datediff(day_of(timestamp_col), F.lit(first_snapshot))
        next_week = F.greatest(F.floor(days / 7) + 1, F.lit(0)).cast("int")
        return F.struct(
            next_week.alias("week"), known.alias("known"), actual.alias("actual")
        )

    version = F.struct("updated_at", "update_id", "order_status")
    null_version = F.when(F.lit(False), version)
    events = F.array(
        build_event("received_at", known=version, actual=null_version),
        build_event("updated_at", known=null_version, actual=version),
    )
    changes = filter_valid_updates(updates).select("order_id", F.inline(events))
    # Nulls sort first, so any update takes precedence over the initial row.
    initial = (
        deduplicate(select_leading_columns(raw_orders))
        .withColumns({"updated_at": F.lit(None), "update_id": F.lit(None)})
        .select(
            "order_id",
            F.lit(0).alias("week"),
            version.alias("known"),
            version.alias("actual"),
        )
    )
    order_window = Window.partitionBy("order_id").orderBy("week")
    timelines = ("known", "actual")

    def get_latest_status(timeline: str) -> Column:
        latest = F.max(timeline).over(order_window)
        return F.struct(
            F.lit(timeline).alias("sense"),
            latest.isNotNull().alias("exists"),
            latest["order_status"].alias("order_status"),
        )

    interval_counts = (
        initial.unionByName(changes.filter(F.col("week") < weeks))
        .groupBy("order_id", "week")
        .agg(*(F.max(timeline).alias(timeline) for timeline in timelines))
        .withColumn("last_week", F.lead("week", default=weeks).over(order_window) - 1)
        .withColumn("statuses", F.array(*map(get_latest_status, timelines)))
        .select("week", "last_week", F.inline("statuses"))
        .filter("exists")
        .groupBy("sense", "order_status", "week", "last_week")
        .count()
    )
    counts = {
        timeline: F.when(F.col("sense") == timeline, F.col("count"))
        for timeline in timelines
    }
    return (
        interval_counts.withColumn("week", F.explode(F.sequence("week", "last_week")))
        .groupBy(
            F.date_add(F.lit(first_snapshot), F.col("week") * 7).alias("snapshot_date"),
            "order_status",
        )
        .agg(
            *(
                sum_or_zero(counts[timeline]).alias(f"{timeline}_orders")
                for timeline in timelines
            )
        )
    )


def measure_lateness(updates: DataFrame) -> DataFrame:
    """Compute metrics on late, duplicate and out-of-order updates per arrival date.

    An update is ``superseded`` if a newer update for the same order arrived strictly before it.
    """
    distinct_updates = updates.groupBy(
        "order_id", "updated_at", "update_id", "received_at"
    ).count()
    with_newer_arrival = with_window_measures(
        distinct_updates,
        ["order_id"],
        [F.desc("updated_at"), F.desc("update_id")],
        newer_arrived_at=running_min(F.col("received_at")),
    )
    lag_seconds = seconds_between(F.col("updated_at"), F.col("received_at"))
    return with_newer_arrival.groupBy(day_of("received_at").alias("received_date")).agg(
        F.sum("count").alias("deliveries"),
        F.count(F.lit(1)).alias("updates"),
        F.count_if(lag_seconds > SECONDS_PER_HOUR).alias("over_hour"),
        F.count_if(lag_seconds > SECONDS_PER_DAY).alias("over_day"),
        F.count_if(lag_seconds < 0).alias("negative_lag"),
        F.count_if(F.col("newer_arrived_at") < F.col("received_at")).alias(
            "superseded"
        ),
        F.max(lag_seconds).cast("double").alias("max_lag_seconds"),
    )
