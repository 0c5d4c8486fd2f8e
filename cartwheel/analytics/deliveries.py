"""Delivery times, fulfillment stage durations and order backlog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    day_of,
    month_of,
    seconds_between,
)
from cartwheel.functions.money import safe_divide
from cartwheel.operators.sales import Sales, join_dimension
from cartwheel.skew.quantiles import cumulative_distribution, mean, percentile
from cartwheel.sources.schemas import (
    APPROVED_AT,
    DELIVERED_AT,
    DISPATCHED_AT,
    PROMISED_AT,
    PURCHASED_AT,
)

# Start and end timestamp columns for each fulfillment stage.
STAGES = {
    "approval": (PURCHASED_AT, APPROVED_AT),
    "handling": (APPROVED_AT, DISPATCHED_AT),
    "transit": (DISPATCHED_AT, DELIVERED_AT),
}


def delivery_seconds() -> Column:
    """Return the seconds from purchase to delivery, or null if unknown or negative."""
    seconds = seconds_between(F.col(PURCHASED_AT), F.col(DELIVERED_AT))
    return F.when(seconds >= 0, seconds)


def days_late() -> Column:
    """Return the calendar days from promised to actual delivery (negative if early)."""
    return F.datediff(day_of(DELIVERED_AT), day_of(PROMISED_AT))


def compute_lane_performance(sales: Sales) -> DataFrame:
    """Compute delivery time and lateness for each lane (seller state to customer state).

    Percentiles are exact, and high-volume lanes are split across tasks to handle skew.
    """
    lane_cols = ["seller_state", "customer_state"]
    orders = sales.per_order(*lane_cols, PURCHASED_AT, DELIVERED_AT, PROMISED_AT)
    durations = cumulative_distribution(
        orders.withColumn("seconds", delivery_seconds()),
        lane_cols,
        "seconds",
        late=F.count_if(days_late() > 0),
        promised=F.count(PROMISED_AT),
    )
    order_count = F.sum("occurrences")
    seconds_per_day = F.lit(SECONDS_PER_DAY)
    return durations.groupBy(*lane_cols).agg(
        order_count.alias("order_count"),
        safe_divide(mean("seconds"), seconds_per_day).alias("avg_days"),
        safe_divide(percentile("seconds", 50), seconds_per_day).alias("median_days"),
        safe_divide(percentile("seconds", 90), seconds_per_day).alias("p90_days"),
        F.sum("late").alias("late_orders"),
        safe_divide(F.sum("late"), F.sum("promised")).alias("late_rate"),
    )


def compute_stage_durations(orders: DataFrame) -> DataFrame:
    """Compute the hours that cleaned orders spend in each of the `STAGES`, by purchase month.

    This shows whether a slow month is due to payments, sellers or carriers. Stages with null or
    out-of-order timestamps are excluded.
    """
    stages = orders.select(
        month_of(PURCHASED_AT).alias("purchase_month"),
        *(
            seconds_between(*map(F.col, date_cols)).alias(name)
            for name, date_cols in STAGES.items()
        ),
    ).unpivot("purchase_month", list(STAGES), "stage", "seconds")
    group_cols = stages.columns[:2]
    order_count = F.sum("occurrences")
    seconds_per_hour = F.lit(SECONDS_PER_HOUR)
    durations = cumulative_distribution(
        stages.filter(F.col("seconds") >= 0), group_cols, "seconds"
    )
    return durations.groupBy(*group_cols).agg(
        order_count.alias("order_count"),
        safe_divide(mean("seconds"), seconds_per_hour).alias("avg_hours"),
        safe_divide(percentile("seconds", 50), seconds_per_hour).alias("median_hours"),
        safe_divide(percentile("seconds", 90), seconds_per_hour).alias("p90_hours"),
    )


def compute_daily_backlog(
    orders: DataFrame, customers: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count new, open and overdue orders by customer state and day over an inclusive date range.

    Expects cleaned orders. Each order emits a +1 event on the day it enters a status and a -1 event
    on the day it exits. Daily counts are running sums of these deltas, which avoids exploding each
    order into one row per open day.
    """
    purchase_date = day_of(PURCHASED_AT)
    delivery_date = day_of(DELIVERED_AT)
    day_after_promise = F.date_add(day_of(PROMISED_AT), 1)
    overdue_date = F.when(
        F.isnotnull(PROMISED_AT), F.greatest(purchase_date, day_after_promise)
    )
    intervals = {
        "new_orders": (purchase_date, F.date_add(purchase_date, 1)),
        "open_orders": (purchase_date, delivery_date),
        "overdue_orders": (overdue_date, delivery_date),
    }

    def build_event(day: Column, **deltas: Column) -> Column:
        delta_cols = (deltas.get(name, F.lit(0)).alias(name) for name in intervals)
        return F.struct(F.greatest(day, F.lit(start_date)).alias("day"), *delta_cols)

    # A zero-delta event ensures that every customer state has a row on the start date.
    events = [build_event(F.lit(start_date))]
    for name, (start, end) in intervals.items():
        entry_delta = F.when(
            start.isNotNull() & (end.isNull() | (end > start)), 1
        ).otherwise(0)
        exit_delta = F.when(end > start, -1).otherwise(0)
        events += [
            build_event(start, **{name: entry_delta}),
            build_event(end, **{name: exit_delta}),
        ]

    state_window = Window.partitionBy("customer_state").orderBy("day")
    return (
        join_dimension(
            orders.filter(F.isnotnull(PURCHASED_AT)), customers, "customer_id", "inner"
        )
        .select("customer_state", F.inline(F.array(*events)))
        .filter(F.col("day") <= F.lit(end_date))
        .groupBy("customer_state", "day")
        .agg(*(F.sum(name).alias(name) for name in intervals))
        .withColumns({name: F.sum(name).over(state_window) for name in intervals})
        .withColumn(
            "until",
            F.coalesce(
                F.date_sub(F.lead("day").over(state_window), 1), F.lit(end_date)
            ),
        )
        .withColumn("report_date", F.explode(F.sequence("day", "until")))
        .select("customer_state", "report_date", *intervals)
    )
