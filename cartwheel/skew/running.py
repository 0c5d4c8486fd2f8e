"""Skew-resistant row numbers, running totals and lag values for groups of any size.

A standard window function processes each group in a single task. `with_window_measures` instead
range-partitions the rows into evenly sized slices, splitting large groups. It evaluates the window
within each slice, then corrects groups that span slices using one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cartwheel.skew.joins import lookup
from cartwheel.workspace import materialize_with_metrics


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation decomposed into a slice-local result and a cross-slice correction."""

    inside: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: Column) -> WindowMeasure:
    """Return the group's running sum of a non-null value, including the current row."""
    return WindowMeasure(
        inside=lambda window: F.sum(value).over(_running_frame(window)),
        summary=F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_earlier(window)),
        combine=lambda local, correction: F.coalesce(local + correction, local),
    )


def running_min(value: Column) -> WindowMeasure:
    """Return the group's running minimum, including the current row."""
    return WindowMeasure(
        inside=lambda window: F.min(value).over(_running_frame(window)),
        summary=F.min(value),
        across=lambda summary, window: F.min(summary).over(_earlier(window)),
        combine=F.least,
    )


def group_sum(value: Column) -> WindowMeasure:
    """Return the sum over all rows in the group."""
    return WindowMeasure(
        inside=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        combine=lambda local, total: F.coalesce(total, local),
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Return a struct of ``columns`` from the group's previous row, or null for its first row."""
    row = F.struct(*columns)
    return WindowMeasure(
        inside=lambda window: F.lag(row).over(window),
        summary=F.max_by(row, "_position"),
        across=lambda summary, window: F.lag(summary).over(window),
        combine=F.coalesce,
    )


def row_number() -> WindowMeasure:
    """Return the 1-based row number within the group as a 64-bit integer."""
    return running_sum(F.lit(1))


def group_size() -> WindowMeasure:
    """Return the number of rows in the group."""
    return group_sum(F.lit(1))


def with_window_measures(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    /,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column per measure, partitioned by ``group_cols`` and ordered by ``order_cols``.

    If ``group_cols`` is empty, all rows form one group. ``order_cols`` should be unique within a
    group: tied rows stay in the same slice, in nondeterministic order.
    """
    # Range boundaries are sampled, so materialize the slices before anything depends on them.
    sliced_df, metrics = materialize_with_metrics(
        df.repartitionByRange(*group_cols, *order_cols)
        .sortWithinPartitions(*group_cols, *order_cols)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_position", F.monotonically_increasing_id()),
        "slices",
        last_slice=F.max("_slice"),
    )
    window = Window.partitionBy("_slice", *group_cols).orderBy("_position")
    exprs = {name: measure.inside(window) for name, measure in measures.items()}
    if metrics["last_slice"]:
        repartitioned_df = sliced_df.repartitionById(
            metrics["last_slice"] + 1, "_slice"
        )
        sliced_df = lookup(
            repartitioned_df,
            _compute_slice_corrections(sliced_df, group_cols, measures),
            ["_slice", *group_cols],
        )
        exprs = {
            name: measure.combine(exprs[name], F.col(f"_carried_{name}"))
            for name, measure in measures.items()
        }
    return sliced_df.select(
        *df.columns, *(expr.alias(name) for name, expr in exprs.items())
    )


def _compute_slice_corrections(
    sliced_df: DataFrame, group_cols: Sequence[str], measures: dict[str, WindowMeasure]
) -> DataFrame:
    """Compute per-slice corrections for groups that span multiple slices.

    Only the last group in a slice can continue into the next, so both broadcasts are bounded by two
    rows per slice, regardless of the number of rows or groups.
    """
    if group_cols:
        last_group = F.max_by(F.struct(*group_cols), "_position").alias("last_group")
        boundary_groups = (
            sliced_df.groupBy("_slice").agg(last_group).select("last_group.*")
        )
        sliced_df = lookup(
            sliced_df, F.broadcast(boundary_groups), group_cols, "left_semi"
        )
    summaries = sliced_df.groupBy("_slice", *group_cols).agg(
        *(measure.summary.alias(name) for name, measure in measures.items())
    )
    window = Window.partitionBy(*group_cols).orderBy("_slice")
    corrections = (
        measure.across(F.col(name), window).alias(f"_carried_{name}")
        for name, measure in measures.items()
    )
    return F.broadcast(summaries.select("_slice", *group_cols, *corrections))
