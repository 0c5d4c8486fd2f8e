"""Exact quantiles computed without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.money import safe_divide
from cartwheel.skew.running import group_sum, with_window_measures, running_sum


def cumulative_distribution(
    df: DataFrame, group_cols: Sequence[str], value_col: str, /, **measures: Column
) -> DataFrame:
    """Return cumulative counts for each group and distinct non-null value of ``value_col``.

    ``occurrences`` counts the rows with that value, ``at_or_below`` is the running count within the
    group, and ``population`` is the group total. ``measures`` are additional aggregates per group
    and value. The result is the input to `mean`, `percentile` and `median`.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
    )
    occurrences = F.col("occurrences")
    return with_window_measures(
        value_counts,
        group_cols,
        [value_col],
        at_or_below=running_sum(occurrences),
        population=group_sum(occurrences),
    )


def mean(value_col: str) -> Column:
    """Return the frequency-weighted mean of a `cumulative_distribution`."""
    return safe_divide(
        F.sum(F.col(value_col) * F.col("occurrences")), F.sum("occurrences")
    )


def _min_value_where(
    value_col: str, predicate: Callable[[Column, Column], Column]
) -> Column:
    return F.min(
        F.when(predicate(F.col("at_or_below"), F.col("population")), F.col(value_col))
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return the nearest-rank percentile of a `cumulative_distribution`.

    This is the smallest value with at least ``percent`` percent of rows at or below it.
    """
    return _min_value_where(
        value_col, lambda cum_count, total: cum_count * 100 >= total * percent
    )


def median(value_col: str) -> Column:
    """Return the median of a `cumulative_distribution`.

    For an even row count, this is the mean of the two middle values.
    """
    upper_median = _min_value_where(
        value_col, lambda cum_count, total: cum_count * 2 > total
    )
    return (percentile(value_col, 50) + upper_median) / 2
