"""Money expressions. Amounts are summed as decimals and cast to double only for reporting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_REVENUE = "price + freight_value"


def line_revenue() -> Column:
    """Return the revenue for one unit: price plus freight, or null if either is null."""
    return F.expr(LINE_REVENUE)


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is null or 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def to_cents(amount: Column) -> Column:
    """Convert an amount with two decimal places to integer cents."""
    return (amount * 100).cast("bigint")
