"""Weekly demand forecasting by category."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.dates import day_of
from cartwheel.operators.sales import Sales
from cartwheel.sources.schemas import PURCHASED_AT
from cartwheel.workspace import materialize

# Half-lives of the exponential decay weights used to estimate the marketplace's growth, its
# current level, and each category's share.
GROWTH_HALF_LIFE_WEEKS = 52
LEVEL_HALF_LIFE_WEEKS = 6
SHARE_HALF_LIFE_WEEKS = 12


def _weighted_median(values: np.ndarray, weeks: np.ndarray, half_life: int) -> float:
    order = np.argsort(values)
    cum_weights = np.cumsum(2 ** ((weeks[order] - weeks.max()) / half_life))
    return float(values[order][np.searchsorted(cum_weights, cum_weights[-1] / 2)])


def _fit_trend(totals: list[tuple[int, int]]) -> tuple[float, float]:
    """Fit week-0 level and weekly growth on weeks with sales, using medians to resist outliers.

    Slopes follow Theil's method, pairing each week in the first half with one in the second half.
    """
    if not totals:
        return 0.0, 0.0
    (weeks, units), half = np.array(sorted(totals), float).T, len(totals) // 2
    growth = 0.0
    if half:
        slopes = (units[half:] - units[:-half]) / (weeks[half:] - weeks[:-half])
        growth = _weighted_median(slopes, weeks[half:], GROWTH_HALF_LIFE_WEEKS)
    return (
        _weighted_median(units - growth * weeks, weeks, LEVEL_HALF_LIFE_WEEKS),
        growth,
    )


def forecast_demand(sales: Sales, first_week: date, num_weeks: int = 8) -> DataFrame:
    """Return forecast and actual units per category for ``num_weeks`` weeks from ``first_week``.

    Individual categories are too noisy to fit separate trends, so the marketplace trend is
    extrapolated and allocated by each category's recent share. The fit uses only earlier sales.
    """
    week = F.floor(F.datediff(day_of(PURCHASED_AT), F.lit(first_week)) / 7).cast("int")
    weekly_units = materialize(
        sales.per_order("category", PURCHASED_AT)
        .filter(week < num_weeks)
        .groupBy("category", week.alias("week"))
        .agg(F.sum("line_count").alias("units")),
        "weekly-units",
    )
    history = weekly_units.filter(F.col("week") < 0)
    # Safe to collect: there is only one row per calendar week.
    level, growth = _fit_trend(history.groupBy("week").sum("units").collect())

    weight = F.sum(F.col("units") * F.pow(2.0, F.col("week") / SHARE_HALF_LIFE_WEEKS))
    share = F.zeroifnull(F.try_divide("weight", history.agg(weight).scalar()))
    total_forecast = F.greatest(level + growth * F.col("week"), F.lit(0.0))
    return (
        history.groupBy("category")
        .agg(weight.alias("weight"))
        .withColumn("week", F.explode(F.lit(list(range(num_weeks)))))
        .join(weekly_units, ["category", "week"], "left")
        .select(
            "category",
            F.date_add(F.lit(first_week), F.col("week") * 7).alias("week_start"),
            F.zeroifnull("units").alias("actual_units"),
            (share * total_forecast).alias("forecast_units"),
        )
    )
