"""Linear regression of freight cost on weight, volume and interstate shipping."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.sales import Sales

_LANE_COLUMNS = ("seller_state", "customer_state")
_PARCEL_COLUMNS = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
_FACTORS = ("per_kg", "per_litre", "interstate")
# Below this correlation matrix determinant, the predictors are collinear and the fit is not unique.
_COLLINEARITY_THRESHOLD = 1e-11


def _covariance_name(first: str, second: str) -> str:
    return "_with_".join(sorted((first, second)))


def _determinant(columns: Sequence[str]) -> Column:
    """Return the determinant of the 3x3 covariance matrix between `_FACTORS` and ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [F.col(_covariance_name(row, column)) for column in columns] for row in _FACTORS
    )
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def fit_freight(sales: Sales, min_products: int = 5) -> DataFrame:
    """Fit an ordinary least squares model for each category that has a unique solution.

    A single aggregation computes each category's means and covariances, and Cramer's rule solves
    for the coefficients, so the largest category's order lines are never collected in one task.
    """
    category_col = "product_category_name"
    grams, length, height, width = (
        F.col(name).cast("double") for name in _PARCEL_COLUMNS
    )
    variables = {
        "per_kg": grams / 1_000,
        "per_litre": length * height * width / 1_000,
        "interstate": (F.col("seller_state") != F.col("customer_state")).cast("double"),
        "freight": F.col("freight_value").cast("double"),
    }
    moments = (
        sales.lines(
            category_col,
            "product_id",
            *_LANE_COLUMNS,
            "freight_value",
            *_PARCEL_COLUMNS,
        )
        .dropna()
        .filter(F.least("freight_value", *_PARCEL_COLUMNS) > 0)
        .withColumns(variables)
        .groupBy(category_col)
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct("product_id").alias("products"),
            F.least(*(F.max(name) > F.min(name) for name in _FACTORS)).alias(
                "all_vary"
            ),
            *(F.avg(name).alias(f"mean_{name}") for name in variables),
            *(
                F.covar_pop(*pair).alias(_covariance_name(*pair))
                for pair in combinations_with_replacement(variables, 2)
            ),
        )
    )
    weight_var, volume_var, interstate_var = (
        F.col(_covariance_name(name, name)) for name in _FACTORS
    )
    is_full_rank = (
        _determinant(_FACTORS)
        > _COLLINEARITY_THRESHOLD * weight_var * volume_var * interstate_var
    )
    slopes = {
        name: F.try_divide(
            _determinant(["freight" if other == name else other for other in _FACTORS]),
            _determinant(_FACTORS),
        )
        for name in _FACTORS
    }
    mean_contribution = sum(F.col(name) * F.col(f"mean_{name}") for name in _FACTORS)
    intercept = F.col("mean_freight") - mean_contribution
    explained_var = sum(
        F.col(name) * F.col(_covariance_name(name, "freight")) for name in _FACTORS
    )
    residual_var = F.greatest(
        F.col(_covariance_name("freight", "freight")) - explained_var, F.lit(0.0)
    )
    return (
        moments.filter(
            (F.col("products") >= min_products) & F.col("all_vary") & is_full_rank
        )
        .withColumns(slopes)
        .select(
            category_col,
            "line_count",
            intercept.alias("intercept"),
            *_FACTORS,
            F.sqrt(residual_var).alias("rmse"),
        )
    )
