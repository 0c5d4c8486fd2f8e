"""Product category prediction from listing and parcel measurements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.sales import UNCATEGORIZED
from cartwheel.sources.schemas import PRODUCTS
from cartwheel.workspace import materialize

MEASURES = PRODUCTS.names[2:]
# Category profiles (about 200 bytes each) held by every task; more categories need extra passes.
CATEGORIES_PER_PASS = 10_000
# Variance floor that avoids division by zero when a measure is constant within categories.
_MIN_VARIANCE = 1e-4


def category_label() -> Column:
    """Return the product's category, or null if it is uncategorized."""
    return F.nullif("product_category_name", F.lit(UNCATEGORIZED))


def _safe_log(measure: str) -> Column:
    """Return the natural log of a measure, or null if it is missing, zero or negative."""
    return F.log(F.col(measure))


def train_categories(products: DataFrame, model_dir: str) -> None:
    """Save each category's product count and the mean and variance of each log measure."""
    profiles = (
        products.filter(category_label().isNotNull())
        .groupBy(category_label().alias("category"))
        .agg(
            F.count(F.lit(1)).alias("products"),
            *(
                F.struct(
                    F.count(_safe_log(name)).alias("known"),
                    F.avg(_safe_log(name)).alias("mean"),
                    F.var_pop(_safe_log(name)).alias("variance"),
                ).alias(name)
                for name in MEASURES
            ),
        )
    )
    profiles.write.parquet(f"{model_dir}/profiles")


def predict_categories(products: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_category`` using Gaussian naive Bayes; null if the model is empty.

    Missing measures are ignored. Each measure's variance is pooled across categories, because rare
    categories have too few products to estimate their own.
    """
    profiles = products.sparkSession.read.parquet(f"{model_dir}/profiles")

    def pool_stat(name: str, stat: str) -> Column:
        count = F.col(f"{name}.known")
        mean = F.try_divide(F.sum(F.col(f"{name}.{stat}") * count), F.sum(count))
        return F.zeroifnull(mean).alias(f"{stat}_{name}")

    stat_exprs = (
        pool_stat(name, stat) for name in MEASURES for stat in ("mean", "variance")
    )
    pooled = profiles.agg(F.count(F.lit(1)).alias("categories"), *stat_exprs).first()

    def compute_cost(profile: Column) -> Column:
        cost = -2 * F.log(profile["products"])
        for name in MEASURES:
            mean = F.coalesce(profile[name]["mean"], F.lit(pooled[f"mean_{name}"]))
            residual = _safe_log(name) - mean
            cost += F.zeroifnull(
                F.pow(residual, 2) / max(pooled[f"variance_{name}"], _MIN_VARIANCE)
            )
        return F.struct(cost.alias("cost"), profile["category"].alias("category"))

    num_passes = pooled.categories // CATEGORIES_PER_PASS + 1
    best = F.least("best", F.array_min(F.transform("candidates", compute_cost)))
    scored = products.withColumn(
        "best", F.lit(None).cast("struct<cost:double, category:string>")
    )
    for pass_idx in range(num_passes):
        if pass_idx:
            scored = materialize(scored, "best-categories")
        bucket = profiles.filter(F.pmod(F.xxhash64("category"), num_passes) == pass_idx)
        scored = scored.withColumn(
            "candidates", bucket.agg(F.collect_list(F.struct("*"))).scalar()
        )
        scored = scored.select(*products.columns, best.alias("best"))
    return scored.select(
        *products.columns, F.col("best.category").alias("predicted_category")
    )
