"""Anomaly scoring to prioritize orders for fraud review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.dates import SECONDS_PER_HOUR, seconds_between
from cartwheel.functions.money import safe_divide
from cartwheel.operators.sales import Sales
from cartwheel.skew.running import with_window_measures, row_number
from cartwheel.sources.schemas import APPROVED_AT, PURCHASED_AT
from cartwheel.workspace import materialize

SIGNALS = (
    "order_value",
    "line_count",
    "value_per_line",
    "freight_percent",
    "unpaid_percent",
    "payment_count",
    "installments",
    "approval_hours",
)


def _compute_signals(sales: Sales, payments: DataFrame) -> DataFrame:
    payment_summary = payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("paid"),
        F.count(F.lit(1)).alias("payment_count"),
        F.max("payment_installments").alias("installments"),
    )
    revenue = F.col("revenue")
    approval_seconds = seconds_between(F.col(PURCHASED_AT), F.col(APPROVED_AT))
    return (
        sales.per_order(
            "customer_unique_id", PURCHASED_AT, APPROVED_AT, attach=[payment_summary]
        )
        .withColumns(
            {
                "order_value": revenue.cast("double"),
                "value_per_line": safe_divide(revenue, F.col("line_count")),
                "freight_percent": 100 * safe_divide(F.col("freight_total"), revenue),
                "unpaid_percent": 100
                * safe_divide(revenue - F.zeroifnull("paid"), revenue),
                "payment_count": F.zeroifnull("payment_count"),
                "approval_hours": safe_divide(
                    approval_seconds, F.lit(SECONDS_PER_HOUR)
                ),
            }
        )
        .select("order_id", "customer_unique_id", *SIGNALS)
    )


def _bin(signal: str) -> Column:
    """Bin in steps of 0.2 near zero and about 20% beyond, so a few hundred bins cover any value."""
    return F.rint(5 * F.asinh(signal)).cast("int")


def score_anomalies(sales: Sales, payments: DataFrame) -> DataFrame:
    """Score each order by the empirical tail probabilities of its `SIGNALS`.

    A signal's surprisal is the negative log of the fraction of orders at least as extreme in the
    same direction (Li et al., ECOD, 2022). ``anomaly_score`` sums the surprisals, so several mild
    outliers count as much as one extreme outlier; ratio signals detect unusual combinations of
    typical amounts. ``main_reason`` is the signal with the highest surprisal, and
    ``queue_position`` ranks the orders for review. The method is nonparametric and unsupervised.
    """
    orders = materialize(_compute_signals(sales, payments), "order-signals")
    bins = orders.select(*(_bin(name).alias(name) for name in SIGNALS))
    histogram = (
        bins.unpivot([], SIGNALS, "signal", "bin")
        .dropna()
        .groupBy("signal", "bin")
        .count()
    )
    window = Window.partitionBy("signal")
    count = F.sum("count")
    tail_count = F.least(
        count.over(window.orderBy("bin")), count.over(window.orderBy(F.desc("bin")))
    )
    bin_scores = materialize(
        histogram.withColumn("surprise", F.log(count.over(window) / tail_count)),
        "tails",
    )

    def lookup_surprisal(name: str) -> Column:
        by_bin = F.map_from_entries(F.collect_list(F.struct("bin", "surprise")))
        surprisal_map = bin_scores.filter(F.col("signal") == name).agg(by_bin).scalar()
        return F.zeroifnull(F.try_element_at(surprisal_map, _bin(name)))

    surprisals = {f"{name}_surprise": lookup_surprisal(name) for name in SIGNALS}
    reasons = (
        F.struct(F.col(column).alias("surprise"), F.lit(name).alias("signal"))
        for column, name in zip(surprisals, SIGNALS)
    )
    scored = orders.withColumns(surprisals).select(
        *orders.columns,
        sum(map(F.col, surprisals)).alias("anomaly_score"),
        F.greatest(*reasons)["signal"].alias("main_reason"),
    )
    return with_window_measures(
        scored, [], [F.desc("anomaly_score"), "order_id"], queue_position=row_number()
    )
