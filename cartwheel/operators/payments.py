"""Aggregate payments to one row per order to avoid join fan-out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.skew.sieve import split_by_hot_keys

# Payment types supported by the marketplace. The data also contains other spellings.
PAYMENT_METHODS = ("credit_card", "bank_slip", "debit_card", "voucher")


def _totals() -> list[Column]:
    return [
        F.sum("payment_value").alias("paid"),
        F.count("payment_sequential").alias("payment_count"),
    ]


def paid_per_order(payments: DataFrame) -> DataFrame:
    """Return the exact amount ``paid`` and the ``payment_count`` for each order.

    The count includes only payments with a non-null ``payment_sequential``.
    """
    return payments.groupBy("order_id").agg(*_totals())


def summarize_payments(payments: DataFrame) -> DataFrame:
    """Return the total paid, payment count and sorted list of payment types for each order.

    Payments are pre-aggregated by type, and the list is expanded only in the final row. An order
    with many payments therefore shuffles a few counts instead of all its rows.
    """
    return summarize_methods(totals_per_method(payments))


def summarize_payments_in_place(payments: DataFrame) -> DataFrame:
    """Return the same rows as `summarize_payments`, without shuffling single-payment orders."""
    multi_payments, single_payments = split_by_hot_keys(
        payments, "order_id", more_than=1
    )
    single_payment_summary = single_payments.select(
        "order_id",
        F.col("payment_value").cast("double").alias("total_payment_value"),
        F.isnotnull("payment_sequential").cast("bigint").alias("payment_count"),
        F.array_compact(F.array("payment_type")).alias("payment_types"),
    )
    return summarize_payments(multi_payments).unionByName(single_payment_summary)


def totals_per_method(payments: DataFrame) -> DataFrame:
    """Return the `paid_per_order` measures and a ``uses`` count per order and payment type."""
    return payments.groupBy("order_id", "payment_type").agg(
        *_totals(), F.count("payment_type").cast("int").alias("uses")
    )


def summarize_methods(method_totals: DataFrame) -> DataFrame:
    """Roll up the output of `totals_per_method` into the `summarize_payments` result."""
    type_arrays = F.transform(
        F.sort_array(F.collect_list(F.struct("payment_type", "uses"))),
        lambda method: F.array_repeat(method["payment_type"], method["uses"]),
    )
    return method_totals.groupBy("order_id").agg(
        F.sum("paid").cast("double").alias("total_payment_value"),
        F.sum("payment_count").alias("payment_count"),
        F.flatten(type_arrays).alias("payment_types"),
    )
