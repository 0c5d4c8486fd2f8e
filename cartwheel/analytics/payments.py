"""Payment method mix and allocation of payments to sellers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.dates import month_of
from cartwheel.functions.money import to_cents, safe_divide, sum_or_zero
from cartwheel.operators.orders import clean_orders, select_leading_columns
from cartwheel.operators.payments import PAYMENT_METHODS, paid_per_order
from cartwheel.operators.sales import Sales
from cartwheel.skew.joins import lookup
from cartwheel.skew.running import group_sum, with_window_measures, row_number
from cartwheel.sources.schemas import PURCHASED_AT
from cartwheel.workspace import materialize


def compute_monthly_payment_mix(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Summarize payment value by method, split payments and card installments by purchase month."""
    payment_type = F.col("payment_type")
    installments = F.col("payment_installments")
    method = F.when(payment_type.isin(*PAYMENT_METHODS), payment_type).otherwise(
        "other"
    )
    methods = (*PAYMENT_METHODS, "other")
    card_installments = F.when(
        (payment_type == "credit_card") & (installments >= 1), installments
    )
    order_payments = payments.groupBy("order_id").agg(
        *(
            F.sum(F.when(method == name, F.col("payment_value"))).alias(name)
            for name in methods
        ),
        (F.min(payment_type) != F.max(payment_type)).alias("is_split"),
        F.sum(card_installments).alias("installments"),
        F.count(card_installments).alias("card_payments"),
    )
    return (
        clean_orders(select_leading_columns(orders, PURCHASED_AT))
        .filter(F.isnotnull(PURCHASED_AT))
        .join(order_payments, "order_id")
        .groupBy(month_of(PURCHASED_AT).alias("purchase_month"))
        .agg(
            *(
                sum_or_zero(name).cast("double").alias(f"{name}_value")
                for name in methods
            ),
            F.count(F.lit(1)).alias("paid_orders"),
            F.count_if("is_split").alias("split_orders"),
            safe_divide(F.sum("installments"), F.sum("card_payments")).alias(
                "avg_card_installments"
            ),
        )
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def allocate_payments(sales: Sales, payments: DataFrame) -> DataFrame:
    """Allocate each order's payments to its sellers pro rata by amount due.

    Uses the largest remainder method: shares are rounded down to whole cents, and the remaining
    cents go to the largest remainders, with ties broken by lowest seller ID. An order's allocations
    therefore sum to exactly the amount paid.
    """
    amounts_due = sales.per_order("seller_id").select(
        "order_id", "seller_id", to_cents(F.col("revenue")).alias("due_cents")
    )
    amounts_due = materialize(amounts_due.filter(F.col("due_cents") > 0), "seller-dues")
    order_totals = (
        amounts_due.groupBy("order_id")
        .agg(F.sum("due_cents").alias("order_due"))
        .join(paid_per_order(payments).filter(F.col("paid") > 0), "order_id")
        .select("order_id", "order_due", to_cents(F.col("paid")).alias("paid_cents"))
    )
    # Cast to decimal because the product of two amounts in cents can overflow 64 bits.
    numerator = F.col("paid_cents").cast("decimal(19,0)") * F.col("due_cents").cast(
        "decimal(18,0)"
    )
    shares = lookup(amounts_due, order_totals, "order_id", "inner").withColumns(
        {
            "whole_cents": _integer_divide(numerator, F.col("order_due")),
            "remainder": (numerator % F.col("order_due")).cast("bigint"),
        }
    )
    ranked = with_window_measures(
        shares,
        ["order_id"],
        [F.desc("remainder"), F.asc_nulls_last("seller_id")],
        turn=row_number(),
        handed_out=group_sum(F.col("whole_cents")),
    )
    extra_cent = (F.col("turn") <= F.col("paid_cents") - F.col("handed_out")).cast(
        "int"
    )
    allocated_cents = (F.col("whole_cents") + extra_cent).alias("allocated_cents")
    return ranked.select(
        "order_id", "seller_id", "due_cents", "paid_cents", allocated_cents
    )
