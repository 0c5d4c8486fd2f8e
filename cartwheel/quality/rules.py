"""Declarative data quality rules, with violation reports and a quality gate for publishing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.money import safe_divide
from cartwheel.sources.raw import Source
from cartwheel.sources.tables import Table
from cartwheel.sources.warehouse import Warehouse
from cartwheel.workspace import materialize

# All valid order statuses.
ORDER_STATUSES = (
    "created",
    "approved",
    "processing",
    "invoiced",
    "shipped",
    "delivered",
    "canceled",
    "unavailable",
)


@dataclass(frozen=True)
class ConditionRule:
    """Require a SQL condition to be true for every row. A null result counts as a violation."""

    name: str
    condition: str

    def violations(self) -> Column:
        return F.count(F.lit(1)) - F.count_if(F.expr(self.condition))


@dataclass(frozen=True)
class UniqueRule:
    """Require the columns to form a unique key. Rows with a null key column are ignored."""

    name: str
    columns: tuple[str, ...]

    def violations(self) -> Column:
        all_not_null = reduce(Column.__and__, map(F.isnotnull, self.columns))
        return F.count_if(all_not_null) - F.count_distinct(*self.columns)


Rule = ConditionRule | UniqueRule

ORDER_ID_PRESENT = ConditionRule("order_id_null", "order_id IS NOT NULL")
PAYMENT_NOT_NEGATIVE = ConditionRule(
    "payment_value_negative", "payment_value IS NULL OR payment_value >= 0"
)

RAW_RULES: dict[str, list[Rule]] = {
    "orders": [
        ORDER_ID_PRESENT,
        ConditionRule("customer_id_null", "customer_id IS NOT NULL"),
        UniqueRule("order_id_repeated", ("order_id",)),
        ConditionRule("status_unknown", f"order_status IN {ORDER_STATUSES}"),
    ],
    "order_items": [
        ConditionRule("item_amount_invalid", "price >= 0 AND freight_value >= 0"),
        UniqueRule("item_key_repeated", ("order_id", "order_item_id")),
    ],
    "payments": [PAYMENT_NOT_NEGATIVE],
    "reviews": [
        ConditionRule("score_invalid", "review_score BETWEEN 1 AND 5"),
        UniqueRule("review_repeated", ("order_id",)),
    ],
    "products": [ConditionRule("category_null", "product_category_name IS NOT NULL")],
}

# Rules that block publishing, each applied when its key column is present. The conditions never
# evaluate to null and compare plain columns, so Parquet statistics can rule out violations.
HARD_RULES = {"order_id": ORDER_ID_PRESENT, "payment_value": PAYMENT_NOT_NEGATIVE}


def check_rules(table_name: str, df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its violation count, using a single table scan."""
    row_count = F.count(F.lit(1))
    results = (
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(table_name).alias("table_name"),
            row_count.alias("rows_checked"),
            rule.violations().alias("violations"),
        )
        for rule in rules
    )
    return (
        df.agg(F.array(*results).alias("results"))
        .select(F.inline("results"))
        .withColumn(
            "violation_rate", safe_divide(F.col("violations"), F.col("rows_checked"))
        )
        .withColumn("passed", F.col("violations") == 0)
    )


def check_raw_layer(source: Source) -> DataFrame:
    """Evaluate every rule in `RAW_RULES` and return the combined results."""
    results = (
        check_rules(f"raw_{name}", source(name), rules)
        for name, rules in RAW_RULES.items()
    )
    return reduce(DataFrame.unionByName, results)


def store_rule_report(warehouse: Warehouse, source: Source) -> DataFrame:
    """Overwrite ``quality/rule_report`` with the result of `check_raw_layer` and return it."""
    table = warehouse.table("quality", "rule_report")
    table.replace(check_raw_layer(source))
    return table.read()


@dataclass(frozen=True)
class GateResult:
    """Result of a quality gate check.

    ``violations`` counts rows that fail any hard rule; ``broken_rules`` holds the count per rule.
    """

    rows_checked: int
    violations: int
    broken_rules: Mapping[str, int]

    def __str__(self) -> str:
        return ", ".join(
            f"{name} ({count} rows)" for name, count in self.broken_rules.items()
        )


class PublishBlockedError(ValueError):
    """Raised when a table cannot be published because rows violate a hard rule."""

    def __init__(self, table: Table, result: GateResult):
        super().__init__(f"{table.path} was not published; broken rules: {result}")
        self.result = result


def check_gate(df: DataFrame, row_count: int | None = None) -> GateResult:
    """Evaluate the hard rules that apply to the columns of ``df``.

    If ``row_count`` is given, only violating rows are queried. Predicate pushdown then lets a
    Parquet scan skip row groups and pages whose statistics rule out violations.
    """
    rules = [rule for column, rule in HARD_RULES.items() if column in df.columns]
    combined_rule = ConditionRule(
        "any", " AND ".join(["true", *(f"({rule.condition})" for rule in rules)])
    )
    counts = (rule.violations() for rule in (combined_rule, *rules))
    if row_count is not None:
        df = df.filter(f"NOT ({combined_rule.condition})")
    rows_checked, violations, *rule_counts = df.agg(F.count(F.lit(1)), *counts).first()
    broken_rules = {
        rule.name: count for rule, count in zip(rules, rule_counts) if count
    }
    return GateResult(
        rows_checked if row_count is None else row_count, violations, broken_rules
    )


def publish(table: Table, df: DataFrame) -> int:
    """Overwrite the table if ``df`` passes all hard rules, else raise `PublishBlockedError`.

    The data is materialized once and validated before the write, so a blocked publish leaves the
    previous version intact. Returns the number of rows published.
    """
    df = materialize(df, "offered")
    result = check_gate(df)
    if result.violations:
        raise PublishBlockedError(table, result)
    return table.replace(df)
