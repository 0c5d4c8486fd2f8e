"""Export and report the gold summaries for consumers outside the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.report import compute_headline_metrics
from cartwheel.plans.layers import LAYER_TABLES
from cartwheel.sources.csv_files import export_csv, read_export
from cartwheel.sources.schemas import PUBLISHED
from cartwheel.sources.warehouse import Warehouse
from cartwheel.workspace import run_concurrently

# Maps each summary's entity and location columns to common column names.
_COMMON_NAMES = {
    "order_id": "entity",
    "customer_id": "entity",
    "customer_city": "city",
    "customer_state": "state",
    "product_category_name": "entity",
    "seller_id": "entity",
    "seller_city": "city",
    "seller_state": "state",
}

log = logging.getLogger(__name__)


def export_name(table: str) -> str:
    """Return the export file name that consumers expect for a summary."""
    return f"gold_{table}_export.csv"


def export_summaries(
    warehouse: Warehouse, output_dir: str, single_file: bool = True
) -> dict[str, str]:
    """Export each summary as CSV to ``output_dir``, overwriting old exports, and return the paths."""

    def export_table(name: str) -> str:
        path = f"{output_dir}/{export_name(name)}"
        export_csv(warehouse.gold(name).read(), path, single_file)
        log.info("Exported gold/%s to %s", name, path)
        return path

    return run_concurrently(warehouse.spark, export_table, LAYER_TABLES["gold"])


def union_summaries(summaries: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union summaries under common column names, with each summary's name in ``label_column``."""
    labeled_dfs = (
        df.withColumnsRenamed(_COMMON_NAMES).select(
            F.lit(name).alias(label_column), "*"
        )
        for name, df in summaries.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )


def read_exports(warehouse: Warehouse, paths: Mapping[str, str]) -> DataFrame:
    """Read all exports as a consumer would and union them."""
    exports = {
        export_name(name): read_export(warehouse.spark, path, PUBLISHED[name])
        for name, path in paths.items()
    }
    return union_summaries(exports, "export_name")


def report_headlines(warehouse: Warehouse) -> DataFrame:
    """Run `compute_headline_metrics` on the gold summaries."""
    return compute_headline_metrics(
        customers=warehouse.gold("customer_summary").read(),
        categories=warehouse.gold("product_summary").read(),
        sellers=warehouse.gold("seller_summary").read(),
    )
