"""Tests for the bronze/silver/gold refresh, failure handling, exports and compaction."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.queries import orders_consolidated
from cartwheel.plans import queries
from cartwheel.plans.compaction import (
    compact_lines,
    read_purchases,
    totals_by_month_and_state,
)
from cartwheel.plans.layers import (
    LAYER_TABLES,
    csv_source,
    refresh_bronze,
    refresh_gold,
)
from cartwheel.plans.refresh import FAILED, SUCCESS, RefreshError, refresh_all
from cartwheel.sources.csv_files import write_csv
from cartwheel.sources.raw import RawTables
from cartwheel.sources.schemas import (
    LOAD_TIME,
    PUBLISHED,
    PURCHASED_AT,
    SOURCES,
    SchemaMismatchError,
)
from cartwheel.statements import load_statement
from cartwheel.workspace import materialize
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_tuples,
)

SQL_NAME_BY_QUERY = {
    "silver_refresh": "silver_totals",
    "gold_refresh": "gold_totals",
    "table_counts": "warehouse_totals",
    "gold_csv_export": "exported_records",
    "executive_summary": "executive_summary",
}


@pytest.mark.parametrize("name", SQL_NAME_BY_QUERY)
def test_query_matches_reference_sql(name, assert_query_matches, side_by_side):
    def check(name):
        assert_query_matches(
            getattr(queries, name), load_statement(SQL_NAME_BY_QUERY[name])
        )

    side_by_side(check)


def test_bronze_refresh_loads_csv_rows_unchanged(spark, warehouse, odd_dir, tmp_path):
    raw = RawTables(spark, odd_dir)
    for name in SOURCES:
        write_csv(raw.source(name), f"{tmp_path}/{name}.csv")
    for _ in range(2):
        row_counts = refresh_bronze(warehouse, csv_source(spark, str(tmp_path)))
    for name in SOURCES:
        bronze_df = warehouse.bronze(name).read()
        expected = collect_sorted_tuples(raw.source(name).replace("", None))
        assert_rows_equal(bronze_df.drop(LOAD_TIME), expected)
        assert row_counts[name] == len(expected)
        assert bronze_df.select(LOAD_TIME).dropna().distinct().count() == 1


def test_failed_refresh_is_recorded_and_rerun_recovers(spark, warehouse, odd_dir):
    raw = RawTables(spark, odd_dir)

    def read_source_without_reviews(name):
        if name == "reviews":
            raise FileNotFoundError("reviews.csv")
        return raw.source(name)

    result = refresh_all(warehouse, read_source_without_reviews)
    assert [stage.status for stage in result.stages.values()] == [
        FAILED,
        SUCCESS,
        FAILED,
    ]
    assert not any(warehouse.gold(name).exists() for name in LAYER_TABLES["gold"])
    with pytest.raises(RefreshError, match="reviews.csv"):
        result.raise_if_failed()
    (run_log_path,) = Path(warehouse.root, "runs").glob("*.json")
    assert (
        "reviews.csv"
        in json.loads(run_log_path.read_text())["stages"]["bronze"]["error"]
    )

    assert refresh_all(warehouse, raw.source).succeeded
    for layer in ("silver", "gold"):
        for name in LAYER_TABLES[layer]:
            assert_matches_sql(
                warehouse.table(layer, name).read(), load_statement(name), odd_dir
            )


def test_only_customer_summary_allows_schema_change(spark, warehouse, odd_dir):
    refresh_bronze(warehouse, RawTables(spark, odd_dir).source, ["reviews"])
    warehouse.silver("orders_consolidated").replace(orders_consolidated(spark, odd_dir))
    for name in ("customer_summary", "seller_summary"):
        warehouse.gold(name).replace(spark.range(1))
    with pytest.raises(SchemaMismatchError, match="seller_summary"):
        refresh_gold(warehouse)
    assert (
        warehouse.gold("customer_summary").read().columns
        == PUBLISHED["customer_summary"].names
    )
    assert warehouse.gold("seller_summary").read().columns == ["id"]


def test_compaction_preserves_rows_and_enables_data_skipping(spark, warehouse, odd_dir):
    table = warehouse.silver("orders_consolidated")
    table.replace(orders_consolidated(spark, odd_dir).repartition(40))
    uncompacted_df = materialize(table.read(), "scattered")
    initial_file_count = len(table.read().inputFiles())
    assert compact_lines(table) == uncompacted_df.count()
    assert_rows_equal(table.read(), collect_sorted_tuples(uncompacted_df))
    totals_df = totals_by_month_and_state(table.read())
    assert_rows_equal(
        totals_df, collect_sorted_tuples(totals_by_month_and_state(uncompacted_df))
    )
    assert len(table.read().inputFiles()) < initial_file_count / 2

    march_df = read_purchases(table, date(2023, 3, 12), date(2023, 3, 20), ["QR", "XE"])
    in_date_range = (
        F.col(PURCHASED_AT).cast("date").between(date(2023, 3, 12), date(2023, 3, 19))
    )
    expected = collect_sorted_tuples(
        uncompacted_df.filter(in_date_range & F.col("customer_state").isin("QR", "XE"))
    )
    assert expected
    assert_rows_equal(march_df, expected)
    assert "GreaterThanOrEqual(_purchase_month,2023-03-01)" in get_physical_plan(
        march_df
    )
    assert "In(customer_state" in get_physical_plan(march_df)


def test_empty_table_can_be_compacted_and_filtered(spark, warehouse, empty_dir):
    table = warehouse.silver("orders_consolidated")
    table.replace(orders_consolidated(spark, empty_dir))
    assert compact_lines(table) == 0
    assert_rows_equal(read_purchases(table, date(2023, 3, 12), date(2023, 3, 20)), [])
