"""Tests that layers match a full rebuild after malformed input, incremental loads or erasure."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartwheel.incremental.layers import IncrementalLayers
from cartwheel.incremental.queries import incremental_refresh
from cartwheel.plans.erasure import erase_inactive_buyers
from cartwheel.plans.layers import LAYER_TABLES
from cartwheel.plans.queries import buyer_erasure, refresh_with_quarantine
from cartwheel.plans.refresh import refresh_all
from cartwheel.sources.schemas import (
    DELIVERED_SOURCES,
    INT,
    LANDING_FILES,
    MONEY,
    SOURCES,
    TIME,
)
from cartwheel.sources.warehouse import Warehouse
from cartwheel.statements import load_statement
from tests.crashes import CrashingWarehouse
from tests.odd_data import write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    run_sql,
    select,
    make_source,
    collect_sorted_tuples,
)
from tests.test_landing import as_time, query_landing_files, classify_records, spelled
from tests.traffic import make_synthetic_source, count_scanned_rows

PARSERS_BY_TYPE = {
    INT: spelled(r"\d{1,9}", int),
    MONEY: spelled(r"-?\d{1,10}(\.\d\d?)?", Decimal),
    TIME: as_time,
}
TOTALS_SQL = "SELECT layer, table_name, row_count, total_amount FROM warehouse_totals"


def read_raw_rows(data_dir: str, *names: str) -> dict[str, list[tuple]]:
    return {
        name: run_sql(f"FROM raw_{name}", data_dir)[1] if name in names else []
        for name in SOURCES
    }


def land(files: list[tuple], tables: dict[str, list[tuple]]) -> Counter:
    """Append valid records to ``tables``, deduplicate customers, and return verdict counts.

    Deduplication keeps each customer's first row in ascending order, nulls last.
    """
    verdict_counts = Counter()
    for _, source, text in files:
        for verdict, header, fields in (
            classify_records(text) if source in DELIVERED_SOURCES else []
        ):
            if verdict == "ok":
                schema = SOURCES[source]
                raw_values = [
                    fields[header.index(n)] if n in header else "" for n in schema.names
                ]
                row = [
                    PARSERS_BY_TYPE.get(c.dataType, str)(t) if t else None
                    for c, t in zip(schema, raw_values)
                ]
                if any(text and value is None for text, value in zip(raw_values, row)):
                    verdict = "bad_value"
                else:
                    tables[source].append(tuple(row))
            verdict_counts[source, verdict] += 1
    sorted_customers = sorted(
        tables["customers"], key=lambda row: [(value is None, value) for value in row]
    )
    verdict_counts["surplus customers"] = len(sorted_customers) - len(
        {row[0] for row in sorted_customers}
    )
    tables["customers"] = list(
        {row[0]: row for row in reversed(sorted_customers)}.values()
    )
    return verdict_counts


@pytest.fixture
def extracts(tmp_path_factory):
    """Return a function that writes source tables to a fresh extract directory."""
    extract_dirs = [tmp_path_factory.mktemp("extracts") for _ in range(8)]
    return lambda tables: write_tables(
        extract_dirs.pop(), {f"raw_{n}": rows for n, rows in tables.items()}
    )


def test_refresh_quarantines_invalid_records_and_loads_valid_ones(
    spark, on_all_data, extracts
):
    def check(data_dir):
        tables = read_raw_rows(data_dir, "products", "sellers")
        verdict_counts = land(query_landing_files(data_dir), tables)
        expected = [
            (
                layer,
                name,
                row_count + (name == "customers") * verdict_counts["surplus customers"],
                amount,
            )
            + tuple(
                verdict_counts[name, reason]
                for reason in ("broken_file", "field_count", "bad_value")
            )
            for layer, name, row_count, amount in select(
                TOTALS_SQL, extracts(tables), "warehouse_totals"
            )
        ]
        assert_rows_equal(refresh_with_quarantine(spark, data_dir), expected)

    on_all_data(check)


def test_incremental_summaries_match_full_rebuild(spark, on_all_data, extracts):
    sql = """
        SELECT 'customer_summary', *, NULL, NULL FROM customer_summary
        UNION ALL SELECT 'product_summary', product_category_name, NULL, NULL, total_orders,
            total_revenue, NULL, NULL, total_units_sold, avg_freight_value FROM product_summary
        UNION ALL SELECT 'seller_summary', * EXCLUDE avg_review_score, NULL, avg_review_score,
            NULL, NULL FROM seller_summary
        UNION ALL SELECT 'payments_summary', order_id, NULL, NULL, payment_count,
            total_payment_value, NULL, NULL, NULL, NULL FROM payments_summary
    """

    def check(data_dir):
        tables = read_raw_rows(data_dir, *SOURCES)
        land(query_landing_files(data_dir), tables)
        expected = select(
            sql, extracts(tables), "payments_summary", *LAYER_TABLES["gold"]
        )
        assert_rows_equal(incremental_refresh(spark, data_dir), expected)

    on_all_data(check)


def test_late_arriving_records_are_joined_despite_crashes(spark, extracts):
    # Synthetic files. The customer arrives after the order, then again with a city that sorts first.
    deliveries = [
        {
            "orders": "order_id,customer_id,order_status\no1,c1,shipped",
            "order_items": "order_id,order_item_id,price,freight_value\no1,1,9,1\no1,1,9,1",
            "reviews": "order_id,review_score\no1,5\no1,2",
        },
        {"customers": "customer_id,customer_unique_id,customer_city\nc1,b1,zeta"},
        {"customers": "customer_id,customer_unique_id,customer_city\nc1,b1,alfa"},
    ]
    warehouse = CrashingWarehouse.scratch(spark)
    tables = {name: [] for name in SOURCES}
    layers = IncrementalLayers(warehouse)
    layers.load(make_source(spark))
    for i, delivery in enumerate(deliveries):
        rows = [
            {"source_name": name, "csv_text": text} for name, text in delivery.items()
        ]
        files_df, batch_id = make_df(spark, LANDING_FILES, *rows), str(i)
        if delivery is deliveries[-1]:
            warehouse.crash_after_every_write(lambda: layers.apply(files_df, batch_id))
        layers.apply(files_df, batch_id)
        land([(None, *file) for file in delivery.items()], tables)
        rebuild_dir = extracts(tables)
        for layer in ("silver", "gold"):
            for name in LAYER_TABLES[layer]:
                assert_matches_sql(
                    warehouse.table(layer, name).read(),
                    load_statement(name),
                    rebuild_dir,
                )
    assert collect_sorted_tuples(
        warehouse.gold("customer_summary").read(), "customer_city"
    ) == [("alfa",)]


def test_incremental_load_avoids_redundant_table_scans(spark, tmp_path):
    order_count = 20_000
    warehouse = Warehouse(spark, str(tmp_path), buckets=1)
    source = make_synthetic_source(spark, order_count)
    layers = IncrementalLayers(warehouse)
    layers.load(source)
    # Synthetic files that resend the IDs from the first row of each source.
    rows = []
    for name in DELIVERED_SOURCES:
        ids = {
            k: v
            for k, v in source(name).first().asDict().items()
            if k.endswith("_id") and v
        }
        rows.append(
            {
                "source_name": name,
                "csv_text": f"{','.join(ids)}\n{','.join(ids.values())}",
            }
        )
    files_df = make_df(spark, LANDING_FILES, *rows)
    # Allow one scan per raw table, plus the reads to look up and copy rows in updated tables.
    assert (
        count_scanned_rows(spark, lambda: layers.apply(files_df, "one"))
        < 26 * order_count
    )
    assert warehouse.silver("orders_consolidated").read().count() == order_count + 1


def test_incremental_load_retracts_prior_contributions_of_edge_case_orders(
    spark, extracts
):
    # Synthetic files with duplicate rows and null IDs, amounts and scores.
    items_header = "order_id,order_item_id,seller_id,price,freight_value"
    deliveries = [
        {
            "orders": "order_id,customer_id,order_status\no1,c1,shipped\no2,c2,shipped\n"
            "o3,c1,shipped\no3,c1,shipped\n,c1,shipped",
            "order_items": f"{items_header}\no1,1,s1,9,1\no1,1,s1,9,1\no2,1,s2,,1\no3,,,4,2\n,1,s1,7,7",
            "customers": "customer_id,customer_unique_id\nc1,b1\nc2,",
            "reviews": "order_id,review_score\no1,5\no1,5\no2,\n,3",
        },
        {
            "orders": "order_id,customer_id,order_status\no2,c2,canceled",
            "reviews": "order_id,review_score\no1,5\no1,\no2,4\no3,1\n,3",
        },
    ]
    warehouse = Warehouse.scratch(spark)
    tables = {name: [] for name in SOURCES}
    layers = IncrementalLayers(warehouse)
    layers.load(make_source(spark))
    for i, delivery in enumerate(deliveries):
        rows = [
            {"source_name": name, "csv_text": text} for name, text in delivery.items()
        ]
        layers.apply(make_df(spark, LANDING_FILES, *rows), str(i))
        land([(None, *file) for file in delivery.items()], tables)
    rebuild_dir = extracts(tables)
    for name in LAYER_TABLES["gold"]:
        assert_matches_sql(
            warehouse.gold(name).read(), load_statement(name), rebuild_dir
        )


def test_erasure_matches_full_rebuild_without_erased_buyers(
    spark, on_all_data, extracts
):
    sql = """
        SELECT customer_id FROM raw_customers WHERE customer_unique_id IN (
            SELECT customer_unique_id FROM raw_orders JOIN raw_customers USING (customer_id)
            WHERE regexp_full_match(order_purchase_timestamp, (FROM readable_date)) GROUP BY 1
            HAVING max(try_cast(trim(order_purchase_timestamp) AS TIMESTAMP)) < '2022-07-01')
    """

    def check(data_dir):
        tables, expired_customer_ids = read_raw_rows(data_dir, *SOURCES), {
            row[0] for row in select(sql, data_dir)
        }
        retained_orders = [
            row for row in tables["orders"] if row[1] not in expired_customer_ids
        ]
        erased_order_ids = {
            row[0] for row in tables["orders"] if row[1] in expired_customer_ids
        }
        erased_order_ids -= {
            None,
            *(row[0] for row in retained_orders if row[1] is not None),
        }
        tables |= {
            "orders": retained_orders,
            "customers": [
                r for r in tables["customers"] if r[0] not in expired_customer_ids
            ],
        }
        for name in ("orders", "order_items", "payments", "reviews"):
            key_index = SOURCES[name].names.index("order_id")
            tables[name] = [
                row for row in tables[name] if row[key_index] not in erased_order_ids
            ]
        counts_before = {
            row[1]: row[2] for row in select(TOTALS_SQL, data_dir, "warehouse_totals")
        }
        totals_after = select(TOTALS_SQL, extracts(tables), "warehouse_totals")
        expected = [
            (layer, name, counts_before[name], *rest)
            for layer, name, *rest in totals_after
        ]
        assert_rows_equal(buyer_erasure(spark, data_dir), expected)

    on_all_data(check)


def test_interrupted_erasure_resumes_and_purges_buyer_from_all_files(spark):
    purchase_dates = {"gone": "2020-01-01", "stays": "2023-01-01"}
    id_columns = ("order_id", "customer_id", "customer_unique_id")
    rows = [
        {
            **dict.fromkeys(id_columns, name),
            "order_status": "shipped",
            "order_purchase_timestamp": day,
        }
        for name, day in purchase_dates.items()
    ]
    warehouse = CrashingWarehouse.scratch(spark)
    source = make_source(spark, **dict.fromkeys(DELIVERED_SOURCES, rows))
    refresh_all(warehouse, source).raise_if_failed()
    warehouse.crash_after_every_write(
        lambda: erase_inactive_buyers(warehouse, date(2022, 1, 1))
    )
    files = Path(warehouse.root.removeprefix("file:")).rglob("*.parquet")
    file_contents = str([pq.ParquetFile(file).read().to_pylist() for file in files])
    assert "stays" in file_contents and "gone" not in file_contents
