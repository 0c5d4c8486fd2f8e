"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import shutil
import subprocess
import sys
from pathlib import Path

import pytest

from cartwheel.catalog import get_all_queries
from cartwheel.cli import main
from cartwheel.models.categories import predict_categories
from cartwheel.plans.layers import LAYER_TABLES
from cartwheel.plans.refresh import RefreshError
from cartwheel.plans.sharing import export_name
from cartwheel.quality.rules import PublishBlockedError
from cartwheel.sources.raw import RawTables
from cartwheel.sources.schemas import SOURCES
from cartwheel.statements import load_statement
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect,
    run_sql,
    collect_sorted_tuples,
)

PROJECT_ROOT = Path(__file__).parent.parent


@pytest.fixture
def run(warehouse):
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.root])


@pytest.fixture
def csv_dir(sample_dir, tmp_path) -> Path:
    """Export the seven sample tables to CSV with DuckDB to simulate an external producer."""
    with connect(sample_dir) as connection:
        for name in SOURCES:
            connection.execute(f"COPY raw_{name} TO '{tmp_path}/{name}.csv'")
    return tmp_path


def test_runs_each_layer_then_exports_and_reports(
    run, warehouse, csv_dir, sample_dir, capsys
):
    (csv_dir / "payments.csv").rename(csv_dir / "paid.csv")
    run("bronze", "--source", csv_dir, "--file", "payments", "paid.csv")
    run("silver")
    run("compact", "silver/orders_consolidated")
    run("gold")
    for name in LAYER_TABLES["gold"]:
        assert_matches_sql(
            warehouse.gold(name).read(), load_statement(name), sample_dir
        )

    run("export", "--output", csv_dir / "out")
    exported_files = {path.name for path in (csv_dir / "out").iterdir()}
    assert exported_files == set(map(export_name, LAYER_TABLES["gold"]))
    run("report")
    run("check")
    stdout = capsys.readouterr().out
    assert all(
        word in stdout for word in ("best_seller", "order_id_repeated", "review_join")
    )


def test_refresh_supports_schema_inference(run, warehouse, csv_dir, sample_dir):
    run("refresh", "--source", csv_dir, "--infer-schema")
    for name in LAYER_TABLES["gold"]:
        assert_matches_sql(
            warehouse.gold(name).read(), load_statement(name), sample_dir
        )


def test_refresh_quarantines_bad_records_and_enforces_quality_gate(
    run, warehouse, csv_dir
):
    payments_path = csv_dir / "payments.csv"
    record_count = len(payments_path.read_text().splitlines()) - 1
    # Synthetic bad records: too few fields, a non-numeric amount and a negative amount.
    payments_path.write_text(
        payments_path.read_text() + "o1,1\no2,1,voucher,1,dois\no3,1,voucher,1,-5\n"
    )
    with pytest.raises(RefreshError, match="payments breaks payment_value_negative"):
        run("refresh", "--source", csv_dir, "--quarantine", "--gate")
    assert warehouse.bronze("payments").read().count() == record_count + 1
    assert not warehouse.silver("payments_summary").exists()

    run("refresh", "--source", csv_dir, "--quarantine")
    rejected = collect_sorted_tuples(
        warehouse.quarantine("rejected_payments").read(), "raw_text", "reason"
    )
    assert rejected == [("o1,1", "field_count"), ("o2,1,voucher,1,dois", "bad_value")]
    run("erase", "--before", "2100-01-01")
    run("export", "--output", csv_dir / "out", "--parts")
    assert all(path.is_dir() for path in (csv_dir / "out").iterdir())


def test_update_propagates_delivery_to_all_layers(run, warehouse, empty_dir, tmp_path):
    (tmp_path / "delivery" / "payments").mkdir(parents=True)
    (tmp_path / "delivery" / "payments" / "a.csv").write_text(
        "order_id,payment_value\no1,2.50\n"
    )
    delivery_args = ("--delivery", tmp_path / "delivery", "--batch", "monday")
    for _ in range(2):
        run("update", "--source", empty_dir, "--parquet", *delivery_args)
    assert collect_sorted_tuples(warehouse.silver("payments_summary").read()) == [
        ("o1", 2.5, 0, [])
    ]


def test_applies_changes_in_batch_and_streaming_modes(
    run, warehouse, odd_dir, tmp_path
):
    run("bronze", "--source", odd_dir, "--parquet")
    changes_dir = tmp_path / "inbox" / "order_updates"
    changes_dir.mkdir(parents=True)
    shutil.copy(f"{odd_dir}/order_updates.parquet", changes_dir)
    for _ in range(2):
        run("apply", "orders", "--changes", changes_dir, "--batch", "first quarter")
        run("stream", "orders_clean", "--inbox", changes_dir.parent)
    for table, statement_name in (
        ("orders", "updated_orders"),
        ("orders_clean", "updated_clean_orders"),
    ):
        assert_matches_sql(
            warehouse.table("current", table).read(),
            load_statement(statement_name),
            odd_dir,
        )


def test_stream_ingests_csv_files_incrementally(run, warehouse, tmp_path):
    landing_dir = tmp_path / "inbox" / "landing_files" / "payments"
    landing_dir.mkdir(parents=True)
    # Synthetic files; the last is truncated inside a quoted field.
    csv_files = {
        "a.csv": "order_id\no1\n",
        "b.csv": "x,order_id\n1,o2",
        "c.csv": 'order_id\n"o3',
    }
    for name, text in csv_files.items():
        (landing_dir / name).write_text(text)
        run("stream", "landed_text", "--inbox", tmp_path / "inbox")
    ingested = collect_sorted_tuples(
        warehouse.bronze("payments_text").read(), "file_name", "order_id"
    )
    assert ingested == [("a.csv", "o1"), ("b.csv", "o2")]
    assert collect_sorted_tuples(
        warehouse.quarantine("landed_text").read(), "file_name"
    ) == [("c.csv",)]


def test_delivery_is_validated_loaded_and_gated_on_publish(run, warehouse, tmp_path):
    # Synthetic files: one with a non-numeric price and one without order IDs.
    csv_by_source = {
        "order_items": "order_id,price\no1,2.50\no2,dois\n",
        "reviews": "review_id\nr1\n",
    }
    for source, text in csv_by_source.items():
        (tmp_path / "delivery" / source).mkdir(parents=True)
        (tmp_path / "delivery" / source / f"{source}.csv").write_text(text)
    (tmp_path / "delivery" / "reviews" / "nothing.csv").touch()
    run("land", "--delivery", tmp_path / "delivery", "--batch", "monday")
    headers_df = warehouse.table("quality", "landed_headers").read()
    assert collect_sorted_tuples(headers_df, "header_status") == [
        ("changed",),
        ("changed",),
        ("empty",),
    ]
    assert collect_sorted_tuples(
        warehouse.quarantine("landed_order_items").read(), "raw_text"
    ) == [("o2,dois",)]

    run("publish", "bronze/landed_order_items")
    published_df = warehouse.table("published", "landed_order_items").read()
    assert collect_sorted_tuples(published_df, "order_id", "price") == [("o1", 2.5)]
    with pytest.raises(PublishBlockedError, match="order_id_null"):
        run("publish", "bronze/landed_reviews")


def test_query_persists_trained_model(spark, odd_dir, tmp_path):
    main(
        [
            "query",
            "category_imputation",
            "--data",
            odd_dir,
            "--model-dir",
            str(tmp_path),
        ]
    )
    predictions_df = predict_categories(
        RawTables(spark, odd_dir).products, str(tmp_path)
    )
    assert predictions_df.filter("predicted_category IS NULL").isEmpty()


def test_query_writes_result_to_parquet(spark, odd_dir, tmp_path):
    main(
        [
            "query",
            "product_summary",
            "--data",
            odd_dir,
            "--output",
            f"{tmp_path}/result",
        ]
    )
    _, expected = run_sql(load_statement("product_summary"), odd_dir)
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/result"), expected)


def test_every_query_is_listed_and_documented(capsys):
    main(["list"])
    assert set(get_all_queries()) <= set(capsys.readouterr().out.split())
    docs_text = (PROJECT_ROOT / "docs" / "queries.md").read_text(encoding="utf-8")
    assert set(get_all_queries()) <= set(docs_text.split("`"))


def test_failed_refresh_exits_with_error_code(tmp_path):
    command = [
        "--master",
        "local[1]",
        "refresh",
        "--source",
        tmp_path,
        "--warehouse",
        tmp_path,
    ]
    result = subprocess.run(
        [sys.executable, "-m", "cartwheel", *command],
        cwd=PROJECT_ROOT,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 1
    assert "Stage gold ended with FAILED" in result.stderr
