"""Tests for landing-zone CSV ingestion against a character-by-character reference parser."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

from cartwheel.landing import queries
from cartwheel.landing.ingest import read_items, store_records
from cartwheel.landing.jobs import load_delivery
from cartwheel.landing.records import split_files, split_large_files
from cartwheel.sources.schemas import LANDING_FILES, ORDER_ITEMS, REVIEWS, SOURCES
from cartwheel.streaming.queries import stream_landing_ingest
from tests.support import assert_rows_equal, make_df, run_sql, collect_sorted_tuples


def parse_csv(text: str) -> list[list[str]] | None:
    """Parse CSV text into records, header first. Return None if the quoting is malformed."""
    records, fields, state = [], [""], "new line"
    for token in re.findall(r"\r\n|.", text.removeprefix("\ufeff"), re.DOTALL) + ["\n"]:
        if state == "quoted":
            state = "closed" if token == '"' else state
            fields[-1] += token.strip('"')
        elif token == '"':
            if state == "plain":
                return None
            fields[-1] += token if state == "closed" else ""
            state = "quoted"
        elif token == ",":
            fields, state = [*fields, ""], "new field"
        elif token.endswith("\n"):
            records += [] if state == "new line" else [fields]
            fields, state = [""], "new line"
        elif state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + token, "plain"
    return None if state == "quoted" else records


def classify_records(text: str) -> list[tuple]:
    """Return (verdict, header, fields) per data record, or one entry for a malformed file."""
    records = parse_csv(text)
    if records is None:
        return [("broken_file", None, None)]
    return [
        ("ok" if len(fields) == len(records[0]) else "field_count", records[0], fields)
        for fields in records[1:]
    ]


def query_landing_files(data_dir: str, source: str | None = None) -> list[tuple]:
    sql = "SELECT file_name, source_name, csv_text FROM landing_files ORDER BY arrived_at, 1"
    return [row for row in run_sql(sql, data_dir)[1] if source in (None, row[1])]


def as_time(text: str) -> datetime | None:
    try:
        timestamp = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return timestamp if timestamp.isoformat(" ") == text else None


def spelled(pattern: str, target_type):
    return lambda text: (
        target_type(text) if re.fullmatch(pattern, text, re.ASCII) else None
    )


PARSERS_BY_COLUMN = {
    "order_item_id": spelled(r"\d{1,9}", int),
    "review_score": spelled(r"-?\d{1,9}", int),
    **dict.fromkeys(
        ("price", "freight_value"), spelled(r"-?\d{1,10}(\.\d\d?)?", Decimal)
    ),
    **dict.fromkeys(("shipping_limit_date", *REVIEWS.names[-2:]), as_time),
}


def parse_fields(columns, header, fields) -> tuple[list, list]:
    raw_values = [
        fields[header.index(name)] if name in header else "" for name in columns
    ]
    return raw_values, [
        PARSERS_BY_COLUMN.get(n, str)(text) if text else None
        for n, text in zip(columns, raw_values)
    ]


def test_split_files_matches_reference_parser_on_random_input(spark):
    # Synthetic fragments that cover every combination of quotes, commas and line endings.
    fragments = [
        "a",
        " ",
        ",",
        ",",
        '"',
        '""',
        '"b,\n"',
        "\n",
        "\n",
        "\r\n",
        "\r",
        "\\",
        "\ufeff",
    ]
    rng = random.Random(0)
    texts = {"".join(rng.choices(fragments, k=rng.randrange(10))) for _ in range(5_000)}
    files_df = make_df(
        spark, LANDING_FILES, *({"file_name": t, "csv_text": t} for t in texts)
    )
    actual_df = split_files(files_df).select("file_name", "verdict", "header", "fields")
    assert_rows_equal(
        actual_df,
        [(text, *record) for text in texts for record in classify_records(text)],
    )


def test_large_file_parsing_is_independent_of_block_boundaries(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "40",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    # Synthetic fragments, occasionally with an unbalanced quote.
    fragments = [
        "ab,",
        "\n",
        "\r\n",
        '"b,\n""\n\n",',
        '"' + "long\r\n" * 20 + '",',
        '"',
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, [9, 6, 3, 4, 1, 0.5], k=i)) for i in range(30)
    ]
    for i, text in enumerate(texts):
        (tmp_path / str(i)).write_bytes(text.encode())
    actual_df = split_large_files(spark, str(tmp_path), "any").select(
        "file_name", "verdict", "fields"
    )
    assert_rows_equal(
        actual_df,
        [
            (str(i), *row[::2])
            for i, t in enumerate(texts)
            for row in classify_records(t)
        ],
    )


def test_load_delivery_validates_and_ingests_multi_block_files(
    warehouse, tmp_path, configure
):
    # Synthetic multi-block files, listed in arrival order.
    header = ",".join(ORDER_ITEMS.names)
    lines = [f'o{i:03},1,"p\r\n{"x" * 900}",s,,2.50,1.00\n' for i in range(100)]
    body = "".join(lines)
    delivery = {
        "first": (f"{header}\n{body}", "ok", None),
        "again": (f"{header}\n{body}", "ok", "first.csv"),
        "swapped": (
            "".join([f"{header}\n", lines[1], lines[0], *lines[2:]]),
            "ok",
            None,
        ),
        "unended": (f"{header}\n{body[:-1]}", "ok", None),
        "marked": (f"\ufeff{header}\n{body}", "ok", None),
        "late_header": ("\r\n" * 20_000 + f"{header}\r\n{body}", "ok", None),
        "cut_off": (f'order_id\n{body}"o', "changed", None),
        "only_mark": ("\ufeff", "empty", None),
        "nothing": ("", "empty", None),
        "nothing_again": ("", "empty", "nothing.csv"),
    }
    source_dir = tmp_path / "delivery" / "order_items"
    source_dir.mkdir(parents=True)
    for mtime, (name, (text, *_)) in enumerate(delivery.items(), 1):
        (source_dir / f"{name}.csv").write_bytes(text.encode())
        os.utime(source_dir / f"{name}.csv", (mtime, mtime))

    configure(
        {
            "spark.sql.files.maxPartitionBytes": "32k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    headers_df = load_delivery(warehouse, str(source_dir.parent), "monday")
    expected = [(f"{name}.csv", *outcome) for name, (_, *outcome) in delivery.items()]
    assert_rows_equal(
        headers_df.select("file_name", "header_status", "duplicate_of"), expected
    )
    items_df = (
        warehouse.bronze("landed_order_items").read().select("order_id", "product_id")
    )
    assert_rows_equal(
        items_df, [(fields[0], fields[2]) for fields in parse_csv(body)] * 6
    )
    rejected_df = warehouse.quarantine("landed_order_items").read()
    assert collect_sorted_tuples(rejected_df, "file_name", "reason") == [
        ("cut_off.csv", "broken_file")
    ]
    assert warehouse.bronze("landed_reviews").read().isEmpty()


def test_reviews_ingest_matches_reference_parser(spark, on_all_data):
    def check(data_dir):
        expected = [
            (name, *parse_fields(REVIEWS.names, header, fields)[1])
            for name, _, text in query_landing_files(data_dir, "reviews")
            for verdict, header, fields in classify_records(text)
            if verdict == "ok"
        ]
        assert_rows_equal(queries.csv_reviews_ingest(spark, data_dir), expected)

    on_all_data(check)


def test_items_ingest_validates_every_record(spark, on_all_data):
    def validate_record(verdict, header, fields):
        if verdict == "ok":
            raw_values, values = parse_fields(ORDER_ITEMS.names, header, fields)
            if all(
                value is not None for text, value in zip(raw_values, values) if text
            ):
                return verdict, *values
            verdict = "bad_value"
        return verdict, *[None] * len(ORDER_ITEMS)

    def check(data_dir):
        files = query_landing_files(data_dir, "order_items")
        expected = [
            (name, *validate_record(*record))
            for name, _, text in files
            for record in classify_records(text)
        ]
        assert_rows_equal(queries.csv_items_ingest(spark, data_dir), expected)

    on_all_data(check)


def test_quarantine_preserves_raw_text_and_is_idempotent(spark, warehouse):
    # A synthetic file with one malformed price.
    file = {
        "file_name": "a.csv",
        "source_name": "order_items",
        "csv_text": 'price\n1\n"1,50"\n',
    }
    records_df = read_items(make_df(spark, LANDING_FILES, file))
    for _ in range(2):
        bronze, quarantine = store_records(
            warehouse, "order_items", records_df, "monday"
        )
    assert collect_sorted_tuples(bronze.read(), "price") == [(1,)]
    assert collect_sorted_tuples(quarantine.read(), "raw_text", "reason") == [
        ('"1,50"', "bad_value")
    ]


def test_types_are_inferred_from_all_values(spark, on_all_data):
    def profile_column(raw_values):
        def count_matches(pattern):
            return sum(
                bool(re.fullmatch(pattern, text, re.ASCII)) for text in raw_values
            )

        value_count = len(raw_values) - count_matches("")
        timestamp_count = sum(bool(as_time(text)) for text in raw_values)
        int_count = count_matches(r"-?\d{1,18}")
        decimal_count = count_matches(r"-?\d+\.\d+")
        counts_by_type = {
            "string": 0,
            "integer": int_count,
            "double": int_count + decimal_count,
            "timestamp": timestamp_count,
        }
        dtype = next(
            (dtype for dtype, count in counts_by_type.items() if count == value_count),
            "string",
        )
        return (
            dtype,
            value_count,
            count_matches(""),
            int_count,
            decimal_count,
            timestamp_count,
            count_matches(r"0\d{1,17}"),
        )

    def check(data_dir):
        columns = defaultdict(list)
        for _, source, text in query_landing_files(data_dir):
            for verdict, header, fields in classify_records(text):
                for name, field in zip(header, fields) if verdict == "ok" else ():
                    columns[source, name].append(field)
        expected = [
            (*column, *profile_column(raw_values))
            for column, raw_values in columns.items()
        ]
        assert_rows_equal(queries.csv_schema_inference(spark, data_dir), expected)

    on_all_data(check)


def test_header_check_reports_schema_drift_and_duplicate_files(spark, on_all_data):
    def detect_schema_drift(source, text):
        lines = [
            line for line in re.split(r"\r?\n", text.removeprefix("\ufeff")) if line
        ]
        names = lines[0].split(",") if lines else []
        header = [re.sub(r'^"(.*)"$', r"\1", name) for name in names]
        expected_columns = SOURCES[source].names if source in SOURCES else []
        status_conditions = {
            "empty": not header,
            "ok": header == expected_columns,
            "reordered": sorted(header) == sorted(expected_columns),
        }
        status = next(
            (status for status, is_met in status_conditions.items() if is_met),
            "changed",
        )
        differences = ({*expected_columns} - {*header}, {*header} - {*expected_columns})
        return status, *(",".join(sorted(names)) for names in differences)

    def check(data_dir):
        expected, first_seen = [], {}
        for name, source, text in query_landing_files(data_dir):
            expected.append(
                (
                    name,
                    source,
                    *detect_schema_drift(source, text),
                    first_seen.get((source, text)),
                )
            )
            first_seen.setdefault((source, text), name)
        assert_rows_equal(queries.csv_header_check(spark, data_dir), expected)

    on_all_data(check)


def test_streaming_ingest_loads_each_file_exactly_once(spark, on_all_data):
    def check(data_dir):
        counts_by_source = defaultdict(Counter)
        for _, source, text in query_landing_files(data_dir):
            counts_by_source[source].update(
                ["file", *(verdict for verdict, _, _ in classify_records(text))]
            )
        metrics = ("file", "broken_file", "ok", "field_count")
        expected = [
            (source, *(counts[metric] for metric in metrics))
            for source, counts in counts_by_source.items()
        ]
        assert_rows_equal(stream_landing_ingest(spark, data_dir), expected)

    on_all_data(check)
