"""CSV round-trip tests. All file contents, including malformed ones, are synthetic."""

from __future__ import annotations

import csv
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.types import DecimalType, StructType

from cartwheel.sources.csv_files import export_csv, read_csv, read_export, write_csv
from tests.odd_data import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal

SCHEMA = (
    StructType().add("title", "string").add("score", "integer").add("message", "string")
)
TEXTS = [*EDGE_CASE_TEXTS, None, "01001", "very long\n" * 400]
ROWS = [
    (title, score, message)
    for score, (title, message) in enumerate(product(TEXTS, TEXTS))
]
EXPECTED_ERROR_PATTERN = "Expected title|score is not int"


def replace_empty_with_null(rows):
    return [tuple(None if value == "" else value for value in row) for row in rows]


@pytest.fixture
def small_blocks(configure):
    """Shrink input splits and Arrow batches so that many records cross their boundaries."""
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "0",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.execution.arrow.maxBytesPerBatch": "200",
        }
    )


@pytest.fixture(params=["one block", "small blocks"])
def any_blocks(request):
    if request.param == "small blocks":
        request.getfixturevalue("small_blocks")


def test_round_trip_preserves_edge_case_text(spark, tmp_path, any_blocks):
    output_dir = str(tmp_path / "reviews.csv")
    write_csv(spark.createDataFrame(ROWS, SCHEMA).repartition(2), output_dir)
    assert_rows_equal(
        read_csv(spark, output_dir, SCHEMA), replace_empty_with_null(ROWS)
    )


@pytest.mark.parametrize(
    "message", ['one, "line"', "two\nlines", "two\r\nlines", "two\rlines"]
)
def test_reads_spreadsheet_csv_with_bom(spark, tmp_path, any_blocks, message):
    rows = [("title", score, message) for score in range(500)]
    path = tmp_path / "reviews.csv"
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, quoting=csv.QUOTE_ALL).writerows([SCHEMA.names, *rows, []])
    assert_rows_equal(read_csv(spark, str(path), SCHEMA), rows)


@pytest.mark.parametrize("message", ["one line", '"two\nlines"'])
def test_large_file_is_split_across_partitions(
    spark, tmp_path, small_blocks, many_partitions, message
):
    path = tmp_path / "reviews.csv"
    path.write_text("title,score,message\n" + f"a,1,{message}\n" * 3_000)
    df = read_csv(spark, str(path), SCHEMA)
    rows_per_partition = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count().collect()
    )
    assert sum(count for _, count in rows_per_partition) == 3_000
    assert max(count for _, count in rows_per_partition) < 750


@pytest.mark.parametrize(
    "text",
    [
        'message,score,title\na,1,"b\nc"\n',
        'title,score,message\na,1,"b\nc",surplus\n',
        'title,score,message\n"a\nb",1\n',
        'title,score,message\na,"12,50","b\nc"\n',
    ],
)
def test_schema_mismatch_raises(spark, tmp_path, any_blocks, text):
    path = tmp_path / "reviews.csv"
    path.write_text(text)
    with pytest.raises(Exception, match=EXPECTED_ERROR_PATTERN):
        read_csv(spark, str(path), SCHEMA).collect()


@pytest.mark.parametrize(
    "damage",
    [
        'message\na,1,5" disk',
        'message\r\na,1,5" disk\r\nb,2,3" disk\r',
        'message\na,1,5" disk\n' + "b,2,fine\n" * 900 + 'b,2,3" disk',
        'message\na,1,"never closed',
        '"message',
    ],
    ids=["one", "two", "far apart", "unclosed", "in the header"],
)
def test_malformed_quoting_raises_instead_of_dropping_records(
    spark, tmp_path, any_blocks, damage
):
    path = tmp_path / "reviews.csv"
    path.write_text(f"title,score,{damage}\n" + "c,3,fine\n" * 1_000)
    with pytest.raises(Exception, match=EXPECTED_ERROR_PATTERN):
        read_csv(spark, str(path), SCHEMA).collect()


@pytest.mark.parametrize("schema", [SCHEMA, None], ids=["declared", "inferred"])
@pytest.mark.parametrize("names", ["ab", "ba"])
def test_reads_files_with_different_line_endings(
    spark, tmp_path, any_blocks, names, schema
):
    for name, line_ending in zip(names, ("\n", "\r\n")):
        text = (
            f"title,score,message{line_ending}"
            + f'x,1,"two\r\nlines"{line_ending}' * 400
        )
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    assert_rows_equal(
        read_csv(spark, str(tmp_path), schema), [("x", 1, "two\r\nlines")] * 800
    )


def test_input_splits_ignore_config_changes_after_first_pass(
    spark, tmp_path, small_blocks, configure
):
    (tmp_path / "a.csv").write_text(
        "title,score,message\n" + 'a,1,"two\nlines"\n' * 2_000
    )
    df = read_csv(spark, str(tmp_path), SCHEMA)
    configure({"spark.sql.files.maxPartitionBytes": "1234"})
    assert df.sparkSession is spark and SparkSession.builder.getOrCreate() is spark
    assert_rows_equal(df, [("a", 1, "two\nlines")] * 2_000)


def test_decimals_are_never_rounded(spark, tmp_path, any_blocks):
    path = tmp_path / "prices.csv"
    schema = StructType().add("price", DecimalType(12, 2))
    path.write_text("price\n1.500\n-2\n")
    assert_rows_equal(read_csv(spark, str(path), schema), [(1.5,), (-2,)])
    path.write_text("price\n1.505\n")
    with pytest.raises(Exception, match="price is not decimal"):
        read_csv(spark, str(path), schema).collect()


def test_infers_schema(spark, tmp_path):
    path = tmp_path / "reviews.csv"
    path.write_text(
        'zip,price,at,none,a.b\n01001,1.5,2024-01-02 03:04:05,,"two\nlines"\n'
    )
    df = read_csv(spark, str(path))
    assert_rows_equal(
        df, [(1001, 1.5, datetime(2024, 1, 2, 3, 4, 5), None, "two\nlines")]
    )


def test_single_file_export_is_lossless_and_overwrites_previous_export(spark, tmp_path):
    path = tmp_path / "export.csv"
    export_csv(spark.createDataFrame([("old", 0, "row")], SCHEMA), str(path))
    export_csv(spark.createDataFrame(ROWS, SCHEMA), str(path))
    assert list(tmp_path.iterdir()) == [path]
    assert_rows_equal(read_export(spark, str(path), SCHEMA), ROWS)
    with path.open(encoding="utf-8", newline="") as file:
        header, *records = csv.reader(file)
    assert header == SCHEMA.names
    assert sorted(records) == sorted(
        [t or "", str(score), m or ""] for t, score, m in ROWS
    )


def test_empty_export_includes_header(spark, tmp_path):
    path = tmp_path / "export.csv"
    export_csv(spark.createDataFrame([], SCHEMA), str(path))
    assert path.read_text() == "title,score,message\n"


@pytest.mark.parametrize("single_file_before", [False, True])
def test_multi_file_export_overwrites_previous_export(
    spark, tmp_path, single_file_before
):
    path = tmp_path / "export.csv"
    old_df = spark.createDataFrame([("old", 0, "row")], SCHEMA)
    export_csv(old_df, str(path), single_file_before)
    export_csv(spark.createDataFrame(ROWS, SCHEMA), str(path), single_file=False)
    with pytest.raises(IsADirectoryError):
        export_csv(old_df, str(path))
    exported_df = read_export(spark, str(path), SCHEMA)
    assert list(tmp_path.iterdir()) == [path]
    assert len(exported_df.inputFiles()) == len(list(path.rglob("*.csv"))) > 1
    assert_rows_equal(exported_df, ROWS)


def test_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(FileExistsError):
        export_csv(
            spark.createDataFrame(ROWS, SCHEMA), str(tmp_path), single_file=False
        )
