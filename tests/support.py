"""Helpers for comparing Spark results with DuckDB's and with hand-written rows."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartwheel.sources.schemas import SOURCES
from cartwheel.statements import with_ctes


def get_sample_dir(scale: str) -> str:
    """Return the directory of generated sample extracts for a scale factor such as 'sf0.01'."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_df(spark: SparkSession, schema: StructType, *rows: dict) -> DataFrame:
    """Create a DataFrame from dictionaries, filling omitted columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def make_source(spark: SparkSession, **tables: list[dict]):
    """Build a reader for the seven source tables from the given rows; omitted tables are empty."""
    return lambda name: make_df(spark, SOURCES[name], *tables.get(name, []))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries. Arrow avoids local time zone conversion of naive timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = records(df.select(*columns) if columns else df)
    return _sorted([tuple(row.values()) for row in rows])


def keyed(df: DataFrame, *key: str) -> dict:
    """Collect rows into a dictionary indexed by ``key``, asserting that the key is unique."""
    rows = records(df)
    rows_by_key = {
        row[key[0]] if len(key) == 1 else tuple(row[k] for k in key): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def _sorted(rows: Sequence[tuple]) -> list[tuple]:
    """Sort by non-float columns first, so floating-point error does not misalign compared rows."""
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> tuple:
        exact = [
            (value is None, value)
            for i, value in enumerate(row)
            if i not in float_indices
        ]
        rounded = [
            (row[i] is None, float(f"{row[i] or 0:.9g}")) for i in sorted(float_indices)
        ]
        return exact, rounded

    return sorted(rows, key=sort_key)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_rows_equal(
    df: DataFrame, expected: Sequence[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual = collect_sorted_tuples(df)
    expected = _sorted(list(expected))
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(*pair, tolerance) for pair in pairs
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect(data_dir: str):
    """Open a DuckDB connection with a view for each extract in ``data_dir``."""
    connection = duckdb.connect()
    for extract in Path(data_dir).glob("*.parquet"):
        files = f"{extract}/*.parquet" if extract.is_dir() else extract
        connection.execute(f"CREATE VIEW {extract.stem} AS FROM '{files}'")
    return connection


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the extracts in ``data_dir`` and return its column names and rows."""
    with connect(data_dir) as connection:
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def select(sql: str, data_dir: str, *cte_names: str) -> list[tuple]:
    """Return the rows of a query over the extracts, with ``lines`` and ``cte_names`` as CTEs."""
    return run_sql(with_ctes(sql, "lines", *cte_names), data_dir)[1]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL result."""
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_rows_equal(df, rows)
