"""Tests for column expressions."""

from __future__ import annotations

import unicodedata
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cartwheel.functions.dates import read_timestamp, seconds_between
from tests.odd_data import UNPARSEABLE_DATES
from tests.support import collect_sorted_tuples


@pytest.fixture
def evaluate(spark):
    def apply_to_texts(column_fn, texts) -> dict:
        df = spark.createDataFrame([(text,) for text in texts], "text string")
        return dict(
            collect_sorted_tuples(df.withColumn("result", column_fn(F.col("text"))))
        )

    return apply_to_texts


def test_read_timestamp_parses_only_three_supported_formats(evaluate):
    dst_gap_timestamp = datetime(2023, 3, 12, 2, 30)
    expected = {
        "2023-03-12 02:30:00": dst_gap_timestamp,
        " 2023-03-12T02:30:00  ": dst_gap_timestamp,
        "2024-02-29": datetime(2024, 2, 29),
        **dict.fromkeys(
            [*UNPARSEABLE_DATES, None, "now", "2023-01-01 24:00:00", "2023-01-01\n"]
        ),
    }
    assert evaluate(read_timestamp, expected) == expected


def test_seconds_between_ignores_dst_transition(evaluate):
    def seconds_since_previous_day(text_col):
        return seconds_between(
            read_timestamp(F.lit("2023-03-12")), read_timestamp(text_col)
        )

    assert evaluate(seconds_since_previous_day, ["2023-03-13"]) == {
        "2023-03-13": 86_400
    }
