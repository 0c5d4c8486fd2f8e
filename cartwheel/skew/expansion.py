"""Explode rows with a high fan-out across multiple tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CHUNK_SIZE = 10_000


def repartition_for_expansion(df: DataFrame, *key: Column | str) -> DataFrame:
    """Repartition by ``key`` before a step that is expensive relative to its input size.

    The partition count is explicit because AQE would otherwise coalesce the small partitions.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def explode_range(df: DataFrame, end: Column, output_col: str) -> DataFrame:
    """Explode each row into rows numbered 1 to ``end``, dropping it if ``end`` is less than 1."""
    chunks = (
        df.withColumn("_last", end.cast("bigint"))
        .filter(F.col("_last") >= 1)
        .withColumn(
            "_first", F.explode(F.sequence(F.lit(1), "_last", F.lit(_CHUNK_SIZE)))
        )
    )
    numbers = F.sequence(
        "_first", F.least(F.col("_first") + (_CHUNK_SIZE - 1), "_last")
    )
    return repartition_for_expansion(chunks, *chunks.columns).select(
        *df.columns, F.explode(numbers).alias(output_col)
    )
