"""Small synthetic corpora for tests."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "Twice  spaced\r\nlines\n\n\nand trailing space ",
    "naïve ÉCOLE İstanbul ΟΔΟΣ é   \x1c\x85 日本語 🙂🙂 \x00 nul",
    "it's they'LL 12345 3.14 <|endoftext|> #$%&*|<>",
    "a" * 5_000,
    "ha " * 2_000,
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed: int, num_words: int) -> str:
    """Generate a deterministic sequence of random words that is unique to ``seed``."""
    rng = random.Random(f"prose {seed}")
    return " ".join(
        "".join(rng.choices("abcdeilmnorstu", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def make_dataframe(
    spark: SparkSession, columns: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame from tuples, filling missing trailing values with nulls."""
    schema = StructType.fromDDL(columns)
    return make_df(spark, schema, *(dict(zip(schema.names, row)) for row in rows))


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_dataframe(
        spark,
        "doc_id long, text string, source string, lang string, n_chars long",
        rows,
    )


def make_edge_case_rows(first_id: int = 9_000) -> list[tuple]:
    """Return edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    texts = [*EDGE_CASE_TEXTS, prose(-1, 40_000)]
    duplicate_row = (first_id - 1, prose(-2, 60))
    duplicate_id = first_id - 2
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (duplicate_id, prose(-3, 60)),
        (duplicate_id, prose(-4, 70)),
        (None, prose(-5, 80)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or temporary columns."""
    return df.withColumns(
        {name: F.lit("clash") for name in ("row_key", "count", *names)}
    )
