"""Convert raw documents into training tokens in five sequential stages.

    spark-submit corpus_pipeline.py TABLES OUTPUT

``TABLES`` is a directory with the Parquet tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import byte_bpe
from cartwheel.llm.corpus import read_table, temp_column_name, text_or_empty
from cartwheel.llm.decontamination import drop_contaminated
from cartwheel.llm.near_duplicates import drop_near_duplicates
from cartwheel.llm.quality_classifier import filter_high_quality, train_quality_model
from cartwheel.llm.queries import multilingual_vocabulary
from cartwheel.llm.secret_examples import generate_synthetic_findings
from cartwheel.llm.secret_scan import masked_text, train_secret_forest
from cartwheel.session import build_session
from cartwheel.workspace import materialize, temporary_work


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier and drop the documents it rejects. Without labels, keep all."""
    return filter_high_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the first of each group and all blank documents."""
    return drop_near_duplicates(docs)


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and adjust ``n_chars`` to match. Rows without credentials are unchanged."""
    forest = train_secret_forest(generate_synthetic_findings(spark))
    masked_col = temp_column_name()
    updates = {"text": F.col(masked_col)}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.col("n_chars") + F.zeroifnull(
            F.length(masked_col) - F.length("text")
        )
    return (
        docs.withColumn(masked_col, masked_text(forest))
        .withColumns(updates)
        .drop(masked_col)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` (empty for null text) and add a round-trip check."""
    encoded = byte_bpe.encode(docs, multilingual_vocabulary(), ["token_ids", "decoded"])
    derived_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trip": F.col("decoded") == text_or_empty().cast("binary"),
    }
    return encoded.withColumns(derived_columns).drop("text", "decoded")


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("secret_scan", mask_secrets),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet.

    Columns a stage does not use are passed through regardless of name, and empty input yields empty
    output. See each stage's operator for how it handles nulls, ties and duplicate rows.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the tokenised documents")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    with temporary_work():
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
