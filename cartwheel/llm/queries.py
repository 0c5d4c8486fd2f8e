"""Queries that run each corpus operator on a data directory and return a summary row per document.

Large outputs such as texts and token ids are hashed so that runs can be compared.
Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` env var.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import byte_bpe
from cartwheel.llm.corpus import compact_partitions, read_table
from cartwheel.llm.decontamination import find_contamination
from cartwheel.llm.language import identify_languages, train_language_model
from cartwheel.llm.minhash import MinHash
from cartwheel.llm.near_duplicates import find_near_duplicates
from cartwheel.llm.quality_classifier import score_quality, train_quality_model
from cartwheel.llm.quality_rules import apply_quality_rules
from cartwheel.llm.repeated_spans import remove_repeated_spans
from cartwheel.llm.secret_examples import generate_synthetic_findings
from cartwheel.llm.secret_scan import scan_secrets, train_secret_forest
from cartwheel.llm.token_files import TokenizerFile, read_tokens, write_tokens
from cartwheel.llm.warc import archive_pages, list_archived_pages
from cartwheel.workspace import new_folder


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def multilingual_vocabulary(tokenizer_dir: str | None = None) -> byte_bpe.Vocabulary:
    """Load the byte-level BPE vocabulary used to encode the corpus."""
    return byte_bpe.Vocabulary.load(
        tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )


def _is_held_out(fold: int, num_folds: int) -> Column:
    """Return a predicate for the held-out fold. Documents with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read back each page's payload and record type."""
    output_dir = new_folder(spark, "archives")
    archive_pages(read_table(spark, data_dir, "pages"), output_dir)
    return list_archived_pages(spark, output_dir)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations of secrets in each document and a hash of the masked text."""
    forest = train_secret_forest(generate_synthetic_findings(spark))
    return scan_secrets(read_table(spark, data_dir, "documents"), forest).select(
        "doc_id",
        "n_candidates",
        F.size("secrets").cast("long").alias("n_secrets"),
        "secrets",
        F.sha2("masked_text", 256).alias("masked_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using 80% similarity on four-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    groups = find_near_duplicates(documents, MinHash(shingle_words=4))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(2, 4)
    model = train_language_model(documents.filter(~held_out))
    predictions = identify_languages(documents, model).withColumn("held_out", held_out)
    return compact_partitions(
        predictions.select("doc_id", "held_out", "lang_pred", "score", "accepted")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(0, 5)
    model = train_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scores = score_quality(documents, model).withColumn("held_out", held_out)
    return compact_partitions(scores.select("doc_id", "held_out", "score", "predicted"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matched item ids."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    vocabulary = multilingual_vocabulary(tokenizer_dir)
    digests = byte_bpe.encode(documents, vocabulary, ["packed_ids", "decoded"]).select(
        "doc_id",
        (F.length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
    return compact_partitions(digests)


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the tokenised corpus, then read back each document's offset, length and checksum."""
    tokenizer = TokenizerFile.load(
        tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=2
    )
    output_dir = new_folder(spark, "tokens")
    write_tokens(read_table(spark, data_dir, "documents"), tokenizer, output_dir)
    digests = read_tokens(spark, output_dir, packed=True).select(
        "doc_id",
        "start",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )
    return compact_partitions(digests)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether enough remains after boilerplate removal."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        F.col("removed_words").alias("n_removed_words"),
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return counts and a hash of the rest."""
    digests = remove_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    return compact_partitions(digests)
