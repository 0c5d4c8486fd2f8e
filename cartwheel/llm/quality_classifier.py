"""Document quality scoring with boosted trees trained on full-text statistics."""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.arrays import hash_ngrams, mark_run_starts
from cartwheel.llm.boosting import BoostedTrees, BoostingConfig, fit_trees
from cartwheel.llm.corpus import hash_to_unit_interval, with_struct_fields
from cartwheel.llm.words import WHITESPACE, Words
from cartwheel.llm.workers import map_texts

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
    "beyond_ascii": bytes(range(128, 256)),
}
_WORD_STATISTICS = (
    "words",
    "mean_word_length",
    "short_words",
    "distinct_words",
    "commonest_word",
    "distinct_triples",
    "commonest_triple",
)
_LINE_STATISTICS = (
    "lines",
    "distinct_lines",
    "bytes_in_distinct_lines",
    "finished_lines",
)

# All statistics are ratios in [0, 1], except the word count, line count and mean word length.
STATISTICS = (*_BYTE_CLASSES, *_WORD_STATISTICS, *_LINE_STATISTICS)

_BYTE_CLASS_MASKS = np.array(
    [
        [byte in byte_class for byte_class in _BYTE_CLASSES.values()]
        for byte in range(256)
    ]
)


def compute_text_statistics(texts: list[bytes]) -> np.ndarray:
    """Return a row of `STATISTICS` for each UTF-8 text. An empty text yields all zeros."""
    words = Words(texts, WHITESPACE)
    lengths = words.ends - words.starts
    hashes = words.hashes()
    trigrams = hash_ngrams(hashes, 3)
    features = np.zeros((len(texts), len(STATISTICS)))
    for row, text, (start, stop) in zip(features, texts, pairwise(words.bounds)):
        byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        word_lengths = lengths[start:stop]
        row[:] = [
            *byte_counts @ _BYTE_CLASS_MASKS / max(len(text), 1),
            stop - start,
            word_lengths.sum() / max(stop - start, 1),
            np.count_nonzero(word_lengths <= 3) / max(stop - start, 1),
            *_compute_diversity_ratios(hashes[start:stop]),
            *_compute_diversity_ratios(trigrams[start : max(stop - 2, start)]),
            *_compute_line_statistics(text),
        ]
    return features


def _compute_diversity_ratios(hashes: np.ndarray) -> tuple[float, float]:
    """Return the ratio of distinct values and the relative frequency of the most common value."""
    if not len(hashes):
        return 0, 0
    counts = np.bincount(np.cumsum(mark_run_starts(np.sort(hashes))))[1:]
    return len(counts) / len(hashes), counts.max() / len(hashes)


def _compute_line_statistics(text: bytes) -> tuple[float, float, float, float]:
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    if not lines:
        return 0, 0, 0, 0
    distinct_lines = set(lines)
    return (
        len(lines),
        len(distinct_lines) / len(lines),
        sum(map(len, distinct_lines)) / sum(map(len, lines)),
        sum(line[-1] in b'.!?"' for line in lines) / len(lines),
    )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    config: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Train boosted trees on the documents listed in ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``max_training_rows`` labelled documents are sampled by a hash of their id, and only
    their statistics are collected. Null labels and labels for unknown documents are ignored, and
    multiple labels for a document are averaged. If there are no labels, every text scores 0.5.
    """
    doc_labels = labels.filter(F.col("quality").isNotNull()).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.avg("quality").alias("quality"))
    doc_labels = doc_labels.join(documents.select("doc_id").distinct(), "doc_id")
    fraction = max_training_rows / max(doc_labels.count(), 1)
    sampled_labels = doc_labels.filter(
        hash_to_unit_interval("doc_id") < fraction
    ).orderBy(hash_to_unit_interval("doc_id"))
    statistics = map_texts(
        documents.sparkSession,
        lambda texts: {"statistics": list(compute_text_statistics(texts))},
        "statistics array<double>",
    )
    labelled = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels.limit(max_training_rows)), "doc_id"
    )
    sample = with_struct_fields(labelled, statistics).drop("text").distinct()
    sample = sample.orderBy("doc_id", "statistics").limit(max_training_rows).toArrow()
    features = sample["statistics"].combine_chunks().flatten().to_numpy()
    return fit_trees(
        features.reshape(-1, len(STATISTICS)), sample["quality"].to_numpy(), config
    )


def _predict_quality(
    documents: DataFrame, model: BoostedTrees, threshold: float
) -> Column:
    def score_batch(texts: list[bytes]) -> dict:
        probs = model.probabilities(compute_text_statistics(texts))
        return {"score": probs, "predicted": (probs >= threshold).astype(np.int32)}

    return map_texts(documents.sparkSession, score_batch, "score double, predicted int")


def score_quality(
    documents: DataFrame, model: BoostedTrees, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (probability of high quality) and ``predicted`` (1 if ``score >= threshold``).

    Scoring uses the full text and no other column, and treats null as empty. Rows, including
    duplicates, are scored independently without a shuffle. Existing columns with these two names
    are overwritten.
    """
    return with_struct_fields(documents, _predict_quality(documents, model, threshold))


def filter_high_quality(
    documents: DataFrame, model: BoostedTrees, threshold: float = 0.3
) -> DataFrame:
    """Keep the documents that `score_quality` predicts as high quality, with columns unchanged."""
    return documents.filter(
        _predict_quality(documents, model, threshold)["predicted"] == 1
    )
