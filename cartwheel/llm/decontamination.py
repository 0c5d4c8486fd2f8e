"""Detect benchmark contamination in training documents using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum k-gram hash of each sliding
window as a fingerprint. Identical windows select the same k-gram, so joining on fingerprints finds
every shared span at least one window long. Each match is then extended word by word in both
directions, which also rules out hash collisions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.arrays import (
    hash_ngrams,
    ragged_indices,
    mark_run_starts,
    sliding_window_argmin,
)
from cartwheel.llm.corpus import (
    compact_partitions,
    row_key,
    with_struct_fields,
    without,
)
from cartwheel.llm.words import NOT_ALPHANUMERIC, Words
from cartwheel.llm.workers import map_texts
from cartwheel.workspace import materialize, materialize_with_metrics

# ``before`` holds the words preceding a fingerprint, nearest first; ``after`` starts at its position.
_FINGERPRINT_SCHEMA = """n_words long, prints array<struct<
    fingerprint: long, position: long, before: array<binary>, after: array<binary>>>"""

# The bitmap filter uses 512 bits per benchmark fingerprint, capped at 64 MB.
_FILTER_BITS_PER_FINGERPRINT = 512
_MAX_FILTER_BITS = 2**29


def winnow(words: Words, hashes: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """Return the text index, start word and hash of k-grams selected from ``span``-word windows."""
    ngram_size = span // 2 + 1
    ngram_hashes = hash_ngrams(hashes, ngram_size)
    text_idx, offset = ragged_indices(np.maximum(words.counts - span + 1, 0))
    selected = sliding_window_argmin(ngram_hashes, span - ngram_size + 1)[
        words.bounds[text_idx] + offset
    ]
    is_first = mark_run_starts(selected)
    return (
        text_idx[is_first],
        selected[is_first],
        (ngram_hashes[selected[is_first]] + np.uint64(span)).view(np.int64),
    )


def _get_winnow_span(n_words: np.ndarray, window: int) -> np.ndarray:
    """Return each item's span: ``window``, or its length floored to a power of two if shorter."""
    powers = 2 ** np.log2(np.maximum(n_words, 1)).astype(np.int64)
    return np.where(n_words >= window, window, powers)


def _compute_fingerprints(
    texts: list[bytes],
    window: int,
    spans: Sequence[int],
    predicate: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> dict:
    """Compute fingerprints for each span, filtered by ``predicate(fingerprints, n_words, span)``."""
    words = Words(texts, NOT_ALPHANUMERIC)
    hashes = words.hashes()
    offsets = words.bounds.tolist()
    fingerprints: list[list[tuple]] = [[] for _ in texts]
    for span in spans:
        candidates = np.array(winnow(words, hashes, span))
        candidates = candidates[
            :, predicate(candidates[2], words.counts[candidates[0]], span)
        ]
        for text_idx, word_idx, fingerprint in candidates.T.tolist():
            start = offsets[text_idx]
            stop = offsets[text_idx + 1]
            before = words.between(max(word_idx - window + 1, start), word_idx)[::-1]
            after = words.between(word_idx, min(word_idx + window, stop))
            fingerprints[text_idx].append(
                (fingerprint, word_idx - start, before, after)
            )
    return {"n_words": words.counts, "prints": fingerprints}


def _fingerprint_benchmark(benchmark: DataFrame, window: int) -> DataFrame:
    spans = np.unique(_get_winnow_span(np.arange(1, window + 1), window)).tolist()

    def fingerprint_batch(texts: list[bytes]) -> dict:
        return _compute_fingerprints(
            texts,
            window,
            spans,
            lambda _, n_words, span: _get_winnow_span(n_words, window) == span,
        )

    items = benchmark.select("item_id", "text").distinct()
    items = with_struct_fields(
        items, map_texts(benchmark.sparkSession, fingerprint_batch, _FINGERPRINT_SCHEMA)
    )
    min_match_length = F.least("n_words", F.lit(window)).alias("needed")
    return items.select("item_id", min_match_length, F.inline("prints")).drop(
        "position"
    )


def _build_bitmap_filter(item_fingerprints: DataFrame, count: int) -> np.ndarray:
    """Build a membership bitmap of the benchmark fingerprints, indexed by their low bits."""
    n_bits = min(
        2 ** (max(count, 1) * _FILTER_BITS_PER_FINGERPRINT).bit_length(),
        _MAX_FILTER_BITS,
    )
    slot = F.pmod("fingerprint", F.lit(n_bits)) + 1
    buckets = item_fingerprints.groupBy(F.bitmap_bucket_number(slot)).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot))
    )
    bitmap = np.zeros(n_bits // 8, np.uint8)
    for bucket_number, bucket in buckets.collect():
        segment = bitmap[
            (bucket_number - 1) * len(bucket) : bucket_number * len(bucket)
        ]
        segment[:] = np.frombuffer(bucket, np.uint8, len(segment))
    return bitmap


def _fingerprint_documents(
    documents: DataFrame, window: int, spans: Sequence[int], bitmap: np.ndarray
) -> DataFrame:
    spark = documents.sparkSession
    broadcast_bitmap = spark.sparkContext.broadcast(bitmap)

    def passes_filter(fingerprints: np.ndarray, *_) -> np.ndarray:
        slots = fingerprints & (8 * len(broadcast_bitmap.value) - 1)
        return (broadcast_bitmap.value[slots >> 3] >> (slots & 7)) & 1 == 1

    def fingerprint_batch(texts: list[bytes]) -> dict:
        return _compute_fingerprints(texts, window, spans, passes_filter)

    keyed_docs = documents.select(row_key(), "text")
    return with_struct_fields(
        keyed_docs, map_texts(spark, fingerprint_batch, _FINGERPRINT_SCHEMA)
    ).drop("text")


def _common_prefix(left: str, right: str) -> Column:
    is_equal = F.zip_with(left, right, lambda a, b: F.coalesce(a == b, F.lit(False)))
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _positions_to_ranges(positions: Column) -> Column:
    """Collapse sorted distinct positions into ranges with a ``start`` and an exclusive ``end``."""
    next_positions = F.transform(positions, lambda position: position + 1)
    return F.arrays_zip(
        F.array_except(positions, next_positions).alias("start"),
        F.array_except(next_positions, positions).alias("end"),
    )


def _extend_matches(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Extend matches and return the word ``positions`` and ``item_ids`` per matched document."""
    items = item_fingerprints.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    matches = doc_fingerprints.select("row_key", F.inline("prints")).join(
        items, "fingerprint"
    )
    matches = matches.withColumns(
        {
            "start": F.col("position") - _common_prefix("before", "item_before"),
            "end": F.col("position") + _common_prefix("after", "item_after"),
        }
    ).filter(F.col("end") - F.col("start") >= F.col("needed"))
    matched_position = F.explode(F.sequence("start", F.col("end") - 1)).alias(
        "position"
    )
    return (
        matches.select("row_key", "item_id", matched_position)
        .groupBy("row_key")
        .agg(
            F.sort_array(F.collect_set("position")).alias("positions"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Find the words in each document that match a window of a benchmark item.

    A word is a run of digits, ASCII letters of either case and non-ASCII characters. A window is
    ``window`` consecutive words of an item (``item_id``, ``text``), or all words of a shorter item.
    Returns one row per input row: ``doc_id``, ``row_key``, ``n_words``, ``n_hit``, the ``spans`` of
    matched words, the sorted matching ``item_ids``, and ``contaminated``, which is true if there is
    a match and at least ``min_percent`` percent of the words are matched.

    Null and empty texts have no words, and texts have no length limit. Items with a null id can
    match but are not listed, duplicate items count once, and an empty benchmark matches nothing.
    Rows with a null or duplicate ``doc_id`` are each evaluated on their own text. Other columns
    are ignored.

    The corpus is scanned once and its text is not shuffled: a bounded-size bitmap filter drops
    fingerprints that cannot be in the benchmark, and only the rest are joined.
    """
    item_fingerprints, metrics = materialize_with_metrics(
        _fingerprint_benchmark(benchmark, window),
        "item-prints",
        count=F.count(F.lit(1)),
        lengths=F.collect_set("needed"),
    )
    spans = np.unique(
        _get_winnow_span(np.array(metrics["lengths"], np.int64), window)
    ).tolist()
    bitmap = _build_bitmap_filter(item_fingerprints, metrics["count"])
    doc_fingerprints = _fingerprint_documents(documents, window, spans, bitmap)
    doc_fingerprints = materialize(
        compact_partitions(doc_fingerprints), "document-prints"
    )
    doc_matches = doc_fingerprints.drop("prints").join(
        _extend_matches(doc_fingerprints, item_fingerprints), "row_key", "left"
    )
    positions = F.coalesce("positions", F.array())
    n_hit = F.size(positions).cast("long")
    return doc_matches.select(
        "row_key.doc_id",
        "row_key",
        "n_words",
        n_hit.alias("n_hit"),
        _positions_to_ranges(positions).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, leaving the columns unchanged."""
    contaminated = find_contamination(documents, benchmark, **options).filter(
        "contaminated"
    )
    return without(documents, contaminated)
