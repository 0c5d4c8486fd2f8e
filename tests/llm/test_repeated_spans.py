"""Tests for the run-length index and repeated-span removal, checked against brute force."""

from __future__ import annotations

import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from pyspark.sql import functions as F

from cartwheel.llm.repeated_spans import _RepeatedSpanSearch, remove_repeated_spans
from cartwheel.llm.run_length_index import RunLengthIndex
from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

fragments = some.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 9])
strings = some.lists(fragments, max_size=12).map(b"".join)
texts_and_pattern = some.tuples(some.lists(strings, min_size=1, max_size=4), strings)


def to_padded_matrix(
    collections: list[list[bytes]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    entries = [
        (collection_id, text)
        for collection_id, texts in enumerate(collections)
        for text in texts
    ]
    lengths = np.array([len(text) for _, text in entries])
    matrix = np.array(
        [list(text.ljust(lengths.max(), b"?")) for _, text in entries], np.uint8
    )
    return matrix, lengths, np.array([collection_id for collection_id, _ in entries])


@settings(max_examples=300)
@given(some.lists(texts_and_pattern, min_size=1, max_size=3))
def test_matching_statistics_match_brute_force(cases):
    index = RunLengthIndex(*to_padded_matrix([texts for texts, _ in cases]))
    match_lengths = index.matching_statistics(
        *to_padded_matrix([[pattern] for _, pattern in cases])
    )
    for row, (texts, pattern) in zip(match_lengths, cases):
        for start in range(len(pattern)):
            ends = range(start, len(pattern) + 1)
            max_end = max(
                end for end in ends if any(pattern[start:end] in text for text in texts)
            )
            assert row[start] == max_end - start


def test_duplicate_texts_do_not_increase_run_count():
    text = prose(1, 30).encode()
    assert (
        RunLengthIndex(*to_padded_matrix([[text] * 50])).runs
        == RunLengthIndex(*to_padded_matrix([[text]])).runs
    )


def brute_force_repeated_spans(rows: list[tuple], min_length: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_span = {}
    results = []
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - min_length + 1):
            min_id_by_span.setdefault(text[start : start + min_length], doc_id)
    for doc_id, text in texts:
        removal_mask = [False] * len(text)
        for start in range(len(text) - min_length + 1):
            if (
                doc_id is not None
                and min_id_by_span[text[start : start + min_length]] < doc_id
            ):
                removal_mask[start : start + min_length] = [True] * min_length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(text),
                [run[0] for run in runs],
                [run[-1] + 1 for run in runs],
                retained_bytes,
            )
        )
    return results


@pytest.mark.parametrize(
    ("size", "block_bytes", "common_from"),
    [(50, 2**22, 1_024), (50, 9_000, 3), (7, 50_000, 40)],
)
def test_span_removal_matches_brute_force(spark, size, block_bytes, common_from):
    rng = random.Random(common_from)
    source = prose(1, 60) + " é🙂 " + prose(2, 60)

    def concat_random_spans() -> str:
        starts = (rng.randrange(len(source)) for _ in range(rng.randint(0, 5)))
        return "".join(
            source[start : start + rng.choice([3, 49, 50, 51, 120])] for start in starts
        )

    texts = [concat_random_spans() for _ in range(150)] + [source] * 40
    texts += ["".join(rng.choices("ab", [9, 1], k=150)) for _ in range(30)]
    texts += [
        "a" * 49,
        "a" * 50,
        "a" * 300,
        "\0" * 60,
        "\0" * 50,
        prose(-1, 40_000)[70_001:140_000],
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts, -20), *make_edge_case_rows(), (None, source)]
    documents = with_conflicting_columns(
        make_documents(spark, rows), "block", "kept", "to"
    )
    result_df = remove_repeated_spans(documents, size, block_bytes, common_from)
    columns = ("doc_id", "n_bytes", "spans.start", "spans.end", "kept")
    assert_rows_equal(
        result_df.select(*columns), brute_force_repeated_spans(rows, size)
    )


def test_heavily_duplicated_row_is_searched_once(spark, monkeypatch):
    text = prose(1, 40)
    original_cut_documents = _RepeatedSpanSearch.cut_documents

    def cut_documents_with_row_limit(search, rows, batches):
        if len(rows) > 2:
            raise ValueError("Repeated rows have met in one block")
        return original_cut_documents(search, rows, batches)

    monkeypatch.setattr(
        _RepeatedSpanSearch, "cut_documents", cut_documents_with_row_limit
    )
    documents = spark.range(30_001).select(
        F.sign("id").alias("doc_id"), F.lit(text).alias("text")
    )
    counts_df = remove_repeated_spans(documents).groupBy("doc_id", "kept").count()
    assert_rows_equal(counts_df, [(0, text.encode(), 1), (1, b"", 30_000)])


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_rows_equal(
        remove_repeated_spans(make_documents(spark, rows)),
        [(1, 0, [], b"")] * len(rows),
    )
