"""Tests for the NumPy and Arrow helpers shared by the operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as some

from cartwheel.llm.arrays import hash_ngrams, portions, sliding_window_argmin
from cartwheel.llm.piece_cache import PieceCache
from cartwheel.llm.words import WHITESPACE, Words
from cartwheel.llm.workers import rebatch_by_key

small_int_lists = some.lists(some.integers(0, 3), max_size=40)


@given(small_int_lists, some.integers(1, 13))
def test_ngram_hashes_match_iff_ngrams_are_equal(values, size):
    hashes = hash_ngrams(np.array(values, np.uint8), size).tolist()
    ngrams = [tuple(values[i : i + size]) for i in range(len(values) - size + 1)]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@given(small_int_lists, some.integers(1, 13))
def test_sliding_window_argmin_returns_leftmost_minimum(values, width):
    windows = [values[i : i + width] for i in range(len(values) - width + 1)]
    actual = sliding_window_argmin(np.array(values, np.uint64) << 40, width)
    assert actual.tolist() == [
        i + window.index(min(window)) for i, window in enumerate(windows)
    ]


@given(some.lists(some.text("aAé\0 \n", max_size=30).map(str.encode), max_size=5))
def test_words_are_split_and_hashed_without_collisions(texts):
    words = Words(texts, WHITESPACE)
    expected = [text.lower().split() for text in texts]
    assert [
        words.between(*words.bounds[i : i + 2]) for i in range(len(texts))
    ] == expected
    all_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(all_words, hashes, strict=True)))
        == len(set(all_words))
        == len(set(hashes))
    )


def test_only_single_row_chunks_exceed_size_limit():
    assert list(portions([2, 3, 9, 0, 5, 1], 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


@given(small_int_lists, some.integers(1, 7))
def test_rebatch_by_key_never_splits_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    rebatched = [
        table["key"].to_pylist() for table in rebatch_by_key(iter(batches), "key")
    ]
    assert sum(rebatched, []) == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in rebatched) == len(set(keys))


def test_cache_encodes_each_piece_once_and_is_correct_after_eviction():
    cache_misses = []

    def encode(pieces):
        cache_misses.extend(pieces)
        return [list(piece) for piece in pieces]

    for max_bytes, expect_eviction in ((2**20, False), (1, True)):
        cache_misses.clear()
        cache = PieceCache(encode, max_bytes)
        for pieces in ([b"ab", b"", b"ab"], [b"c", b"ab", b"d"], [b"d", b"", b"c"]):
            actual = cache.encode(pa.array(pieces), np.array([0, 0, 3]))
            assert actual.to_pylist() == [[], list(b"".join(pieces))]
        assert (len(cache_misses) > 4) == expect_eviction
