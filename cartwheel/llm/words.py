"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from cartwheel.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    mix64,
    ragged_indices,
)

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Words:
    """Splits UTF-8 texts into words on ``separators``, lowercasing ASCII letters.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has the words ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes):
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(self.data, np.uint8) != ord(" ")
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(
            self.starts, counts_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte blocks."""
        lengths = self.ends - self.starts
        num_blocks = (lengths + 7) // 8
        word_idx, block_idx = ragged_indices(num_blocks)
        remaining = lengths[word_idx] - 8 * block_idx
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        blocks = (
            uint64_view[self.ends[word_idx] - remaining]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        return np.add.reduceat(
            mix64(blocks + remaining.view(np.uint64) * GOLDEN_RATIO_64),
            counts_to_offsets(num_blocks)[:-1],
        )

    def between(self, start: int, stop: int) -> list[bytes]:
        """Return the words from index ``start`` (inclusive) to ``stop`` (exclusive)."""
        return (
            self.data[self.starts[start] : self.ends[stop - 1]].split()
            if start < stop
            else []
        )
