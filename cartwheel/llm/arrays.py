"""NumPy utilities for text hashing and ragged arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def hash_ngrams(values: np.ndarray, size: int) -> np.ndarray:
    """Compute a 64-bit hash of every n-gram of ``size`` values in log(size) passes."""
    if len(values) < size:
        return np.empty(0, np.uint64)
    values = values.astype(np.uint64, copy=False)
    hashes, span = values, 1
    for bit in f"{size:b}"[1:]:
        multiplier = np.uint64(pow(int(GOLDEN_RATIO_64), span, 2**64))
        hashes = hashes[:-span] * multiplier + hashes[span:]
        span = 2 * span
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_RATIO_64 + values[span:]
            span = span + 1
    return mix64(hashes)


def sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window of ``width`` hashes.

    Hashes are compared by their upper 32 bits and ties resolve to the leftmost, so the selection
    depends only on the window's contents.
    """
    if len(hashes) < width:
        return np.empty(0, np.int64)
    minima = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & _LOW_32_MASK).view(np.int64)


def counts_to_offsets(counts) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row and column index in a ragged array with row lengths ``counts``."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - counts_to_offsets(counts)[rows]


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row where any column differs from the previous row."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def last_marked_indices(mask: np.ndarray) -> np.ndarray:
    """Return the index of the last true value at or before each position, or 0 if there is none."""
    return np.maximum.accumulate(np.where(mask, np.arange(len(mask)), 0))


def portions(sizes, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices of total size at most ``limit``, or a single oversized row."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop
