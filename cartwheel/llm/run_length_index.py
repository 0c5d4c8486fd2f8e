"""A run-length Burrows-Wheeler transform (BWT) index for computing matching statistics.

This is the r-index of Gagie, Navarro and Prezza (2018): the BWT is run-length encoded, and the
suffix array is sampled only at the first and last row of each run. Patterns are streamed through
it from right to left as in PHONI (Boucher et al., 2021).

One index holds many independent *collections* of strings. Every symbol is tagged with its
collection id, so each collection has its own BWT block and matching is vectorized across patterns.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cartwheel.llm.arrays import counts_to_offsets, last_marked_indices, mark_run_starts

# A symbol is a byte value plus one; 0 is the string terminator.
_SYMBOL_BITS = 9
_FIRST_SORT_DEPTH = 4
_COMPARISON_CHUNK_SIZE = 16


class RunLengthIndex:
    """Indexes the first ``lengths`` bytes of each row of ``strings`` in the row's collection.

    ``collections`` must contain ascending ids below 2**27.
    """

    def __init__(
        self, strings: np.ndarray, lengths: np.ndarray, collections: np.ndarray
    ):
        columns = np.arange(strings.shape[1] + _FIRST_SORT_DEPTH)
        padded = np.pad(strings, ((0, 0), (0, _FIRST_SORT_DEPTH))).astype(np.int16) + 1
        padded *= columns < lengths[:, None]
        is_valid = (columns <= lengths[:, None])[:, : strings.shape[1] + 1]
        prefixes = np.repeat(
            collections[:, None].astype(np.int64), is_valid.shape[1], axis=1
        )
        for shift in range(_FIRST_SORT_DEPTH):
            prefixes <<= _SYMBOL_BITS
            prefixes |= padded[:, shift : shift + is_valid.shape[1]]
        text = padded[:, : is_valid.shape[1]][is_valid]
        ends = np.cumsum(lengths + 1) - 1
        suffix_array = _build_suffix_array(
            prefixes[is_valid], np.repeat(ends, lengths + 1)
        )
        tags = np.repeat(collections.astype(np.int64) << _SYMBOL_BITS, lengths + 1)
        self._keep_runs(tags | text[suffix_array - 1], suffix_array)
        self._size = len(text)
        self._ahead = sliding_window_view(
            np.pad(text, (0, _COMPARISON_CHUNK_SIZE)), _COMPARISON_CHUNK_SIZE
        )

    def _keep_runs(self, bwt: np.ndarray, suffix_array: np.ndarray) -> None:
        """Run-length encode the BWT, sorting the runs by symbol and then by row."""
        first = np.flatnonzero(mark_run_starts(bwt))
        last = np.append(first[1:], len(bwt)) - 1
        keys = bwt[first] * len(bwt) + first
        order = np.argsort(keys)
        self._keys, self._first, self._last = keys[order], first[order], last[order]
        self._symbols = bwt[self._first]
        self._first_sample, self._last_sample = (
            suffix_array[self._first],
            suffix_array[self._last],
        )
        # In this order, the LF mapping sends the runs to consecutive row ranges.
        self._step = counts_to_offsets(self._last - self._first + 1)[:-1] - self._first

    @property
    def runs(self) -> int:
        """The number of runs in the BWT, which is small for repetitive strings."""
        return len(self._keys)

    def matching_statistics(
        self, patterns: np.ndarray, lengths: np.ndarray, collections: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length from each position of each pattern in its collection."""
        statistics = np.zeros(patterns.shape, np.int32)
        tags = collections.astype(np.int64) << _SYMBOL_BITS
        # Per pattern: a row whose suffix starts with the match, its text position and match length.
        rows, positions, match_lengths = np.zeros((3, len(patterns)), np.int64)
        for column in reversed(range(lengths.max(initial=0))):
            active = np.flatnonzero(lengths > column)
            symbols = tags[active] + patterns[active, column] + 1
            state = self._prepend(
                symbols, rows[active], positions[active], match_lengths[active]
            )
            rows[active], positions[active], match_lengths[active] = state
            statistics[:, column] = match_lengths
        return statistics

    def _prepend(
        self,
        symbols: np.ndarray,
        rows: np.ndarray,
        positions: np.ndarray,
        match_lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Extend matches to the left by one symbol, shortening them on the right as needed.

        If the current row's BWT symbol does not match, the best matching row is at the end of the
        symbol's nearest run above or the start of its nearest run below. Both rows are sampled, so
        an empty match, which has no text position yet, also starts from one of them.
        """
        next_runs = np.searchsorted(self._keys, symbols * self._size + rows, "right")
        runs = next_runs - 1
        has_above = (runs >= 0) & (self._symbols[runs] == symbols)
        misses = np.flatnonzero(
            (match_lengths == 0) | ~has_above | (rows > self._last[runs])
        )
        above = runs[misses]
        below = np.minimum(next_runs[misses], self.runs - 1)
        has_below = (next_runs[misses] < self.runs) & (
            self._symbols[below] == symbols[misses]
        )
        samples = self._last_sample[above], self._first_sample[below]
        lcp_above, lcp_below = (
            self._common_prefix(
                positions[misses], sample, np.where(exists, match_lengths[misses], -1)
            )
            for sample, exists in zip(samples, (has_above[misses], has_below))
        )
        runs[misses] = np.where(lcp_above >= lcp_below, above, below)
        rows[misses] = np.where(
            lcp_above >= lcp_below, self._last[above], self._first[below]
        )
        positions[misses] = np.where(lcp_above >= lcp_below, *samples)
        match_lengths[misses] = np.maximum(lcp_above, lcp_below)
        # If the symbol is not in the collection, the length is -1 here, giving an empty match.
        return rows + self._step[runs], positions - 1, match_lengths + 1

    def _common_prefix(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length per position pair, capped at ``limits``."""
        lcp = np.zeros(len(left), np.int64)
        active = np.flatnonzero(limits > 0)
        while len(active):
            offsets = lcp[active]
            mismatches = (
                self._ahead[left[active] + offsets]
                != self._ahead[right[active] + offsets]
            )
            has_mismatch = mismatches.any(axis=1)
            lcp[active] += np.where(
                has_mismatch, mismatches.argmax(axis=1), _COMPARISON_CHUNK_SIZE
            )
            active = active[~has_mismatch & (lcp[active] < limits[active])]
        return np.minimum(lcp, limits)


def _build_suffix_array(prefixes: np.ndarray, string_ends: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    ``prefixes`` are the initial sort keys, built from each suffix's leading symbols. Suffixes that
    are equal up to the end of their strings are ordered by position.
    """
    size, depth = len(prefixes), _FIRST_SORT_DEPTH
    suffix_array = np.argsort(prefixes)
    ranks = np.empty(size, np.int64)
    rows = np.arange(size)
    keys = prefixes[suffix_array]
    while True:
        is_run_start = mark_run_starts(keys)
        ranks[suffix_array[rows]] = rows[last_marked_indices(is_run_start)]
        rows = rows[~(is_run_start & np.append(is_run_start[1:], True))]
        if not len(rows):
            return suffix_array
        tied = suffix_array[rows]
        next_ranks = ranks[np.minimum(tied + depth, size - 1)]
        keys = ranks[tied] * size + np.where(
            tied + depth > string_ends[tied], tied, next_ranks
        )
        order = np.argsort(keys)
        suffix_array[rows], keys, depth = tied[order], keys[order], 2 * depth
