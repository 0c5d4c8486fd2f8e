"""Tokenization cache that avoids re-encoding repeated pieces of text."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_TOKEN_LIST_TYPE = pa.list_(pa.int32())


def pack_ids(token_ids: pa.ListArray) -> pa.BinaryArray:
    """Serialize each list of token ids as little-endian unsigned 32-bit integers."""
    offsets = token_ids.offsets.to_numpy()
    ids = token_ids.values.to_numpy()
    buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids.astype("<u4"))]
    return pa.Array.from_buffers(pa.binary(), len(token_ids), buffers)


class PieceCache:
    """LRU cache of the token ids that ``encode`` returns for each piece.

    Pieces and ids are stored in Arrow arrays, with a soft size limit of ``max_bytes``.
    """

    def __init__(
        self,
        encode: Callable[[list[bytes]], Sequence[Sequence[int]]],
        max_bytes: int = 2**26,
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._pieces = pa.array([], pa.binary())
        self._tokens = pa.array([], _TOKEN_LIST_TYPE)
        self._ages = np.empty(0, np.int32)

    def encode(self, pieces: pa.BinaryArray, offsets: np.ndarray) -> pa.ListArray:
        """Return each text's token ids, where text ``t`` is ``pieces[offsets[t]:offsets[t + 1]]``."""
        if self._pieces.nbytes + self._tokens.nbytes > self._max_bytes:
            self._forget_older_half()
        dict_encoded = pieces.dictionary_encode()
        slots = self._slots(dict_encoded.dictionary)
        tokens = self._tokens.take(slots).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(tokens.offsets.take(offsets), tokens.values)

    def _slots(self, distinct_pieces: pa.BinaryArray) -> np.ndarray:
        """Return the cache index of each piece, encoding and inserting any cache misses."""
        input_indices = (
            pc.index_in(self._pieces, value_set=distinct_pieces)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        slots = np.full(len(distinct_pieces), -1)
        slots[input_indices[hits]] = hits
        misses = distinct_pieces.filter(slots < 0)
        slots[slots < 0] = len(self._pieces) + np.arange(len(misses))
        tokens = pa.array(self._encode(misses.to_pylist()), _TOKEN_LIST_TYPE)
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._tokens = pa.concat_arrays([self._tokens, tokens])
        self._ages = np.pad(self._ages + 1, (0, len(misses)))
        self._ages[hits] = 0
        return slots

    def _forget_older_half(self) -> None:
        recent_slots = np.argsort(self._ages, kind="stable")[: len(self._ages) // 2]
        self._pieces, self._tokens = self._pieces.take(recent_slots), self._tokens.take(
            recent_slots
        )
        self._ages = self._ages[recent_slots]
