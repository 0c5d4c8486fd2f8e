"""Linear-time byte-level BPE using backtracking over Aho-Corasick matches.

Two tokens are *compatible* if BPE encodes their concatenated bytes as the same two tokens. A token
sequence is the BPE encoding of its bytes if and only if all adjacent pairs are compatible (Berglund
and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder therefore never applies merges
to the text. It scans right to left, picks the longest token compatible with the following one, and
backtracks to a shorter token at a dead end. Each suffix has a unique encoding, so no position is
reached twice.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache, lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.arrays import counts_to_offsets
from cartwheel.llm.corpus import with_struct_fields
from cartwheel.llm.piece_cache import PieceCache, pack_ids
from cartwheel.llm.workers import map_texts, ship_package

# Contractions; runs of letters, digits or symbols with an optional leading space; whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16.0, which tiktoken treats as unassigned code points.
_POST_UNICODE_16_CHARACTERS = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd"
    "\ua7e2\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1"
    "\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8"
    "\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    "\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    "\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2"
    "\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff"
    "\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)
_NONCHARACTER = "\uffff"

_PAIR_CACHE_SIZE = 2**18


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a ``.tiktoken`` rank file and the pre-tokenization pattern."""

    rank_file: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a local rank file. The file does not need to exist on the executors."""
        return cls(Path(path).read_bytes(), pattern)

    def ranks(self) -> dict[bytes, int]:
        """Map each token to its id, which is also its merge priority."""
        entries = (line.split() for line in self.rank_file.splitlines() if line)
        return {base64.b64decode(token): int(rank) for token, rank in entries}


class PieceEncoder:
    """Encodes a pre-tokenized piece to the same ids as standard BPE merging by ``ranks``."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._bytes = {rank: token for token, rank in ranks.items()}
        # The automaton matches characters, so use Latin-1 to map each byte to a unique character.
        self._automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self._automaton.make_automaton()
        self._history = cache(self._merge_history)
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def encode(self, piece: bytes) -> list[int]:
        """Return the token ids for a piece. A piece already in the vocabulary is never split."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        candidates: list[list[tuple[int, int]]] = [[] for _ in piece]
        for end_idx, match in self._automaton.iter(piece.decode("latin-1")):
            candidates[end_idx].append(match)
        token_ids, end_idx = [], len(piece) - 1
        while end_idx >= 0:
            if not candidates[end_idx]:
                end_idx += len(self._bytes[token_ids.pop()])
                continue
            length, token_id = candidates[end_idx].pop(0)
            if (
                self._compatible(token_id, token_ids[-1])
                if token_ids
                else self._history(token_id)
            ):
                token_ids.append(token_id)
                end_idx -= length
        return token_ids[::-1]

    def _merge_history(self, token_id: int) -> list[tuple[float, bytes, bytes]] | None:
        """Return (next merge rank, first part, last part) for each step of merging a token's bytes.

        Return None if the bytes do not merge into the token.
        """
        parts = [bytes([value]) for value in self._bytes[token_id]]
        history = []
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            merge_idx = ranks.index(min(ranks))
            if ranks[merge_idx] == math.inf:
                return None
            history.append((ranks[merge_idx], parts[0], parts[-1]))
            parts[merge_idx : merge_idx + 2] = [self._bytes[ranks[merge_idx]]]
        return [*history, (math.inf, parts[0], parts[0])]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Replay two tokens' merges in rank order and check that no merge crosses the boundary."""
        left_steps = self._history(left)
        right_steps = self._history(right)
        if left_steps is None:
            return False
        i = j = 0
        while True:
            (left_rank, _, suffix), (right_rank, prefix, _) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_rank = self._ranks.get(suffix + prefix, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                i += 1
            else:
                j += 1


@lru_cache(maxsize=1)
def _get_piece_cache(vocabulary: Vocabulary) -> PieceCache:
    """Return the worker process's piece cache, which is reused across tasks."""
    encoder = PieceEncoder(vocabulary.ranks())
    return PieceCache(lambda pieces: [encoder.encode(piece) for piece in pieces])


@lru_cache(maxsize=1)
def _token_bytes(vocabulary: Vocabulary) -> pa.BinaryArray:
    tokens = {rank: token for token, rank in vocabulary.ranks().items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())


def split_texts(texts: list[bytes], pattern: str) -> Iterator[list[str]]:
    """Pre-tokenize each UTF-8 text with ``pattern``, using Unicode 16 letter and digit classes."""
    splitter = regex.compile(pattern)
    strings = [text.decode(errors="replace") for text in texts]
    new_char_mask = pc.match_substring_regex(
        pa.array(strings, pa.large_string()), _POST_UNICODE_16_CHARACTERS
    )
    for string, has_new_chars in zip(strings, new_char_mask.to_pylist()):
        if has_new_chars:
            matches = splitter.finditer(
                regex.sub(_POST_UNICODE_16_CHARACTERS, _NONCHARACTER, string)
            )
            yield [string[match.start() : match.end()] for match in matches]
        else:
            yield splitter.findall(string)


def encode_texts(texts: list[bytes], vocabulary: Vocabulary) -> pa.ListArray:
    """Encode UTF-8 texts as lists of token ids."""
    pieces = [
        pa.array(matches, pa.binary())
        for matches in split_texts(texts, vocabulary.pattern)
    ]
    flat_pieces = pa.chunked_array(pieces, pa.binary()).combine_chunks()
    return _get_piece_cache(vocabulary).encode(
        flat_pieces, counts_to_offsets([len(matches) for matches in pieces])
    )


def decode_lists(token_ids: pa.ListArray, vocabulary: Vocabulary) -> pa.BinaryArray:
    """Decode each list of token ids to bytes, or null if the list is null or has an unknown id."""
    lookup_table = _token_bytes(vocabulary)
    ids = token_ids.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(lookup_table)))
    offsets = counts_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
    tokens = lookup_table.take(pc.if_else(in_range, ids, None))
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens, mask=token_ids.is_null()), b""
    )


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    outputs: Sequence[str] = ("token_ids",),
) -> DataFrame:
    """Tokenize each ``text`` in full and add the ``outputs`` columns in one pass without a shuffle.

    Available outputs are ``token_ids``, ``packed_ids`` (the ids as little-endian 32-bit integers)
    and ``decoded`` (the ids decoded back to bytes). Each match of the split pattern is encoded
    separately, and there are no special tokens.

    Null and empty texts produce no ids, invalid UTF-8 is replaced with U+FFFD, and texts and pieces
    have no length limit. Rows are encoded independently, including duplicates. Existing columns
    with the same name as an output are replaced, and all others are preserved.
    """
    output_specs = {
        "token_ids": ("array<int>", lambda token_ids: token_ids),
        "packed_ids": ("binary", pack_ids),
        "decoded": ("binary", lambda token_ids: decode_lists(token_ids, vocabulary)),
    }

    def encode_batch(texts: list[bytes]) -> dict:
        token_ids = encode_texts(texts, vocabulary)
        return {name: output_specs[name][1](token_ids) for name in outputs}

    schema = ", ".join(f"{name} {output_specs[name][0]}" for name in outputs)
    return with_struct_fields(
        documents, map_texts(documents.sparkSession, encode_batch, schema, 2**23)
    )


def decode(spark: SparkSession, token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes, or null if the array is null or has an unknown id."""
    ship_package(spark)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (decode_lists(batch, vocabulary) for batch in batches)

    return F.arrow_udf(decode_batches, "binary")(token_ids)
