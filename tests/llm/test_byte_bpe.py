"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

from __future__ import annotations

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as some
from pyspark.sql import functions as F

from cartwheel.llm import byte_bpe
from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def build_tiktoken_encoding(ranks: dict[bytes, int], pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary.load(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(vocabulary):
    return build_tiktoken_encoding(vocabulary.ranks(), vocabulary.pattern)


@given(
    some.lists(
        some.text(max_size=60) | some.text("aeht's \n.=1é", max_size=200), max_size=5
    )
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, library, texts):
    encoded = byte_bpe.encode_texts([text.encode() for text in texts], vocabulary)
    assert encoded.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert byte_bpe.decode_lists(encoded, vocabulary).to_pylist() == [
        text.encode() for text in texts
    ]


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_unicode_character_classes_match_tiktoken(kind):
    text = "".join(chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000)
    reference = build_tiktoken_encoding(
        {bytes([value]): value for value in range(256)}, kind
    )
    [matches] = byte_bpe.split_texts([text.encode()], kind)
    assert (
        set(matches) ^ set(reference.decode(reference.encode_ordinary(text))) == set()
    )


def test_apostrophe_after_unrecognised_letter_matches_tiktoken(vocabulary, library):
    texts = ["\U000323b0's", "plain's", "a\ua7ce'll 1\U00011de0'd"]
    encoded = byte_bpe.encode_texts([text.encode() for text in texts], vocabulary)
    assert encoded.to_pylist() == [library.encode_ordinary(text) for text in texts]


@settings(max_examples=500)
@given(
    some.lists(
        some.text("ab", min_size=2, max_size=5), unique=True, min_size=4, max_size=25
    ),
    some.text("ab", min_size=6, max_size=40),
)
def test_merges_match_tiktoken_for_any_rank_order(tokens, piece):
    ranks = {bytes([value]): value for value in range(256)}
    ranks |= {token.encode(): 256 + i for i, token in enumerate(tokens)}
    expected = build_tiktoken_encoding(ranks, ".+").encode_ordinary(piece)
    assert byte_bpe.PieceEncoder(ranks).encode(piece.encode()) == expected


def test_very_long_piece_round_trips(vocabulary):
    text = b"=" * 50_000 + b"ab" * 100_000
    encoded = byte_bpe.encode_texts([text], vocabulary)
    assert byte_bpe.decode_lists(encoded, vocabulary).to_pylist() == [text]


def test_unknown_ids_decode_to_null(vocabulary, library):
    id_lists = [library.encode_ordinary("ok"), None, [], [60_000], [-1], [None]]
    decoded = byte_bpe.decode_lists(
        pa.array(id_lists, pa.list_(pa.int32())), vocabulary
    )
    assert decoded.to_pylist() == [b"ok", None, b"", None, None, None]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["awkward", "empty"])
def test_dataframe_round_trip(spark, vocabulary, library, rows):
    encoded_df = byte_bpe.encode(
        with_conflicting_columns(make_documents(spark, rows), "token_ids"), vocabulary
    )
    decoded_col = byte_bpe.decode(spark, F.col("token_ids"), vocabulary)
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_rows_equal(encoded_df.select("doc_id", "token_ids", decoded_col), expected)
