"""Tests for token files: varbyte encoding and round trips against Hugging Face tokenizers."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as some
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from cartwheel.llm import varbyte
from cartwheel.llm.token_files import TokenizerFile, read_tokens, write_tokens
from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents,
    prose,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def test_varbyte_layout_matches_spec():
    control, data = varbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 11]))
    assert control.tobytes() == bytes([0b11_10_01_00, 0])
    assert data.tolist() == [*range(1, 12), 0, 0, 0]


@given(
    some.lists(
        some.integers(0, 2**32 - 1) | some.sampled_from([255, 256, 2**16, 2**24])
    )
)
def test_varbyte_round_trip(values):
    control, data = varbyte.encode(np.array(values, np.uint32))
    assert varbyte.decode(control, data, len(values)).tolist() == values


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_documents_round_trip_in_sorted_order(spark, tmp_path, many_partitions, name):
    rows = [(50 - i, prose(i, i)) for i in range(100)] + [
        (99, "a \x01 b\x01"),
        *make_edge_case_rows(),
    ]
    documents = with_conflicting_columns(
        make_documents(spark, rows), "start", "token_ids", "part"
    )
    write_tokens(
        documents, TokenizerFile.load(tokenizer_file(name), end_id=2), str(tmp_path)
    )
    reference = Tokenizer.from_file(tokenizer_file(name))
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""))
    token_ids = [
        reference.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in rows
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    (tmp_path / "tokens-000000-of-a-lost-task.bin").write_bytes(b"unfinished")
    assert_rows_equal(
        read_tokens(spark, str(tmp_path)),
        list(zip((row[0] for row in rows), offsets, token_ids)),
    )
    counts = Counter(token for document in token_ids for token in document)
    ranked_tokens = np.fromfile(tmp_path / "ranks.bin", "<u4").tolist()
    assert ranked_tokens == sorted(counts, key=lambda token: (-counts[token], token))
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("tokens-*"))
        < 2 * counts.total()
    )


@pytest.mark.parametrize("text", ["'a copy'", "concat(repeat('same opening ', 9), id)"])
def test_skewed_doc_id_is_split_across_partitions(
    spark, tmp_path, many_partitions, text
):
    documents = spark.range(0, 800, 1, 8).selectExpr("7 AS doc_id", f"{text} AS text")
    tokenizer = TokenizerFile.load(tokenizer_file("word_bpe_49k.json"), end_id=2)
    write_tokens(documents, tokenizer, str(tmp_path))
    sizes = [
        frame.size for frame in spark.read.parquet(str(tmp_path / "index")).collect()
    ]
    assert max(sizes) < sum(sizes) / 3
    stored_rows = sorted(read_tokens(spark, str(tmp_path)).collect())
    offsets = accumulate((len(row.token_ids) for row in stored_rows[:-1]), initial=0)
    assert (len(stored_rows), [row.start for row in stored_rows]) == (
        800,
        list(offsets),
    )


def test_empty_input_writes_empty_index(spark, tmp_path):
    tokenizer = TokenizerFile.load(tokenizer_file("word_bpe_49k.json"), end_id=2)
    write_tokens(make_documents(spark, []), tokenizer, str(tmp_path))
    assert_rows_equal(read_tokens(spark, str(tmp_path)), [])
    with pytest.raises(FileExistsError):
        write_tokens(make_documents(spark, []), tokenizer, str(tmp_path))


def test_read_raises_on_corrupt_frame(spark, tmp_path):
    tokenizer = TokenizerFile.load(tokenizer_file("word_bpe_49k.json"), end_id=2)
    write_tokens(make_documents(spark, [(1, "a few words")]), tokenizer, str(tmp_path))
    [file] = tmp_path.glob("tokens-*")
    # Intentionally corrupt the last byte.
    file.write_bytes(file.read_bytes()[:-1] + b"\xff")
    with pytest.raises(PythonException, match="damaged"):
        read_tokens(spark, str(tmp_path)).collect()
