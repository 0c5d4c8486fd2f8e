"""Tests for the corpus queries and the end-to-end pipeline on sample tables."""

from __future__ import annotations

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from cartwheel.llm import queries
from cartwheel.llm.corpus import read_table
from cartwheel.llm.secret_scan import MASK
from cartwheel.statements import load_statement
from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents,
    prose,
    make_dataframe,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    records,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def library():
    vocabulary = queries.multilingual_vocabulary()
    ranks = vocabulary.ranks()
    return tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    "name",
    [
        "archived_pages",
        "near_duplicate_groups",
        "benchmark_overlap",
        "quality_rule_verdicts",
        "repeated_span_removal",
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, side_by_side, name):
    def check_query(name):
        assert_matches_sql(
            getattr(queries, name)(spark, sample_dir), load_statement(name), sample_dir
        )

    side_by_side(check_query)


def test_round_trip_digests_match_tiktoken(spark, sample_dir, library):
    expected = []
    for doc_id, text in collect_sorted_tuples(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        token_ids = np.array(library.encode_ordinary(text), "<u4")
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (token_ids, text.encode())
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert_rows_equal(queries.byte_bpe_round_trip(spark, sample_dir), expected)


def test_stored_tokens_match_hugging_face_tokenizer(spark, sample_dir):
    doc_ids, texts = zip(
        *collect_sorted_tuples(
            read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    encodings = (tokenizer.encode(text, add_special_tokens=False) for text in texts)
    token_ids = [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert_rows_equal(queries.stored_tokens(spark, sample_dir), list(expected))


def run_pipeline(spark, data_dir, documents, labels=(), benchmark=()) -> list[dict]:
    tables = {
        "documents": with_conflicting_columns(
            make_documents(spark, documents), "score", "kept", "secrets"
        ),
        "labels": make_dataframe(spark, "doc_id long, quality int", labels),
        "benchmark": make_dataframe(spark, "item_id long, text string", benchmark),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return records(corpus_pipeline.run(spark, str(data_dir)))


def test_pipeline_applies_all_stages(spark, tmp_path, library):
    clean_rows = [(doc_id, prose(doc_id, 150)) for doc_id in range(30)]
    low_quality_rows = [
        (doc_id, prose(doc_id, 150).replace(" ", "$$$ ")) for doc_id in range(30, 60)
    ]
    passage = prose(99, 30)
    # Dummy token, not a real credential.
    secret_template = prose(98, 400) + ' token = "{}"'
    token = "5c0e91ab73d4f2681b9e07c3a5d8f4216e7b90cd"
    rows_to_drop = [
        (70, clean_rows[0][1]),
        (71, clean_rows[1][1] + " again"),
        (72, f"{prose(97, 120)} {passage}"),
    ]
    documents = [
        *clean_rows,
        *low_quality_rows,
        *rows_to_drop,
        (73, secret_template.format(token)),
    ]
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(5, 55)]
    rows = run_pipeline(spark, tmp_path, documents, labels, [(1, passage)])
    actual = sorted((row["doc_id"], library.decode(row["token_ids"])) for row in rows)
    assert actual == [*clean_rows, (73, secret_template.format(MASK))]
    assert all(
        row["round_trip"] and row["score"] == row["row_key"] == "clash" for row in rows
    )


@pytest.mark.parametrize(
    "documents", [make_edge_case_rows(), []], ids=["awkward", "empty"]
)
def test_pipeline_drops_only_duplicates_from_edge_case_input(
    spark, tmp_path, library, documents
):
    rows = run_pipeline(spark, tmp_path, documents)
    actual = [(row["doc_id"], library.decode(row["token_ids"])) for row in rows]
    assert len(actual) == len(set(documents))
    assert set(actual) == {(doc_id, text or "") for doc_id, text in documents}
