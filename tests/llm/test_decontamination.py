"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

from __future__ import annotations

import random
import re

import pytest

from cartwheel.llm.decontamination import drop_contaminated, find_contamination, winnow
from cartwheel.llm.words import WHITESPACE, Words
from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents,
    prose,
    make_dataframe,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_sorted_tuples

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(
    text: str | None, items: list[tuple], window: int
) -> tuple:
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        size = min(window, len(item_words))
        ngrams = {item_words[i : i + size] for i in range(len(item_words) - size + 1)}
        for i in range(len(words) if item_words else 0):
            if words[i : i + size] in ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    starts = sorted(hit_positions - {i + 1 for i in hit_positions})
    ends = sorted({i + 1 for i in hit_positions} - hit_positions)
    contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
    return (
        len(words),
        len(hit_positions),
        starts,
        ends,
        sorted(matched_ids - {None}),
        contaminated,
    )


@pytest.mark.parametrize("window", [13, 6])
def test_contamination_matches_brute_force(spark, window):
    rng = random.Random(window)
    passage = prose(1, 40).split()

    def make_random_text(num_words: int) -> str:
        return " ".join(rng.choices(["a", "B,", "ç"], [5, 4, 1], k=num_words))

    items = [
        (size, make_random_text(size)) for size in (5, 7, 8, 9, 12, 13, 14, 30, 60)
    ]
    items += [
        (100, " ".join(passage)),
        (100, " ".join(passage)),
        (101, "ÉCOLE"),
        (102, "ha ha ha"),
    ]
    items += [(None, "twice spaced"), (103, None), (104, "?!")]
    texts = [make_random_text(rng.randint(0, 200)) for _ in range(60)]
    texts += [
        f"{prose(2, 247)} {'-'.join(passage[3 : 3 + size]).upper()}"
        for size in (5, 12, 13, 30)
    ]
    texts += [
        f"{' '.join(passage[:13])} {prose(3, 248)}",
        " ".join(passage[:7]),
        " ".join(passage[7:13]),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(), (0, texts[0]), (None, texts[1])]
    documents = with_conflicting_columns(
        make_documents(spark, rows), "item_id", "n_words", "prints"
    )
    result_df = find_contamination(
        documents,
        with_conflicting_columns(make_dataframe(spark, ITEMS_SCHEMA, items), "doc_id"),
        window,
    )
    columns = (
        "doc_id",
        "n_words",
        "n_hit",
        "spans.start",
        "spans.end",
        "item_ids",
        "contaminated",
    )
    assert_rows_equal(
        result_df.select(*columns),
        [
            (doc_id, *brute_force_contamination(text, items, window))
            for doc_id, text in rows
        ],
    )


def test_winnowing_selects_sparse_ngrams_with_bounded_gaps():
    words = Words([prose(1, 5_000).encode()], WHITESPACE)
    _, positions, _ = winnow(words, words.hashes(), 13)
    assert len(positions) < 1_400 and max(positions[1:] - positions[:-1]) <= 7


def test_drops_only_contaminated_rows(spark):
    passage = prose(1, 20)
    rows = [
        (1, passage),
        (1, "clean"),
        (None, passage),
        (None, None),
        (2, f"{passage} {prose(2, 500)}"),
    ]
    documents = with_conflicting_columns(make_documents(spark, rows), "contaminated")
    clean_df = drop_contaminated(
        documents, make_dataframe(spark, ITEMS_SCHEMA, [(1, passage)])
    )
    assert clean_df.columns == documents.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), [rows[1], rows[3], rows[4]])


def test_empty_tables(spark):
    result_df = find_contamination(
        make_documents(spark, [(1, "two words")]),
        make_dataframe(spark, ITEMS_SCHEMA, []),
    )
    assert collect_sorted_tuples(
        result_df, "n_words", "n_hit", "item_ids", "contaminated"
    ) == [(2, 0, [], False)]
    assert_rows_equal(
        find_contamination(
            make_documents(spark, []), make_dataframe(spark, ITEMS_SCHEMA, [(1, "a")])
        ),
        [],
    )
