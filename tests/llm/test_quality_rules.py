"""Tests for the quality rules, checked against a pure-Python reference implementation."""

from __future__ import annotations

import random
import re
from collections import Counter

from cartwheel.llm.quality_rules import QualityThresholds, apply_quality_rules
from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    keyed,
    get_physical_plan,
    collect_sorted_tuples,
)

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_statistics(text: str) -> tuple:
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.encode().split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A ", "c\n", "\n", " ", "#", "é\t", "d ", "e "]
    rows = [
        (i, "".join(rng.choices(fragments, k=i))) for i in range(120)
    ] + make_edge_case_rows()
    documents = with_conflicting_columns(
        make_documents(spark, rows), "words", "host", "lines", "n_words", "kept"
    )
    result_df = apply_quality_rules(documents)
    assert_rows_equal(
        result_df.select("doc_id", *STATISTIC_COLUMNS),
        [(doc_id, *brute_force_statistics(text or "")) for doc_id, text in rows],
    )


def test_removes_boilerplate_lines_per_host(spark):
    banner = prose(0, 70)
    rows = [
        (doc_id, f"Page {doc_id} of  9\n{prose(doc_id, 60)}\n\nPAGE 0 OF 1\r", "busy")
        for doc_id in range(1, 5)
    ]
    rows += [
        (doc_id, f"Page 1 of 9\n{prose(doc_id, 60)}", "calm")
        for doc_id in (11, 12, 13, 13, 13)
    ]
    rows += [
        (doc_id, f"{banner}\n{prose(doc_id, num_words)}", None)
        for doc_id, num_words in enumerate([0, 69, 70, 200], 21)
    ]
    result_df = apply_quality_rules(make_documents(spark, rows))
    assert result_df.count() == len(rows)
    rows_by_id = keyed(result_df.distinct(), "doc_id")
    assert rows_by_id[1]["clean_text"] == f"{prose(1, 60)}\n"
    assert (
        rows_by_id[1]["removed_lines"],
        rows_by_id[1]["removed_words"],
        rows_by_id[1]["kept"],
    ) == ([0, 3], 8, True)
    assert rows_by_id[13]["clean_text"] == f"Page 1 of 9\n{prose(13, 60)}"
    assert [rows_by_id[doc_id]["kept"] for doc_id in (21, 22, 23, 24)] == [
        False,
        False,
        True,
        True,
    ]


def test_boilerplate_threshold_scales_with_host_document_count(spark):
    texts = ["in five"] * 5 + ["in six"] * 6 + [prose(seed, 3) for seed in range(39)]
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    rows += [
        (doc_id, "in nine" if doc_id < 109 else prose(doc_id, 3), "b")
        for doc_id in range(100, 300)
    ]
    result_df = apply_quality_rules(
        make_documents(spark, rows),
        limits=QualityThresholds(line_percent=10, never_allowed=8),
    )
    expected = [(doc_id,) for doc_id in (*range(5, 11), *range(100, 109))]
    assert collect_sorted_tuples(result_df.where("depleted"), "doc_id") == expected


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    result_df = apply_quality_rules(make_documents(spark, []))
    assert_rows_equal(result_df, [])
    assert not re.search("Python|Pandas", get_physical_plan(result_df))
