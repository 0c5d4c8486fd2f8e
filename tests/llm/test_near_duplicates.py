"""Tests for MinHash near-duplicate detection, checked against an all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from cartwheel.llm.minhash import MinHash
from cartwheel.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_sorted_tuples

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_near_duplicates(rows: list[tuple], shingle_size: int) -> list[tuple]:
    word_lists = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in word_lists
    ]
    groups = list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        num_shared = len(a & b)
        if num_shared and 100 * num_shared >= 80 * (len(a) + len(b) - num_shared):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    ids_by_group = {group: [] for group in groups}
    for group, (doc_id, _) in zip(groups, rows):
        ids_by_group[group] += [] if doc_id is None else [doc_id]
    min_ids = [min(ids_by_group[group], default=None) for group in groups]
    return [
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(("size", "slice_weight"), [(4, 2**17), (5, 3_000)])
def test_groups_match_brute_force(spark, many_partitions, size, slice_weight):
    rng, texts = random.Random(size), []
    for seed in range(4):
        variants = [prose(seed, 120)]
        for _ in range(70):
            variants.append(
                apply_random_edits(rng.choice(variants), rng.randint(0, 4), rng)
            )
        texts += variants
    source_words = prose(9, 400).split()
    texts += [
        " ".join(source_words[start : start + 100]) for start in range(0, 300, 10)
    ]
    texts += [" ".join(source_words[-size - extra :]) for extra in (2, 3, 4)]
    texts += ["Two Words", "two\twords", "two words more", "É", "é", "", ""]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows(), (None, texts[0])]
    documents = with_conflicting_columns(
        make_documents(spark, rows), "node", "digest", "kept", "component"
    )
    result_df = find_near_duplicates(
        documents, MinHash(shingle_words=size), slice_weight
    )
    assert_rows_equal(
        result_df.select(*COLUMNS), brute_force_near_duplicates(rows, size)
    )


def test_keeps_one_row_per_group(spark):
    text, other_text = prose(1, 200), prose(2, 200)
    rows = [(5, text), (3, text + " more"), (3, text + " more"), (None, text)]
    rows += [(8, other_text), (8, other_text + " x"), (10, None), (11, None), (12, " ")]
    documents = with_conflicting_columns(make_documents(spark, rows), "group", "kept")
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (3,),
        (8,),
        (10,),
        (11,),
        (12,),
    ]


def test_heavily_duplicated_row_triggers_skew_join(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    rows = [(doc_id, prose(doc_id, 20)) for doc_id in range(20)] + [
        (20, prose(20, 400))
    ] * 1_000
    deduplicated_df = drop_near_duplicates(make_documents(spark, rows).repartition(4))
    assert sorted(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == sorted(set(rows))
    deduplicated_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    joins = [line for line in final_plan.splitlines() if "LeftSemi" in line]
    assert joins and all("skew=true" in line for line in joins)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(find_near_duplicates(make_documents(spark, [])), [])


def make_signature_pairs(
    minhash: MinHash, num_shared: int, num_exclusive: int, num_pairs: int
):
    hashes = np.random.default_rng(0).integers(
        2**63, size=(num_pairs, num_shared + 2 * num_exclusive), dtype=np.uint64
    )
    signatures = [
        minhash.signature(shingles)
        for row in hashes
        for shingles in (row[num_exclusive:], row[:-num_exclusive])
    ]
    return np.array(signatures), np.arange(2 * num_pairs).reshape(-1, 2)


@pytest.mark.parametrize("miss_probability", [1e-7, 0.05])
def test_pruning_respects_miss_probability_and_drops_dissimilar_pairs(miss_probability):
    minhash = MinHash(miss_probability=miss_probability)
    retained_at_threshold = minhash.survivors(
        *make_signature_pairs(minhash, 80, 10, 2_000)
    )
    assert 2_000 - len(retained_at_threshold) <= 2_000 * miss_probability
    assert len(minhash.survivors(*make_signature_pairs(minhash, 50, 25, 500))) == 0


def test_signature_match_counts_have_binomial_mean_and_variance():
    signatures, _ = make_signature_pairs(MinHash(), 80, 10, 2_000)
    matches = (signatures[0::2] == signatures[1::2]).sum(axis=1)
    assert matches.mean() == pytest.approx(256 * 0.8, rel=0.005)
    assert matches.var() == pytest.approx(256 * 0.8 * 0.2, rel=0.1)


def test_lsh_banding_respects_miss_probability():
    num_bands, rows_per_band = MinHash().banding
    assert (
        num_bands * rows_per_band <= 256
        and (1 - 0.8**rows_per_band) ** num_bands <= 1e-7
    )
