"""Tests for the language and quality classifiers: held-out accuracy and edge-case handling."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import queries
from cartwheel.llm.boosting import BoostingConfig, fit_trees
from cartwheel.llm.corpus import read_table
from cartwheel.llm.language import (
    TrainingConfig,
    identify_languages,
    predict_languages,
    train_language_model,
)
from cartwheel.llm.quality_classifier import (
    STATISTICS,
    filter_high_quality,
    score_quality,
    compute_text_statistics,
    train_quality_model,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents,
    prose,
    make_dataframe,
    with_conflicting_columns,
)
from tests.support import records, collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def documents(spark, sample_dir):
    return read_table(spark, sample_dir, "documents")


@pytest.fixture(scope="module")
def language_model(documents):
    return train_language_model(documents.filter("doc_id % 2 = 0"))


def test_language_accuracy_on_held_out_documents(spark, sample_dir, documents):
    predictions_df = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(documents, "doc_id")
    )
    correct = [
        row["lang_pred"] == row["lang"] for row in records(predictions_df.drop("text"))
    ]
    assert len(correct) > 200 and np.mean(correct) > 0.98


def test_confidence_is_calibrated_on_single_words(documents, language_model):
    held_out = records(documents.filter("doc_id % 2 = 1"))
    words = [
        (word, row["lang"]) for row in held_out for word in row["text"].split()[20:26]
    ]
    predictions = predict_languages(
        [word.encode() for word, _ in words], language_model
    )
    correct = predictions["lang_pred"] == np.array([lang for _, lang in words])
    assert abs(predictions["score"].mean() - correct.mean()) < 0.08
    assert (
        correct[predictions["accepted"]].mean()
        > 0.9
        > 0.7
        > correct[~predictions["accepted"]].mean()
    )


def test_unknown_script_is_rejected(language_model):
    predictions = predict_languages(
        ["это не выученный язык".encode(), "日本語の文".encode()], language_model
    )
    assert set(predictions["lang_pred"]) <= set(language_model.languages)
    assert not predictions["accepted"].any()


def test_language_prediction_uses_entire_text(documents, language_model):
    long_documents_df = documents.filter("n_chars > 2000")
    german, french = (
        long_documents_df.filter(F.col("lang") == lang).first()["text"]
        for lang in ("de", "fr")
    )
    text = german[:2_000] * 50 + french[:2_000] * 200
    assert predict_languages([text.encode()], language_model)["lang_pred"].tolist() == [
        "fr"
    ]


def test_language_identification_handles_edge_case_rows(spark):
    training_rows = [
        (1, "aaa aab", None, "a"),
        (None, "zzz zzy", None, "z"),
        (2, None, None, "q"),
    ]
    df = make_documents(
        spark, [*training_rows, *make_edge_case_rows(), (3, "12 + 3 €")]
    )
    df = with_conflicting_columns(df, "score", "lang_pred", "place", "subwords")
    model = train_language_model(df, TrainingConfig(steps=500))
    predictions = records(identify_languages(df, model))
    assert model.languages == ("a", "z") and len(predictions) == df.count()
    for row in predictions:
        assert (row["lang_pred"] == "und") == (
            not any(map(str.isalpha, row["text"] or ""))
        )
        assert 0 <= row["score"] <= 1


def test_language_is_undetermined_without_training_data(spark):
    model = train_language_model(make_documents(spark, []))
    predictions_df = identify_languages(make_documents(spark, [(1, "words")]), model)
    assert collect_sorted_tuples(predictions_df, "lang_pred", "score", "accepted") == [
        ("und", 0.0, False)
    ]
    assert identify_languages(make_documents(spark, []), model).count() == 0


def test_boosted_trees_learn_xor_and_match_manual_traversal():
    samples = np.random.default_rng(0).random((3_000, 4))
    labels = (samples[:, 0] > 0.3) ^ (samples[:, 2] > 0.6)
    model = fit_trees(samples[:2_000], labels[:2_000].astype(float), BoostingConfig())
    probabilities = model.probabilities(samples[2_000:])
    assert np.mean((probabilities > 0.5) == labels[2_000:]) > 0.97
    margin = model.base
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (
                2 if samples[2_000, features[node]] > thresholds[node] else 1
            )
        margin += leaves[node - len(features)]
    assert probabilities[0] == pytest.approx(1 / (1 + np.exp(-margin)))


def test_computes_text_statistics():
    empty_row, row = compute_text_statistics([b"", b"Go on now.\nGo on now.\n#### 12"])
    stats = dict(zip(STATISTICS, row))
    assert not empty_row.any()
    assert (stats["words"], stats["lines"], stats["symbols"]) == (8, 3, 4 / 29)
    assert (stats["distinct_words"], stats["distinct_triples"]) == (5 / 8, 5 / 6)
    assert stats["distinct_lines"] == stats["finished_lines"] == 2 / 3


def test_quality_recall_per_class_on_held_out_documents(spark, large_sample_dir):
    scores_df = queries.quality_scores(spark, large_sample_dir).filter("held_out")
    rows = records(
        scores_df.join(read_table(spark, large_sample_dir, "labels"), "doc_id")
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows)
    for label in (0, 1):
        assert (
            np.mean(
                [row["predicted"] == label for row in rows if row["quality"] == label]
            )
            > 0.9
        )


def test_quality_model_handles_edge_case_rows_and_labels(spark):
    rows = [
        (doc_id, prose(doc_id, 80).replace(" ", " " if doc_id % 2 else "### "))
        for doc_id in range(60)
    ]
    df = with_conflicting_columns(
        make_documents(spark, [*rows, *make_edge_case_rows()]), "score", "quality"
    )
    labels = [(doc_id, doc_id % 2) for doc_id in range(40)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (777, 0),
        (8_999, 1),
    ]
    model = train_quality_model(
        df, make_dataframe(spark, LABELS_SCHEMA, labels), max_training_rows=35
    )
    scored_rows = records(score_quality(df, model))
    assert len(scored_rows) == df.count() and all(
        0 <= row["score"] <= 1 for row in scored_rows
    )
    filtered_df = filter_high_quality(df, model)
    assert filtered_df.columns == df.columns
    assert collect_sorted_tuples(filtered_df.filter("doc_id < 60"), "doc_id") == [
        (doc_id,) for doc_id in range(1, 60, 2)
    ]


def test_quality_score_is_neutral_without_labels(spark):
    model = train_quality_model(
        make_documents(spark, []), make_dataframe(spark, LABELS_SCHEMA, [])
    )
    scores_df = score_quality(make_documents(spark, [(1, None)]), model)
    assert collect_sorted_tuples(scores_df, "score", "predicted") == [(0.5, 1)]
    assert score_quality(make_documents(spark, []), model).count() == 0
