"""Language identification from averaged embeddings of hashed subwords.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Its
confidence is calibrated on held-out text so that low-confidence predictions can be rejected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.corpus import (
    hash_to_unit_interval,
    row_key,
    text_or_empty,
    with_struct_fields,
)
from cartwheel.llm.words import NOT_ALPHANUMERIC
from cartwheel.llm.workers import map_texts

UNDETERMINED_LANGUAGE = "und"

_LETTER = regex.compile(r"\p{L}")
_NOT_LETTERS = NOT_ALPHANUMERIC + b"0123456789"
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))
_HASH_FACTOR = np.uint32(0x9E3779B1)
_MAX_SUBWORD_LENGTH = 4
_SUBWORD_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Training uses at most ``max_texts`` labelled texts, split evenly across languages. The
    confidence threshold is chosen so that accepted held-out predictions reach ``precision``.
    """

    max_texts: int = 4_000
    bucket_bits: int = 17
    dimensions: int = 16
    steps: int = 40_000
    learning_rate: float = 1.0
    precision: float = 0.99
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """An embedding per hash bucket, a weight vector per language, and calibration parameters.

    Logits are scaled by ``sharpness * n / (n + patience)`` for a text of ``n`` subwords, because
    the mean embedding alone does not reflect the sample size.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    patience: float = 0.0
    min_confidence: float = 0.5

    @property
    def bucket_bits(self) -> int:
        return len(self.embeddings).bit_length() - 1

    def logits(self, subwords: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each language."""
        total = np.zeros(len(self.weights), np.float32)
        for start in range(0, len(subwords), _SUBWORD_BATCH_SIZE):
            vectors = self.embeddings.take(
                subwords[start : start + _SUBWORD_BATCH_SIZE], axis=0
            )
            total += np.einsum("ij->j", vectors)
        return total / max(len(subwords), 1) @ self.weights

    def probabilities(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities, given rows of logits and each row's subword count."""
        scales = self.sharpness * n_subwords / np.maximum(n_subwords + self.patience, 1)
        return _softmax(logits * scales[:, None])


def hash_subwords(text: bytes, bucket_bits: int) -> np.ndarray:
    """Return the hash buckets of all character 2- to 4-grams in each space-padded word."""
    words = b" ".join([b"", *text.translate(_NON_LETTERS_TO_SPACES).split(), b""])
    characters = np.frombuffer(
        words.decode(errors="replace").lower().encode("utf-32-le"), "<u4"
    )
    hashes = characters * _HASH_FACTOR
    within_word = np.ones(len(characters), bool)
    subword_hashes = []
    for offset in range(1, _MAX_SUBWORD_LENGTH):
        hashes = (hashes[:-1] + characters[offset:]) * _HASH_FACTOR
        within_word = within_word[:-1]
        subword_hashes.append(hashes[within_word])
        within_word &= characters[offset:] != ord(" ")
    return (np.concatenate(subword_hashes) >> (32 - bucket_bits)).view(np.int32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class _TrainingExample:
    """The distinct subwords of a labelled text and their cumulative counts."""

    language: int
    subwords: np.ndarray
    totals: np.ndarray

    def draw(self, rng: np.random.Generator) -> np.ndarray:
        """Sample 4 to 512 subwords from the whole text to simulate texts of varying length."""
        positions = rng.integers(self.totals[-1], size=int(2 ** rng.uniform(2, 9)))
        return self.subwords[np.searchsorted(self.totals, positions, "right")]


def train_language_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on documents with a non-null ``lang`` and at least one letter in ``text``.

    Executors reduce the sampled texts to subword counts, and only those are collected. Every fifth
    text of a language is held out for calibration. If there are no labelled texts, the model has
    no languages and classifies every text as undetermined.
    """
    languages, examples = _collect_labelled_sample(documents, config)
    rng = np.random.default_rng(config.seed)
    model = LanguageModel(
        languages,
        # Subwords unseen in training stay at zero, so unknown scripts get low confidence.
        embeddings=np.zeros((2**config.bucket_bits, config.dimensions), np.float32),
        weights=rng.normal(0, 1, (config.dimensions, len(languages))).astype(
            np.float32
        ),
    )
    train_set = [
        example for group in examples for i, example in enumerate(group) if i % 5 != 4
    ]
    holdout_set = [example for group in examples for example in group[4::5]]
    if train_set:
        _run_sgd(model, train_set, config, rng)
    return _calibrate_model(model, holdout_set, config, rng) if holdout_set else model


def _collect_labelled_sample(
    documents: DataFrame, config: TrainingConfig
) -> tuple[tuple[str, ...], list[list[_TrainingExample]]]:
    labelled = documents.select("doc_id", "text", F.col("lang").cast("string"))
    labelled = labelled.filter(
        F.col("lang").isNotNull() & text_or_empty().rlike(_LETTER.pattern)
    )
    lang_counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    lang_counts = dict(lang_counts.limit(config.max_texts).collect())
    if not lang_counts:
        return (), []

    def count_subwords(texts: list[bytes]) -> dict:
        bags = [
            np.unique_counts(hash_subwords(text, config.bucket_bits)) for text in texts
        ]
        return {
            "subwords": [bag.values for bag in bags],
            "totals": [bag.counts.cumsum(dtype=np.int32) for bag in bags],
        }

    # Stratified sampling: "place" approximates a text's rank in a random order of its language.
    lang_count = F.map_from_arrays(
        F.lit(list(lang_counts)), F.lit(list(lang_counts.values()))
    )[F.col("lang")]
    ranked = labelled.withColumn("place", hash_to_unit_interval(row_key()) * lang_count)
    sampled = ranked.filter(F.col("place") < config.max_texts / len(lang_counts))
    schema = "subwords array<int>, totals array<int>"
    features = with_struct_fields(
        sampled, map_texts(documents.sparkSession, count_subwords, schema)
    )
    sample = (
        features.drop("text").orderBy("place", "lang").limit(config.max_texts).toArrow()
    )
    labels = sample["lang"].to_pylist()
    languages = tuple(sorted(set(labels)))
    examples: list[list[_TrainingExample]] = [[] for _ in languages]
    for label, subwords, totals in zip(labels, sample["subwords"], sample["totals"]):
        index = languages.index(label)
        examples[index].append(
            _TrainingExample(
                index, subwords.values.to_numpy(), totals.values.to_numpy()
            )
        )
    return languages, examples


def _run_sgd(
    model: LanguageModel,
    examples: Sequence[_TrainingExample],
    config: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Fit the model in place by SGD on the cross-entropy loss, with linear learning rate decay."""
    embeddings = model.embeddings
    weights = model.weights
    for step, index in enumerate(rng.integers(len(examples), size=config.steps)):
        subwords, counts = np.unique_counts(examples[index].draw(rng))
        frequencies = (counts / counts.sum()).astype(np.float32)
        vectors = embeddings.take(subwords, axis=0)
        hidden = frequencies @ vectors
        error = _softmax(hidden @ weights)
        error[examples[index].language] -= 1
        error *= config.learning_rate * (1 - step / config.steps)
        embeddings[subwords] = vectors - np.outer(frequencies, weights @ error)
        weights -= np.outer(hidden, error)


def _calibrate_model(
    model: LanguageModel,
    holdout_set: Sequence[_TrainingExample],
    config: TrainingConfig,
    rng: np.random.Generator,
) -> LanguageModel:
    """Grid-search the logit scaling by held-out likelihood, then set the confidence threshold."""
    examples = [holdout_set[i] for i in rng.integers(len(holdout_set), size=4_000)]
    samples = [example.draw(rng) for example in examples]
    logits = np.array([model.logits(sample) for sample in samples])
    n_subwords = np.array([*map(len, samples)])
    labels = np.array([example.language for example in examples])

    def log_likelihood(candidate: LanguageModel) -> float:
        probs = candidate.probabilities(logits, n_subwords)[
            np.arange(len(labels)), labels
        ]
        return np.log(probs + 1e-6).sum()

    param_grid = product(2 ** np.arange(-3, 3.5, 0.5), (0, 4, 16, 64, 256))
    model = max(
        (replace(model, sharpness=a, patience=b) for a, b in param_grid),
        key=log_likelihood,
    )
    probs = model.probabilities(logits, n_subwords)
    confidence_order = np.argsort(-probs.max(axis=1))
    is_correct = (probs.argmax(axis=1) == labels)[confidence_order]
    meets_precision = is_correct.cumsum() >= config.precision * np.arange(
        1, len(is_correct) + 1
    )
    threshold = probs.max(axis=1)[confidence_order][meets_precision].min(initial=1.0)
    return replace(model, min_confidence=max(float(threshold), model.min_confidence))


def predict_languages(texts: list[bytes], model: LanguageModel) -> dict:
    """Compute the output columns of `identify_languages` for a batch of UTF-8 texts."""
    labels = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
    scores = np.zeros(len(texts))
    for i, text in enumerate(texts):
        if model.languages and _LETTER.search(text.decode(errors="replace")):
            subwords = hash_subwords(text, model.bucket_bits)
            probs = model.probabilities(
                model.logits(subwords), np.array([len(subwords)])
            )
            labels[i], scores[i] = model.languages[probs.argmax()], probs.max()
    return {
        "lang_pred": labels,
        "score": scores,
        "accepted": scores >= model.min_confidence,
    }


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred``, its calibrated ``score``, and ``accepted``.

    Predictions use the full text and no other column. A text that is null or has no letters gets
    ``und`` with score 0, and ties are broken alphabetically. ``accepted`` is false if the score is
    below the confidence threshold. Rows, including duplicates, are scored independently without a
    shuffle. Existing columns with these three names are overwritten. `TrainingConfig` determines
    the size of the broadcast model.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, accepted boolean"
    predictions = map_texts(
        spark, lambda texts: predict_languages(texts, broadcast_model.value), schema
    )
    return with_struct_fields(documents, predictions)
