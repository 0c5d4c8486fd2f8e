"""Detect and mask credentials using only Spark SQL expressions.

A high-recall regex extracts candidates. A random forest, trained on labelled findings, then
separates secrets from checksums, placeholders and long words. The trees are compiled into one SQL
expression, so a scan is a single projection with no shuffle and no Python on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm import secret_words as words
from cartwheel.llm.corpus import (
    hash_to_unit_interval,
    text_or_empty,
    with_struct_fields,
)

MASK = "[SECRET]"
FINDING_COLUMNS = ("candidate", "before", "after", "path")

_CONTEXT_CHARACTERS = 48
_CANDIDATE_PATTERN = r"""(?x) (?<![A-Za-z0-9]) (?=\S{8}) (?:
      (?<=PRIVATE\ KEY-----\s{1,2}) [A-Za-z0-9+/=]++ (?:\s++[A-Za-z0-9+/=]++)*+   # a key's body
    | (?<=[:=]\ ?["']) [^\s"']{8,}+                                               # a quoted value
    | (?<=[:=]\ ?) (?!//) [\w+/!\#$%*?{}~^.-]{7,} [\w+/!\#$%*?}~^-] ={0,2}        # a bare value
    | [\w+/-]{16,}+ (?:\.[\w-]{8,}+){0,2} (?:={1,2}(?![\w"']))?                   # a long token
)"""


@dataclass(frozen=True)
class SplitNode:
    """A decision tree split: follow ``low`` if the feature is <= ``threshold``, else ``high``.

    A leaf is a float holding the tree's prediction.
    """

    feature: str
    threshold: float
    low: SplitNode | float
    high: SplitNode | float


@dataclass(frozen=True)
class SecretForest:
    """A trained random forest and the dictionary used to compute its features."""

    trees: tuple[SplitNode | float, ...]
    dictionary: tuple[str, ...]

    def score(self, finding: Column) -> Column:
        """Return the fraction of trees that classify a `FINDING_COLUMNS` struct as a secret."""
        features = _extract_features(
            {name: finding[name] for name in FINDING_COLUMNS}, self.dictionary
        )
        feature_struct = F.struct(
            *(value.alias(name) for name, value in features.items())
        )
        votes = _let(
            feature_struct,
            lambda values: sum(_evaluate_tree(tree, values) for tree in self.trees),
        )
        return votes / len(self.trees)


def _let(value: Column, func) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _evaluate_tree(node: SplitNode | float, features: Column) -> Column:
    if not isinstance(node, SplitNode):
        return F.lit(node)
    is_low = features[node.feature] <= node.threshold
    return F.when(is_low, _evaluate_tree(node.low, features)).otherwise(
        _evaluate_tree(node.high, features)
    )


def _regex_alternation(literals: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, sorted(literals, key=len, reverse=True)))})"


def _extract_features(
    finding: Mapping[str, Column], dictionary: Sequence[str]
) -> dict[str, Column]:
    """Build the feature columns from a candidate, its surrounding text and its path."""
    candidate, before, after, path = (
        F.coalesce(finding[n], F.lit("")) for n in FINDING_COLUMNS
    )
    length = F.greatest(F.length(candidate), F.lit(1))

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(candidate, pattern, "")) / length

    def is_preceded_by(names: Sequence[str]) -> Column:
        return before.rlike(rf"(?i){_regex_alternation(names)}(?:\W+is)?\W*$")

    run_count = F.regexp_count(candidate, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"))
    features = {
        "length": length,
        "transitions": (run_count - 1) / length,
        "digits": match_ratio("[0-9]"),
        "upper_case": match_ratio("[A-Z]"),
        "signs": match_ratio("[^a-zA-Z0-9]"),
        "vowels": match_ratio("[aeiouAEIOU]"),
        "repeats": match_ratio(r"(.)(?=\1)"),
        "dictionary_coverage": match_ratio(f"(?i){_regex_alternation(dictionary)}"),
        "issuer_prefix": candidate.rlike(
            f"^{_regex_alternation(words.ISSUER_PREFIXES)}"
        ),
        "after_secret_name": is_preceded_by(words.SECRET_NAMES)
        | before.rlike(r"://[^\s/:]+:$"),
        "after_harmless_name": is_preceded_by(words.HARMLESS_NAMES),
        "assigned": before.rlike(r"""[:=]\s*["']?$"""),
        "closed": after.rlike(r"""^(?:["'@]|\s*-----)"""),
        "sample_path": path.rlike(f"(?i){_regex_alternation(words.SAMPLE_PATHS)}"),
        "settings_path": path.rlike(f"(?i){_regex_alternation(words.SETTINGS_PATHS)}"),
    }
    return {name: value.cast("double") for name, value in features.items()}


def train_secret_forest(
    findings: DataFrame,
    dictionary: Sequence[str] = words.DICTIONARY,
    max_training_rows: int = 100_000,
    num_trees: int = 15,
    max_depth: int = 8,
) -> SecretForest:
    """Train a random forest on ``findings`` with the `FINDING_COLUMNS` and an ``is_secret`` label.

    Training uses a hash-based sample of at most ``max_training_rows`` rows. Unlabelled rows are
    ignored, and other nulls are treated as empty strings. If no rows are labelled, the model
    classifies every candidate as a secret.
    """
    labelled_df = findings.filter(F.col("is_secret").isNotNull())
    row_count = labelled_df.count()
    sample_key = hash_to_unit_interval(*FINDING_COLUMNS)
    if not row_count:
        return SecretForest((1.0,), tuple(dictionary))
    sampled_df = (
        labelled_df.filter(sample_key < max_training_rows / row_count)
        .orderBy(sample_key)
        .limit(max_training_rows)
    )
    features = _extract_features(sampled_df, dictionary)
    feature_names = list(features)
    train_df = sampled_df.select(
        F.col("is_secret").cast("double").alias("label"),
        *(value.alias(name) for name, value in features.items()),
    )
    train_df = (
        VectorAssembler(inputCols=feature_names, outputCol="features")
        .transform(train_df)
        .persist()
    )
    classifier = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="0.5",
        minInstancesPerNode=3,
        seed=0,
    )
    try:
        fitted_trees = classifier.fit(train_df).trees
    finally:
        train_df.unpersist()
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in fitted_trees)
    return SecretForest(
        tuple(_parse_tree(lines, feature_names) for lines in tree_dumps),
        tuple(dictionary),
    )


def _parse_tree(
    lines: Iterator[str], feature_names: Sequence[str]
) -> SplitNode | float:
    """Parse ``toDebugString`` output: a Predict line, or If and Else lines with a subtree each."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return float(line.removeprefix("Predict:"))
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    low = _parse_tree(lines, feature_names)
    _ = next(lines)
    high = _parse_tree(lines, feature_names)
    return SplitNode(feature_names[int(feature_index)], float(threshold), low, high)


def _prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an array in O(log n) passes."""

    def add_shifted(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - stride)))

    levels = F.sequence(F.lit(0), F.floor(F.log2(F.size(values) + 1)))
    return F.aggregate(levels, values, add_shifted)


def _extract_candidates(text: Column, path: Column) -> Column:
    """Return an array of structs with the `FINDING_COLUMNS`, preceding ``gap`` and ``start``."""

    def build_findings(parts: Column) -> Column:
        matches, gaps = parts["found"], parts["gaps"]
        segment_lengths = F.transform(
            matches, lambda candidate, i: F.length(gaps[i]) + F.length(candidate)
        )

        def build_finding(end: Column, i: Column) -> Column:
            # Include the previous match, since a secret's name may itself be a candidate.
            preceding_text = F.concat_ws(
                "", F.get(gaps, i - 1), F.get(matches, i - 1), gaps[i]
            )
            return F.struct(
                matches[i].alias("candidate"),
                F.right(preceding_text, F.lit(_CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARACTERS)).alias("after"),
                path.alias("path"),
                gaps[i].alias("gap"),
                (end - F.length(matches[i])).alias("start"),
            )

        return F.transform(_let(segment_lengths, _prefix_sums), build_finding)

    def add_context(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(text, _CANDIDATE_PATTERN))
        return _let(
            F.struct(matches.alias("found"), gaps.alias("gaps")), build_findings
        )

    return _let(F.regexp_extract_all(text, F.lit(_CANDIDATE_PATTERN), 0), add_context)


def _to_path_column(path: Column | str) -> Column:
    return (F.col(path) if isinstance(path, str) else path).cast("string")


def list_candidates(documents: DataFrame, path: Column | str = "source") -> DataFrame:
    """List candidates for review, one per row, with ``doc_id``, ``start`` and `FINDING_COLUMNS`."""
    return documents.select(
        "doc_id", F.inline(_extract_candidates(text_or_empty(), _to_path_column(path)))
    ).drop("gap")


def _scan(forest: SecretForest, path: Column | str, threshold: float) -> Column:
    text = F.col("text").cast("string")

    def build_result(scored_findings: Column) -> Column:
        secrets = F.filter(
            scored_findings, lambda finding: finding["score"] >= threshold
        )
        secret_spans = F.transform(
            secrets,
            lambda secret: F.struct(
                secret["start"].alias("start"),
                F.length(secret["candidate"]).alias("length"),
                secret["score"].alias("score"),
            ),
        )
        masked_segments = F.transform(
            scored_findings,
            lambda finding: F.concat(
                finding["gap"],
                F.when(finding["score"] >= threshold, MASK).otherwise(
                    finding["candidate"]
                ),
            ),
        )
        last = F.try_element_at(scored_findings, F.lit(-1))
        trailing_text = F.substr(
            text, F.coalesce(last["start"] + F.length(last["candidate"]), F.lit(0)) + 1
        )
        return F.struct(
            F.size(scored_findings).cast("long").alias("n_candidates"),
            secret_spans.alias("secrets"),
            F.concat(F.array_join(masked_segments, ""), trailing_text).alias(
                "masked_text"
            ),
        )

    candidates = _extract_candidates(text_or_empty(), _to_path_column(path))
    return _let(
        F.transform(candidates, lambda c: c.withField("score", forest.score(c))),
        build_result,
    )


def scan_secrets(
    documents: DataFrame,
    forest: SecretForest,
    path: Column | str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``n_candidates``, ``secrets`` and ``masked_text``, where `MASK` replaces each secret.

    A candidate is a secret if its score is at least ``threshold``. Each secret is reported as a
    ``start`` (zero-based character offset), ``length`` and ``score``; its value is never included.

    The full text is scanned, regardless of length. Null or empty text has no candidates and is
    returned unchanged, and a null ``path`` is treated as empty. Rows are scanned independently,
    including duplicates. Existing columns with the three output names are overwritten.
    """
    return with_struct_fields(documents, _scan(forest, path, threshold))


def masked_text(
    forest: SecretForest, path: Column | str = "source", threshold: float = 0.5
) -> Column:
    """Return only the ``masked_text`` of `scan_secrets`, as a column expression over ``text``."""
    return _scan(forest, path, threshold)["masked_text"]
