"""Quality rules in plain Spark SQL: text statistics and per-host boilerplate removal."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.corpus import compact_partitions, row_key, text_or_empty
from cartwheel.skew.joins import lookup
from cartwheel.workspace import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate detection and document rejection.

    A line is removed if it appears in more than ``line_percent`` of its host's documents.
    Regardless of host size, it is kept if it appears in at most ``always_allowed`` documents and
    removed if it appears in more than ``never_allowed``. A document is flagged as ``depleted`` if
    less than ``min_left_percent`` of its words remain after removal.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    line_percent: int = 1
    always_allowed: int = 3
    never_allowed: int = 200
    min_left_percent: int = 50


def _extract_words(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    trigrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(
            F.concat_ws(" ", words[i], words[i + 1], words[i + 2]).alias("words"),
            i.alias("at"),
        ),
    )
    return F.when(F.size(words) >= 3, F.sort_array(trigrams)).otherwise(F.array())


def _count_repeated_words(trigrams: Column) -> Column:
    def is_duplicate(trigram: Column, index: Column) -> Column:
        return trigram["words"].isin(
            *(F.get(trigrams, index + offset)["words"] for offset in (-1, 1))
        )

    positions = F.transform(
        F.filter(trigrams, is_duplicate), lambda t: F.sequence(t["at"], t["at"] + 2)
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _with_statistics(df: DataFrame) -> DataFrame:
    """Add per-document text statistics, computed independently for each row."""
    tokenized = df.withColumns(
        {
            "words": _extract_words("text"),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN)
            ),
        }
    ).withColumn("triples", _sorted_trigrams(F.col("words")))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("triples")),
    }
    return tokenized.select(
        *df.columns, *(n.cast("long").alias(name) for name, n in counts.items())
    )


def _hash_lines(df: DataFrame) -> DataFrame:
    """Return one row per non-blank line, hashed after normalizing case, whitespace and digits."""
    exploded = F.posexplode(F.split("text", "\n")).alias("number", "line")
    lines = df.select("host", "row_key", exploded).filter(
        F.col("line").rlike(_WORD_PATTERN)
    )
    lines = lines.withColumn("words", _extract_words("line"))
    normalized = F.regexp_replace(F.lower(F.array_join("words", " ")), "[0-9]", "0")
    return lines.withColumns({"words": F.size("words"), "line": F.xxhash64(normalized)})


def _find_boilerplate(
    lines: DataFrame, host_counts: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return the (``host``, ``line``) pairs whose document frequency exceeds the limits."""
    line_counts = lines.groupBy("host", "line").agg(
        F.count_distinct("row_key").alias("documents")
    )
    candidates = line_counts.filter(F.col("documents") > limits.always_allowed)
    is_boilerplate = (F.col("documents") > limits.never_allowed) | (
        100 * F.col("documents") > limits.line_percent * F.col("host_documents")
    )
    return (
        lookup(candidates, host_counts, "host")
        .filter(is_boilerplate)
        .select("host", "line")
    )


def _find_lines_to_remove(df: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the boilerplate line numbers and word count for each document with boilerplate."""
    lines = materialize(compact_partitions(_hash_lines(df)), "lines")
    host_counts = lines.groupBy("host").agg(
        F.count_distinct("row_key").alias("host_documents")
    )
    removed = lookup(
        lines,
        _find_boilerplate(lines, host_counts, limits),
        ["host", "line"],
        "left_semi",
    )
    removed = removed.groupBy("host", "row_key").agg(
        F.sort_array(F.collect_set(F.struct("number", "words"))).alias("removed")
    )
    n_words = F.aggregate(
        "removed.words", F.lit(0).cast("long"), lambda acc, n: acc + n
    )
    summary_cols = {"removed_lines": F.col("removed.number"), "removed_words": n_words}
    return removed.withColumns(summary_cols).drop("removed")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    lines = F.split(text, "\n")
    kept_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers)
    # Bind the lines to a lambda variable so the text is split once instead of once per line.
    kept_lines = F.transform(
        F.array(lines),
        lambda all_lines: F.transform(kept_indices, lambda i: all_lines[i]),
    )
    return F.array_join(kept_lines[0], "\n")


def apply_quality_rules(
    documents: DataFrame,
    host: Column | str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute text statistics, remove boilerplate lines, and flag the documents to keep.

    Returns one row per input row with ``doc_id``, ``row_key`` and:

    - ``n_words`` (split on ASCII whitespace), their ``word_chars``, ``n_symbols``,
      ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and ``n_repeat_words`` (words
      covered by a repeated trigram), all computed before boilerplate removal;
    - ``base_failed``, true if these counts show the text is too short or too repetitive;
    - ``clean_text``, ``removed_lines`` (zero-based), ``removed_words`` and ``depleted``;
    - ``kept``, true if neither ``base_failed`` nor ``depleted`` is.

    A null text is treated as empty, so it is too short. Texts may have any length. Documents with a
    null ``host`` form one host, and a host's size is its number of non-blank documents. Rows with
    the same id and text count as one document and get the same result. Other columns are ignored.

    Lines are shuffled only as hashes and are pre-aggregated, so neither a large host nor a common
    line causes skew. The text itself is shuffled only if ``clean_text`` is selected.
    """
    host = F.col(host) if isinstance(host, str) else host
    texts = documents.select(
        host.alias("host"), row_key(), text_or_empty().alias("text")
    )
    annotated = lookup(
        _with_statistics(texts),
        _find_lines_to_remove(texts, limits),
        ["host", "row_key"],
    )
    n_words = F.col("n_words")
    removed_words = F.coalesce("removed_words", F.lit(0))
    removed_lines = F.coalesce("removed_lines", F.array())
    is_repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | is_repetitive
    depleted = 100 * (n_words - removed_words) < limits.min_left_percent * n_words
    return annotated.select(
        "row_key.doc_id",
        "row_key",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        _remove_lines(F.col("text"), removed_lines).alias("clean_text"),
        removed_lines.alias("removed_lines"),
        removed_words.alias("removed_words"),
        depleted.alias("depleted"),
        (~base_failed & ~depleted).alias("kept"),
    )
