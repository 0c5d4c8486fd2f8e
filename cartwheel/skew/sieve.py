"""Bloom filter pruning to find keys in a large table without shuffling unrelated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.skew.joins import lookup

# These values give a false positive rate of about 2%.
_KEYS_PER_WORD, _BITS_PER_KEY = 6, 4
# Cap the filter size because it is broadcast; beyond this, more keys mean more false positives.
_MAX_WORDS = 1 << 19
# Key sets up to this size are broadcast directly.
_SMALL_KEY_SET_THRESHOLD = 2_000


def split_by_candidate_keys(
    df: DataFrame, keys: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches for ``keys`` and non-matches.

    ``keys`` has approximately ``count`` rows and a subset of the columns of ``df``. Matching is
    null-safe and uses a blocked Bloom filter in which each key sets a few bits of one 64-bit word.
    """
    # Equal values of different types may hash differently.
    same_type_cols = [name for name, dtype in keys.dtypes if (name, dtype) in df.dtypes]
    key_hash = F.xxhash64(F.lit(0), *same_type_cols)
    num_words = min(count // _KEYS_PER_WORD + 1, _MAX_WORDS)
    word_index = F.pmod(F.shiftright("_digest", 6 * _BITS_PER_KEY), num_words).alias(
        "_word"
    )
    bits = (
        f"shiftleft(1L, int(shiftright(_digest, {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    mask = F.expr(" | ".join(bits))
    bloom_filter = (
        keys.select(key_hash.alias("_digest"))
        .groupBy(word_index)
        .agg(F.bit_or(mask).alias("_marks"))
    )
    probe_df = df.withColumn("_digest", key_hash).select("*", word_index)
    probe_df = probe_df.join(F.broadcast(bloom_filter), "_word", "left")
    may_match = F.col("_marks").bitwiseAND(mask).eqNullSafe(mask)
    return probe_df.filter(may_match).select(*df.columns), probe_df.filter(
        ~may_match
    ).select(*df.columns)


def split_by_hot_keys(
    df: DataFrame, key: str, more_than: int, counted: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be hot and rows whose key is definitely not.

    A key is hot if its row count in ``counted`` (default: ``df``) exceeds ``more_than``. Rows with
    the same key go to the same output, and only key hashes are shuffled.
    """
    key_hash = F.xxhash64(F.col(key).cast("string")).alias("_key")
    key_counts = (df if counted is None else counted).groupBy(key_hash).count()
    hot_keys = key_counts.filter(F.col("count") > more_than).select("_key")
    candidate_df, cold_df = split_by_candidate_keys(
        df.select("*", key_hash), hot_keys, _MAX_WORDS * _KEYS_PER_WORD
    )
    return candidate_df.drop("_key"), cold_df.drop("_key")


def semi_join_keys(df: DataFrame, keys: DataFrame, count: int) -> DataFrame:
    """Return exactly the rows that match ``keys``. See `split_by_candidate_keys` for arguments."""
    if count <= _SMALL_KEY_SET_THRESHOLD:
        return lookup(df, F.broadcast(keys), keys.columns, "left_semi")
    candidate_df, _ = split_by_candidate_keys(df, keys, count)
    return lookup(candidate_df, keys, keys.columns, "left_semi")


def anti_join_keys(df: DataFrame, keys: DataFrame, count: int) -> DataFrame:
    """Return exactly the rows not in ``keys``. See `split_by_candidate_keys` for arguments."""
    if count <= _SMALL_KEY_SET_THRESHOLD:
        return lookup(df, F.broadcast(keys), keys.columns, "left_anti")
    candidate_df, unmatched_df = split_by_candidate_keys(df, keys, count)
    return unmatched_df.union(lookup(candidate_df, keys, keys.columns, "left_anti"))
