"""Synthetic labelled findings to bootstrap the secret classifier before any have been reviewed.

All values are generated by hashing a row number, so none is a real credential. Once reviewed
findings exist (see `secret_scan.list_candidates`), train on those, alone or together with these.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import secret_words as words
from cartwheel.llm.secret_scan import FINDING_COLUMNS

_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits
_SYLLABLES = [
    onset + vowel + coda
    for onset in ("", "b", "ch", "d", "l", "m", "qu", "r", "sch", "t", "th", "v")
    for vowel in ("a", "e", "i", "o", "u", "ei", "ou")
    for coda in ("", "n", "r", "st")
]
_ASSIGNMENTS = ("=", " = ", ": ", '="', ' = "', " = '", '": "', " ", " is ")
_ENDINGS = ("", "\n", '"', "'", '",', ";", " ")


class _RandomColumnGenerator:
    """Builds independent pseudorandom columns from salted hashes of the row ``id``."""

    def __init__(self) -> None:
        self._salts = count()

    def number(self, low: int, high: int, *seed_cols: Column) -> Column:
        row_hash = F.xxhash64("id", F.lit(next(self._salts)), *seed_cols)
        return (low + F.pmod(row_hash, F.lit(high - low + 1))).cast("int")

    def word(self, options: Sequence[str], *seed_cols: Column) -> Column:
        return F.split(F.lit("\t".join(options)), "\t")[
            self.number(0, len(options) - 1, *seed_cols)
        ]

    def chain(
        self, options: Sequence[str], min_count: int, max_count: int, sep: str = ""
    ) -> Column:
        indices = F.sequence(F.lit(1), self.number(min_count, max_count))
        return F.array_join(F.transform(indices, lambda i: self.word(options, i)), sep)

    def either(self, *values: Column) -> Column:
        return F.elt(self.number(1, len(values)), *values)


def _randomize_case(rng: _RandomColumnGenerator, value: Column) -> Column:
    return rng.either(value, F.upper(value), F.initcap(value))


def _generate_values(rng: _RandomColumnGenerator) -> dict[str, Column]:
    """Build a random string column for each candidate format."""
    uuid_groups = (rng.chain(_HEX, size, size) for size in (8, 4, 4, 4, 12))
    digest = rng.either(
        _randomize_case(rng, rng.chain(_HEX, 16, 64)), F.concat_ws("-", *uuid_groups)
    )
    random_token = rng.either(
        rng.chain(_BASE62, 16, 64),
        rng.chain(_BASE62 + "+/_-", 20, 120),
        rng.chain(string.ascii_uppercase + "234567", 16, 32),
    )
    phrase = _randomize_case(rng, rng.chain(words.DICTIONARY, 2, 5, " "))
    identifier = F.replace(phrase, F.lit(" "), rng.word(["", "_", "_", "-", "/", "."]))
    long_word = _randomize_case(rng, rng.chain(_SYLLABLES, 3, 10))
    return {
        "digest": digest,
        "random": random_token,
        "identifier": identifier,
        "long_word": long_word,
        "letters": rng.chain(string.ascii_uppercase, 16, 24),
        "number": rng.chain(string.digits, 8, 24),
        "password": rng.either(
            rng.chain(_BASE62 + "0123456789!#$%*?", 8, 20),
            F.concat(
                F.initcap(rng.chain(_SYLLABLES, 2, 3)), rng.chain("0123456789!#$", 2, 5)
            ),
        ),
        "placeholder": rng.either(
            F.repeat(rng.word("xX0*"), rng.number(8, 40)),
            F.concat(
                F.lit("${"), F.upper(rng.chain(words.DICTIONARY, 2, 3, "_")), F.lit("}")
            ),
        ),
    }


def _generate_contexts(rng: _RandomColumnGenerator) -> dict[str, Column]:
    """Build random columns for a candidate's surrounding text and file path."""
    prose = F.concat(
        rng.chain([*words.DICTIONARY, *_SYLLABLES], 1, 6, " "), rng.word(" \n")
    )

    def build_assignment_prefix(names: Sequence[str]) -> Column:
        name = F.concat(
            rng.word(["", "", "api_", "access_", "db_", "user."]), rng.word(names)
        )
        return F.concat(prose, _randomize_case(rng, name), rng.word(_ASSIGNMENTS))

    path_segments = [*words.SAMPLE_PATHS, *words.SETTINGS_PATHS, *_SYLLABLES[:16]]
    return {
        "prose": F.concat(
            prose, rng.word(_SYLLABLES), rng.word([" ", ", ", ". ", ".\n", ": "])
        ),
        "secret_name": build_assignment_prefix(words.SECRET_NAMES),
        "harmless_name": build_assignment_prefix(words.HARMLESS_NAMES),
        "other_name": build_assignment_prefix(
            ["name", "path", "class", "title", "value", "host"]
        ),
        "login": F.concat(
            rng.word(["https://", "mysql://"]), rng.word(_SYLLABLES), F.lit(":")
        ),
        "after": F.concat(rng.word(_ENDINGS), prose),
        "path": rng.chain(path_segments, 1, 2, "/"),
        "sample_path": rng.word(words.SAMPLE_PATHS),
        "settings_path": rng.word(words.SETTINGS_PATHS),
        "issuer": rng.word(words.ISSUER_PREFIXES),
    }


def generate_synthetic_findings(
    spark: SparkSession, rows_per_template: int = 300
) -> DataFrame:
    """Generate findings from each secret and false-positive template, labelled by ``is_secret``."""
    rng = _RandomColumnGenerator()
    components = spark.range(rows_per_template, numPartitions=1).withColumns(
        {**_generate_values(rng), **_generate_contexts(rng)}
    )
    pem_body = rng.chain(_BASE62 + "+/\n", 64, 600)
    pem_header = F.lit("-----BEGIN PRIVATE KEY-----\n")
    pem_footer = F.lit("\n-----END PRIVATE KEY-----")
    secret_templates = [
        ("digest", "secret_name", "after", "path"),
        ("random", "secret_name", "after", "path"),
        ("password", "secret_name", "after", "path"),
        ("number", "secret_name", "after", "path"),
        ("password", "login", F.lit("@host/"), "path"),
        ("random", "other_name", "after", "settings_path"),
        (F.concat("issuer", "random"), "prose", "after", "path"),
        (F.concat("issuer", "random"), "harmless_name", "after", "path"),
        (F.concat("issuer", "letters"), "prose", "after", "path"),
        (pem_body, pem_header, pem_footer, "path"),
    ]
    false_positive_templates = [
        ("digest", "harmless_name", "after", "path"),
        ("random", "harmless_name", "after", "path"),
        ("random", "other_name", "after", "sample_path"),
        ("digest", "prose", "after", "path"),
        ("number", "prose", "after", "path"),
        ("number", "other_name", "after", "path"),
        ("long_word", "prose", "after", "path"),
        ("long_word", "other_name", "after", "path"),
        ("identifier", "prose", "after", "path"),
        ("identifier", "other_name", "after", "path"),
        ("identifier", "secret_name", "after", "path"),
        ("placeholder", "secret_name", "after", "path"),
        (F.concat("issuer", "placeholder"), "secret_name", "after", "path"),
        ("password", "other_name", "after", "path"),
        (F.concat_ws(".", "long_word", "identifier"), "prose", "after", "path"),
    ]
    finding_structs = [
        F.struct(
            *(
                F.concat(column).alias(name)
                for name, column in zip(FINDING_COLUMNS, template)
            ),
            F.lit(is_secret).alias("is_secret"),
        )
        for is_secret, templates in (
            (True, secret_templates),
            (False, false_positive_templates),
        )
        for template in templates
    ]
    return components.select(F.inline(F.array(*finding_structs)))
