"""Column expressions for parsing RFC 4180 CSV text.

Spark's CSV reader silently repairs bad quoting and matches columns by position, so it cannot detect
malformed input files. These patterns can. All their quantifiers are possessive, so they run in
linear time and constant stack space on fields of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_PATTERN = r'"[^"]*+"'
_BARE_CR_PATTERN = r"\r(?!\n)"
_FIELD_PATTERN = rf'(?:(?:{_QUOTED_PATTERN})++|(?:[^",\r\n]++|{_BARE_CR_PATTERN})*+)'

_VALID_QUOTING_PATTERN = (
    rf"\A\uFEFF?+{_FIELD_PATTERN}(?:(?:,|\r?\n){_FIELD_PATTERN})*+\z"
)
_RECORD_PATTERN = rf'(?!\A\uFEFF)(?:{_QUOTED_PATTERN}|[^"\r\n]++|{_BARE_CR_PATTERN})++'
_FIELD_AND_COMMA_PATTERN = rf'((?:{_QUOTED_PATTERN})++|[^",]*+),'
_FIRST_LINE_PATTERN = rf"\A\uFEFF?+(?:\r?\n)*+((?:[^\r\n]++|{_BARE_CR_PATTERN})*+)"


def has_valid_quoting(text: Column) -> Column:
    """Check that every quote either encloses a whole field or is doubled inside a quoted field."""
    return text.rlike(_VALID_QUOTING_PATTERN)


def split_records(text: Column) -> Column:
    """Split validly quoted text into records, keeping the header and dropping empty lines and the BOM."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a validly quoted record into unquoted, unescaped field values."""

    def unescape_field(field: Column) -> Column:
        return F.replace(strip_quotes(field), F.lit('""'), F.lit('"'))

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return F.when(record.contains('"'), F.transform(fields, unescape_field)).otherwise(
        F.split(record, ",")
    )


def strip_quotes(field: Column) -> Column:
    """Remove a field's enclosing pair of quotes, if present."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return F.when(is_quoted, F.substring(field, 2, F.length(field) - 2)).otherwise(
        field
    )


def first_line(text: Column) -> Column:
    """Return the first non-empty line, ignoring quoting, or null if there is none."""
    return F.nullif(F.regexp_extract(text, _FIRST_LINE_PATTERN, 1), F.lit(""))
