"""Expressions for raw strings. Whitespace always means the Unicode property, which Spark's `trim` does not cover."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLANK_PATTERN = r"\A\p{IsWhite_Space}*\z"
_TRIM_PATTERN = r"\A\p{IsWhite_Space}+|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"


def string_literal(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_missing_sql(column: str) -> str:
    """Return the `is_missing` predicate as a SQL string, for use in validation rules."""
    # Strings between '!' and '~' start with a visible character, so the range check skips the regex for nearly all rows.
    return f"({column} IS NULL OR (({column} < '!' OR {column} > '~') AND {column} RLIKE r'{_BLANK_PATTERN}'))"


def is_missing(column: str) -> Column:
    """Return true if the string is null, empty or only whitespace. The result is never null."""
    return F.expr(is_missing_sql(column))


def normalized_id(column: str) -> Column:
    """Normalize an ID by trimming whitespace and uppercasing ASCII letters."""
    return F.translate(
        F.regexp_replace(column, _TRIM_PATTERN, ""), ascii_lowercase, ascii_uppercase
    )


def folder_name(column: str) -> Column:
    """Return a filesystem-safe directory name that is unique to each value.

    Short printable ASCII values are unchanged. Others are sanitized, truncated and suffixed with the full value's hash.
    """
    return F.expr(
        rf"""CASE WHEN {column} RLIKE r'\A[ -~]{{0,64}}\z' THEN {column}
             ELSE concat(left(regexp_replace({column}, '[^A-Za-z0-9._-]', '_'), 32), '~', sha2({column}, 256)) END"""
    )
