"""Parsing of raw numeric strings, and the rounding rules shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted numeric formats. Spark's casts are more lenient: they also accept '1.5d', '2f' and hexadecimal floats.
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_FLOAT_PATTERN = r"\A *[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)) *\z"
_NAN_PATTERN = r"\A *[+-]?(?i:nan) *\z"


def as_quantity(column: str) -> Column:
    """Parse a string as a 64-bit integer. Return null unless it is an optional sign followed by ASCII digits."""
    return F.expr(
        f"CASE WHEN {column} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({column} AS BIGINT) END"
    )


def as_price(column: str) -> Column:
    """Parse a string as a double. Return null unless it is a decimal number, infinity or NaN."""
    return F.expr(
        f"""CASE WHEN {column} RLIKE r'{_FLOAT_PATTERN}' THEN try_cast({column} AS DOUBLE)
                 WHEN {column} RLIKE r'{_NAN_PATTERN}' THEN double('NaN') END"""
    )


def is_null_or_non_positive(column: str) -> Column:
    """Return true if a numeric value is null or at most zero. NaN returns false."""
    return F.expr(f"coalesce({column} <= 0, true)")


def is_finite(column: str) -> Column:
    """Return true if the double is neither infinite nor NaN, which Spark orders above infinity."""
    return F.expr(f"abs({column}) < double('Infinity')")


def percentage(numerator: str, denominator: str) -> Column:
    """Return `100 * numerator / denominator` rounded half up to two decimals, or null if `denominator` is zero.

    Rounding uses integer arithmetic, because a tie such as 23 out of 4,000 is not exactly representable as a double.
    """
    return F.expr(
        f"((20000 * {numerator} + {denominator}) div nullif(2 * {denominator}, 0)) / 100"
    )


def reaches_percentage(numerator: str, denominator: str, threshold: float) -> Column:
    """Return true if `numerator` is at least `threshold` percent of `denominator`, compared without rounding."""
    return F.expr(f"100 * {numerator} >= {threshold} * {denominator}")


def money(amount: str) -> Column:
    """Round a summed amount once, to cents.

    The value is first shifted away from zero by a small epsilon to absorb floating-point error, so that summation
    order cannot change how a half cent is rounded.
    """
    return F.expr(
        f"round(({amount}) + greatest(least(({amount}) * 1e-14, 1e-8), -1e-8), 2)"
    )


def money_or_zero(amount: str) -> Column:
    """Like `money`, but treat null, such as a sum over no rows, as zero."""
    return money(f"coalesce({amount}, 0)")
