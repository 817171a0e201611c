"""Helpers for reading text from, and joining results to, input DataFrames with arbitrary extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsift.common.skew import bitmap_filtered_join

# ASCII whitespace, for use inside a regex character class. A word is a run of any other characters.
WHITE_SPACE = r"\x20\x09-\x0D"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def decodable_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 bytes replaced, so that Python can decode it."""
    return F.make_valid_utf8(text_or_empty())


def join_lookup(
    rows: DataFrame, lookup: DataFrame, how: str, **keys: Column
) -> DataFrame:
    """Null-safe join `rows` to `lookup`, where `keys` maps each lookup key column to an expression over `rows`.

    The result has the columns of `rows` and the non-key columns of `lookup`. Input columns are packed into a struct
    to avoid name collisions. A row is shuffled only if the lookup is large, may contain its key, and that key is
    not hot.
    """
    value_columns = [name for name in lookup.columns if name not in keys]
    passthrough_columns = (
        f"`{name.replace('`', '``')}`" for name in rows.drop(*value_columns).columns
    )
    packed = rows.select(
        F.struct(*passthrough_columns).alias("carried"),
        *(key.alias(name) for name, key in keys.items()),
    )
    return bitmap_filtered_join(packed, lookup, list(keys), how).select(
        "carried.*", *value_columns
    )
