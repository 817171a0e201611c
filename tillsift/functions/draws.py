"""Deterministic pseudo-random column expressions.

Each value is a hash of a seed, a salt naming its purpose and the row's key. Unlike `rand`, it does not depend on row
order or partitioning, so a retried task produces the same values. Different salts or seeds give independent values.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsift.functions.text import string_literal


def _uniform_sql(key: str, seed: int, salt: str) -> str:
    return f"(shiftrightunsigned(xxhash64({string_literal(f'{seed}:{salt}')}, {key}), 11) / {2**53})"


def uniform(key: str, seed: int, salt: str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.expr(_uniform_sql(key, seed, salt))


def random_int(low: int, high: int, key: str, seed: int, salt: str) -> Column:
    """Return a uniformly distributed integer between `low` and `high`, inclusive."""
    if high < low:
        raise ValueError(f"cannot draw from the empty range {low} to {high}")
    return F.expr(
        f"CAST({low} + floor({_uniform_sql(key, seed, salt)} * {high - low + 1}) AS INT)"
    )


def random_choice(values: Sequence[str], key: str, seed: int, salt: str) -> Column:
    """Return one of `values`, chosen with equal probability."""
    return F.element_at(
        F.lit(list(values)), random_int(1, len(values), key, seed, salt)
    )
