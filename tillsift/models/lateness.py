"""Predict the probability that a sale arrives late from its store and transaction time.

The log-odds of lateness are a sum of sequentially fitted effects. Each effect compares the observed late count in
each group with the count expected from the previous effects. A prior shrinks small groups toward no effect, and
differences within sampling noise are ignored. Fitting runs on one row per store, date and hour, so its cost does not
grow with the number of sales.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.common.scratch import materialize_to_parquet
from tillsift.common.skew import skew_aware_join
from tillsift.functions.times import date_of

_CELL_KEYS = ("store_id", "sale_date", "sale_hour")


class _Effect(NamedTuple):
    """An effect's grouping columns, prior pseudocount of sales, and the squared z-score a group must exceed."""

    groups: list[str]
    prior: float
    noise: float


# In order: slow stores, peak hours, day-level incidents, single-store outages, and feed-wide outages.
_EFFECTS = (
    _Effect(["store_id"], prior=2, noise=0),
    _Effect(["sale_hour"], prior=10, noise=2),
    _Effect(["sale_date"], prior=5, noise=2),
    _Effect(["sale_date", "store_id"], prior=1, noise=2),
    _Effect(["sale_date", "sale_hour"], prior=2, noise=2),
)


def _apply_effect(cells: DataFrame, effect: _Effect) -> DataFrame:
    """Multiply each cell's `odds` by its group's factor, without shuffling a whole group into a single task."""
    group_stats = cells.groupBy(effect.groups).agg(
        F.expr("sum(seen) AS sales"),
        F.expr("sum(late) AS observed"),
        F.expr("sum(seen * odds / (1 + odds)) AS expected"),
    )
    late_ratio = f"(observed + {effect.prior}) / (expected + {effect.prior})"
    on_time_ratio = (
        f"(sales - observed + {effect.prior}) / (sales - expected + {effect.prior})"
    )
    # Apply a continuity correction of 0.5 because the observed counts are integers.
    residual = "greatest(abs(observed - expected) - 0.5, 0)"
    inverse_z_squared = (
        f"try_divide(expected * (sales - expected), sales * pow({residual}, 2))"
    )
    factor = f"pow(({late_ratio}) / ({on_time_ratio}), greatest(0, 1 - {effect.noise} * {inverse_z_squared})) AS factor"
    with_factor = skew_aware_join(
        cells, group_stats.selectExpr(*effect.groups, factor), effect.groups
    )
    return with_factor.withColumn("odds", F.expr("odds * factor")).drop("factor")


def _with_cell_keys(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "sale_date": date_of("transaction_time"),
            "sale_hour": F.hour("transaction_time"),
        }
    )


def predict_lateness(history: DataFrame, sales: DataFrame) -> DataFrame:
    """Fit on `is_late` in `history` and add `late_probability` to `sales`, using only store and time as features."""
    cells = materialize_to_parquet(
        _with_cell_keys(history)
        .select(*_CELL_KEYS, "is_late")
        .unionByName(
            _with_cell_keys(sales).select(*_CELL_KEYS), allowMissingColumns=True
        )
        .groupBy(*_CELL_KEYS)
        .agg(F.count("is_late").alias("seen"), F.count_if("is_late").alias("late"))
    )
    overall_odds = cells.selectExpr(
        "coalesce((sum(late) + 1) / (sum(seen - late) + 1), 1)"
    ).first()[0]
    cells = reduce(
        _apply_effect, _EFFECTS, cells.withColumn("odds", F.lit(overall_odds))
    )
    probabilities = cells.selectExpr(
        *_CELL_KEYS, "odds / (1 + odds) AS late_probability"
    )
    return skew_aware_join(_with_cell_keys(sales), probabilities, _CELL_KEYS).drop(
        "sale_date", "sale_hour"
    )
