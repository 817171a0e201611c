"""Deterministic fault injection into clean transactions, for testing pipelines at production scale.

Rows are sampled pseudo-randomly by id, so a seed gives the same result regardless of input order or partitioning.
Each operator adds marker columns that record its changes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.functions.draws import random_int, random_choice, uniform
from tillsift.schema import KEY

DEFAULT_SEED = 42


@dataclass(frozen=True)
class BadValueFault:
    """Overwrite `column` with one of `values` in a fraction `rate` of the rows, and flag those rows in `marker`."""

    column: str
    values: tuple[str, ...]
    rate: float
    marker: str


@dataclass(frozen=True)
class LatenessFault:
    """Backdate a fraction `rate` of the sales in `batches` to between `min_hours` and `max_hours` before ingestion."""

    batches: tuple[str, ...]
    min_hours: int
    max_hours: int
    rate: float


@dataclass(frozen=True)
class ReplayFault:
    """Replay a fraction `rate` of the `source` batch in one of `targets`, `min_minutes` to `max_minutes` later."""

    source: str
    targets: tuple[str, ...]
    min_minutes: int
    max_minutes: int
    rate: float


# Default fault configuration, for three equal-sized batches that arrive an hour apart.
BAD_VALUE_FAULTS = (
    BadValueFault("product_id", ("",), 0.01275, "product_hit"),
    BadValueFault("quantity", ("0", "-3"), 0.01281, "quantity_hit"),
    BadValueFault("unit_price", ("N/A", "-1.00"), 0.01219, "price_hit"),
)
LATENESS_FAULTS = (
    LatenessFault(("batch_02.csv", "batch_03.csv"), 3, 12, 0.00525),
    LatenessFault(("batch_03.csv",), 25, 72, 0.0045),
)
REPLAY_FAULT = ReplayFault(
    "batch_01.csv", ("batch_02.csv", "batch_03.csv"), 10, 90, 0.0372
)


def inject_bad_values(
    rows: DataFrame,
    faults: Sequence[BadValueFault] = BAD_VALUE_FAULTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Overwrite values at random. Faults are applied independently, so several can affect the same row."""
    for fault in faults:
        is_sampled = uniform(KEY, seed, fault.marker) < fault.rate
        bad_value = random_choice(fault.values, KEY, seed, f"{fault.marker} value")
        rows = rows.withColumns(
            {
                fault.column: F.when(is_sampled, bad_value).otherwise(
                    rows[fault.column]
                ),
                fault.marker: is_sampled,
            }
        )
    return rows


def inject_lateness(
    rows: DataFrame,
    faults: Sequence[LatenessFault] = LATENESS_FAULTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Backdate sampled sales to `hours_late` hours before ingestion. If faults overlap, the last takes precedence."""
    hours_late = F.lit(None).cast("int")
    for index, fault in enumerate(faults):
        is_sampled = F.col("source_batch").isin(*fault.batches) & (
            uniform(KEY, seed, f"late {index}") < fault.rate
        )
        delay_hours = random_int(
            fault.min_hours, fault.max_hours, KEY, seed, f"late {index} hours"
        )
        hours_late = F.when(is_sampled, delay_hours).otherwise(hours_late)
    sale_time = F.expr(
        "if(hours_late IS NULL, transaction_time, ingestion_time - make_dt_interval(0, hours_late))"
    )
    return rows.withColumn("hours_late", hours_late).withColumn(
        "transaction_time", sale_time
    )


def inject_replays(
    rows: DataFrame, fault: ReplayFault = REPLAY_FAULT, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Append duplicates, flagged by `is_replay`, that differ from their originals only in batch and ingestion time."""
    delay_minutes = random_int(
        fault.min_minutes, fault.max_minutes, KEY, seed, "replay minutes"
    )
    sampled_df = rows.filter(
        (F.col("source_batch") == fault.source)
        & (uniform(KEY, seed, "replay") < fault.rate)
    )
    replays = sampled_df.withColumns(
        {
            "ingestion_time": F.col("ingestion_time")
            + F.make_dt_interval(mins=delay_minutes),
            "source_batch": random_choice(fault.targets, KEY, seed, "replay batch"),
            "is_replay": F.lit(True),
        }
    )
    return rows.withColumn("is_replay", F.lit(False)).unionByName(replays)
