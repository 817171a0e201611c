"""Deduplicate transaction versions.

Each version is packed into a struct with fields in `VERSION_ORDER`, so the latest one is a plain `max`. Spark partially
aggregates before the shuffle, so even a hot key covering a third of all rows shuffles only one row per task.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsift.common.skew import Groups
from tillsift.schema import BRONZE_COLUMNS, KEY, VERSION_ORDER

_VERSION_STRUCT = f"struct({', '.join(VERSION_ORDER)})"

# SQL aggregate that selects the latest version from a group of raw rows.
LATEST_VERSION = f"max({_VERSION_STRUCT})"


def version() -> Column:
    """Return the raw non-key columns as a struct that sorts versions from lowest to highest precedence."""
    return F.expr(_VERSION_STRUCT)


def unpack_version(rows: DataFrame, struct_col: str, *extra_cols: str) -> DataFrame:
    """Expand the id and the `version` struct in `struct_col` into Bronze columns, followed by `extra_cols`."""
    return rows.selectExpr(
        *(name if name == KEY else f"{struct_col}.{name}" for name in BRONZE_COLUMNS),
        *extra_cols,
    )


def dedup_latest(bronze: DataFrame, *within: str, **aggregates: Column) -> DataFrame:
    """Keep the most recently ingested raw row per exact id, breaking ties by greatest batch name, then payload.

    Null ids form a single group. Validity is ignored, so an invalid replay supersedes a valid original. Columns in
    `within` are added to the deduplication key. `aggregates` are computed over all versions in the same pass and
    replace raw columns of the same name.
    """
    keys = (KEY, *within)
    columns = {
        name: F.expr(f"{LATEST_VERSION}.{name}")
        for name in BRONZE_COLUMNS
        if name not in keys
    } | aggregates
    return bronze.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in columns.items())
    )


def count_copies(rows: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count in `copies`."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))


def count_distinct_versions(rows: DataFrame) -> Groups:
    """Return the `count_copies` result grouped by id. `rows` must contain the id and may contain other raw columns.

    Non-skewed ids are counted with a window, reusing the sort that downstream windows need. Nearly all of those rows
    are distinct, so an aggregation would buffer each of them twice more. Hot keys are still partially aggregated
    before the shuffle.
    """
    groups = Groups.of(rows, KEY)
    window = Window.partitionBy(
        *(name for name in (KEY, *VERSION_ORDER) if name in rows.columns)
    ).orderBy(KEY)
    copy_count = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    numbered = groups.ordinary.withColumns(
        {"copies": copy_count, "_copy": F.row_number().over(window)}
    )
    return replace(
        groups.map(count_copies), ordinary=numbered.filter("_copy = 1").drop("_copy")
    )
