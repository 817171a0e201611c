"""Maintain the Silver table through full rebuilds, incremental merges, backfills and batch withdrawals.

Silver tracks which Bronze appends it has processed and the policy used to validate them. Catching up therefore only
requires merging the unprocessed appends, regardless of which jobs wrote to either table in the meantime.
"""

from collections.abc import Collection
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsift.common.scratch import checkpoint
from tillsift.common.skew import (
    fits_broadcast,
    join_null_safe,
    split_possible_matches,
    split_possible_duplicates,
)
from tillsift.functions.times import date_of
from tillsift.operators.changes import (
    find_affected_partitions,
    find_changed_versions,
    prefilter_affected_rows,
)
from tillsift.operators.silver import restore_bronze_rows, add_audit_timestamp, judge
from tillsift.operators.versions import dedup_latest, unpack_version, version
from tillsift.plans.daily_revenue import rebuild_daily_revenue, update_daily_revenue
from tillsift.schema import BRONZE_COLUMNS, KEY
from tillsift.sources.tables import Dates, distinct_dates
from tillsift.sources.warehouse import Warehouse

_PROCESSED_APPENDS_FILE = "_absorbed.json"
_WITHDRAWALS = "load_log/withdrawals"


def read_processed_appends(warehouse: Warehouse) -> set[str] | None:
    """Return the Bronze appends processed into Silver, or None if it was not built from Bronze under this policy."""
    state = warehouse.silver.folder.read_note(_PROCESSED_APPENDS_FILE)
    return (
        set(state["appends"])
        if state and state["policy"] == repr(warehouse.policy)
        else None
    )


def record_processed_appends(
    warehouse: Warehouse, appends: Collection[str] | None
) -> None:
    """Persist the state returned by `read_processed_appends`. Pass None to clear it."""
    state = (
        None
        if appends is None
        else {"policy": repr(warehouse.policy), "appends": sorted(appends)}
    )
    if state != warehouse.silver.folder.read_note(_PROCESSED_APPENDS_FILE):
        warehouse.silver.folder.write_note(_PROCESSED_APPENDS_FILE, state)


def rebuild_silver(
    warehouse: Warehouse, bronze: DataFrame, at: datetime | None = None
) -> None:
    """Overwrite Silver with deduplicated, validated `bronze` rows. The old table remains until the new one is complete.

    Ids with a single version need no deduplication, so they are shuffled only once, when clustered for the write.
    """
    possible_duplicates, unique_rows = split_possible_duplicates(
        exclude_withdrawn_batches(warehouse, bronze).select(*BRONZE_COLUMNS), KEY
    )
    latest_rows = warehouse.silver.cluster(
        dedup_latest(possible_duplicates).unionByName(unique_rows)
    )
    record_processed_appends(warehouse, None)
    warehouse.silver.replace(
        add_audit_timestamp(judge(latest_rows, warehouse.policy), at)
    )
    if warehouse.daily_revenue.exists():
        rebuild_daily_revenue(warehouse)


def merge_into_silver(
    warehouse: Warehouse, incoming: DataFrame, appends: Collection[str] = ()
) -> Dates:
    """Upsert raw rows into Silver, with the same result as a full rebuild that includes them.

    Only date partitions with superseded rows are rewritten; insert-only partitions get an additional file. Returns the
    dates of both. The merge is idempotent and independent of delivery order. `appends` identifies the Bronze appends
    that the rows represent.
    """
    warehouse.silver.create()
    changed_dates = _apply_changes(
        warehouse,
        compute_merge_changes(
            warehouse, exclude_withdrawn_batches(warehouse, incoming)
        ),
    )
    if appends and (processed_appends := read_processed_appends(warehouse)) is not None:
        record_processed_appends(warehouse, processed_appends.union(appends))
    return changed_dates


def compute_merge_changes(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    """Return the `old` and `new` version of each id whose latest version is changed by `incoming`.

    Partitions containing incoming ids are found by scanning only the id column, and only those are read in full.
    """
    silver = warehouse.silver
    dates = distinct_dates(
        find_affected_partitions(silver.read(), incoming, silver.date_column),
        silver.date_column,
    )
    return find_changed_versions(
        restore_bronze_rows(silver.read_dates(dates)), incoming
    )


def backfill_silver(
    warehouse: Warehouse, bronze: DataFrame, start_date: date, end_date: date
) -> Dates:
    """Reprocess from `bronze` the ids whose stored row or latest version falls within the inclusive date range.

    Each such id is left with only its latest version, even if that is outside the range. Other ids are unchanged.
    Returns the dates that changed.
    """

    def in_date_range(timestamp_col: str) -> Column:
        return date_of(timestamp_col).between(start_date, end_date)

    warehouse.silver.create()
    rows = _union_old_and_new(
        warehouse.silver.read(), exclude_withdrawn_batches(warehouse, bronze)
    )
    changes = _get_latest_old_and_new(
        prefilter_affected_rows(rows, rows.filter(in_date_range("transaction_time")))
    )
    is_affected = in_date_range("old.transaction_time") | in_date_range(
        "new.transaction_time"
    )
    return _apply_changes(
        warehouse, changes.filter(F.col("new").isNotNull() & is_affected)
    )


def withdraw_batches(warehouse: Warehouse, batches: Collection[str]) -> Dates:
    """Permanently remove `batches` from Silver and restore the versions they superseded from Bronze.

    Their rows remain in Bronze but are excluded from every later rebuild, merge and backfill. Batch names are logged
    first, so the next call completes an interrupted one, whichever batches it is given. Returns the dates that changed.
    """
    warehouse.bronze.create()
    warehouse.silver.create()
    if new_withdrawals := set(batches) - read_withdrawn_batches(warehouse):
        warehouse.folder(_WITHDRAWALS).write_note(
            f"{uuid4().hex}.json", sorted(new_withdrawals)
        )
    affected = checkpoint(
        warehouse.silver.read()
        .filter(_is_withdrawn(warehouse))
        .select(KEY, "transaction_time")
    )
    candidates = prefilter_affected_rows(
        exclude_withdrawn_batches(warehouse, warehouse.bronze.raw_rows()), affected
    )
    # The prefilter may return false positives. Those ids keep their existing row and must not be inserted again.
    return _apply_changes(
        warehouse,
        _get_latest_old_and_new(_union_old_and_new(affected, candidates)).filter(
            "old IS NOT NULL"
        ),
    )


def read_withdrawn_batches(warehouse: Warehouse) -> set[str]:
    """Return the names of all withdrawn batches."""
    withdrawal_log = warehouse.folder(_WITHDRAWALS)
    return {
        batch
        for name in withdrawal_log.names()
        for batch in withdrawal_log.read_note(name) or ()
    }


def exclude_withdrawn_batches(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Filter out rows from withdrawn batches."""
    return rows.filter(~_is_withdrawn(warehouse))


def _is_withdrawn(warehouse: Warehouse) -> Column:
    return (
        F.col("source_batch")
        .isin(sorted(read_withdrawn_batches(warehouse)))
        .eqNullSafe(True)
    )


def _union_old_and_new(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    old = silver.selectExpr(KEY, "transaction_time", "struct(transaction_time) AS old")
    return bronze.select(KEY, "transaction_time", version().alias("new")).unionByName(
        old, allowMissingColumns=True
    )


def _get_latest_old_and_new(old_and_new: DataFrame) -> DataFrame:
    return old_and_new.groupBy(KEY).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )


def _apply_changes(warehouse: Warehouse, changes: DataFrame) -> Dates:
    """For each id in `changes`, delete the `old` row from its date partition and insert the `new` version, if any."""
    silver = warehouse.silver
    changes = checkpoint(changes)
    unpivot_expr = "stack(2, old IS NULL, old.transaction_time, true, new IS NULL, new.transaction_time, false)"
    change_events = changes.selectExpr(
        f"{unpivot_expr} AS (is_absent, time, leaves)"
    ).filter("NOT is_absent")
    has_deletes_by_date = dict(
        change_events.groupBy(date_of("time")).agg(F.bool_or("leaves")).collect()
    )
    if not has_deletes_by_date:
        return set()
    dates_to_rewrite = {
        day for day, has_deletes in has_deletes_by_date.items() if has_deletes
    }

    def to_silver_rows(raw_rows: DataFrame) -> DataFrame:
        return add_audit_timestamp(judge(raw_rows, warehouse.policy))

    def update_revenue(staged_rows: DataFrame) -> None:
        unchanged_rows = silver.read_dates(
            has_deletes_by_date.keys() - dates_to_rewrite
        )
        update_daily_revenue(
            warehouse, staged_rows.unionByName(unchanged_rows), has_deletes_by_date
        )

    existing_rows = silver.read_dates(dates_to_rewrite).drop(silver.date_column)
    ids_to_delete = changes.filter("old IS NOT NULL").select(KEY)
    upserts = unpack_version(changes.filter("new IS NOT NULL"), "new")
    # Retained rows are already clustered and are copied without a shuffle.
    if fits_broadcast(ids_to_delete):
        retained_rows = join_null_safe(
            existing_rows, F.broadcast(ids_to_delete), [KEY], "left_anti"
        )
        output_rows = retained_rows.unionByName(to_silver_rows(silver.cluster(upserts)))
    else:
        possible_matches, retained_rows = split_possible_matches(
            existing_rows, ids_to_delete, [KEY]
        )
        false_positives = join_null_safe(
            possible_matches, ids_to_delete, [KEY], "left_anti"
        )
        output_rows = retained_rows.unionByName(
            silver.cluster(false_positives.unionByName(to_silver_rows(upserts)))
        )
    # Clear the processed-appends state if it was recorded under a different policy than the one applied to these rows.
    record_processed_appends(warehouse, read_processed_appends(warehouse))
    silver.replace_dates(
        output_rows,
        dates_to_rewrite,
        update_revenue if warehouse.daily_revenue.exists() else None,
    )
    return set(has_deletes_by_date)
