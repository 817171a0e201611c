"""Replay analysis: version history, conflicts, cross-batch replays and row-level reconciliation.

Rows with a null or blank ID are unrelated sales, so reports that track a transaction over time exclude them.
A placeholder ID can still account for a large share of all rows; `Groups` handles this skew so that a hot key is
not processed by a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.common.skew import Groups, next_row, running_sum
from tillsift.functions.numbers import reaches_percentage
from tillsift.functions.text import is_missing
from tillsift.functions.times import minutes_between
from tillsift.operators.silver import judge
from tillsift.operators.versions import dedup_latest, count_distinct_versions, version
from tillsift.policy import DEFAULT_POLICY, QualityPolicy
from tillsift.schema import BRONZE_COLUMNS, KEY, PAYLOAD_COLUMNS, VERSION_ORDER


def _filter_rows_with_id(bronze: DataFrame) -> DataFrame:
    return bronze.select(*BRONZE_COLUMNS).filter(~is_missing(KEY))


def transaction_history(bronze: DataFrame) -> DataFrame:
    """Return the distinct versions of each transaction, numbered in `VERSION_ORDER` with the current version last.

    `copies` counts identical rows, and `replaced_at` is the ingestion time of the next version.
    """
    return (
        count_distinct_versions(_filter_rows_with_id(bronze))
        .with_scans(
            VERSION_ORDER,
            version_no=running_sum(F.lit(1)),
            successor=next_row("ingestion_time"),
        )
        .selectExpr(
            *BRONZE_COLUMNS,
            "version_no",
            "copies",
            "successor.ingestion_time AS replaced_at",
            "successor IS NULL AS is_current",
        )
    )


def replay_conflicts(
    bronze: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return transactions with conflicting payloads, the changed fields and the latest version's effect on validity."""
    duplicates = (
        Groups.of(_filter_rows_with_id(bronze), KEY)
        .with_aggregates(row_count=F.count("*"))
        .filter("row_count > 1")
    )
    # Wrap each value in a struct so that min and max do not skip nulls.
    diff_sql = ", ".join(
        f"if(min(struct(raw.{name})) = max(struct(raw.{name})), NULL, '{name}')"
        for name in PAYLOAD_COLUMNS
    )
    outcome = """CASE WHEN bool_and(is_valid) THEN 'all_valid' WHEN NOT bool_or(is_valid) THEN 'all_invalid'
                      WHEN max_by(is_valid, raw) THEN 'repaired' ELSE 'spoiled' END"""
    distinct_payloads = dedup_latest(
        duplicates, *PAYLOAD_COLUMNS, row_count=F.count("*")
    )
    return (
        judge(distinct_payloads.withColumn("raw", version()), policy)
        .groupBy(KEY)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("payload_count"),
            F.expr(f"concat_ws(',', {diff_sql})").alias("changed_fields"),
            F.expr(outcome).alias("outcome"),
        )
        .filter("payload_count > 1")
    )


def _trace_arrivals_to_original(bronze: DataFrame) -> DataFrame:
    """Link each distinct arrival of an ID to its original (earliest) row. All other rows count as `replays`."""
    rows = (
        _filter_rows_with_id(bronze)
        .filter("ingestion_time IS NOT NULL")
        .select(KEY, "ingestion_time", "source_batch")
    )
    arrival = F.struct("ingestion_time", "source_batch")
    return (
        count_distinct_versions(rows)
        .with_aggregates(original=F.min(arrival))
        .withColumn("originals", (arrival == F.col("original")).cast("int"))
        .withColumn(
            "lag_minutes", minutes_between("original.ingestion_time", "ingestion_time")
        )
        .selectExpr(
            KEY,
            "original.source_batch AS origin_batch",
            "source_batch AS replay_batch",
            "originals",
            "copies - originals AS replays",
            "lag_minutes",
        )
    )


def replay_batch_flows(bronze: DataFrame) -> DataFrame:
    """Return replay counts and the minimum and maximum lag in minutes for each origin and replay batch pair."""
    return (
        _trace_arrivals_to_original(bronze)
        .filter("replays > 0")
        .groupBy("origin_batch", "replay_batch")
        .agg(
            F.sum("replays").alias("replay_rows"),
            F.count_distinct(KEY).alias("transaction_count"),
            F.min("lag_minutes").alias("min_lag_minutes"),
            F.max("lag_minutes").alias("max_lag_minutes"),
        )
    )


def repeated_batches(
    bronze: DataFrame, min_pct: float = 90, min_transactions: int = 5
) -> DataFrame:
    """Detect batches fully or mostly replayed under the same name (`loaded_twice`) or in another batch (`resent`).

    A single replay batch must repeat at least `min_pct` percent, and at least `min_transactions`, of the transactions
    that first arrived in the origin batch.
    """
    return (
        _trace_arrivals_to_original(bronze)
        .withColumn("repeated_id", F.when(F.col("replays") > 0, F.col(KEY)))
        .groupBy("origin_batch", "replay_batch")
        .agg(
            F.sum("originals").alias("originals"),
            F.count_distinct("repeated_id").alias("repeated_transactions"),
        )
        .selectExpr(
            "origin_batch",
            "replay_batch",
            "if(origin_batch <=> replay_batch, 'loaded_twice', 'resent') AS incident",
            "sum(originals) OVER (PARTITION BY origin_batch) AS origin_transactions",
            "repeated_transactions",
        )
        .filter(f"repeated_transactions >= {min_transactions}")
        .filter(
            reaches_percentage("repeated_transactions", "origin_transactions", min_pct)
        )
    )


def reconcile_row_fates(
    bronze: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Break down each batch's raw row count by deduplication outcome.

    A row is either kept (valid or invalid), lost because it shares a null or blank ID with another sale, or superseded
    by the latest version, whose payload may be the same or different.
    """
    versions = (
        count_distinct_versions(bronze.select(*BRONZE_COLUMNS))
        .with_aggregates(winner=F.max(version()))
        .withColumns(
            {
                "kept": (version() == F.col("winner")).cast("int"),
                "lacks_id": is_missing(KEY),
                "same_payload": F.expr(
                    " AND ".join(
                        f"{name} <=> winner.{name}" for name in PAYLOAD_COLUMNS
                    )
                ),
            }
        )
    )
    return (
        judge(versions, policy)
        .groupBy("source_batch")
        .agg(
            F.expr("sum(copies) AS bronze_rows"),
            F.expr("sum(if(is_valid, kept, 0)) AS kept_valid"),
            F.expr("sum(if(is_valid, 0, kept)) AS kept_invalid"),
            F.expr("sum(if(lacks_id, copies - kept, 0)) AS lost_missing_id"),
            F.expr(
                "sum(if(NOT lacks_id AND same_payload, copies - kept, 0)) AS dropped_same"
            ),
            F.expr(
                "sum(if(NOT lacks_id AND NOT same_payload, copies, 0)) AS dropped_changed"
            ),
        )
    )


def replay_induced_lateness(
    bronze: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count late transactions per store, split into those late on first arrival and those late only due to a replay."""
    latest_rows = dedup_latest(
        _filter_rows_with_id(bronze), first_ingested=F.min("ingestion_time")
    )
    is_first_arrival_late = (
        minutes_between("transaction_time", "first_ingested") > policy.late_minutes
    )
    return (
        judge(latest_rows, policy)
        .filter("is_late")
        .groupBy("store_id")
        .agg(
            F.count("*").alias("late_rows"),
            F.count_if(is_first_arrival_late).alias("truly_late_rows"),
        )
        .withColumn("replay_late_rows", F.expr("late_rows - truly_late_rows"))
    )
