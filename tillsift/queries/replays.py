"""Queries for replayed transactions and duplicate sales with different transaction IDs."""

from pyspark.sql import DataFrame, SparkSession

from tillsift.operators import lookalikes, replays
from tillsift.queries.definitions import (
    RAW_COLUMNS,
    SILVER,
    count_where,
    validated_rows_sql,
    minutes,
    missing,
    rank_versions_sql,
)
from tillsift.queries.silver import checkpointed_silver
from tillsift.schema import KEY, PAYLOAD_COLUMNS
from tillsift.sources.datasets import read_bronze

ROWS_WITH_ID = f"(FROM bronze_transactions WHERE NOT {missing('transaction_id')})"
RAW_PAYLOAD = f"struct_pack({', '.join(PAYLOAD_COLUMNS)})"


def transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's ordered version history, including when each version was superseded."""
    return replays.transaction_history(read_bronze(spark, data_dir))


TRANSACTION_HISTORY_SQL = f"""
SELECT {RAW_COLUMNS}, row_number() OVER weakest_first AS version_no, copies,
    lead(ingestion_time) OVER weakest_first AS replaced_at, place = 1 AS is_current
FROM {rank_versions_sql(f"(SELECT *, count(*) AS copies FROM {ROWS_WITH_ID} GROUP BY ALL)")}
WINDOW weakest_first AS (PARTITION BY transaction_id ORDER BY place DESC)"""


def replay_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions with conflicting payloads and report how the latest version affected their validity."""
    return replays.replay_conflicts(read_bronze(spark, data_dir))


_VARYING_FIELDS = ", ".join(
    f"if(count(DISTINCT [payload.{name}]) > 1, '{name}', NULL)"
    for name in PAYLOAD_COLUMNS
)
REPLAY_CONFLICTS_SQL = f"""
SELECT transaction_id, count(*) AS row_count, count(DISTINCT payload) AS payload_count,
    concat_ws(',', {_VARYING_FIELDS}) AS changed_fields,
    CASE WHEN count(DISTINCT is_valid) = 1 THEN if(bool_and(is_valid), 'all_valid', 'all_invalid')
         ELSE if(bool_or(is_valid AND place = 1), 'repaired', 'spoiled') END AS outcome
FROM {validated_rows_sql(rank_versions_sql(f"(SELECT *, {RAW_PAYLOAD} AS payload FROM {ROWS_WITH_ID})"))}
GROUP BY transaction_id HAVING payload_count > 1"""


def replay_batch_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return replay counts and lag for each pair of origin batch and replay batch."""
    return replays.replay_batch_flows(read_bronze(spark, data_dir))


_ARRIVALS = f"""(
    SELECT *, row_number() OVER arrivals AS arrival, first_value(source_batch) OVER arrivals AS origin_batch,
        {minutes("first_value(ingestion_time) OVER arrivals", "ingestion_time")} AS lag
    FROM {ROWS_WITH_ID} WHERE ingestion_time IS NOT NULL
    WINDOW arrivals AS (PARTITION BY transaction_id ORDER BY ingestion_time, source_batch NULLS FIRST)
)"""
REPLAY_BATCH_FLOWS_SQL = f"""
SELECT origin_batch, source_batch AS replay_batch, count(*) AS replay_rows,
    count(DISTINCT transaction_id) AS transaction_count, min(lag) AS min_lag_minutes, max(lag) AS max_lag_minutes
FROM {_ARRIVALS} WHERE arrival > 1 GROUP BY ALL"""


def repeated_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that were loaded twice or almost entirely replayed in another batch."""
    return replays.repeated_batches(read_bronze(spark, data_dir))


REPEATED_BATCHES_SQL = f"""
SELECT origin_batch, replay_batch, if(origin_batch IS DISTINCT FROM replay_batch, 'resent', 'loaded_twice') AS incident,
    origin_transactions, transaction_count AS repeated_transactions
FROM ({REPLAY_BATCH_FLOWS_SQL})
JOIN (SELECT source_batch, count(*) AS origin_transactions FROM {_ARRIVALS} WHERE arrival = 1 GROUP BY ALL)
    ON source_batch IS NOT DISTINCT FROM origin_batch
WHERE transaction_count >= 5 AND 10 * transaction_count >= 9 * origin_transactions"""


def reconcile_row_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Bronze rows per batch by deduplication outcome: kept, dropped for a missing ID, or dropped as a replay."""
    return replays.reconcile_row_fates(read_bronze(spark, data_dir))


_ROW_OUTCOMES = (
    "kept_valid",
    "kept_invalid",
    "lost_missing_id",
    "dropped_same",
    "dropped_changed",
)
RECONCILE_ROW_FATES_SQL = f"""
SELECT source_batch, count(*) AS bronze_rows,
    {", ".join(f"count(*) FILTER (WHERE fate = '{outcome}') AS {outcome}" for outcome in _ROW_OUTCOMES)}
FROM (
    SELECT source_batch, CASE
        WHEN place = 1 THEN if(is_valid, 'kept_valid', 'kept_invalid')
        WHEN {missing("transaction_id")} THEN 'lost_missing_id'
        WHEN payload IS NOT DISTINCT FROM first_value(payload) OVER (PARTITION BY transaction_id ORDER BY place)
            THEN 'dropped_same'
        ELSE 'dropped_changed' END AS fate
    FROM {validated_rows_sql(rank_versions_sql(f"(SELECT *, {RAW_PAYLOAD} AS payload FROM bronze_transactions)"))}
) GROUP BY source_batch"""


def replay_induced_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's transactions that were late on first arrival versus flagged late only due to a replay."""
    return replays.replay_induced_lateness(read_bronze(spark, data_dir))


_FIRST_DELAY = minutes("transaction_time", "first_ingested")
REPLAY_INDUCED_LATENESS_SQL = f"""
SELECT store_id, count(*) AS late_rows, {count_where(f"{_FIRST_DELAY} > 120")} AS truly_late_rows,
    {count_where(f"{_FIRST_DELAY} <= 120")} AS replay_late_rows
FROM {SILVER}
JOIN (SELECT transaction_id, min(ingestion_time) AS first_ingested FROM {ROWS_WITH_ID} GROUP BY ALL)
    USING (transaction_id)
WHERE is_late GROUP BY store_id"""


def suspected_double_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely double scans: sales with the same store, product, quantity and price within one minute."""
    silver_df = checkpointed_silver(
        spark, data_dir, KEY, *PAYLOAD_COLUMNS, "total_amount", "is_valid"
    )
    return lookalikes.suspected_double_scans(silver_df)


SUSPECTED_DOUBLE_SCANS_SQL = f"""
SELECT transaction_id, lag(transaction_id) OVER alike AS previous_id, store_id, product_id,
    date_sub('microsecond', lag(transaction_time) OVER alike, transaction_time) / 1e6 AS gap_seconds, total_amount
FROM {SILVER} WHERE is_valid AND store_id IS NOT NULL AND total_amount IS NOT NULL
WINDOW alike AS (PARTITION BY store_id, product_id, quantity, unit_price ORDER BY transaction_time, transaction_id)
QUALIFY gap_seconds <= 60"""


def rekeyed_replay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster transaction IDs linked by identical payloads to find sales replayed under a different ID."""
    return lookalikes.rekeyed_replay_clusters(read_bronze(spark, data_dir))


REKEYED_REPLAY_CLUSTERS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT a.transaction_id AS one, b.transaction_id AS other
    FROM {ROWS_WITH_ID} a JOIN {ROWS_WITH_ID} b USING ({", ".join(PAYLOAD_COLUMNS)})
    WHERE a.transaction_id != b.transaction_id
), reachable AS (
    FROM links UNION SELECT reachable.one, links.other FROM reachable JOIN links ON links.one = reachable.other
)
SELECT one AS transaction_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY one"""
