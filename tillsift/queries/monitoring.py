"""Queries for Silver monitoring, Bronze-to-Silver reconciliation and the quality gate."""

from pyspark.sql import DataFrame, SparkSession

from tillsift.operators import monitoring, trends
from tillsift.plans.reports import check_quality, monitor_silver
from tillsift.queries.definitions import (
    SILVER,
    count_where,
    validated_rows_sql,
    pct,
    rank_versions_sql,
)
from tillsift.queries.silver import read_silver, warehouse_with_silver
from tillsift.sources.datasets import read_bronze

_LATE = count_where("is_late")
_VERY_LATE = count_where("is_significantly_late")
_INVALID = count_where("NOT is_valid")
_DAILY_COUNTS = f"""(
    SELECT store_id, ingestion_time::DATE AS day, count(*) AS n, {_LATE} AS late, {_INVALID} AS invalid
    FROM {SILVER} WHERE ingestion_time IS NOT NULL GROUP BY ALL)"""


def late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of transactions that arrived more than two hours late."""
    return monitoring.late_rate(read_silver(spark, data_dir))


LATE_RATE_SQL = f"SELECT count(*) AS total_rows, {_LATE} AS late_rows, {pct(_LATE)} AS late_percentage FROM {SILVER}"


def very_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of transactions that arrived more than a day late."""
    return monitoring.very_late_rate(read_silver(spark, data_dir))


VERY_LATE_RATE_SQL = f"""
SELECT count(*) AS total_rows, {_VERY_LATE} AS significantly_late_rows,
    {pct(_VERY_LATE)} AS significantly_late_percentage
FROM {SILVER}"""


def late_rate_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arrival rate per store, in descending order."""
    return monitoring.late_rate_by_store(read_silver(spark, data_dir))


LATE_RATE_BY_STORE_SQL = f"""
SELECT store_id, count(*) AS total_rows, {_LATE} AS late_rows, {pct(_LATE)} AS late_percentage
FROM {SILVER} GROUP BY ALL"""


def invalid_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid transactions by the first validation rule they fail."""
    return monitoring.invalid_by_reason(read_silver(spark, data_dir))


INVALID_BY_REASON_SQL = f"""
SELECT invalid_reason, count(*) AS invalid_record_count, {pct("count(*)", "max(everything)")} AS invalid_percentage
FROM (SELECT *, count(*) OVER () AS everything FROM {SILVER}) WHERE NOT is_valid GROUP BY ALL"""


def freshness_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per ingestion delay bucket."""
    return monitoring.freshness_distribution(read_silver(spark, data_dir))


FRESHNESS_DISTRIBUTION_SQL = (
    f"SELECT freshness_bucket, count(*) AS row_count FROM {SILVER} GROUP BY ALL"
)


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze and Silver row counts and their difference."""
    return monitoring.reconcile_totals(
        read_bronze(spark, data_dir), read_silver(spark, data_dir)
    )


_TOTALS = f"""count(*) AS total_bronze_rows, {count_where("place = 1")} AS total_silver_rows,
    {count_where("place > 1")} AS removed_duplicate_rows"""
RECONCILE_TOTALS_SQL = (
    f"SELECT {_TOTALS} FROM {rank_versions_sql('bronze_transactions')}"
)


def reconcile_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Bronze and Silver row counts per batch."""
    return monitoring.reconcile_batches(
        read_bronze(spark, data_dir), read_silver(spark, data_dir)
    )


RECONCILE_BATCHES_SQL = f"""
SELECT source_batch, count(*) AS bronze_rows, nullif(count(source_batch) FILTER (WHERE place = 1), 0) AS silver_rows,
    bronze_rows - silver_rows AS removed_rows
FROM {rank_versions_sql("bronze_transactions")} GROUP BY source_batch"""


def silver_monitor_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate all monitoring reports from a stored Silver table and return the summary metrics."""
    return monitor_silver(
        warehouse_with_silver(spark, data_dir), read_bronze(spark, data_dir)
    )["silver_summary"]


SILVER_MONITOR_RUN_SQL = f"""
SELECT {_TOTALS}, {count_where("place = 1 AND is_late")} AS late_rows,
    {pct("late_rows", "total_silver_rows")} AS late_percentage,
    {count_where("place = 1 AND is_significantly_late")} AS significantly_late_rows,
    {pct("significantly_late_rows", "total_silver_rows")} AS significantly_late_percentage
FROM {validated_rows_sql(rank_versions_sql("bronze_transactions"))}"""


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four quality gate checks on a stored Silver table and return the results."""
    return check_quality(
        warehouse_with_silver(spark, data_dir), read_bronze(spark, data_dir)
    ).checks


QUALITY_GATE_SQL = f"""
WITH silver AS {SILVER}, checks (check_name, observed, threshold) AS (
    SELECT 'late_rate', 100 * {_LATE} / nullif(count(*), 0), 10::DOUBLE FROM silver
    UNION ALL SELECT 'invalid_rate', 100 * {_INVALID} / nullif(count(*), 0), 5 FROM silver
    UNION ALL SELECT 'duplicate_ids', count(*), 0
        FROM (SELECT 1 FROM silver GROUP BY transaction_id HAVING count(*) > 1)
    UNION ALL SELECT 'reconciliation_gap', abs(count(*) - (SELECT count(*) FROM silver)), 0
        FROM (SELECT DISTINCT transaction_id FROM bronze_transactions)
)
SELECT *, (observed < threshold OR observed = 0) IS TRUE AS passed FROM checks"""


def daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily and rolling seven-day rates of late and invalid rows per store."""
    return trends.daily_quality_trend(read_silver(spark, data_dir))


DAILY_QUALITY_TREND_SQL = f"""
WITH days AS {_DAILY_COUNTS}
SELECT d.store_id, d.day AS ingestion_date, d.n AS total_rows, {pct("d.late", "d.n")} AS late_pct,
    {pct("d.invalid", "d.n")} AS invalid_pct, sum(w.n)::BIGINT AS total_rows_7d,
    {pct("sum(w.late)", "sum(w.n)")} AS late_pct_7d, {pct("sum(w.invalid)", "sum(w.n)")} AS invalid_pct_7d
FROM days d JOIN days w ON d.store_id IS NOT DISTINCT FROM w.store_id AND w.day BETWEEN d.day - 6 AND d.day
GROUP BY ALL"""


def sla_breach_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days on which a store breached an SLA threshold."""
    return trends.sla_breach_streaks(read_silver(spark, data_dir))


SLA_BREACH_STREAKS_SQL = f"""
WITH days AS {_DAILY_COUNTS}, breaches AS (
    SELECT store_id, 'late_rate' AS check_name, day, n, late AS bad FROM days WHERE 10 * late >= n
    UNION ALL SELECT store_id, 'invalid_rate', day, n, invalid FROM days WHERE 20 * invalid >= n
), marked AS (
    SELECT *, lag(day) OVER (PARTITION BY store_id, check_name ORDER BY day) IS DISTINCT FROM day - 1 AS starts
    FROM breaches
)
SELECT store_id, check_name, first_date, max(day) AS last_date, count(*)::INT AS day_count,
    sum(n)::BIGINT AS total_rows, sum(bad)::BIGINT AS bad_rows
FROM (
    SELECT *, max(if(starts, day, NULL)) OVER (PARTITION BY store_id, check_name ORDER BY day) AS first_date FROM marked
) GROUP BY ALL"""
