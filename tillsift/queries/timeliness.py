"""Queries for ingestion delay, arrival order and feed health."""

from pyspark.sql import DataFrame, SparkSession

from tillsift.operators import deliveries, timeliness
from tillsift.queries.definitions import (
    VALIDATED_BRONZE,
    SILVER,
    count_where,
    validated_rows_sql,
    minutes,
    pct,
    revenue_or_zero,
)
from tillsift.queries.silver import checkpointed_silver, read_silver
from tillsift.sources.datasets import read_bronze, read_incoming, read_stores


def freshness_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ingestion delay percentiles per store and across all stores."""
    return timeliness.freshness_percentiles(read_silver(spark, data_dir))


FRESHNESS_PERCENTILES_SQL = f"""
SELECT is_total, store_id, len(delays) AS row_count, delays[1] AS min_minutes,
    delays[(50 * row_count + 99) // 100] AS p50, delays[(90 * row_count + 99) // 100] AS p90,
    delays[(99 * row_count + 99) // 100] AS p99, delays[-1] AS max_minutes
FROM (
    SELECT grouping(store_id) = 1 AS is_total, store_id, list_sort(list(freshness_minutes)) AS delays
    FROM {SILVER} WHERE freshness_minutes IS NOT NULL GROUP BY ROLLUP (store_id) HAVING count(*) > 0
)"""


def freshness_control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's baseline ingestion delay and alert threshold, excluding outliers."""
    return timeliness.freshness_control_limits(read_silver(spark, data_dir))


def arrival_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each day's sales ingested within each of five delay thresholds."""
    return timeliness.arrival_completeness(read_silver(spark, data_dir))


_ARRIVED = "freshness_minutes <= wait_minutes"
ARRIVAL_COMPLETENESS_SQL = f"""
SELECT transaction_time::DATE AS transaction_date, wait_minutes, count(*) AS total_rows,
    {count_where(_ARRIVED)} AS arrived_rows, {pct(count_where(_ARRIVED))} AS arrived_pct,
    {revenue_or_zero(_ARRIVED)} AS arrived_revenue
FROM (SELECT *, unnest([30, 120, 720, 1440, 4320]) AS wait_minutes FROM {SILVER})
WHERE is_valid AND freshness_minutes IS NOT NULL GROUP BY ALL"""


def out_of_order_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each store's sales arrive out of event-time order."""
    silver_df = checkpointed_silver(
        spark,
        data_dir,
        "store_id",
        "transaction_time",
        "ingestion_time",
        "freshness_minutes",
    )
    return timeliness.out_of_order_by_store(silver_df)


_OUT_OF_ORDER = "latest_before > transaction_time"
OUT_OF_ORDER_BY_STORE_SQL = f"""
SELECT store_id, count(*) AS timed_rows, {count_where(_OUT_OF_ORDER)} AS out_of_order_rows,
    {pct(count_where(_OUT_OF_ORDER))} AS out_of_order_pct,
    max({minutes("transaction_time", "latest_before")}) FILTER (WHERE {_OUT_OF_ORDER}) AS max_behind_minutes
FROM (
    SELECT *, max(transaction_time) OVER (
        PARTITION BY store_id ORDER BY ingestion_time RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
    ) AS latest_before
    FROM {SILVER} WHERE freshness_minutes IS NOT NULL
) GROUP BY store_id"""


def clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each store's valid sales dated after ingestion, over thirty days before it, or exactly at midnight."""
    return timeliness.clock_faults(read_silver(spark, data_dir))


CLOCK_FAULTS_SQL = f"""
SELECT store_id, CASE WHEN freshness_minutes < 0 THEN 'future' WHEN freshness_minutes > 30 * 1440 THEN 'ancient'
                      WHEN transaction_time::TIME = '00:00:00' THEN 'midnight' END AS fault,
    count(*) AS sale_count, {revenue_or_zero()} AS misdated_revenue, min(ingestion_time) AS first_seen,
    max(ingestion_time) AS last_seen
FROM {SILVER} WHERE is_valid AND fault IS NOT NULL GROUP BY ALL"""


def store_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingestion gaps of over a day for stores in the master data, and count the backlog after each gap."""
    return deliveries.store_delivery_gaps(
        read_bronze(spark, data_dir), read_stores(spark, data_dir)
    )


STORE_DELIVERY_GAPS_SQL = f"""
SELECT *, (
    SELECT count(*) FROM bronze_transactions sale
    WHERE sale.store_id = gaps.store_id AND transaction_time > gap_start AND transaction_time < gap_end
        AND ingestion_time >= gap_end
) AS backlog_rows
FROM (
    SELECT store_id, lag(ingestion_time) OVER (PARTITION BY store_id ORDER BY ingestion_time) AS gap_start,
        ingestion_time AS gap_end, {minutes("gap_start", "gap_end")} AS gap_minutes
    FROM bronze_transactions JOIN stores USING (store_id) WHERE ingestion_time IS NOT NULL
) gaps WHERE gap_minutes > 1440"""


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hour's row count with the median for the same hour over the previous seven days."""
    return deliveries.hourly_volume_anomalies(read_bronze(spark, data_dir))


HOURLY_VOLUME_ANOMALIES_SQL = """
WITH arrivals AS (SELECT date_trunc('hour', ingestion_time) AS arrival FROM bronze_transactions), hours AS (
    SELECT hour_start, count(arrival) AS row_count
    FROM (SELECT unnest(generate_series(min(arrival), max(arrival), INTERVAL 1 HOUR)) AS hour_start FROM arrivals)
    LEFT JOIN arrivals ON arrival = hour_start GROUP BY ALL
)
SELECT *, CASE WHEN baseline_rows IS NULL THEN NULL WHEN row_count < baseline_rows / 2 THEN 'low'
               WHEN row_count > baseline_rows * 2 THEN 'high' ELSE 'normal' END AS status
FROM (
    SELECT now.hour_start, now.row_count, if(count(*) = 7, median(past.row_count), NULL)::BIGINT AS baseline_rows
    FROM hours now LEFT JOIN hours past ON hour(past.hour_start) = hour(now.hour_start)
        AND now.hour_start::DATE - past.hour_start::DATE BETWEEN 1 AND 7
    GROUP BY ALL
)"""


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between the incoming rows and the Bronze history for five features."""
    return deliveries.delivery_drift(
        read_bronze(spark, data_dir), read_incoming(spark, data_dir)
    )


def _drift_sql(feature: str) -> str:
    distribution_sql = f"SELECT {feature} AS value, count(*) / sum(count(*)) OVER () AS share FROM {{}} GROUP BY {feature}"
    return f"""
    SELECT '{feature}' AS feature,
        if(count(a.share) * count(b.share) > 0, sum(abs(coalesce(a.share, 0) - coalesce(b.share, 0))) / 2, NULL)
            AS distance,
        {count_where("a.share IS NULL")} AS new_values, {count_where("b.share IS NULL")} AS absent_values
    FROM ({distribution_sql.format("history")}) a FULL JOIN ({distribution_sql.format("delivered")}) b
        ON a.value IS NOT DISTINCT FROM b.value"""


DELIVERY_DRIFT_SQL = f"""
WITH history AS {VALIDATED_BRONZE}, delivered AS {validated_rows_sql("incoming_transactions")}
{" UNION ALL ".join(_drift_sql(feature) for feature in deliveries.DRIFT_FEATURES)}"""
