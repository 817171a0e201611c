"""Incremental queries that apply incoming batches to tables built from historical data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsift.common.skew import join_null_safe
from tillsift.operators import changes
from tillsift.operators.monitoring import date_summary
from tillsift.plans.daily_revenue import rebuild_daily_revenue
from tillsift.plans.publish import publish_passing_batches
from tillsift.plans.silver import backfill_silver, merge_into_silver
from tillsift.queries.definitions import (
    BRONZE_WITH_INCOMING,
    SILVER,
    SILVER_COLUMNS,
    SILVER_WITH_INCOMING,
    count_where,
    validated_rows_sql,
    revenue,
    latest_versions_sql,
)
from tillsift.queries.silver import date_summary_sql, read_silver, warehouse_with_silver
from tillsift.schema import NON_AUDIT_COLUMNS
from tillsift.sources.datasets import read_bronze, read_incoming


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming rows into the stored Silver table and return the result."""
    warehouse = warehouse_with_silver(spark, data_dir)
    merge_into_silver(warehouse, read_incoming(spark, data_dir))
    return warehouse.silver.read().select(*NON_AUDIT_COLUMNS)


SILVER_INCREMENTAL_MERGE_SQL = f"SELECT {SILVER_COLUMNS} FROM {SILVER_WITH_INCOMING}"


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver change feed for the incoming rows, with one row per transaction."""
    return changes.silver_change_feed(
        read_bronze(spark, data_dir), read_incoming(spark, data_dir)
    )


def _columns_differ_sql(*columns: str) -> str:
    return " OR ".join(f"old.{name} IS DISTINCT FROM new.{name}" for name in columns)


SILVER_CHANGE_FEED_SQL = f"""
SELECT new.transaction_id,
    CASE WHEN old.is_valid IS NULL THEN 'insert'
         WHEN {_columns_differ_sql("store_id", "product_id", "quantity", "unit_price", "transaction_time")} THEN 'update'
         WHEN {_columns_differ_sql("ingestion_time", "source_batch")} THEN 'restamp' ELSE 'none' END AS change_type,
    old.total_amount AS old_amount, new.total_amount AS new_amount, old.is_valid AS old_valid, new.is_valid AS new_valid
FROM {SILVER_WITH_INCOMING} new
SEMI JOIN incoming_transactions delivered ON delivered.transaction_id IS NOT DISTINCT FROM new.transaction_id
LEFT JOIN {SILVER} old ON old.transaction_id IS NOT DISTINCT FROM new.transaction_id"""


def silver_backfill_dates(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 3, 11),
    end_date: date = date(2024, 3, 17),
) -> DataFrame:
    """Backfill an inclusive event date range from Bronze and the incoming rows, then summarize Silver by date."""
    warehouse = warehouse_with_silver(spark, data_dir)
    backfill_silver(
        warehouse,
        read_bronze(spark, data_dir).unionByName(read_incoming(spark, data_dir)),
        start_date,
        end_date,
    )
    return date_summary(warehouse.silver.read())


SILVER_BACKFILL_DATES_SQL = f"""
WITH old AS {SILVER}, new AS {SILVER_WITH_INCOMING}, affected AS (
    SELECT transaction_id AS id FROM (FROM old UNION ALL FROM new)
    WHERE transaction_time::DATE BETWEEN '2024-03-11' AND '2024-03-17'
), backfilled AS (
    FROM old ANTI JOIN affected ON id IS NOT DISTINCT FROM transaction_id
    UNION ALL FROM new SEMI JOIN affected ON id IS NOT DISTINCT FROM transaction_id
) {date_summary_sql("backfilled")}"""


def silver_stale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event dates for which Silver is stale relative to Bronze plus the incoming rows."""
    history_df = read_bronze(spark, data_dir).unionByName(
        read_incoming(spark, data_dir)
    )
    return changes.stale_dates(history_df, read_silver(spark, data_dir))


SILVER_STALE_DATES_SQL = f"""
WITH old AS {latest_versions_sql("bronze_transactions")}, new AS {latest_versions_sql(BRONZE_WITH_INCOMING)}
SELECT transaction_time::DATE AS transaction_date, {count_where("is_missing")} AS missing_rows,
    {count_where("NOT is_missing")} AS outdated_rows
FROM (
    SELECT *, true AS is_missing FROM (FROM new EXCEPT FROM old)
    UNION ALL SELECT *, false FROM (FROM old EXCEPT FROM new)
) GROUP BY ALL"""


def gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish incoming batches that pass the quality gate; return check results and Silver row counts per batch."""
    warehouse = warehouse_with_silver(spark, data_dir)
    check_results_df = publish_passing_batches(
        warehouse, read_incoming(spark, data_dir), run_id="incoming"
    )
    silver_counts_df = (
        warehouse.silver.read()
        .groupBy("source_batch")
        .agg(F.count("*").alias("silver_rows"))
    )
    return join_null_safe(
        check_results_df, silver_counts_df, ["source_batch"], "left"
    ).fillna(0, ["silver_rows"])


GATED_PUBLISH_SQL = f"""
WITH verdicts AS (
    SELECT source_batch, count(*) AS checked_rows, {count_where("is_late")} AS late_rows,
        {count_where("NOT is_valid")} AS invalid_rows,
        10 * late_rows < checked_rows AND 20 * invalid_rows < checked_rows AS published
    FROM {validated_rows_sql(latest_versions_sql("incoming_transactions", per="source_batch, transaction_id"))} GROUP BY source_batch
), admitted AS (
    FROM bronze_transactions UNION ALL
    FROM incoming_transactions i
    SEMI JOIN verdicts v ON v.published AND v.source_batch IS NOT DISTINCT FROM i.source_batch
)
SELECT *, (
    SELECT count(*) FROM {latest_versions_sql("admitted")} s WHERE s.source_batch IS NOT DISTINCT FROM verdicts.source_batch
) AS silver_rows
FROM verdicts"""


def revenue_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the daily store revenue table with the incoming rows and return it."""
    warehouse = warehouse_with_silver(spark, data_dir)
    rebuild_daily_revenue(warehouse)
    merge_into_silver(warehouse, read_incoming(spark, data_dir))
    return warehouse.daily_revenue.read().select(
        "store_id", "transaction_date", "valid_transaction_count", "total_revenue"
    )


REVENUE_INCREMENTAL_REFRESH_SQL = f"""
SELECT store_id, transaction_time::DATE AS transaction_date, count(*) AS valid_transaction_count,
    {revenue()} AS total_revenue
FROM {SILVER_WITH_INCOMING} WHERE is_valid GROUP BY ALL"""
