"""Queries for the individual Silver transformations and the persisted Silver table."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillsift.common.scratch import checkpoint
from tillsift.operators import silver, versions
from tillsift.operators.monitoring import date_summary
from tillsift.operators.profiling import profile_numeric_formats
from tillsift.plans.silver import rebuild_silver
from tillsift.queries.definitions import (
    VALIDATED_BRONZE,
    SILVER,
    SILVER_COLUMNS,
    count_where,
    validated_rows_sql,
    revenue,
    latest_versions_sql,
)
from tillsift.schema import AUDIT_TIMESTAMP_COLUMN, KEY, NON_AUDIT_COLUMNS
from tillsift.sources.datasets import read_bronze
from tillsift.sources.warehouse import Warehouse


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Silver rows on the fly from the Bronze data in `data_dir`."""
    return silver.get_latest_validated_rows(read_bronze(spark, data_dir))


def checkpointed_silver(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Checkpoint the given columns of `read_silver` for operators that scan their input repeatedly."""
    return checkpoint(read_silver(spark, data_dir).select(*columns))


def warehouse_with_silver(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse with a Silver table built from the Bronze data in `data_dir`."""
    warehouse = Warehouse.temporary(spark)
    rebuild_silver(warehouse, read_bronze(spark, data_dir))
    return warehouse


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate Bronze, keeping the latest raw version of each transaction."""
    return versions.dedup_latest(read_bronze(spark, data_dir))


DEDUP_LATEST_SQL = f"FROM {latest_versions_sql('bronze_transactions')}"


def safe_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cast result and row count for each distinct raw quantity and price."""
    return profile_numeric_formats(read_bronze(spark, data_dir))


SAFE_CAST_SQL = f"""
SELECT 'quantity' AS column_name, raw_quantity AS raw_value, quantity AS as_quantity, NULL::DOUBLE AS as_price,
    count(*) AS row_count
FROM {VALIDATED_BRONZE} GROUP BY ALL
UNION ALL
SELECT 'unit_price', raw_unit_price, NULL, unit_price, count(*) FROM {VALIDATED_BRONZE} GROUP BY ALL"""


def line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's quantity, unit price and total amount."""
    return read_silver(spark, data_dir).select(
        KEY, "quantity", "unit_price", "total_amount"
    )


LINE_AMOUNT_SQL = (
    f"SELECT transaction_id, quantity, unit_price, total_amount FROM {SILVER}"
)


def freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's event time, ingestion time and ingestion delay in minutes."""
    return read_silver(spark, data_dir).select(
        KEY, "transaction_time", "ingestion_time", "freshness_minutes"
    )


FRESHNESS_SQL = f"SELECT transaction_id, transaction_time, ingestion_time, freshness_minutes FROM {SILVER}"


def late_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's ingestion delay and late-arrival flags."""
    return read_silver(spark, data_dir).select(
        KEY, "freshness_minutes", "is_late", "is_significantly_late"
    )


LATE_FLAGS_SQL = f"SELECT transaction_id, freshness_minutes, is_late, is_significantly_late FROM {SILVER}"


def validity_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each transaction passes all validation rules."""
    return read_silver(spark, data_dir).select(KEY, "is_valid")


VALIDITY_FLAG_SQL = f"SELECT transaction_id, is_valid FROM {SILVER}"


def invalid_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first validation rule that each transaction fails, or null if it is valid."""
    return read_silver(spark, data_dir).select(KEY, "invalid_reason")


INVALID_REASON_SQL = f"SELECT transaction_id, invalid_reason FROM {SILVER}"


def audit_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's lineage: source batch, ingestion time and processing time."""
    return silver_build(spark, data_dir).select(
        KEY, "source_batch", "ingestion_time", AUDIT_TIMESTAMP_COLUMN
    )


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all fifteen Silver columns without persisting the result."""
    return silver.build_silver(read_bronze(spark, data_dir))


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Silver table and read it back."""
    return (
        warehouse_with_silver(spark, data_dir)
        .silver.read()
        .select(*NON_AUDIT_COLUMNS, AUDIT_TIMESTAMP_COLUMN)
    )


SILVER_WITHOUT_AUDIT_SQL = f"SELECT {SILVER_COLUMNS} FROM {SILVER}"


def silver_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Silver table and return a summary of each date partition."""
    return date_summary(warehouse_with_silver(spark, data_dir).silver.read())


def date_summary_sql(relation: str) -> str:
    return f"""
    SELECT transaction_time::DATE AS transaction_date, count(*) AS row_count, {count_where("is_valid")} AS valid_rows,
        {count_where("is_late")} AS late_rows, {revenue("is_valid")} AS total_revenue
    FROM {relation} GROUP BY ALL"""


SILVER_WRITE_SQL = date_summary_sql(SILVER)


def silver_as_of(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Return a point-in-time snapshot of Silver as of `cutoff`."""
    return silver.build_silver_as_of(read_bronze(spark, data_dir), cutoff)


SILVER_AS_OF_SQL = f"""
SELECT {SILVER_COLUMNS}, EXISTS (
    FROM bronze_transactions later
    WHERE later.transaction_id IS NOT DISTINCT FROM past.transaction_id AND later.ingestion_time > '2024-03-01'
) AS superseded_later
FROM {validated_rows_sql(latest_versions_sql("(FROM bronze_transactions WHERE ingestion_time <= '2024-03-01')"))} past"""


def silver_period_read(
    spark: SparkSession,
    data_dir: str,
    store_id: str = "STR-007",
    start_date: date = date(2024, 3, 4),
    end_date: date = date(2024, 3, 10),
) -> DataFrame:
    """Read one store's valid sales for an inclusive date range, scanning only the matching Silver partitions."""
    sales_df = warehouse_with_silver(spark, data_dir).silver.store_sales(
        store_id, start_date, end_date
    )
    return sales_df.select(
        KEY,
        "product_id",
        "quantity",
        "unit_price",
        "transaction_time",
        "total_amount",
        "is_late",
    )


SILVER_PERIOD_READ_SQL = f"""
SELECT transaction_id, product_id, quantity, unit_price, transaction_time, total_amount, is_late FROM {SILVER}
WHERE is_valid AND store_id = 'STR-007' AND transaction_time::DATE BETWEEN '2024-03-04' AND '2024-03-10'"""
