"""Queries for CSV ingestion, CSV export and Bronze table loads."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsift.common.scratch import create_scratch_dir
from tillsift.operators.monitoring import layer_counts
from tillsift.plans.drills import restart_drill
from tillsift.plans.ingest import load_deliveries
from tillsift.plans.refresh import ensure_silver, refresh_by_merging, run_all
from tillsift.queries.definitions import (
    BRONZE_WITH_INCOMING,
    RAW_COLUMNS,
    count_where,
    validated_rows_sql,
    rank_versions_sql,
    revenue,
)
from tillsift.sources import csv_batches
from tillsift.sources.datasets import read_bronze, read_file_lines, read_incoming
from tillsift.sources.line_archive import restore_files
from tillsift.sources.warehouse import Warehouse


def _invalid_timestamp_sql(column: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?"
    return f"NOT regexp_full_match({column}, '{pattern}') OR try_cast({column} AS TIMESTAMP) IS NULL AND {column} NOTNULL"


_FIELDS = ", ".join(
    f"fields[{index}] AS {name}"
    for index, name in enumerate(RAW_COLUMNS.split(", "), start=1)
)
_RECORDS = f"""(
    SELECT *, CASE WHEN len(fields) != 8 THEN 'field_count' WHEN {_invalid_timestamp_sql("transaction_time")} THEN 'transaction_time'
                   WHEN {_invalid_timestamp_sql("ingestion_time")} THEN 'ingestion_time' END AS reason
    FROM (
        SELECT *, {_FIELDS}
        FROM (
            SELECT *, [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
                       FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
            FROM batch_file_lines WHERE line_no > 1 AND line_text != ''
        )
    ))"""
_TYPED_COLUMNS = """transaction_id, store_id, product_id, quantity, unit_price,
    transaction_time::TIMESTAMP AS transaction_time, ingestion_time::TIMESTAMP AS ingestion_time, source_batch"""


def _create_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived CSV files to a temporary landing directory and return its path."""
    landing_dir = create_scratch_dir(spark, "landing")
    restore_files(read_file_lines(spark, data_dir), landing_dir)
    return landing_dir


def _count_bronze_rows_by(warehouse: Warehouse, *keys: str) -> DataFrame:
    return warehouse.bronze.read().groupBy(*keys).agg(F.count("*").alias("row_count"))


def bronze_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load Bronze, repeat the idempotent create, and return row counts per partition."""
    warehouse = Warehouse.temporary(spark)
    warehouse.bronze.create()
    warehouse.bronze.append(read_bronze(spark, data_dir))
    warehouse.bronze.create()
    return _count_bronze_rows_by(warehouse, "ingestion_date")


BRONZE_CREATE_SQL = """
SELECT ingestion_time::DATE AS ingestion_date, count(*) AS row_count FROM bronze_transactions GROUP BY ALL"""


def bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the incoming rows to Bronze twice without deduplicating; return row counts per date and batch."""
    warehouse = Warehouse.temporary(spark)
    incoming_df = read_incoming(spark, data_dir)
    for df in (read_bronze(spark, data_dir), incoming_df, incoming_df):
        warehouse.bronze.create()
        warehouse.bronze.append(df)
    return _count_bronze_rows_by(warehouse, "ingestion_date", "source_batch")


BRONZE_APPEND_SQL = f"""
SELECT ingestion_time::DATE AS ingestion_date, source_batch, count(*) AS row_count
FROM (FROM {BRONZE_WITH_INCOMING} UNION ALL FROM incoming_transactions) GROUP BY ALL"""


def csv_batch_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed records from all landing files as raw rows, without loading them into Bronze."""
    lines_df = csv_batches.read_lines(spark, _create_landing_folder(spark, data_dir))
    return csv_batches.get_well_formed_rows(csv_batches.to_records(lines_df))


CSV_BATCH_READ_SQL = f"SELECT {_TYPED_COLUMNS} FROM {_RECORDS} WHERE reason IS NULL"


def bronze_load_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files into a new Bronze table and return it. Files with any malformed record are rejected."""
    warehouse = Warehouse.temporary(spark)
    load_deliveries(warehouse, _create_landing_folder(spark, data_dir))
    return warehouse.bronze.raw_rows()


BRONZE_LOAD_CSV_SQL = f"SELECT {_TYPED_COLUMNS} FROM {_RECORDS} QUALIFY count(reason) OVER (PARTITION BY file_name) = 0"


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed archived lines and return them with their file name, line number and reject reason."""
    rejects_df = csv_batches.build_reject_report(read_file_lines(spark, data_dir))
    return Warehouse.temporary(spark).save("quarantine/archived_lines", rejects_df)


CSV_REJECT_REPORT_SQL = f"SELECT file_name, line_no, reason, line_text FROM {_RECORDS} WHERE reason IS NOT NULL"


def csv_batch_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the incoming rows as CSV batches and read them back."""
    export_dir = f"{create_scratch_dir(spark, 'export')}/batches"
    csv_batches.export_batches(read_incoming(spark, data_dir), export_dir)
    return csv_batches.read_export(spark, export_dir)


CSV_BATCH_EXPORT_SQL = """
SELECT nullif(transaction_id, '') AS transaction_id, nullif(store_id, '') AS store_id,
    nullif(product_id, '') AS product_id, nullif(quantity, '') AS quantity, nullif(unit_price, '') AS unit_price,
    transaction_time, ingestion_time, nullif(source_batch, '') AS source_batch
FROM incoming_transactions"""


def bronze_export_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip Bronze through CSV into a new table. Loading the same files a second time is a no-op."""
    warehouse = Warehouse.temporary(spark)
    export_dir = f"{create_scratch_dir(spark, 'export')}/batches"
    csv_batches.export_batches(read_bronze(spark, data_dir), export_dir)
    for _ in range(2):
        load_deliveries(warehouse, export_dir, multiline=True)
    return warehouse.bronze.raw_rows()


BRONZE_EXPORT_RELOAD_SQL = CSV_BATCH_EXPORT_SQL.replace(
    "incoming_transactions", "bronze_transactions"
)


def csv_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the landing files and return each store's revenue and row counts per layer."""
    warehouse = Warehouse.temporary(spark)
    run_all(warehouse, _create_landing_folder(spark, data_dir))
    counts_df = layer_counts(
        warehouse.bronze.raw_rows(), warehouse.silver.read(), "store_id"
    )
    return counts_df.withColumnRenamed("valid_rows", "valid_transaction_count")


CSV_TO_REPORTS_SQL = f"""
SELECT store_id, count(*) AS bronze_rows, {count_where("place = 1")} AS silver_rows,
    {count_where("place = 1 AND is_late")} AS late_rows,
    {count_where("place = 1 AND is_valid")} AS valid_transaction_count,
    {revenue("place = 1 AND is_valid")} AS total_revenue
FROM {validated_rows_sql(rank_versions_sql(f"({BRONZE_LOAD_CSV_SQL})"))} GROUP BY store_id"""


def _run_job_and_count_batch_rows(
    job: Callable[[Warehouse, str], None], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Seed Bronze and Silver with historical data, run `job` on the landing files, and count rows per batch."""
    warehouse = Warehouse.temporary(spark)
    warehouse.bronze.append(read_bronze(spark, data_dir))
    ensure_silver(warehouse)
    job(warehouse, _create_landing_folder(spark, data_dir))
    counts_df = layer_counts(
        warehouse.bronze.raw_rows(), warehouse.silver.read(), "source_batch"
    )
    return counts_df.select("source_batch", "bronze_rows", "silver_rows", "valid_rows")


def refresh_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and resume a refresh from the landing files, then return row counts per batch."""
    return _run_job_and_count_batch_rows(restart_drill, spark, data_dir)


REFRESH_RESUME_SQL = f"""
SELECT source_batch, count(*) AS bronze_rows, {count_where("place = 1")} AS silver_rows,
    {count_where("place = 1 AND is_valid")} AS valid_rows
FROM {validated_rows_sql(rank_versions_sql(f"(FROM bronze_transactions UNION ALL ({BRONZE_LOAD_CSV_SQL}))"))} GROUP BY source_batch"""


def refresh_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landing files into the existing tables without a full rebuild; return row counts per batch."""
    return _run_job_and_count_batch_rows(refresh_by_merging, spark, data_dir)


REFRESH_INCREMENTAL_SQL = REFRESH_RESUME_SQL
