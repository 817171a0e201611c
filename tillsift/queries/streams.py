"""Queries that feed historical data to the streaming jobs in micro-batches, restarting the job after each one."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillsift.queries.definitions import VALIDATED_BRONZE, count_where
from tillsift.queries.loading import CSV_BATCH_READ_SQL
from tillsift.queries.replays import ROWS_WITH_ID, RAW_PAYLOAD
from tillsift.queries.revenue import REVENUE_BY_STORE_SQL
from tillsift.queries.silver import SILVER_WITHOUT_AUDIT_SQL
from tillsift.schema import NON_AUDIT_COLUMNS
from tillsift.sources.datasets import read_bronze, read_file_lines
from tillsift.sources.warehouse import Warehouse
from tillsift.streaming.ingest import load_as_delivered
from tillsift.streaming.monitors import (
    current_quality_windows,
    current_replay_alerts,
    watch_quality,
    watch_replays,
)
from tillsift.streaming.playback import simulate_file_stream, simulate_row_stream
from tillsift.streaming.revenue import current_store_revenue, track_store_revenue
from tillsift.streaming.silver import upsert_silver


def stream_csv_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered files in two streaming runs, quarantining malformed lines, and return Bronze."""
    warehouse = Warehouse.temporary(spark)
    simulate_file_stream(
        read_file_lines(spark, data_dir), partial(load_as_delivered, warehouse)
    )
    return warehouse.bronze.raw_rows()


STREAM_CSV_TO_BRONZE_SQL = CSV_BATCH_READ_SQL


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the Bronze history into an empty Silver table in micro-batches and return that table."""
    warehouse = Warehouse.temporary(spark)
    simulate_row_stream(read_bronze(spark, data_dir), partial(upsert_silver, warehouse))
    return warehouse.silver.read().select(*NON_AUDIT_COLUMNS)


STREAM_SILVER_UPSERT_SQL = SILVER_WITHOUT_AUDIT_SQL


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late and invalid row counts that the stream publishes per store and ingestion hour."""
    warehouse = Warehouse.temporary(spark)
    simulate_row_stream(read_bronze(spark, data_dir), partial(watch_quality, warehouse))
    return current_quality_windows(warehouse)


STREAM_QUALITY_WINDOWS_SQL = f"""
SELECT store_id, date_trunc('hour', ingestion_time) AS window_start, count(*) AS total_rows,
    {count_where("is_late")} AS late_rows, {count_where("NOT is_valid")} AS invalid_rows,
    10 * late_rows >= total_rows OR 20 * invalid_rows >= total_rows AS breached
FROM {VALIDATED_BRONZE} WHERE ingestion_time IS NOT NULL GROUP BY store_id, window_start"""


def stream_replay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest alert for each transaction ID that appears more than once in the stream."""
    warehouse = Warehouse.temporary(spark)
    simulate_row_stream(read_bronze(spark, data_dir), partial(watch_replays, warehouse))
    return current_replay_alerts(warehouse)


STREAM_REPLAY_ALERTS_SQL = f"""
SELECT transaction_id, count(*) AS sightings, min(ingestion_time) AS first_ingested,
    max(ingestion_time) AS last_ingested, count(DISTINCT {RAW_PAYLOAD}) > 1 AS payload_changed
FROM {ROWS_WITH_ID} GROUP BY transaction_id HAVING sightings > 1"""


def stream_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per store as published by the stream after its final micro-batch."""
    warehouse = Warehouse.temporary(spark)
    simulate_row_stream(
        read_bronze(spark, data_dir), partial(track_store_revenue, warehouse)
    )
    return current_store_revenue(warehouse)


STREAM_STORE_REVENUE_SQL = REVENUE_BY_STORE_SQL
