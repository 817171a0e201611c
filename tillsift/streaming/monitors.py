"""Streaming aggregations over raw rows: hourly quality metrics per store, and duplicate ID alerts.

Neither uses a watermark, because a replay can arrive any time after the original and must still be counted. Both
therefore keep their state on disk, and each micro-batch writes only the rows it updated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillsift.functions.text import is_missing
from tillsift.functions.times import hour_start
from tillsift.operators.monitoring import breaches_thresholds, quality_counts
from tillsift.operators.silver import judge
from tillsift.schema import KEY, PAYLOAD_COLUMNS
from tillsift.sources.warehouse import Warehouse
from tillsift.streaming.piece_log import MicroBatchLog
from tillsift.streaming.runner import start, state_on_disk, stream_bronze

QUALITY_WINDOWS = "quality_windows"
REPLAY_ALERTS = "replay_alerts"

_WINDOW_SCHEMA = (
    "store_id string, window_start timestamp_ntz, total_rows bigint, late_rows bigint, invalid_rows bigint,"
    " breached boolean"
)
_ALERT_SCHEMA = (
    "transaction_id string, sightings bigint, first_ingested timestamp_ntz, last_ingested timestamp_ntz,"
    " payload_changed boolean"
)


def _get_window_log(warehouse: Warehouse) -> MicroBatchLog:
    return MicroBatchLog(
        warehouse, QUALITY_WINDOWS, _WINDOW_SCHEMA, ["store_id", "window_start"]
    )


def _get_alert_log(warehouse: Warehouse) -> MicroBatchLog:
    return MicroBatchLog(warehouse, REPLAY_ALERTS, _ALERT_SCHEMA, [KEY])


def _publish_changes(
    log: MicroBatchLog, aggregated_df: DataFrame, every: str | None
) -> StreamingQuery:
    def write_batch(changes_df: DataFrame, batch_id: int) -> None:
        log.add(batch_id, changes_df)

    with state_on_disk(log.warehouse.spark):
        return start(
            log.warehouse,
            log.name,
            aggregated_df,
            write_batch,
            every,
            output_mode="update",
        )


def watch_quality(
    warehouse: Warehouse, bronze_path: str, every: str | None = None
) -> StreamingQuery:
    """Count total, late and invalid rows per store and ingestion hour, and flag windows that breach a threshold."""
    windows_df = (
        judge(
            stream_bronze(warehouse.spark, bronze_path).filter(
                "ingestion_time IS NOT NULL"
            ),
            warehouse.policy,
        )
        .groupBy("store_id", hour_start("ingestion_time").alias("window_start"))
        .agg(*quality_counts())
        .withColumn("breached", breaches_thresholds(warehouse.policy))
    )
    return _publish_changes(_get_window_log(warehouse), windows_df, every)


def current_quality_windows(warehouse: Warehouse) -> DataFrame:
    """Return the latest counts for each window published by `watch_quality`."""
    return _get_window_log(warehouse).current()


def watch_replays(
    warehouse: Warehouse, bronze_path: str, every: str | None = None
) -> StreamingQuery:
    """Emit an alert in each micro-batch where a duplicate ID arrives. Null and blank IDs are ignored.

    State never expires. The on-disk state for each ID holds its minimum and maximum payload, which differ
    if and only if any two of its payloads differ.
    """
    payload = F.struct(*PAYLOAD_COLUMNS)
    alerts_df = (
        stream_bronze(warehouse.spark, bronze_path)
        .filter(~is_missing(KEY))
        .groupBy(KEY)
        .agg(
            F.count("*").alias("sightings"),
            F.min("ingestion_time").alias("first_ingested"),
            F.max("ingestion_time").alias("last_ingested"),
            (F.min(payload) != F.max(payload)).alias("payload_changed"),
        )
        .filter("sightings > 1")
    )
    return _publish_changes(_get_alert_log(warehouse), alerts_df, every)


def current_replay_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the latest alert emitted by `watch_replays` for each ID."""
    return _get_alert_log(warehouse).current()
