"""Compact the small files produced by frequent loads and merges."""

from tillsift.sources.tables import Dates
from tillsift.sources.warehouse import Warehouse
from tillsift.streaming.monitors import QUALITY_WINDOWS, REPLAY_ALERTS

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact_tables(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> dict[str, Dates]:
    """Compact Bronze and Silver without changing their data, and return the rewritten dates for each.

    Bronze is skipped once a streaming query that counts rows has run on this warehouse, because that query would
    treat the compacted files as new rows.
    """
    counting_streams = {QUALITY_WINDOWS, REPLAY_ALERTS}.intersection(
        warehouse.folder("checkpoints").names()
    )
    return {
        "bronze": set() if counting_streams else warehouse.bronze.compact(target_bytes),
        "silver": warehouse.silver.compact(target_bytes),
    }
