"""Ingest CSV files into Bronze as they arrive in the landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillsift.plans.ingest import MALFORMED_LINES, reserve_landing
from tillsift.sources.csv_batches import (
    get_malformed_records,
    parsed_files,
    stream_lines,
    get_well_formed_rows,
)
from tillsift.sources.warehouse import Warehouse
from tillsift.streaming.runner import start


def load_as_delivered(
    warehouse: Warehouse, landing: str, every: str | None = None
) -> StreamingQuery:
    """Append every well-formed record under `landing` to Bronze exactly once, and quarantine malformed records.

    Unlike in the batch load, a malformed line does not block the rest of its file.
    """

    def ingest_batch(lines_df: DataFrame, batch_id: int) -> None:
        load_id = f"stream-{batch_id:08d}"
        with parsed_files(lines_df) as files:
            records_df = files.records()
            warehouse.save(
                f"{MALFORMED_LINES}/load_id={load_id}",
                get_malformed_records(records_df).hint("rebalance"),
            )
            warehouse.bronze.append(get_well_formed_rows(records_df), load_id)

    reserve_landing(warehouse, landing, "streaming")
    warehouse.bronze.create()
    return start(
        warehouse, "bronze", stream_lines(warehouse.spark, landing), ingest_batch, every
    )
