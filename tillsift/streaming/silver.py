"""Upsert a stream of raw rows into Silver."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillsift.plans.silver import merge_into_silver
from tillsift.sources.warehouse import Warehouse
from tillsift.streaming.runner import start, stream_bronze


def upsert_silver(
    warehouse: Warehouse, bronze_path: str, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of raw rows from `bronze_path` into the Silver table.

    Spark's streaming deduplication is unsuitable: it keeps the first version rather than the highest-ranked one, and
    a watermark would drop late rows. The table itself serves as the state, and the merge is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_into_silver(warehouse, batch_df)

    warehouse.silver.create()
    return start(
        warehouse,
        "silver",
        stream_bronze(warehouse.spark, bronze_path),
        upsert_batch,
        every,
    )
