"""Shared helpers for reading the Bronze stream and starting streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillsift.common.files import create_file_stream_reader, without_globbing
from tillsift.schema import BRONZE_SCHEMA, BRONZE_COLUMNS
from tillsift.sources.warehouse import Warehouse

# Keep unbounded state on disk and checkpoint only its changelog.
# Tracking row counts would add a read to every write, and preallocating space would cost megabytes per partition.
_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def stream_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Stream raw rows from the Parquet files arriving under `path`, such as a Bronze table directory."""
    return (
        create_file_stream_reader(spark)
        .schema(BRONZE_SCHEMA)
        .parquet(without_globbing(path))
        .select(*BRONZE_COLUMNS)
    )


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch of `stream_df`, checkpointing in the warehouse under `name`.

    `every` is the trigger interval, such as `'5 minutes'`. Without it, the query processes available data and stops.
    After a failure, Spark retries the last micro-batch with the same batch ID, so handlers must be idempotent.
    """
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.path(f"checkpoints/{name}"))
        .foreachBatch(process_batch)
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


@contextmanager
def state_on_disk(spark: SparkSession, keep_loaded: bool = True) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context. Existing session settings take precedence.

    If `keep_loaded` is False, each task closes its state store on completion, freeing memory for subsequent work.
    """
    settings = _ROCKSDB_STATE_STORE_CONFIG | (
        {} if keep_loaded else {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}
    )
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
