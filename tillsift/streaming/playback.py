"""Run historical data through a streaming job to bootstrap its state or test it on real data."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillsift.common.scratch import create_scratch_dir
from tillsift.functions.draws import uniform
from tillsift.functions.times import seconds_between
from tillsift.schema import KEY
from tillsift.sources.line_archive import restore_files

# A job streams from the given directory and stops after processing all available data.
StreamingJob = Callable[[str], StreamingQuery]


def split_into_micro_batches(
    df: DataFrame, sort_key: Column, num_batches: int
) -> list[DataFrame]:
    """Split `df` into similar-sized consecutive ranges of a non-null numeric `sort_key`. Each row is in exactly one."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    split_points = (
        df.select(F.percentile_approx(sort_key, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    bounds = [float("-inf"), *(split_points or []), float("inf")]
    return [
        df.filter((sort_key > low) & (sort_key <= high))
        for low, high in pairwise(bounds)
    ]


def simulate_row_stream(
    bronze_df: DataFrame, job: StreamingJob, num_batches: int = 3
) -> None:
    """Write `bronze_df` to a source directory in ingestion order, running `job` to completion after each batch."""
    # Jitter lets a split point fall inside a large batch whose rows all have the same ingestion time.
    ingestion_seconds = F.zeroifnull(
        seconds_between("TIMESTAMP_NTZ '1970-01-01'", "ingestion_time")
    )
    source_dir = create_scratch_dir(bronze_df.sparkSession, "playback")
    for batch_df in split_into_micro_batches(
        bronze_df, ingestion_seconds + uniform(KEY, 0, "playback"), num_batches
    ):
        batch_df.write.mode("append").parquet(source_dir)
        job(source_dir).awaitTermination()


def simulate_file_stream(
    lines_df: DataFrame, job: StreamingJob, num_batches: int = 2
) -> None:
    """Restore a line archive's files to a landing directory, running `job` to completion after each batch."""
    landing_dir = create_scratch_dir(lines_df.sparkSession, "landing")
    for batch_df in split_into_micro_batches(
        lines_df, uniform("file_name", 0, "playback"), num_batches
    ):
        restore_files(batch_df, landing_dir)
        job(landing_dir).awaitTermination()
