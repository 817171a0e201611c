"""Scratch space under the shared `spark.checkpoint.dir`, so intermediate data survives executor loss."""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillsift.common.files import Folder, without_globbing

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not configured_dir and sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors can reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tillsift-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory that is deleted when the application exits."""
    return Folder(spark, get_checkpoint_dir(spark)).new_session_folder(prefix)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, truncating its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet, truncating lineage and replacing its size estimate with the actual size.

    Iterative joins need this: `checkpoint` preserves the estimate, and each join would square it.
    """
    return _write_and_reload(rows, create_scratch_dir(rows.sparkSession, "table"))


@contextmanager
def work_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize_to_parquet`, but clean up after the block so long-running jobs do not accumulate files."""
    with Folder(
        rows.sparkSession, get_checkpoint_dir(rows.sparkSession)
    ).new_work_folder("table") as scratch_dir:
        yield _write_and_reload(rows, scratch_dir)


def _write_and_reload(rows: DataFrame, scratch_dir: str) -> DataFrame:
    rows.write.parquet(f"{scratch_dir}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(
        without_globbing(f"{scratch_dir}/rows")
    )
