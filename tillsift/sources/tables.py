"""Date-partitioned tables stored as plain Parquet directories, readable by any Spark job.

Each table supports one writer at a time. There is no snapshot isolation, so readers should wait for writes to finish.
"""

import math
import secrets
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tillsift.common.files import Folder, without_globbing
from tillsift.common.scratch import checkpoint
from tillsift.common.skew import repartition_scattered_keys
from tillsift.functions.text import string_literal
from tillsift.functions.times import date_of
from tillsift.schema import (
    BRONZE_SCHEMA,
    BRONZE_COLUMNS,
    KEY,
    RAW_NUMERIC_SCHEMA,
    SILVER_SCHEMA,
)

# Partitions are identified by date; None identifies the null partition.
Dates = Collection[date | None]

# Called with the staged rows before they are published to the table.
PrePublishHook = Callable[[DataFrame], None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# IDs account for most of the file size, and Spark's default codec, Snappy, compresses high-cardinality text poorly.
_COMPRESSION = "zstd"


def distinct_dates(df: DataFrame, column: str) -> set[date | None]:
    """Collect the distinct values of a date column. Dates have low cardinality, so the result is small."""
    return {row[0] for row in df.select(column).distinct().collect()}


class DatePartitionedTable:
    """A table with the columns of `schema`, followed by the partition column `date_column`."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, date_column: str
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.schema = StructType([*schema, StructField(date_column, DateType())])
        self.date_column = date_column
        self.catalog_name: str | None = None

    def exists(self) -> bool:
        return self.folder.exists()

    def create(self) -> None:
        """Create the table if it does not exist, writing an empty Parquet file so readers can infer the schema."""
        if not self.exists():
            self._no_rows().write.parquet(self._partition_path(None))

    def register(self, name: str) -> None:
        """Register the table in the session catalog, creating it if needed. Later writes keep the catalog in sync.

        An external table with the same name is dropped and its files are kept. Any other table type raises ValueError.
        """
        self.create()
        if self.spark.catalog.tableExists(name):
            if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"the name {name} is in use")
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(
            f"CREATE TABLE {name} ({self.schema.toDDL()}) USING parquet"
            f" PARTITIONED BY ({self.date_column}) LOCATION {string_literal(self.path)}"
        )
        self.catalog_name = name
        self._announce()

    def read(self) -> DataFrame:
        """Read the full table. Filtering on the date column enables partition pruning."""
        return self._read(self.path)

    def read_dates(self, dates: Dates) -> DataFrame:
        """Read the partitions for the given dates."""
        date_literals = (
            ", ".join(f"DATE '{day}'" for day in dates if day is not None) or "NULL"
        )
        null_clause = f" OR {self.date_column} IS NULL" if None in dates else ""
        return self.read().filter(
            f"{self.date_column} IN ({date_literals}){null_clause}"
        )

    def read_period(self, start_date: date, end_date: date) -> DataFrame:
        """Read the partitions from `start_date` to `end_date`, inclusive."""
        return self.read().filter(
            f"{self.date_column} BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
        )

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(without_globbing(path))

    def _announce(self) -> None:
        if self.catalog_name:
            self.spark.sql(f"REPAIR TABLE {self.catalog_name} SYNC PARTITIONS")

    def _partition(self, day: date | None) -> str:
        return f"{self.date_column}={day.isoformat() if day else _NULL_PARTITION}"

    def _partition_path(self, day: date | None) -> str:
        return f"{self.path}/{self._partition(day)}"

    def _partitions(self) -> list[str]:
        """List the partition directory names. Raise on any other entry to avoid overwriting unrelated data."""
        names = self.folder.names()
        unexpected_names = [
            name for name in names if not name.startswith(f"{self.date_column}=")
        ]
        if unexpected_names:
            raise ValueError(
                f"refusing to overwrite {self.path}: {unexpected_names[0]!r} is not a partition of this table"
            )
        return names

    def _no_rows(self) -> DataFrame:
        columns = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema[:-1]
        )
        return self.spark.range(0).selectExpr(*columns)

    def _in_file_order(self, df: DataFrame, *leading_columns: str) -> DataFrame:
        return df

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        ordered_df = self._in_file_order(df, self.date_column).select(
            *self.schema.names
        )
        return ordered_df.write.option("compression", _COMPRESSION).partitionBy(
            self.date_column
        )


class SummaryTable(DatePartitionedTable):
    """A table of daily aggregates. They can always be recomputed, so a failed write is fixed by rerunning it."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._overwrite(df.hint("rebalance", self.date_column), "static")

    def replace_dates(self, df: DataFrame, dates: Dates) -> None:
        """Overwrite the partitions for `dates` with `df`, truncating those that have no rows in `df`."""
        df = checkpoint(df.hint("rebalance", self.date_column))
        self._overwrite(df, "dynamic")
        # Dynamic partition overwrite skips partitions with no incoming rows, which would leave stale data behind.
        for day in set(dates) - distinct_dates(df, self.date_column):
            self._no_rows().write.mode("overwrite").parquet(self._partition_path(day))

    def _overwrite(self, df: DataFrame, mode: str) -> None:
        self._partitions()
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", mode
        ).parquet(self.path)


class StagedTable(DatePartitionedTable):
    """A table that stages its writes so that a failure cannot lose data.

    New files are written once, to a staging directory with the table's partition layout. When staging is complete,
    the swap is journaled and applied by renaming, so `recover` can resume it. Nothing is deleted: replaced partitions
    move to `_replaced/`, which is hidden from readers and can be cleared at any time between writes.
    """

    _JOURNAL = "_journal.json"

    def create(self) -> None:
        """Create the table if it does not exist, and recover any interrupted write."""
        super().create()
        self.recover()

    def recover(self) -> None:
        """Publish any staged files recorded in the journal. Call this before computing changes."""
        journal_entry = self.folder.read_note(self._JOURNAL)
        if journal_entry:
            self._publish(journal_entry["stage"], journal_entry["replaced"])
            self.folder.write_note(self._JOURNAL, None)
            self._announce()

    def file_counts(self) -> dict[date | None, int]:
        """Return the number of data files in each date partition."""
        counts = {
            name.partition("=")[2]: self._files_in(name) for name in self._partitions()
        }
        return {
            None if day == _NULL_PARTITION else date.fromisoformat(day): count
            for day, count in counts.items()
        }

    def compact(self, target_bytes: int) -> Dates:
        """Compact partitions that have more files than needed at `target_bytes` per file, and return their dates.

        Rows stay in their date partition, so no shuffle is needed: each partition is coalesced in its own job.
        """
        self.recover()
        counts = self.file_counts()
        target_counts = {
            day: math.ceil((self.folder / self._partition(day)).size() / target_bytes)
            for day in counts
        }
        to_compact = {
            day: num_files
            for day, num_files in target_counts.items()
            if counts[day] > num_files
        }
        if to_compact:
            pool = ThreadPoolExecutor(self.spark.sparkContext.defaultParallelism)
            with self._staging(
                list(map(self._partition, to_compact))
            ) as staging_path, pool:
                # Each job needs its own copy of the caller's job group and tags.
                futures = [
                    pool.submit(
                        inheritable_thread_target(self.spark)(self._combine),
                        day,
                        num_files,
                        staging_path,
                    )
                    for day, num_files in to_compact.items()
                ]
                for future in futures:
                    future.result()
        return set(to_compact)

    def _combine(self, day: date | None, num_files: int, staging_path: str) -> None:
        df = self.spark.read.schema(self.schema[:-1]).parquet(
            without_globbing(self._partition_path(day))
        )
        writer = self._in_file_order(df.coalesce(num_files)).write.options(
            compression=_COMPRESSION, maxRecordsPerFile=0
        )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.parquet(f"{staging_path}/{self._partition(day)}")

    def _files_in(self, partition: str) -> int:
        return (self.folder / partition).count("*.parquet")

    def _exchange(
        self,
        df: DataFrame,
        replaced_partitions: list[str],
        before_publish: PrePublishHook | None = None,
    ) -> None:
        """Swap out `replaced_partitions` and add `df`, which may be derived from them."""
        with self._staging(replaced_partitions) as staging_path:
            self._writer(df).option("maxRecordsPerFile", 0).parquet(staging_path)
            if before_publish:
                before_publish(self._read(staging_path))

    @contextmanager
    def _staging(self, replaced_partitions: list[str]) -> Iterator[str]:
        """Yield a staging path for new partitions. On success, publish them and swap out `replaced_partitions`."""
        with self.folder.new_work_folder("_staged") as path:
            yield f"{path}/rows"
            self.folder.write_note(
                self._JOURNAL,
                {"stage": path.rpartition("/")[2], "replaced": replaced_partitions},
            )
            self.recover()

    def _publish(self, staging_name: str, replaced_partitions: list[str]) -> None:
        backup_dir = self.folder / "_replaced" / staging_name.removeprefix("_staged-")
        staging_dir = self.folder / staging_name / "rows"
        if replaced_partitions:
            backup_dir.create()
        # A partition's backup, even an empty one, marks it as swapped out: any data now at its original path is new.
        for name in set(replaced_partitions) - set(backup_dir.names()):
            if (partition_dir := self.folder / name).exists():
                partition_dir.move_into(backup_dir / name)
            else:
                (backup_dir / name).create()
        for name in staging_dir.names():
            (staging_dir / name).move_into(self.folder / name)


class BronzeTable(StagedTable):
    """The append-only table of raw rows, partitioned by ingestion date. Each row is tagged with its load ID."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark,
            path,
            StructType([*BRONZE_SCHEMA]).add("load_id", "string"),
            "ingestion_date",
        )

    def raw_rows(self) -> DataFrame:
        """Read all rows, selecting only the eight source columns."""
        return self.read().select(*BRONZE_COLUMNS)

    def appends(self, load_id: str | None = None) -> set[str]:
        """Return the markers written before and after each append attempt, optionally filtered by `load_id`."""
        return {
            marker
            for marker in (self.folder / "_appends").names()
            if load_id in (None, marker.partition("@")[2])
        }

    def rows_of(self, markers: Collection[str]) -> DataFrame:
        """Read the raw rows of the loads named in `markers`. Parquet statistics let Spark skip other loads' files."""
        load_ids = sorted({marker.partition("@")[2] for marker in markers})
        return (
            self.read().filter(F.col("load_id").isin(load_ids)).select(*BRONZE_COLUMNS)
        )

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append `df` as is, without modifying existing files.

        Without a `load_id`, appending the same rows twice creates duplicates. With one, the call is idempotent:
        a retry adds only the rows that earlier attempts with that ID did not write.
        """
        if sorted(df.dtypes) != sorted(
            (field.name, field.dataType.simpleString()) for field in BRONZE_SCHEMA
        ):
            raise ValueError(
                f"Bronze takes {BRONZE_SCHEMA.simpleString()}, not {df.schema.simpleString()}"
            )
        self.recover()
        resolved_load_id = load_id or f"append-{uuid4().hex}"
        df = df.select(*BRONZE_COLUMNS, F.lit(resolved_load_id).alias("load_id"))
        if load_id is not None:
            status_path = f"_loads/{load_id}.json"
            if self.folder.read_note(status_path) is None:
                self.folder.write_note(status_path, "begun")
            else:
                df = checkpoint(
                    df.exceptAll(
                        self.read()
                        .filter(F.col("load_id") == load_id)
                        .select(*df.columns)
                    )
                )
        dated_df = df.withColumn(self.date_column, date_of("ingestion_time"))
        writer = self._writer(
            repartition_scattered_keys(dated_df, self.date_column)
        ).mode("append")
        self._mark(resolved_load_id)
        # With the default attempt ID, the commit would also publish orphaned files from a killed append.
        writer.option(
            "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
        ).parquet(self.path)
        self._mark(resolved_load_id)
        self._announce()

    def _mark(self, load_id: str) -> None:
        self.folder.write_bytes(f"_appends/{uuid4().hex[:12]}@{load_id}", b"")


class SilverTable(StagedTable):
    """One quality-checked row per transaction, partitioned by event date and clustered by store and validity.

    In addition to the Silver columns, it stores `raw_quantity` and `raw_unit_price`, so an incoming version can be
    compared with the current one without rereading Bronze.

    Writes sort within partitions but do not shuffle. Input should come from `cluster` or directly from this table.
    """

    _FILES = "_files.json"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark,
            path,
            StructType([*SILVER_SCHEMA, *RAW_NUMERIC_SCHEMA]),
            "transaction_date",
        )

    @staticmethod
    def cluster(df: DataFrame) -> DataFrame:
        """Range-partition so each task and file covers few dates and stores. The ID splits skewed store-date pairs.

        Spark reads the input twice to sample range bounds, so it is cheaper to cluster raw rows before validating them.
        """
        return df.repartitionByRange(date_of("transaction_time"), "store_id", KEY)

    def store_sales(self, store_id: str, start_date: date, end_date: date) -> DataFrame:
        """Read one store's valid rows from `start_date` to `end_date`, inclusive, scanning only those partitions."""
        return self.read_period(start_date, end_date).filter(
            (F.col("store_id") == store_id) & F.col("is_valid")
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table, removing all old partitions. If evaluating `df` fails, the old table is kept."""
        self.recover()
        self._exchange(
            self._dated(df),
            sorted({*self._partitions(), *(self.folder.read_note(self._FILES) or ())}),
        )

    def replace_dates(
        self, df: DataFrame, dates: Dates, before_publish: PrePublishHook | None = None
    ) -> None:
        """Clear the partitions for `dates` and add `df`, which may be derived from them. Others keep their files.

        `before_publish` receives the staged rows before the table changes. Use it to update downstream tables
        safely: if it fails, a rerun detects the same changes again.
        """
        self._exchange(
            self._dated(df), list(map(self._partition, dates)), before_publish
        )

    def is_intact(self) -> bool:
        """Return whether each partition's file count matches the manifest maintained by this table's writes."""
        return self.folder.read_note(self._FILES) == {
            name: self._files_in(name) for name in self._partitions()
        }

    def _publish(self, staging_name: str, replaced_partitions: list[str]) -> None:
        manifest = self.folder.read_note(f"{staging_name}/{self._FILES}")
        if manifest is None:
            previous_manifest = self.folder.read_note(self._FILES) or {}
            staged_partitions = (self.folder / staging_name / "rows").names()
            manifest = {
                name: previous_manifest[name]
                for name in previous_manifest.keys() - replaced_partitions
            }
            manifest |= {
                name: manifest.get(name, 0)
                + self._files_in(f"{staging_name}/rows/{name}")
                for name in staged_partitions
            }
            self.folder.write_note(f"{staging_name}/{self._FILES}", manifest)
        super()._publish(staging_name, replaced_partitions)
        self.folder.write_note(self._FILES, manifest)

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.date_column, date_of("transaction_time"))

    def _in_file_order(self, df: DataFrame, *leading_columns: str) -> DataFrame:
        return df.sortWithinPartitions(*leading_columns, "store_id", "is_valid")
