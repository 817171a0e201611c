"""Streaming exact deduplication of Parquet files, using only built-in Spark functions.

Keyed state is stored in RocksDB and never expires. For each digest it holds the row count, the id of the best row, and
the locators (file and row index) of the best and first-seen rows. It holds no text. When a digest repeats, the texts
are fetched by locator and compared in full, so a hash collision cannot cause a document to be dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillsift.common.files import Folder, create_file_stream_reader, without_globbing
from tillsift.common.scratch import checkpoint, create_scratch_dir
from tillsift.common.skew import Groups, skew_aware_join
from tillsift.llm.rows import WHITE_SPACE, join_lookup, text_or_empty
from tillsift.streaming.runner import state_on_disk

_LOCATOR_TYPE = "struct<file: string, row: long>"
_ENTRY_TYPE = (
    f"struct<shortness: int, lacks_id: boolean, doc_id: long, locator: {_LOCATOR_TYPE}>"
)

# Each log row is either an ingested document or, if `copies` is set, the state of a digest after that micro-batch.
_LOG_SCHEMA = f"digest string, entry {_ENTRY_TYPE}, copies long, first {_LOCATOR_TYPE}"


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(text, f"[{WHITE_SPACE}]+", "")


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def _row_locator(source_df: DataFrame) -> Column:
    metadata = source_df.metadataColumn("_metadata")
    return F.struct(metadata.file_path.alias("file"), metadata.row_index.alias("row"))


@dataclass(frozen=True)
class StreamingDeduplicator:
    """Deduplicates documents with the given `schema` from `source`, a Parquet file or an append-only directory.

    Texts are duplicates if they are identical after `normalize`. The row with the longest original text is kept, with
    ties broken by smallest id (nulls last), then by file and row index, so exactly one of several identical rows is
    kept. State, checkpoints and results are stored in `state_folder`. Source files must be immutable, because the
    locators reference their rows.
    """

    spark: SparkSession
    source: str
    schema: StructType | str
    state_folder: str
    normalize: Callable[[Column], Column] = without_white_space
    digest: Callable[[Column], Column] = sha256

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Process new files and stop, or keep running if given a trigger `interval` such as `'5 minutes'`."""
        parent_dir, _, name = Folder(self.spark, self.source).path.rpartition("/")
        # Spark can only stream a single file through a glob pattern.
        pattern = f"{without_globbing(parent_dir)}/{{{without_globbing(name)}}}"
        incoming = self._described(
            create_file_stream_reader(self.spark).schema(self.schema).parquet(pattern)
        )
        # Both branches of the union reuse this shuffle, so each text is hashed only once.
        incoming = incoming.select("digest", "entry").repartition("entry")
        state = (
            incoming.withColumn(
                "seen", F.expr("struct(current_timestamp(), entry.locator)")
            )
            .groupBy("digest")
            .agg(
                F.min("entry").alias("entry"),
                F.count("*").alias("copies"),
                F.min("seen").locator.alias("first"),
            )
        )
        writer = (
            state.unionByName(incoming, allowMissingColumns=True)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.state_folder}/checkpoint")
            .foreachBatch(self._record)
        )
        for table in ("log", "collisions"):
            Folder(self.spark, f"{self.state_folder}/{table}").create()
        with state_on_disk(self.spark, keep_loaded=interval is not None):
            return (
                writer.trigger(processingTime=interval)
                if interval
                else writer.trigger(availableNow=True)
            ).start()

    def decisions(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept`, the text `digest` and `locator` for each ingested row."""
        log = self._table("log", _LOG_SCHEMA)
        collisions = self._table("collisions", "digest string").select("digest")
        ingested = log.filter("copies IS NULL").select("digest", "entry")
        states = log.filter("copies > 1").groupBy("digest")
        duplicate_groups = states.agg(
            F.min("entry").alias("best"), F.max("copies").alias("copies")
        )
        resolved = skew_aware_join(ingested, duplicate_groups, ["digest"], "left")
        if not collisions.isEmpty():
            texts = self._fetch(
                skew_aware_join(ingested, collisions, ["digest"], "left_semi").select(
                    "entry.locator"
                )
            )
            by_content = Groups.of(
                skew_aware_join(texts, collisions, ["digest"], "left_semi"), "content"
            )
            regrouped = by_content.with_aggregates(
                best=F.min("entry"), copies=F.count("*")
            ).drop("content")
            resolved = skew_aware_join(
                resolved, collisions, ["digest"], "left_anti"
            ).unionByName(regrouped)
        return resolved.withColumn("best", F.coalesce("best", "entry")).selectExpr(
            "entry.doc_id",
            "best.doc_id AS keep_id",
            "coalesce(copies, 1) AS group_size",
            "entry.locator = best.locator AS kept",
            "digest",
            "entry.locator",
        )

    def survivors(self) -> DataFrame:
        """Return all columns of the `source` rows that have not been marked as duplicates."""
        source_df = self._read(self.source)
        duplicates = self.decisions().filter("NOT kept").select("locator")
        return join_lookup(
            source_df, duplicates, "left_anti", locator=_row_locator(source_df)
        )

    def _described(self, source_df: DataFrame) -> DataFrame:
        """Return each row's normalized `content`, `digest`, and an `entry` that sorts the preferred duplicate first."""
        return self._hashed(
            source_df.select("doc_id", "text", _row_locator(source_df).alias("locator"))
        )

    def _hashed(self, docs: DataFrame) -> DataFrame:
        entry = F.struct(
            -F.length(text_or_empty()), F.isnull("doc_id"), "doc_id", "locator"
        ).cast(_ENTRY_TYPE)
        normalized = docs.select(
            entry.alias("entry"), self.normalize(text_or_empty()).alias("content")
        )
        return normalized.withColumn("digest", self.digest(F.col("content")))

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Log a micro-batch and check repeated digests for collisions. A retry overwrites only its own partitions."""
        batch_df.write.mode("overwrite").parquet(
            f"{self.state_folder}/log/piece={batch_id}"
        )
        log = self._table(f"log/piece={batch_id}", _LOG_SCHEMA)
        repeated = log.filter("copies > 1")
        new_rows = skew_aware_join(
            log.filter("copies IS NULL"),
            repeated.select("digest"),
            ["digest"],
            "left_semi",
        )
        texts = self._fetch(
            new_rows.select("entry.locator").union(repeated.select("first"))
        )
        # Map-side aggregation collapses identical texts before the shuffle, however many there are.
        collisions = (
            texts.select("digest", "content")
            .distinct()
            .groupBy("digest")
            .count()
            .filter("count > 1")
        )
        collisions.select("digest").write.mode("overwrite").parquet(
            f"{self.state_folder}/collisions/piece={batch_id}"
        )

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Fetch and hash the rows at `locators`, reading only their files. A rare hash collision may add other rows."""
        locators = checkpoint(locators)
        files = [
            unquote(row.file)
            for row in locators.select("locator.file").distinct().collect()
        ]
        source_df = self._read(*files)
        docs = source_df.select(
            "doc_id", "text", _row_locator(source_df).alias("locator")
        )
        locator_hashes = locators.select(F.xxhash64("locator").alias("place"))
        return self._hashed(
            join_lookup(docs, locator_hashes, "left_semi", place=F.xxhash64("locator"))
        )

    def _read(self, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*map(without_globbing, paths))

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            without_globbing(f"{self.state_folder}/{name}")
        )


def deduplicate(docs: DataFrame) -> StreamingDeduplicator:
    """Run a new deduplicator over all `docs` in a scratch directory, and return it so its results can be queried.

    Documents loaded directly from one Parquet file or flat directory are read in place; others are staged first.
    """
    spark = docs.sparkSession
    source = _find_source_path(docs)
    if source is None:
        source = f"{create_scratch_dir(spark, 'documents')}/rows"
        docs.write.parquet(source)
    deduplicator = StreamingDeduplicator(
        spark, source, docs.schema, create_scratch_dir(spark, "deduplication")
    )
    deduplicator.start().awaitTermination()
    return deduplicator


def _find_source_path(docs: DataFrame) -> str | None:
    """Return the source path if `docs` is a full, untransformed scan of one Parquet file or flat directory."""
    files = docs.inputFiles()
    parent_dirs = {file.rpartition("/")[0] for file in files}
    if len(parent_dirs) != 1 or not all(file.endswith(".parquet") for file in files):
        return None
    for uri in (*parent_dirs, files[0]):
        for path in (unquote(urlsplit(uri).path), unquote(uri)):
            if Folder(docs.sparkSession, path).exists():
                candidate_df = docs.sparkSession.read.schema(docs.schema).parquet(
                    without_globbing(path)
                )
                if candidate_df.sameSemantics(docs) and set(
                    candidate_df.inputFiles()
                ) == set(files):
                    return path
    return None
