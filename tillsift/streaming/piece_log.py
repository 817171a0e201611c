"""A changelog of the rows updated by each micro-batch, compacted periodically to keep reads fast."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.common.files import without_globbing
from tillsift.sources.warehouse import Warehouse

FOLDERS_PER_LEVEL = 16


@dataclass(frozen=True)
class MicroBatchLog:
    """A log of `schema` entries, partitioned by micro-batch. Later entries supersede earlier ones with the same `keys`.

    Every 16 batches, every 256 and so on, the latest entries are compacted into one partition under `_compacted`,
    which is then read instead of the originals. The partitions to read thus grow logarithmically with the batch count.
    """

    warehouse: Warehouse
    name: str
    schema: str
    keys: Sequence[str]

    def add(self, batch_id: int, changes_df: DataFrame) -> DataFrame:
        """Write and return the entries for `batch_id`. A retry overwrites only that batch's output."""
        saved_df = self.warehouse.save(f"{self.name}/piece={batch_id}", changes_df)
        if (
            first := batch_id + 1 - _get_compaction_span(batch_id + 1)
        ) < batch_id and not self._is_compacted(batch_id):
            self.warehouse.save(
                f"{self.name}/_compacted/piece={batch_id}",
                self._latest(self.entries(batch_id + 1, first)),
            )
            self.warehouse.folder(self.name).write_note(
                f"_compacted/_{batch_id}.json", "complete"
            )
        return saved_df

    def entries(self, stop: int, first: int = 0) -> DataFrame:
        """Read the entries for batch IDs in [`first`, `stop`). The `piece` column identifies each entry's partition."""
        spark = self.warehouse.spark
        schema = f"{self.schema}, piece bigint"
        partitions = list(self._folders(first, stop))

        def read_partitions(base_dir: str) -> DataFrame:
            paths = [
                self.warehouse.path(f"{base_dir}/piece={batch_id}")
                for parent, batch_id in partitions
                if parent == base_dir
            ]
            reader = spark.read.schema(schema).options(
                **({"basePath": self.warehouse.path(base_dir)} if paths else {})
            )
            return reader.parquet(*map(without_globbing, paths))

        return read_partitions(self.name).unionByName(
            read_partitions(f"{self.name}/_compacted")
        )

    def current(self) -> DataFrame:
        """Return the latest entry for each key."""
        batch_ids = [
            int(name.partition("=")[2])
            for name in self.warehouse.folder(self.name).names()
        ]
        return self._latest(self.entries(max(batch_ids, default=-1) + 1))

    def _latest(self, df: DataFrame) -> DataFrame:
        values = F.struct(
            *(column for column in df.columns if column not in (*self.keys, "piece"))
        )
        return (
            df.groupBy(*self.keys)
            .agg(F.max_by(values, "piece").alias("latest"))
            .select(*self.keys, "latest.*")
        )

    def _is_compacted(self, batch_id: int) -> bool:
        return (
            self.warehouse.folder(self.name).read_note(f"_compacted/_{batch_id}.json")
            is not None
        )

    def _folders(self, first: int, stop: int) -> Iterator[tuple[str, int]]:
        while stop > first:
            is_compacted = _get_compaction_span(stop) > 1 and self._is_compacted(
                stop - 1
            )
            yield f"{self.name}/_compacted" if is_compacted else self.name, stop - 1
            stop -= _get_compaction_span(stop) if is_compacted else 1


def _get_compaction_span(num_batches: int) -> int:
    """Return how many micro-batches to compact together once `num_batches` have been written."""
    return (
        1
        if num_batches % FOLDERS_PER_LEVEL
        else FOLDERS_PER_LEVEL * _get_compaction_span(num_batches // FOLDERS_PER_LEVEL)
    )
