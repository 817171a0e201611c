"""Helpers for the Arrow batches that Python tasks receive and return."""

from collections.abc import Iterable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tillsift.common.shipping import distribute_package

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_CHUNK_BYTES = 2 * 1024 * 1024


def prepare_python_tasks(spark: SparkSession) -> None:
    """Distribute the package to executors and cap Arrow batches at 8 MB, unless the session already sets a limit.

    Several copies of a batch are held off-heap, and document batches quickly reach Spark's default limit.
    """
    distribute_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield `texts` in consecutive chunks of a few megabytes to bound memory use. A text is never split."""
    start_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    split_indices = np.flatnonzero(np.diff(start_offsets // _CHUNK_BYTES)) + 1
    yield from (
        texts[start:stop] for start, stop in pairwise([0, *split_indices, len(texts)])
    )
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split `texts` on ASCII whitespace. Return a flat array of the words in order, and each text's offsets into it."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().cast(pa.binary())
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_non_empty).dictionary_encode(),
        sizes_to_offsets(is_non_empty)[word_lists.offsets.to_numpy()],
    )


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Convert tuples to record batches of up to `batch_size` rows."""
    for batch in batched(rows, batch_size):
        yield pa.record_batch([list(column) for column in zip(*batch)], schema=schema)
