"""Exact substring deduplication: find and remove long passages that occur more than once in a corpus.

The suffix array is partitioned by content: suffixes with a common prefix of `min_bytes` share an anchor (see
`minimizers`).

1. Count all anchors without their text. An anchor that occurs once cannot be in a repeat, which prunes most text.
2. Extract the remaining fragments from their documents. Identical fragments are counted instead of shuffled.
3. Split skewed anchors, which have too many distinct fragments, by re-fragmenting around longer anchors.
4. Sort and scan each anchor's suffixes (see `suffix_array`), then map the repeats back to all copies.

Texts are processed as UTF-8 bytes, and matches never cross document boundaries. Every row is a document, so the
entire text of a duplicate row counts as repeated, and a null id is treated like any other id.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import blake2b
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.common.scratch import checkpoint, materialize_to_parquet
from tillsift.common.skew import (
    Groups,
    skew_aware_join,
    max_before,
    running_sum,
    get_shuffle_partitions,
    bitmap_filtered_join,
)
from tillsift.llm.batches import prepare_python_tasks, to_record_batches
from tillsift.llm.minimizers import fragments_to_texts, split_into_fragments
from tillsift.llm.rows import text_or_empty
from tillsift.llm.suffix_array import maximal_repeats

FRAGMENTS_PER_ANCHOR = 1000

_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_HIT_TYPE = pa.struct({"repeat": pa.binary(), "at": pa.int64(), "length": pa.int64()})
_HITS_SCHEMA = pa.schema({"digest": pa.binary(), "hits": pa.list_(_HIT_TYPE)})


def _prepare_texts(docs: DataFrame) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("bytes")
    )
    return texts.selectExpr("*", "xxhash64(bytes) AS text_hash", "0L AS start")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent `spans` into `starts` and `stops` arrays per document."""
    return (
        spans.groupBy(*_DOCUMENT_KEYS)
        .agg(
            F.expr("sort_array(collect_list(start)) AS lows"),
            F.expr("sort_array(collect_list(stop)) AS highs"),
        )
        .selectExpr(
            *_DOCUMENT_KEYS,
            "filter(lows, (low, i) -> i = 0 OR low > highs[i - 1]) AS starts",
            "filter(highs, (high, i) -> i + 1 = size(lows) OR lows[i + 1] > high) AS stops",
        )
    )


def _find_candidate_fragments(
    texts: DataFrame, min_bytes: int, fragments_per_anchor: int
) -> DataFrame:
    """Return fragments, with their bytes, that cover every repeated window, limiting distinct fragments per anchor."""
    anchor_length = max(1, min_bytes // 5)
    positions = materialize_to_parquet(
        split_into_fragments(texts, min_bytes, anchor_length, with_bytes=False)
    )
    repeated_anchors = (
        positions.groupBy("anchor")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 1")
        .select("anchor")
    )
    regions = _merge_spans(
        bitmap_filtered_join(positions, repeated_anchors, ["anchor"], "left_semi")
    )
    pending = (
        bitmap_filtered_join(texts, regions, _DOCUMENT_KEYS)
        .selectExpr(
            *_DOCUMENT_KEYS,
            "bytes",
            "inline(arrays_zip(starts, stops)) AS (start, stop)",
        )
        .withColumn(
            "bytes",
            F.expr(
                f"substring(bytes, int(start + 1), int(stop - start + {min_bytes - 1}))"
            ),
        )
    )
    completed = []
    # Terminates at the latest when the anchor spans the whole window, because its fragments are then identical.
    while True:
        fragments = materialize_to_parquet(
            split_into_fragments(pending, min_bytes, anchor_length, with_bytes=True)
        )
        distinct_counts = fragments.groupBy("anchor").agg(
            F.count_distinct("digest").alias("different")
        )
        skewed_anchors = checkpoint(
            distinct_counts.filter(f"different > {fragments_per_anchor}").select(
                "anchor"
            )
        )
        if anchor_length == min_bytes or skewed_anchors.isEmpty():
            return reduce(DataFrame.unionByName, completed, fragments)
        completed.append(
            skew_aware_join(fragments, skewed_anchors, ["anchor"], "left_anti")
        )
        pending = fragments_to_texts(
            skew_aware_join(fragments, skewed_anchors, ["anchor"], "left_semi")
        )
        anchor_length = min_bytes - (min_bytes - anchor_length) // 4


def _scan_anchor_group(
    group: Iterable[tuple], min_bytes: int, nested: bool
) -> Iterator[tuple[bytes, list[tuple]]]:
    """Yield `(digest, hits)` for each fragment in an anchor group that contains a repeat."""
    entries = [
        (digest, offset, content)
        for _, digest, offset, content, copies in group
        for _ in range(min(copies, 2))
    ]
    digests, offsets, strings = zip(*entries)
    hits = [[] for _ in entries]
    max_ends = [0] * len(entries)
    for left_length, length, indices in maximal_repeats(strings, offsets, min_bytes):
        start = offsets[indices[0]] - left_length
        repeat_id = (
            blake2b(
                strings[indices[0]][start : start + length], digest_size=16
            ).digest()
            if nested
            else None
        )
        for index in indices:
            if nested or length - left_length > max_ends[index]:
                max_ends[index] = length - left_length
                hits[index].append((repeat_id, offsets[index] - left_length, length))
    return (
        (digest, fragment_hits)
        for digest, fragment_hits in dict(zip(digests, hits)).items()
        if fragment_hits
    )


def _find_occurrences(
    texts: DataFrame, min_bytes: int, fragments_per_anchor: int, nested: bool
) -> DataFrame:
    """Return each `repeat` in each fragment: `length` bytes from `start`, with `copies` spaced `period` bytes apart.

    If `nested` is false, occurrences contained in another are omitted and the `repeat` id is null.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    prepare_python_tasks(texts.sparkSession)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        group_hits = (
            _scan_anchor_group(group, min_bytes, nested)
            for _, group in groupby(rows, itemgetter(0))
        )
        return to_record_batches(chain.from_iterable(group_hits), _HITS_SCHEMA, 4096)

    fragments = _find_candidate_fragments(texts, min_bytes, fragments_per_anchor)
    hits = (
        fragments.groupBy("anchor", "digest", "offset", "bytes")
        .agg(F.sum("copies").alias("copies"))
        .repartition(get_shuffle_partitions(fragments), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            scan_partition,
            "digest binary, hits array<struct<repeat: binary, at: long, length: long>>",
        )
    )
    return (
        skew_aware_join(fragments.drop("bytes"), hits, ["digest"])
        .selectExpr(
            *_DOCUMENT_KEYS,
            "start",
            "copies",
            "(stop - start) div copies AS period",
            "inline(hits)",
        )
        .selectExpr(
            *_DOCUMENT_KEYS,
            "repeat",
            "start + at AS start",
            "length",
            "copies",
            "period",
        )
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    fragments_per_anchor: int = FRAGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` that also occurs elsewhere, including in the same document.

    All occurrences are removed, including the first. Returns each row's `doc_id`, `n_bytes`, merged `removed` spans
    as [`start`, `stop`), and `kept_bytes`. A span boundary may split a multibyte character, so decode `kept_bytes`
    leniently.
    """
    texts = _prepare_texts(docs)
    occurrences = _find_occurrences(
        texts, min_bytes, fragments_per_anchor, nested=False
    )
    spans = _merge_spans(
        occurrences.withColumn("stop", F.expr("start + (copies - 1) * period + length"))
    )
    gaps_sql = """zip_with(array_prepend(stops, 0L), array_append(starts, bigint(length(bytes))),
        (low, high) -> string(substring(bytes, int(low + 1), int(high - low))))"""
    return (
        bitmap_filtered_join(texts, spans, _DOCUMENT_KEYS, "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("starts", "stops")}
        )
        .selectExpr(
            "doc_id",
            "bigint(length(bytes)) AS n_bytes",
            "zip_with(starts, stops, (low, high) -> struct(low AS start, high AS stop)) AS removed",
            f"binary(array_join({gaps_sql}, '')) AS kept_bytes",
        )
    )


def find_repeat_groups(
    docs: DataFrame,
    min_bytes: int = 400,
    fragments_per_anchor: int = FRAGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Return one row per occurrence of each repeated passage, with its `group_id`, `length`, `doc_id` and `start`.

    The scan reports a long passage as one segment per anchor. Consecutive segments with the same occurrences are
    merged here, so a group ends only where its occurrences diverge or additional ones match for a whole fragment.
    """
    matches = _find_occurrences(
        _prepare_texts(docs), min_bytes, fragments_per_anchor, nested=True
    )
    matches = matches.withColumn(
        "start",
        F.expr("explode(sequence(start, start + (copies - 1) * period, period))"),
    )
    matches = materialize_to_parquet(
        matches.select(*_DOCUMENT_KEYS, "repeat", "start", "length")
    )
    segments = (
        Groups.of(matches, "repeat")
        .with_aggregates(origin=F.min("start"))
        .groupBy("repeat", "origin", "length")
        .agg(
            F.expr(
                "struct(count(*), sum(decimal(0) + xxhash64(doc_id, text_hash, start - origin))) AS pattern"
            )
        )
        .withColumn("end", F.expr("origin + length"))
    )
    order_by = ["origin", "repeat"]
    is_group_start = F.expr(f"if(origin + {min_bytes - 1} <= reached, 0, 1)")
    with_previous_end = Groups.of(checkpoint(segments), "pattern").with_scans(
        order_by, reached=max_before(F.col("end"))
    )
    groups = (
        Groups.of(with_previous_end, "pattern")
        .with_scans(order_by, chain=running_sum(is_group_start))
        .groupBy("pattern", "chain")
        .agg(
            F.min_by("repeat", "origin").alias("repeat"),
            F.expr("max(end) - min(origin) AS length"),
        )
    )
    occurrences = skew_aware_join(
        matches.drop("length"), groups.select("repeat", "length"), ["repeat"]
    )
    return occurrences.selectExpr(
        "lower(hex(repeat)) AS group_id", "length", "doc_id", "start"
    )
