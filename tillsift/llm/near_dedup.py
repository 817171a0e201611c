"""Detect near-duplicate documents with a multi-index Hamming join on MinHash signatures.

Following Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012), each signature chunk is
indexed separately, with one bucket per combination of symbols allowed to differ. By the pigeonhole principle, all
pairs within `MinHash.guaranteed_distance` share a bucket. More distant pairs that share a bucket are also verified,
since a similar pair can exceed that distance by chance.

Candidate pairs are never materialized. The smallest id in a bucket is its leader, and buckets with the same leader form
a candidate group. Its members are compared in bounded tiles: first by Hamming distance, then by Jaccard similarity.
"""

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsift.common.scratch import checkpoint, materialize_to_parquet
from tillsift.common.skew import (
    Groups,
    skew_aware_join,
    get_shuffle_partitions,
    bitmap_filtered_join,
)
from tillsift.llm.batches import iter_text_chunks, prepare_python_tasks
from tillsift.llm.linking import resolve_components, assign_tiles, union_clusters
from tillsift.llm.minhash import MinHash
from tillsift.llm.rows import join_lookup, text_or_empty

BLOCK_SHINGLES = 500_000

# A fixed overhead per set also bounds the number of small sets in a block.
_WEIGHT_SQL = "n_shingles + 400"


def _compute_sketches(texts: DataFrame, minhash: MinHash, with_sets: bool) -> DataFrame:
    """Compute each text's `n_shingles`, `signature` and `content` (its shingle set if `with_sets`, else a digest)."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for text_chunk in iter_text_chunks(batch["text"]):
                sets = minhash.shingle_sets(text_chunk)
                content = [
                    (
                        shingles.tobytes()
                        if with_sets
                        else blake2b(shingles, digest_size=16).digest()
                    )
                    for shingles in sets
                ]
                yield pa.record_batch(
                    {
                        name: batch[name].slice(offset, len(text_chunk))
                        for name in ("id", "text_hash")
                    }
                    | {
                        "n_shingles": [*map(len, sets)],
                        "content": content,
                        "signature": [*minhash.signatures(sets)],
                    }
                )
                offset += len(text_chunk)

    return texts.mapInArrow(
        sketch_batches,
        "id long, text_hash long, n_shingles long, content binary, signature array<long>",
    )


def find_candidate_groups(signatures: DataFrame, minhash: MinHash) -> DataFrame:
    """Return (`leader`, `id`) rows such that any two ids whose signatures are a candidate pair share a leader.

    All members of a bucket match exactly on one part of their chunk, so each chunk is shuffled once per part rather
    than once per bucket. Error masks are expanded after the shuffle, and only for parts shared by multiple chunks.
    Parts that are hot keys are split by bucket to limit skew.
    """
    masks = minhash.error_masks_by_part()
    parts = (
        signatures.selectExpr("id", "posexplode(signature) AS (place, chunk)")
        .select(
            "*",
            F.posexplode(F.lit(list(masks)).cast("array<long>")).alias("part", "mask"),
        )
        .selectExpr(
            "id",
            f"place * {len(masks)} + part AS slot",
            "chunk & mask AS agreed",
            "chunk & ~mask AS rest",
        )
    )

    def explode_buckets(chunks: DataFrame) -> DataFrame:
        error_masks = F.lit(list(masks.values())).cast("array<array<long>>")[
            F.col("slot") % len(masks)
        ]
        bucket = F.expr("xxhash64(slot, mask, (agreed | rest) & mask)")
        return chunks.withColumn("mask", F.explode(error_masks)).withColumn(
            "bucket", bucket
        )

    groups = Groups.of(parts, "agreed", "slot")
    shared = groups.ordinary.withColumn(
        "peers", F.count("*").over(Window.partitionBy(*groups.keys))
    ).filter("peers > 1")
    members = Groups(
        ("bucket", *groups.keys), explode_buckets(shared.drop("peers"))
    ).with_aggregates(leader=F.min("id"))
    if groups.hot is not None:
        members = members.unionByName(
            Groups.of(explode_buckets(groups.hot), "bucket").with_aggregates(
                leader=F.min("id")
            )
        )
    return (
        members.filter("id != leader")
        .selectExpr("leader", "explode(array(leader, id)) AS id")
        .distinct()
    )


def _shared_shingle_bitsets(sets: list[np.ndarray]) -> np.ndarray:
    """Return one bitset per set, with a bit for each shingle that occurs in more than one set."""
    row_idx = np.repeat(np.arange(len(sets)), [*map(len, sets)])
    _, inverse, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    row_idx = row_idx[is_shared[inverse]]
    bit_idx = (np.cumsum(is_shared) - 1)[inverse[is_shared[inverse]]]
    bitsets = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets,
        (row_idx, bit_idx // 64),
        np.uint64(1) << (bit_idx % 64).astype(np.uint64),
    )
    return bitsets


def _link_tile(tile: pa.Table, max_distance: int, similarity_pct: int) -> pa.Table:
    """Cluster the similar members of a tile, skipping pairs on the same `side` or already in the same cluster."""
    ids, sides, sizes = (tile[name].to_numpy() for name in ("id", "side", "n_shingles"))
    centers = tile["center"].to_numpy().copy()
    symbols = (
        tile["signature"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint8)
        .reshape(len(ids), -1)
    )
    bitsets = _shared_shingle_bitsets(
        [np.frombuffer(content.as_buffer(), np.uint64) for content in tile["content"]]
    )
    for i in range(1, len(ids)):
        candidates = np.flatnonzero(
            (centers[:i] != centers[i]) & (sides[:i] != sides[i])
        )
        candidates = candidates[
            np.count_nonzero(symbols[candidates] != symbols[i], axis=1) <= max_distance
        ]
        if len(candidates):
            col_idx = np.flatnonzero(bitsets[i])
            overlap = np.bitwise_count(
                bitsets[np.ix_(candidates, col_idx)] & bitsets[i, col_idx]
            ).sum(axis=1, dtype=np.int64)
            union_clusters(
                centers,
                i,
                candidates[
                    100 * overlap
                    >= similarity_pct * (sizes[candidates] + sizes[i] - overlap)
                ],
            )
    return pa.table({"id": ids, "center": centers}).filter(centers != ids)


def _link_tiles(tiles: DataFrame, sets: DataFrame, minhash: MinHash) -> DataFrame:
    max_distance = minhash.plausible_distance

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, max_distance, minhash.similarity_pct)

    tile_keys = ("leader", "left_block", "right_block")
    tiles_with_sets = bitmap_filtered_join(
        sets, tiles.select(*tile_keys, "id", "center", "side"), ["id"]
    )
    by_tile = tiles_with_sets.repartition(
        get_shuffle_partitions(sets), *tile_keys
    ).groupBy(*tile_keys)
    return materialize_to_parquet(
        by_tile.applyInArrow(link_tile, "id long, center long")
    )


def _build_similarity_stars(
    members: DataFrame, sets: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Return star graphs with the same connected components as the similar pairs within the candidate groups.

    The first pass compares each block of a group with itself and the leader. This fully resolves small groups and
    merges a large cluster of duplicates in linear time. For multi-block groups, a second pass compares the members
    outside the largest component with the whole group.
    """
    members = checkpoint(members.join(sets.select("id", "n_shingles"), "id"))
    first_pass = members.withColumn("is_active", F.expr("id = leader"))
    blocks = assign_tiles(first_pass, ["leader"], _WEIGHT_SQL, block_shingles).filter(
        "right_block > 0"
    )
    stars = _link_tiles(
        blocks.selectExpr("*", "id AS center", "id AS side"), sets, minhash
    )
    large_groups = checkpoint(
        blocks.filter("is_active AND right_block = 2").select("leader")
    )
    if large_groups.isEmpty():
        return stars

    clustered = skew_aware_join(members, large_groups, ["leader"], "left_semi").join(
        resolve_components(stars), "id", "left"
    )
    clustered = checkpoint(
        clustered.withColumn("center", F.coalesce("component", "id"))
    )
    component_sizes = clustered.groupBy("leader", "center").count()
    largest_components = component_sizes.groupBy("leader").agg(
        F.expr("max((count, center)).center AS core")
    )
    second_pass = skew_aware_join(clustered, largest_components, ["leader"]).withColumn(
        "is_active", F.expr("center != core")
    )
    tiles = assign_tiles(second_pass, ["leader"], _WEIGHT_SQL, block_shingles)
    tiles = tiles.withColumn("side", F.expr("if(left_block = right_block, id, block)"))
    return stars.union(_link_tiles(tiles, sets, minhash))


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Cluster near-duplicate documents, returning `n_shingles`, `component_id` and `kept` for each `doc_id`.

    `component_id` is the smallest id in the document's connected component, and `kept` flags the document with that id.

    Identical shingle sets are deduplicated before the join. Documents with no words or a null id are never linked and
    always kept. Rows that share an id count as one document, represented by their largest shingle set. A task holds
    about twice `block_shingles` shingles at a time, or two documents if those are larger.
    """
    prepare_python_tasks(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), text_or_empty().alias("text")
    )
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    largest_sketch = F.expr(
        "max((n_shingles, content, text_hash, signature)) AS sketch"
    )
    sketches = (
        _compute_sketches(texts, minhash, with_sets=False)
        .groupBy("id")
        .agg(largest_sketch)
    )
    sketches = materialize_to_parquet(sketches.select("id", "sketch.*"))

    linkable = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    content_groups = linkable.groupBy("content").agg(
        F.min("id").alias("center"), F.count("*").alias("copies")
    )
    linkable = skew_aware_join(
        linkable, content_groups.filter("copies > 1"), ["content"], "left"
    )
    deduplicated = linkable.filter("center IS NULL OR id = center").repartition(
        get_shuffle_partitions(sketches), "id"
    )
    members = materialize_to_parquet(find_candidate_groups(deduplicated, minhash))

    candidate_keys = sketches.join(members, "id", "left_semi").select("id", "text_hash")
    candidate_texts = bitmap_filtered_join(
        texts, candidate_keys, ["id", "text_hash"], "left_semi"
    ).distinct()
    sets = materialize_to_parquet(
        _compute_sketches(candidate_texts, minhash, with_sets=True).drop("text_hash")
    )
    stars = _build_similarity_stars(members, sets, minhash, block_shingles)
    components = resolve_components(
        stars.union(linkable.filter("id != center").select("id", "center"))
    )
    return skew_aware_join(sketches, components, ["id"], "left").selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(component, id) AS component_id",
        "id <=> coalesce(component, id) AS kept",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one document per cluster, as chosen by `find_near_duplicates`, and return its rows unchanged."""
    duplicate_ids = (
        find_near_duplicates(docs, minhash).filter("NOT kept").select("doc_id")
    )
    return join_lookup(
        docs, duplicate_ids, "left_anti", doc_id=F.col("doc_id").cast("long")
    )
