"""Near-duplicate embedding detection using an exact range join over Voronoi cells.

For unit vectors, a minimum cosine similarity is equivalent to a maximum Euclidean distance, the radius. Each vector's
home cell is that of its nearest pivot. The segment between two vectors in different cells crosses the hyperplane
bisecting their pivots, so by the triangle inequality their distances to that hyperplane sum to at most the distance
between them. If they match, one must be within half the radius of the hyperplane, so it is enough to replicate such
vectors to the other cell. Cells are then joined independently. Pivot selection affects cost, never the result.
"""

from collections.abc import Iterator, Mapping
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.common.scratch import materialize_to_parquet
from tillsift.common.skew import skew_aware_join, get_shuffle_partitions
from tillsift.functions.draws import uniform
from tillsift.llm.batches import prepare_python_tasks
from tillsift.llm.linking import resolve_components, assign_tiles, union_clusters

# Prevents floating-point error from excluding a vector from a cell it must be replicated to.
_ROUNDING_TOLERANCE = 1e-6
_DOT_PRODUCTS_PER_STEP = 1024 * 1024


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, scaling each by a power of two to avoid overflow or underflow on squaring."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_indices_by_space(spaces: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    grouped = (
        pa.table({"space": spaces, "row": np.arange(len(spaces))})
        .group_by("space")
        .aggregate([("row", "list")])
    )
    return zip(
        grouped["space"].to_pylist(),
        (indices.values.to_numpy() for indices in grouped["row_list"]),
    )


def _sample_pivots(
    points: DataFrame, cell_rows: int, pivot_bytes: int
) -> dict[str, np.ndarray]:
    """Sample about one pivot per `cell_rows` points, grouped by space and capped at `pivot_bytes` in total."""
    num_points, max_dim = points.selectExpr("count(*)", "max(size(vector))").first()
    max_pivots = pivot_bytes // (8 * (max_dim or 1))
    candidates = points.filter(
        uniform("id", 0, "pivot") < min(1 / cell_rows, max_pivots / max(num_points, 1))
    )
    sample = candidates.select("space", "vector").limit(max_pivots).toArrow()
    vectors = sample["vector"].combine_chunks()
    return {
        space: _l2_normalize(vectors.take(indices))
        for space, indices in _group_indices_by_space(sample["space"])
    }


def _assign_cells(
    spaces: pa.Array, vectors: pa.Array, pivots: Mapping[str, np.ndarray], radius: float
) -> pa.Array:
    """Return each vector's home cell followed by its replica cells. A space without pivots is a single cell."""
    cells = [[0]] * len(vectors)
    for space, indices in _group_indices_by_space(spaces):
        if space not in pivots:
            continue
        space_pivots = pivots[space]
        chunk_size = 1 + _DOT_PRODUCTS_PER_STEP // max(space_pivots.shape)
        for chunk in np.split(indices, range(chunk_size, len(indices), chunk_size)):
            similarities = _l2_normalize(vectors.take(chunk)) @ space_pivots.T
            home_cells = similarities.argmax(axis=1)
            pivot_distances = np.sqrt(
                np.maximum(2 - 2 * space_pivots[home_cells] @ space_pivots.T, 0)
            )
            margins = similarities.max(axis=1, keepdims=True) - similarities
            replica_mask = margins <= pivot_distances * radius / 2 + _ROUNDING_TOLERANCE
            replica_mask[np.arange(len(chunk)), home_cells] = False
            for row, home_cell, row_mask in zip(
                chunk, home_cells.tolist(), replica_mask
            ):
                cells[row] = [home_cell, *np.flatnonzero(row_mask).tolist()]
    return pa.array(cells, pa.list_(pa.int32()))


def _duplicate_pair_mask(
    left_cells: pa.ListArray, right_home_cells: np.ndarray, cell: int
) -> np.ndarray:
    """Flag pairs that are counted in another cell.

    Two vectors replicated to each other's home cells are compared twice, but count only in the lower-numbered cell.
    """
    home_cells, columns = np.unique(right_home_cells, return_inverse=True)
    cell_ids = left_cells.flatten().to_numpy()
    row_indices = left_cells.value_parent_indices().to_numpy()
    counted_elsewhere = np.isin(cell_ids, home_cells) & (cell_ids < cell)
    is_duplicate = np.zeros((len(left_cells), len(home_cells)), bool)
    is_duplicate[
        row_indices[counted_elsewhere],
        np.searchsorted(home_cells, cell_ids[counted_elsewhere]),
    ] = True
    return is_duplicate[:, columns]


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return the number of matching vectors and the cluster center for each point with a match in this tile."""
    ids, copies, blocks, home_cells = (
        tile[name].to_numpy() for name in ("id", "copies", "block", "home")
    )
    cell, left_block, right_block = (
        tile[name][0].as_py() for name in ("cell", "left_block", "right_block")
    )
    left = np.flatnonzero(blocks == left_block)
    right = np.flatnonzero(blocks == right_block)
    matrix = _to_scaled_matrix(tile["vector"].combine_chunks())
    squared_norms = np.einsum("ij,ij->i", matrix, matrix)
    cosines = matrix[left] @ matrix[right].T
    cosines /= np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
    is_match = cosines >= min_cosine
    if left_block == right_block:
        is_match = np.triu(is_match, 1)
    else:
        is_match &= ~_duplicate_pair_mask(
            tile["cells"].combine_chunks().take(left), home_cells[right], cell
        )

    n_links = np.zeros(len(ids), np.int64)
    centers = ids.copy()
    for row in np.flatnonzero(is_match.any(axis=1)):
        member = left[row]
        neighbors = right[is_match[row]]
        n_links[member] += copies[neighbors].sum()
        n_links[neighbors] += copies[member]
        union_clusters(centers, member, neighbors)
    return pa.table({"id": ids, "n_links": n_links, "center": centers}).filter(
        n_links > 0
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    cell_rows: int = 1000,
    block_rows: int = 1500,
    pivot_bytes: int = 32 * 1024 * 1024,
) -> DataFrame:
    """Link `embedding`s with the same `label` and a double-precision cosine similarity of at least `min_cosine`.

    Returns one row per `vec_id` with `n_links` (the number of other vectors it matches), `component_id` (the smallest
    id in its connected component) and `kept` (true for that smallest id). A vector is invalid and matches nothing if
    it, its label or its id is null, if it is zero or empty, or if any element is null or non-finite. Vectors of
    different dimensions never match. Rows sharing an id are deduplicated to the valid vector that sorts last.

    Identical vectors are collapsed into one weighted point before the join. Cells larger than `block_rows` are split
    into tiles, so a dense cluster is spread over many bounded tasks. Pairs are never materialized as rows.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be from -1 to 1")
    prepare_python_tasks(vectors.sparkSession)
    is_valid = """vec_id IS NOT NULL AND label IS NOT NULL
        AND forall(embedding, x -> abs(x) < double('Infinity')) AND exists(embedding, x -> x != 0)"""
    point = f"if({is_valid}, struct(concat(size(embedding), ':', string(label)) AS space, embedding AS vector), NULL)"
    by_id = vectors.selectExpr("bigint(vec_id)", f"{point} AS point").groupBy("vec_id")
    by_id = materialize_to_parquet(
        by_id.agg(F.max("point").alias("point")).select("vec_id", "point.*")
    )
    points = by_id.filter("space IS NOT NULL").groupBy("space", "vector")
    points = materialize_to_parquet(
        points.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    pivots = vectors.sparkSession.sparkContext.broadcast(
        _sample_pivots(points, cell_rows, pivot_bytes)
    )

    @F.arrow_udf("array<int>")
    def assign_cells_udf(spaces: pa.Array, embeddings: pa.Array) -> pa.Array:
        return _assign_cells(spaces, embeddings, pivots.value, sqrt(2 - 2 * min_cosine))

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, min_cosine)

    members = (
        materialize_to_parquet(
            points.withColumn("cells", assign_cells_udf("space", "vector"))
        )
        .selectExpr("*", "cells[0] AS home", "explode(cells) AS cell")
        .withColumn("is_active", F.expr("cell = home"))
    )
    tile_keys = ("space", "cell", "left_block", "right_block")
    tiles = assign_tiles(members, ["space", "cell"], "1", block_rows).repartition(
        get_shuffle_partitions(members), *tile_keys
    )
    edges = materialize_to_parquet(
        tiles.groupBy(*tile_keys).applyInArrow(
            join_tile, "id long, n_links long, center long"
        )
    )
    link_stats = (
        edges.groupBy("id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(resolve_components(edges), "id")
    )

    vector_to_point = skew_aware_join(
        by_id, points.filter("copies > 1"), ["space", "vector"], "left"
    ).selectExpr(
        "vec_id", "coalesce(id, vec_id) AS id", "coalesce(copies - 1, 0) AS identical"
    )
    return skew_aware_join(vector_to_point, link_stats, ["id"], "left").selectExpr(
        "vec_id",
        "identical + coalesce(n_links, 0) AS n_links",
        "coalesce(component, id) AS component_id",
        "vec_id <=> coalesce(component, id) AS kept",
    )
