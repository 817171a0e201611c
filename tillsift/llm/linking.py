"""Shared similarity join helpers that split groups into bounded tiles and represent matches as star graphs.

Each task compares the members of one tile and emits only a `center` per member: the smallest id it is connected to
within that tile. Output size therefore scales with the number of members, not the number of matching pairs.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.common.scratch import materialize_to_parquet
from tillsift.common.skew import skew_aware_join
from tillsift.operators.components import connected_components


def assign_tiles(
    members: DataFrame, keys: Sequence[str], weight: str, block_weight: int
) -> DataFrame:
    """Replicate each group's `members` into tiles so every pair with an active member is compared exactly once.

    Members need an `id` and an `is_active` flag; `weight` is a SQL expression. Active and passive members are hashed
    into separate blocks weighing about `block_weight` each. A tile covers the pairs between `left_block`, which is
    always active, and `right_block`, which may be the same block. The `block` column holds the member's own block.
    """

    def build_block_count_sql(condition: str) -> str:
        return f"least(ceil(sum(if({condition}, {weight}, 0)) / {block_weight}), count_if({condition}))"

    block_counts = members.groupBy(*keys).agg(
        F.expr(f"{build_block_count_sql('is_active')} AS active_blocks"),
        F.expr(f"{build_block_count_sql('NOT is_active')} AS passive_blocks"),
    )
    block_sql = "if(is_active, pmod(xxhash64(id), active_blocks), active_blocks + pmod(xxhash64(id), passive_blocks))"
    return (
        skew_aware_join(members, block_counts.filter("active_blocks > 0"), keys)
        .withColumn("block", F.expr(block_sql))
        .withColumn(
            "other",
            F.expr(
                "explode(sequence(0, active_blocks + if(is_active, passive_blocks, 0) - 1))"
            ),
        )
        .withColumns(
            {
                "left_block": F.least("block", "other"),
                "right_block": F.greatest("block", "other"),
            }
        )
        .drop("active_blocks", "passive_blocks", "other")
    )


def union_clusters(centers: np.ndarray, member: int, neighbors: np.ndarray) -> None:
    """Merge the clusters of `member` and its `neighbors` in place, using the smallest of their centers."""
    neighbor_centers = centers[neighbors]
    if (neighbor_centers != centers[member]).any():
        centers_to_merge = np.append(neighbor_centers, centers[member])
        centers[np.isin(centers, centers_to_merge)] = centers_to_merge.min()


def resolve_components(star_edges: DataFrame) -> DataFrame:
    """Return every `id` and `center` in `star_edges` as an `id`, with the smallest id in its connected `component`.

    Assumes `center <= id`. Only centers take part in the iterative connected components step, so its cost does not
    depend on the size of a duplicate group.
    """
    edges = star_edges.select("id", "center").union(
        star_edges.select("center", "center")
    )
    nodes = materialize_to_parquet(
        edges.groupBy("id").agg(F.collect_set("center").alias("centers"))
    )
    nodes = nodes.withColumn("node", F.array_min("centers"))
    roots = connected_components(
        nodes.select("node", F.explode("centers").alias("center"))
    )
    return skew_aware_join(nodes, roots, ["node"], "left").selectExpr(
        "id", "coalesce(component, node) AS component"
    )
