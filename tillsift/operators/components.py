"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and in practice the number of iterations is logarithmic in component size, even for long chains.
Each edge is stored once, as (`high`, `low`).
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.common.scratch import checkpoint, materialize_to_parquet
from tillsift.common.skew import Groups, get_hot_key_min_rows


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node in its `component`, omitting the smallest node itself.

    `raw_edges` must have two non-null columns, one per endpoint. Duplicates, direction and self-loops are ignored.
    """
    endpoints = ", ".join(raw_edges.columns)
    edges = raw_edges.selectExpr(
        f"greatest({endpoints}) AS high", f"least({endpoints}) AS low"
    ).filter("high != low")
    edges = checkpoint(edges.distinct())
    may_have_hot_nodes = edges.count() >= get_hot_key_min_rows(raw_edges.sparkSession)
    while not _is_star_forest(edges):
        if may_have_hot_nodes:
            edges = materialize_to_parquet(
                _small_star(
                    materialize_to_parquet(_large_star(edges, Groups.of)), Groups.of
                )
            )
        else:
            edges = checkpoint(
                _small_star(
                    _large_star(edges, _group_without_skew_handling),
                    _group_without_skew_handling,
                )
            )
    return edges.toDF("node", "component")


def _group_without_skew_handling(rows: DataFrame, key: str) -> Groups:
    return Groups((key,), rows)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node that has a smaller neighbour has no other neighbour."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.expr("bool_or(neighbour < node) AND count(*) > 1 AS is_open"))
    )
    return nodes.filter("is_open").isEmpty()


def _large_star(
    edges: DataFrame, group_fn: Callable[[DataFrame, str], Groups]
) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        group_fn(_symmetrize_edges(edges), "node")
        .with_aggregates(smallest=F.min("neighbour"))
        .filter("neighbour > node")
        .selectExpr("neighbour AS high", "least(node, smallest) AS low")
    )


def _small_star(
    edges: DataFrame, group_fn: Callable[[DataFrame, str], Groups]
) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        group_fn(edges, "high")
        .with_aggregates(smallest=F.min("low"))
        .selectExpr("if(low = smallest, high, low) AS high", "smallest AS low")
        .distinct()
    )
