"""Detect duplicate sales recorded under different ids, which deduplication by id misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.common.scratch import checkpoint
from tillsift.common.skew import Groups, skew_aware_join, previous_row
from tillsift.functions.text import is_missing
from tillsift.functions.times import seconds_between
from tillsift.operators.components import connected_components
from tillsift.schema import KEY, PAYLOAD_COLUMNS


def suspected_double_scans(silver: DataFrame, within_seconds: float = 60) -> DataFrame:
    """Find sales made at most `within_seconds` after another with the same store, product, quantity and price.

    Each sale is compared only with the previous one, so a run of closely spaced sales returns all but the first.
    """
    eligible_df = silver.filter(
        "is_valid AND store_id IS NOT NULL AND total_amount IS NOT NULL"
    )
    sales = eligible_df.select(KEY, *PAYLOAD_COLUMNS, "total_amount")
    return (
        Groups.of(sales, "unit_price", "quantity", "store_id", "product_id")
        .with_scans(
            ["transaction_time", KEY], previous=previous_row(KEY, "transaction_time")
        )
        .withColumn(
            "gap_seconds",
            seconds_between("previous.transaction_time", "transaction_time"),
        )
        .filter(f"gap_seconds <= {within_seconds}")
        .selectExpr(
            KEY,
            f"previous.{KEY} AS previous_id",
            "store_id",
            "product_id",
            "gap_seconds",
            "total_amount",
        )
    )


def rekeyed_replay_clusters(bronze: DataFrame) -> DataFrame:
    """Cluster the ids that refer to the same sale, following retries and corrections transitively.

    Ids are linked if any of their versions have the same raw payload, with no null fields. To avoid a self-join, each
    shared payload is represented by its smallest id (`hub`), and an id with several payloads connects their hubs.
    Connected components runs only on the hubs, so a payload shared by many ids is a single node in the graph.
    """
    complete_df = bronze.select(KEY, *PAYLOAD_COLUMNS).dropna().filter(~is_missing(KEY))
    # Group by the timestamp first: it is the most selective payload column, which keeps the sort cheap.
    payloads = Groups.of(complete_df, *reversed(PAYLOAD_COLUMNS)).with_aggregates(
        hub=F.min(KEY), last_id=F.max(KEY)
    )
    id_hub_pairs = checkpoint(payloads.filter("hub != last_id").select(KEY, "hub"))
    hub_edges = checkpoint(
        Groups.of(id_hub_pairs, KEY)
        .map(lambda df: df.distinct())
        .with_aggregates(node=F.min("hub"))
    )
    components = connected_components(hub_edges.select("hub", "node"))
    members = skew_aware_join(
        hub_edges.filter("hub = node"), components, ["node"], "left"
    ).select(KEY, F.coalesce("component", "node").alias("cluster_id"))
    return Groups.of(members, "cluster_id").with_aggregates(cluster_size=F.count("*"))
