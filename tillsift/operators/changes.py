"""Change detection between an incoming batch and a deduplicated table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsift.common.scratch import checkpoint
from tillsift.common.skew import (
    fits_bitmap,
    fits_broadcast,
    skew_aware_join,
    split_possible_matches,
    split_possible_duplicates,
)
from tillsift.functions.times import date_of
from tillsift.operators.silver import restore_bronze_rows, judge
from tillsift.operators.versions import dedup_latest, unpack_version, version
from tillsift.policy import DEFAULT_POLICY, QualityPolicy
from tillsift.schema import BRONZE_COLUMNS, KEY, PAYLOAD_COLUMNS


def find_affected_partitions(
    target_df: DataFrame, keys_df: DataFrame, partition_col: str
) -> DataFrame:
    """Return the `partition_col` values of `target_df` that may contain an id from `keys_df`. Only ids are read."""
    hashes = keys_df.select(F.xxhash64(KEY).alias("_hash"))
    lookup_df = F.broadcast(hashes) if fits_broadcast(hashes) else hashes.distinct()
    return (
        target_df.select(partition_col, F.xxhash64(KEY).alias("_hash"))
        .join(lookup_df, "_hash", "semi")
        .select(partition_col)
        .distinct()
    )


def prefilter_affected_rows(known: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the `known` rows whose id is in `keys_df`, without shuffling full rows.

    Broadcast the id hashes if they fit, or else a bitmap of them. If neither fits, shuffle only the hashes to find
    the ids already in `known`, usually a small fraction, and broadcast those. If that set is still too large, keep
    all rows on the matching event dates; the number of calendar days bounds the size of that broadcast.
    """

    def broadcast_semi_join(condition: Column, lookup_df: DataFrame) -> DataFrame:
        return known.join(F.broadcast(lookup_df), condition, "left_semi")

    id_hash = F.xxhash64(KEY)
    event_date = date_of("transaction_time")
    hashes = keys_df.select(id_hash.alias("_hash"))
    if fits_broadcast(hashes):
        return broadcast_semi_join(id_hash == F.col("_hash"), hashes)
    if fits_bitmap(hashes):
        candidates, _ = split_possible_matches(known, keys_df, [KEY])
        return candidates
    known_hashes = known.select(id_hash.alias("_hash"), event_date.alias("_day"))
    matched_hashes = checkpoint(
        skew_aware_join(
            known_hashes, hashes.distinct(), ["_hash"], "left_semi"
        ).distinct()
    )
    if fits_broadcast(matched_hashes.select("_hash")):
        return broadcast_semi_join(
            id_hash == F.col("_hash"), matched_hashes.select("_hash")
        )
    return broadcast_semi_join(
        event_date.eqNullSafe(F.col("_day")), matched_hashes.select("_day").distinct()
    )


def resolve_versions(known: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each incoming id's latest `version` in the `known` raw rows (`old`, or null) and overall (`new`).

    Both inputs are unioned and resolved in a single aggregation that hot keys cannot overload. A new id with only
    one version needs no comparison and skips that shuffle.
    """
    versions = (
        prefilter_affected_rows(known, incoming)
        .select(KEY, version().alias("version"), F.lit(True).alias("is_known"))
        .unionByName(
            incoming.select(
                KEY, version().alias("version"), F.lit(False).alias("is_known")
            )
        )
    )
    possible_duplicates, unique_df = split_possible_duplicates(versions, KEY)
    return (
        possible_duplicates.groupBy(KEY)
        .agg(
            F.expr("max(version) FILTER (WHERE is_known) AS old"),
            F.expr("max(version) AS new"),
            F.expr("bool_or(NOT is_known) AS is_delivered"),
        )
        .filter("is_delivered")
        .drop("is_delivered")
        .unionByName(
            unique_df.filter("NOT is_known").selectExpr(KEY, "version AS new"),
            allowMissingColumns=True,
        )
    )


def find_changed_versions(known: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the rows of `resolve_versions` for new ids and for ids whose latest known version is superseded."""
    return resolve_versions(known, incoming).filter("NOT old <=> new")


def silver_change_feed(
    known: DataFrame, incoming: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the Silver change type for each incoming id, with its amount and validity before and after.

    `known` contains raw rows: either Bronze or only the latest versions stored in Silver. The change type is
    `insert`, `update` (the typed payload changed), `restamp` (only the ingestion time or batch changed) or `none`.
    """
    row_state = F.expr(
        f"struct(struct({', '.join(PAYLOAD_COLUMNS)}) AS payload, struct(ingestion_time, source_batch) AS arrival,"
        " total_amount, is_valid)"
    )
    resolved_df = resolve_versions(known, incoming)
    before_df = judge(
        unpack_version(resolved_df, "old", "new", "old IS NOT NULL AS was_known"),
        policy,
    ).select(KEY, "new", F.when(F.col("was_known"), row_state).alias("before"))
    return (
        judge(unpack_version(before_df, "new", "before"), policy)
        .select(KEY, "before", row_state.alias("after"))
        .selectExpr(
            KEY,
            """CASE WHEN before IS NULL THEN 'insert' WHEN before.payload != after.payload THEN 'update'
                    WHEN before.arrival != after.arrival THEN 'restamp' ELSE 'none' END AS change_type""",
            "before.total_amount AS old_amount",
            "after.total_amount AS new_amount",
            "before.is_valid AS old_valid",
            "after.is_valid AS new_valid",
        )
    )


def stale_dates(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the event dates that need a backfill because `silver` is out of sync with `bronze`.

    `silver` must include the raw numeric columns. `missing_rows` counts the latest Bronze versions absent from
    Silver. `outdated_rows` counts Silver rows that are superseded, absent from Bronze or duplicated. Unlike a row
    count comparison, this also detects versions that were replaced in place.
    """
    return (
        dedup_latest(bronze)
        .withColumn("surplus", F.lit(-1))
        .unionByName(restore_bronze_rows(silver).withColumn("surplus", F.lit(1)))
        .groupBy(*BRONZE_COLUMNS)
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0")
        .groupBy(date_of("transaction_time").alias("transaction_date"))
        .agg(
            F.expr("count_if(surplus < 0) AS missing_rows"),
            F.expr("sum(greatest(surplus, 0)) AS outdated_rows"),
        )
    )
