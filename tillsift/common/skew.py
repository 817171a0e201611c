"""Skew-aware windows and joins that stay parallel when one key holds a large share of all rows.

Plain aggregations need no special handling, because Spark partially aggregates before the shuffle. A window or a join,
however, sends every row of a key to one task. These helpers detect hot keys by sampling and process them separately.
Sampling only affects the execution plan: the result is exact either way.

Two session settings control this behavior:

- `spark.tillsift.hotGroupRows`: the approximate minimum row count for a key to be considered hot.
- `spark.tillsift.broadcastBytes`: the maximum measured size at which a table is broadcast.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType

from tillsift.common.scratch import checkpoint

HOT_KEY_MIN_ROWS = 50_000
BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024

_SAMPLED_ROWS_PER_HOT_KEY = 100
_WRITE_SALT_BUCKETS = 32

# Per-row overhead of a broadcast hash table, excluding variable-length data.
_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 16

# Spark's bitmap functions work on pages of this many bits.
_PAGE_BITS = 32_768
_BITS_PER_KEY = 64
_MIN_BITS_PER_KEY = 16


def get_hot_key_min_rows(spark: SparkSession) -> int:
    """Return the session's minimum row count for a key to be considered hot."""
    return int(spark.conf.get("spark.tillsift.hotGroupRows", str(HOT_KEY_MIN_ROWS)))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of `df`."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a non-nullable predicate on `keys` that matches the hot keys of `df`, or None if there are none.

    A key is hot if its estimated row count reaches both `get_hot_key_min_rows` and half of an average shuffle
    partition. This allows at most two hot keys per partition, which bounds the data broadcast for them.
    """
    min_rows = get_hot_key_min_rows(df.sparkSession)
    min_sampled_rows = min(min_rows, _SAMPLED_ROWS_PER_HOT_KEY)
    hash_sql = f"xxhash64({', '.join(keys)})"
    sample_counts = dict(
        df.selectExpr(f"{hash_sql} AS digest")
        .sample(min_sampled_rows / min_rows, seed=0)
        .rollup("digest")
        .count()
        .filter(f"count >= {min_sampled_rows}")
        .orderBy(F.desc("count"))
        .take(2 * get_shuffle_partitions(df) + 1)
    )
    samples_per_partition = sample_counts.pop(None, 0) / get_shuffle_partitions(df)
    hot_hashes = [
        f"{key_hash}L"
        for key_hash, count in sample_counts.items()
        if 2 * count >= samples_per_partition
    ]
    return F.expr(f"{hash_sql} IN ({', '.join(hot_hashes)})") if hot_hashes else None


def repartition_for_write(df: DataFrame, key: str) -> DataFrame:
    """Rebalance by `key` to avoid writing many small files per partition directory.

    Hot keys are salted across several tasks, and Spark further splits any partition that is still too large.
    """
    is_hot = find_hot_keys(df, [key])
    if is_hot is None:
        return df.hint("rebalance", key)
    salted_df = df.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % _WRITE_SALT_BUCKETS)
    )
    return salted_df.hint("rebalance", key, "_salt").drop("_salt")


def repartition_scattered_keys(df: DataFrame, key: str) -> DataFrame:
    """Like `repartition_for_write`, but skip the shuffle for large keys that would already produce few files.

    A large key qualifies if it spans no more partitions than there are salt buckets, or averages at least
    `get_hot_key_min_rows` rows per partition. These keys are inlined in the query plan, so `key` should have
    bounded cardinality, as a date does.
    """
    min_rows = get_hot_key_min_rows(df.sparkSession)
    hash_sql = f"xxhash64({key})"
    colocated_keys = (
        df.selectExpr(f"{hash_sql} AS digest", "spark_partition_id() AS task")
        .groupBy("digest")
        .agg(F.count("*").alias("size"), F.count_distinct("task").alias("tasks"))
        .filter(
            f"size >= {min_rows} AND tasks <= greatest({_WRITE_SALT_BUCKETS}, size div {min_rows})"
        )
        .collect()
    )
    if not colocated_keys:
        return repartition_for_write(df, key)
    is_colocated = F.expr(
        f"{hash_sql} IN ({', '.join(f'{row.digest}L' for row in colocated_keys)})"
    )
    return df.filter(is_colocated).unionByName(
        repartition_for_write(df.filter(~is_colocated), key)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality. The result keeps the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(
            "spark.tillsift.broadcastBytes", str(BROADCAST_THRESHOLD_BYTES)
        )
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether `df` fits the broadcast threshold. This scans `df`, so it should already be materialized."""
    size_exprs = [str(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns))] + [
        f"coalesce(octet_length(string({field.name})), 0)"
        for field in df.schema
        if isinstance(field.dataType, StringType)
        or not isinstance(field.dataType, AtomicType)
    ]
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[
        0
    ] <= _get_broadcast_threshold(df)


def fits_bitmap(keys_df: DataFrame) -> bool:
    """Check whether `split_possible_matches` can broadcast a bitmap of `keys_df` with a low false positive rate."""
    return _MIN_BITS_PER_KEY * keys_df.count() <= 8 * _get_broadcast_threshold(keys_df)


def skew_aware_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed `facts` with a `lookup` that has only a few rows per key. The join is null-safe.

    A small lookup is broadcast in full. For a large one, only the rows of hot keys are broadcast, which avoids
    shuffling their fact rows, and the remaining keys use a shuffle join.
    """
    lookup = checkpoint(lookup)
    if fits_broadcast(lookup):
        return join_null_safe(facts, F.broadcast(lookup), keys, how)
    return _join_large_lookup(facts, lookup, keys, how)


def bitmap_filtered_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `skew_aware_join`, for wide `facts` with a low match rate. Nearly all unmatched rows skip the shuffle.

    The join keys of a large lookup are hashed into a bitmap capped at the broadcast threshold (minimum one page).
    Fact rows whose bit is unset cannot match, so only the rest are joined. With more keys than bits, all are joined.
    """
    lookup = checkpoint(lookup)
    if fits_broadcast(lookup):
        return join_null_safe(facts, F.broadcast(lookup), keys, how)
    candidates_df, unmatched_df = split_possible_matches(facts, lookup, keys)
    joined_df = _join_large_lookup(candidates_df, lookup, keys, how)
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def split_possible_matches(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `facts`, without shuffling it, into rows that may match `lookup` and rows that definitely do not.

    Uses a bitmap filter sized to the broadcast threshold. Rows with equal keys always end up in the same output.
    `lookup` should already be materialized.
    """
    lookup_count = lookup.count()
    num_bits = _PAGE_BITS * max(
        1,
        min(_BITS_PER_KEY * lookup_count, 8 * _get_broadcast_threshold(lookup))
        // _PAGE_BITS,
    )
    if lookup_count > num_bits:
        return facts, facts.limit(0)
    marked_df = _mark_possible_matches(facts, lookup, keys, num_bits)
    return marked_df.filter("_may_match").drop("_may_match"), marked_df.filter(
        "NOT _may_match"
    ).drop("_may_match")


def split_possible_duplicates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible duplicates by `key` and rows that are definitely unique. Null keys compare equal.

    Only key hashes are shuffled. `df` is scanned several times and must be deterministic. For small inputs the split
    is not worth the cost, so all rows are returned as possible duplicates.
    """
    hashed_df = df.withColumn("_hash", F.xxhash64(key))
    if fits_broadcast(hashed_df.select("_hash")):
        return df, df.limit(0)
    duplicate_hashes_df = checkpoint(
        hashed_df.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    candidates_df, unique_df = split_possible_matches(
        hashed_df, duplicate_hashes_df, ["_hash"]
    )
    return candidates_df.drop("_hash"), unique_df.drop("_hash")


def _mark_possible_matches(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], num_bits: int
) -> DataFrame:
    bit_index_sql = f"pmod(xxhash64({', '.join(keys)}), {num_bits})"
    position_exprs = (
        f"{bit_index_sql} div {_PAGE_BITS} AS _page",
        f"int({bit_index_sql} % {_PAGE_BITS}) AS _bit",
    )
    # Equal values only produce the same hash if they have the same data type.
    lookup_keys_df = lookup.select(
        *(
            F.col(key).try_cast(facts.schema[key].dataType.simpleString())
            for key in keys
        )
    )
    # Repartition first: bit positions are cheaper to shuffle than the sparse partial bitmaps each task would build.
    pages = (
        lookup_keys_df.selectExpr(*position_exprs).repartition("_page").groupBy("_page")
    )
    bitmap_df = pages.agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte_sql = "int(conv(hex(substring(_bits, int(_bit div 8) + 1, 1)), 16, 10))"
    return (
        facts.selectExpr("*", *position_exprs)
        .join(F.broadcast(checkpoint(bitmap_df)), "_page", "left")
        .withColumn("_may_match", F.expr(f"getbit({byte_sql}, _bit % 8) <=> 1"))
        .drop("_page", "_bit", "_bits")
    )


def _join_large_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    is_hot = find_hot_keys(facts, keys)
    if is_hot is None:
        return join_null_safe(facts, lookup, keys, how)
    hot_joined_df = join_null_safe(
        facts.filter(is_hot), F.broadcast(lookup.filter(is_hot)), keys, how
    )
    return join_null_safe(facts.filter(~is_hot), lookup, keys, how).unionByName(
        hot_joined_df
    )


@dataclass(frozen=True)
class WindowScan:
    """An ordered window calculation that can run in parallel over slices (range partitions) of a group.

    `within` computes the local value inside one slice. `summary` aggregates a slice, given each row's sort key.
    `carry` derives from a group's summaries the value that each slice needs from the others, and `combine` merges
    that with the local value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def running_sum(value: Column) -> WindowScan:
    """Build a scan for the cumulative sum of `value` within a group, including the current row."""
    return WindowScan(
        within=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda sort_key: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=lambda local_sum, carry: local_sum + F.zeroifnull(carry),
    )


def group_sum(value: Column) -> WindowScan:
    """Build a scan for the sum of `value` over the whole group."""
    frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowScan(
        within=lambda window: F.sum(value).over(window.rowsBetween(*frame)),
        summary=lambda sort_key: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(window.rowsBetween(*frame)),
        combine=lambda local_sum, carry: carry,
    )


def max_before(value: Column) -> WindowScan:
    """Build a scan for the maximum non-null `value` over the group's preceding rows."""
    return WindowScan(
        within=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=lambda sort_key: F.max(value),
        carry=lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        combine=F.greatest,
    )


def previous_row(*columns: str) -> WindowScan:
    """Build a lag scan: a struct of `columns` from the previous row, or null for the first row of a group."""
    row = F.struct(*columns)
    return WindowScan(
        within=lambda window: F.lag(row).over(window),
        summary=lambda sort_key: F.max_by(row, sort_key),
        carry=lambda summary, window: F.lag(summary).over(window),
        combine=F.coalesce,
    )


def next_row(*columns: str) -> WindowScan:
    """Build a lead scan: a struct of `columns` from the next row, or null for the last row of a group."""
    row = F.struct(*columns)
    return WindowScan(
        within=lambda window: F.lead(row).over(window),
        summary=lambda sort_key: F.min_by(row, sort_key),
        carry=lambda summary, window: F.lead(summary).over(window),
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class Groups:
    """Rows grouped by `keys`. Ordinary groups are partitioned by key; hot groups keep their existing partitioning."""

    keys: tuple[str, ...]
    ordinary: DataFrame
    hot: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> "Groups":
        """Group `df` by `keys`. This scans the key columns once to detect hot keys."""
        is_hot = find_hot_keys(df, keys)
        if is_hot is None:
            return cls(keys, df.repartition(*keys))
        return cls(keys, df.filter(~is_hot).repartition(*keys), df.filter(is_hot))

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Groups":
        """Apply a filter or aggregation that preserves the keys, without reshuffling ordinary groups."""
        return Groups(
            self.keys,
            transform(self.ordinary),
            None if self.hot is None else transform(self.hot),
        )

    def rows(self) -> DataFrame:
        """Return the union of the ordinary and hot groups."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def with_aggregates(self, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to every row. Hot groups use a broadcast join with one row per group."""
        window = Window.partitionBy(*self.keys)
        ordinary_df = self.ordinary.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )
        if self.hot is None:
            return ordinary_df
        hot_agg_df = self.hot.groupBy(*self.keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        return ordinary_df.unionByName(
            join_null_safe(self.hot, F.broadcast(hot_agg_df), self.keys)
        )

    def with_scans(self, order_by: Sequence[str], **scans: WindowScan) -> DataFrame:
        """Add one column per scan, computed over each group sorted ascending by `order_by`, which must have no ties.

        Hot groups are range-partitioned into consecutive slices. Each slice is scanned independently and then
        combined with a carry value from the others. There is one carry row per hot group plus at most one per
        partition, which bounds the broadcast size.
        """
        window = Window.partitionBy(*self.keys).orderBy(*order_by)
        ordinary_df = self.ordinary.withColumns(
            {name: scan.within(window) for name, scan in scans.items()}
        )
        if self.hot is None:
            return ordinary_df
        return ordinary_df.unionByName(
            _scan_in_slices(self.hot, self.keys, order_by, scans)
        )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows of each group, with their row number in `rank_col`.

    Rows are sorted ascending by `order_by`, which must have no ties. Up to the window group limit threshold, Spark
    applies the limit in each task before the shuffle. Above it, hot groups are range-partitioned and ranked in slices.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        ranked_df = Groups.of(df, *keys).with_scans(
            order_by, **{rank_col: running_sum(F.lit(1))}
        )
    return ranked_df.filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def apply_global_scans(
    df: DataFrame, order_by: Sequence[str], **scans: WindowScan
) -> DataFrame:
    """Like `Groups.with_scans`, but treat all rows as a single group that is always range-partitioned."""
    return _scan_in_slices(
        df.withColumn("_all", F.lit(0)), ["_all"], order_by, scans
    ).drop("_all")


def _scan_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: dict[str, WindowScan],
) -> DataFrame:
    # Range boundaries come from a sample, so checkpoint to keep the slice IDs consistent across both uses.
    sliced_df = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_keys = (*keys, "_slice")
    sort_key = F.struct(*order_by)
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    carry_window = Window.partitionBy(*keys).orderBy("_slice")
    carry = F.struct(
        *(
            scan.carry(F.col(name), carry_window).alias(name)
            for name, scan in scans.items()
        )
    )
    carry_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(*(scan.summary(sort_key).alias(name) for name, scan in scans.items()))
        .select(*slice_keys, carry.alias("_carry"))
    )
    repartitioned_df = sliced_df.repartitionById(
        get_shuffle_partitions(sliced_df), "_slice"
    )
    scanned_df = repartitioned_df.withColumns(
        {name: scan.within(slice_window) for name, scan in scans.items()}
    )
    combined_df = join_null_safe(
        scanned_df, F.broadcast(carry_df), slice_keys
    ).withColumns(
        {
            name: scan.combine(F.col(name), F.col(f"_carry.{name}"))
            for name, scan in scans.items()
        }
    )
    return combined_df.drop("_slice", "_carry")
