"""Tests for shuffle volume, storage footprint and memory use on the code paths for large tables."""

import math
from collections import Counter
from contextlib import contextmanager
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from tests.support import (
    Sale,
    after,
    assert_silver_is_built_from,
    bag,
    list_data_files,
    get_physical_plan,
    raw,
)
from tillsift import Warehouse
from tillsift.common.skew import split_possible_duplicates
from tillsift.operators import replays
from tillsift.plans.silver import merge_into_silver, rebuild_silver, withdraw_batches
from tillsift.plans.upkeep import compact_tables

# The synthetic IDs are long and random so that they dominate the shuffle size.
SALES = [Sale(sha256(str(i).encode()).hexdigest(), f"s{i % 7}") for i in range(6000)]
ID_BYTES = sum(len(sale.id) for sale in SALES)
CONFLICTING_SALES = [
    sale._replace(sold=after(days=-1), batch="b2") for sale in SALES[:50]
]
CONFLICTING_SALES += [SALES[50], Sale(None), Sale(None, sold=None, batch="b2")]


@pytest.fixture
def large(spark, tmp_path) -> Warehouse:
    """Return a warehouse with thresholds low enough that a few thousand rows trigger the large-table code paths."""
    session = spark.newSession()
    session.conf.set("spark.tillsift.broadcastBytes", 1000)
    session.conf.set("spark.tillsift.hotGroupRows", 1000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return Warehouse(session, str(tmp_path / "large"))


@contextmanager
def measured(spark):
    """Yield a metrics dict. On exit, its `shuffled` key holds the shuffle bytes written by jobs in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = {}

    def get_shuffle_write_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_shuffle_write_bytes()
    yield metrics
    metrics["shuffled"] = get_shuffle_write_bytes() - bytes_before


def test_split_possible_duplicates_keeps_rows_with_same_key_together(large):
    candidate_rows, unique_rows = map(
        bag,
        split_possible_duplicates(
            raw(large.spark, SALES + CONFLICTING_SALES), "transaction_id"
        ),
    )
    assert candidate_rows + unique_rows == bag(SALES + CONFLICTING_SALES)
    assert {row[0] for row in unique_rows}.isdisjoint(
        sale.id for sale in CONFLICTING_SALES
    )
    assert unique_rows.total() > 0.95 * len(SALES)


def test_rebuild_shuffles_most_rows_once_and_uses_zstd_compression(large):
    with measured(large.spark) as metrics:
        rebuild_silver(large, raw(large.spark, SALES + CONFLICTING_SALES))
    assert ID_BYTES < metrics["shuffled"] < 2 * ID_BYTES
    assert_silver_is_built_from(large, SALES + CONFLICTING_SALES)
    codecs = {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in list_data_files(large, "silver")
    }
    assert codecs == {"ZSTD"}


def test_merge_shuffles_new_ids_only_once(large):
    rebuild_silver(large, raw(large.spark, SALES[:25] + CONFLICTING_SALES[25:]))
    with measured(large.spark) as metrics:
        merge_into_silver(
            large, raw(large.spark, SALES[25:] + CONFLICTING_SALES[:25] + SALES[-5:])
        )
    assert metrics["shuffled"] < 2.5 * ID_BYTES
    assert_silver_is_built_from(large, SALES + CONFLICTING_SALES)


def test_compaction_avoids_shuffle_and_preserves_rows_and_clustering(large):
    target_bytes = 100_000
    for batch_index in range(4):
        batch_df = raw(
            large.spark,
            [
                *SALES[batch_index::4],
                Sale(f"undated {batch_index}", sold=None, ingested=None),
            ],
        )
        large.bronze.append(batch_df)
        merge_into_silver(large, batch_df)
    tables = (large.bronze, large.silver)
    rows_before = [bag(table.read()) for table in tables]
    partition_sizes = Counter()
    for file in list_data_files(large, "bronze") | list_data_files(large, "silver"):
        partition_sizes[file.parent] += file.stat().st_size

    with measured(large.spark) as metrics:
        compact_tables(large, target_bytes)
    assert metrics["shuffled"] == 0
    assert [bag(table.read()) for table in tables] == rows_before
    for partition_dir, size in partition_sizes.items():
        assert (
            1
            <= len(list(partition_dir.glob("*.parquet")))
            <= math.ceil(size / target_bytes)
        )
    for file in list_data_files(large, "silver"):
        sort_keys = [
            (row["store_id"], row["is_valid"])
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)
    assert large.silver.is_intact()


def test_append_shuffles_only_small_or_fragmented_date_partitions(large):
    sales = [
        sale._replace(ingested=None) if i % 100 == 0 else sale
        for i, sale in enumerate(SALES)
    ]
    with measured(large.spark) as metrics:
        large.bronze.append(raw(large.spark, sales).coalesce(4))
    assert metrics["shuffled"] < 0.1 * ID_BYTES
    assert bag(large.bronze.raw_rows()) == bag(sales)
    assert large.bronze.file_counts()[None] == 1

    files_before = list_data_files(large, "bronze")
    large.bronze.append(raw(large.spark, SALES).repartition(64))
    assert len(list_data_files(large, "bronze") - files_before) <= 32
    assert bag(large.bronze.raw_rows()) == bag(sales + SALES)


def test_batch_withdrawal_does_not_shuffle_unaffected_rows(large):
    large.bronze.append(raw(large.spark, SALES + CONFLICTING_SALES))
    rebuild_silver(large, large.bronze.raw_rows())
    with measured(large.spark) as metrics:
        withdraw_batches(large, ["b2"])
    assert metrics["shuffled"] < 0.25 * ID_BYTES
    assert_silver_is_built_from(large, [*SALES, Sale(None)])


def test_batch_withdrawal_too_large_to_broadcast_does_not_duplicate_other_ids(
    strained_spark, tmp_path
):
    warehouse = Warehouse(strained_spark, str(tmp_path))
    retained_sales = [Sale("restored"), Sale("same date"), Sale(None, sold=None)]
    withdrawn_sales = [
        Sale("restored", batch="bad"),
        Sale("gone", batch="bad"),
        Sale(None, sold=None, batch="bad"),
    ]
    warehouse.bronze.append(raw(strained_spark, retained_sales + withdrawn_sales))
    rebuild_silver(warehouse, warehouse.bronze.raw_rows())
    withdraw_batches(warehouse, ["bad"])
    assert_silver_is_built_from(warehouse, retained_sales)


@pytest.mark.parametrize(
    "report",
    [
        replays.repeated_batches,
        replays.replay_batch_flows,
        replays.transaction_history,
        replays.reconcile_row_fates,
    ],
)
def test_replay_reports_use_one_sort_and_no_hash_aggregate_on_transaction_id(
    spark, report
):
    plan = get_physical_plan(report(raw(spark, CONFLICTING_SALES)))
    assert plan.count("Sort [transaction_id") == 1
    assert "HashAggregate(keys=[transaction_id" not in plan
