"""Check the physical plan properties that keep jobs fast on large datasets."""

import re

import pytest

from tests.support import get_physical_plan
from tillsift.operators import revenue
from tillsift.operators.changes import find_affected_partitions
from tillsift.plans.silver import compute_merge_changes
from tillsift.queries import audit, loading, monitoring, profiling, replays, silver
from tillsift.queries import revenue as revenue_queries
from tillsift.sources.csv_batches import build_reject_report
from tillsift.sources.datasets import read_file_lines, read_incoming


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.001")


@pytest.mark.parametrize(
    "query",
    [
        silver.silver_build,
        silver.silver_as_of,
        profiling.batch_quality,
        monitoring.invalid_by_reason,
        monitoring.reconcile_batches,
        replays.transaction_history,
        replays.replay_conflicts,
        replays.reconcile_row_fates,
        replays.replay_induced_lateness,
        revenue_queries.revenue_bridge,
        revenue_queries.product_movement,
        revenue_queries.revenue_restatement,
    ],
)
def test_query_shuffles_by_id_once_without_joins_or_python_udfs(spark, data_dir, query):
    plan = get_physical_plan(query(spark, data_dir))
    assert plan.count("Exchange hashpartitioning(transaction_id") == 1
    assert not re.search("Join|Cartesian|Python|Arrow", plan)


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, data_dir):
    assert "partial_max(" in get_physical_plan(silver.dedup_latest(spark, data_dir))


@pytest.mark.parametrize(
    "query", [revenue_queries.top_products_by_store, audit.audit_sample]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, data_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(query(spark, data_dir))
    )


def test_profiling_query_prunes_unused_columns(spark, data_dir):
    plan = get_physical_plan(profiling.invalid_numerics(spark, data_dir))
    assert "ReadSchema: struct<quantity:string,unit_price:string>" in plan


def test_silver_reports_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_physical_plan(
        revenue.revenue_by_store(
            silver.warehouse_with_silver(spark, data_dir).silver.read()
        )
    )
    assert "EqualTo(is_valid,true)" in plan
    assert (
        "ReadSchema: struct<store_id:string,total_amount:double,is_valid:boolean>"
        in plan
    )


def test_bronze_partition_counts_read_no_data_columns(spark, data_dir):
    assert "ReadSchema: struct<>" in get_physical_plan(
        loading.bronze_create(spark, data_dir)
    )


def test_each_csv_line_is_parsed_once(spark, data_dir):
    assert (
        get_physical_plan(build_reject_report(read_file_lines(spark, data_dir))).count(
            "from_csv("
        )
        == 1
    )


def test_batches_are_collected_only_for_duplicate_ids(spark, data_dir):
    plan = get_physical_plan(profiling.duplicate_keys(spark, data_dir))
    assert re.search(r"(?s)collect_list.*BroadcastHashJoin.*LeftSemi", plan)
    assert not re.search("Cartesian|Python|Arrow", plan)


def test_merge_prunes_columns_for_id_lookup_and_partitions_for_full_rows(
    spark, data_dir
):
    warehouse = silver.warehouse_with_silver(spark, data_dir)
    incoming_df = read_incoming(spark, data_dir)
    lookup_plan = get_physical_plan(
        find_affected_partitions(
            warehouse.silver.read(), incoming_df, "transaction_date"
        )
    )
    assert set(re.findall(r"ReadSchema: (\S+)", lookup_plan)) == {
        "struct<transaction_id:string>"
    }
    merge_plan = get_physical_plan(compute_merge_changes(warehouse, incoming_df))
    assert re.search(
        r"raw_quantity.*PartitionFilters: \[\(?transaction_date", merge_plan
    )
