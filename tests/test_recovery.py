"""Crash recovery tests: interrupt jobs at critical steps, delete data files to simulate failed commits, and verify
that the next run fully recovers."""

from contextlib import contextmanager
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.support import (
    Sale,
    after,
    assert_silver_is_built_from,
    bag,
    list_data_files,
    raw,
)
from tillsift import QualityPolicy, Warehouse
from tillsift.common.files import Folder
from tillsift.plans.daily_revenue import rebuild_daily_revenue
from tillsift.plans.drills import simulate_failed_rebuild
from tillsift.plans.ingest import (
    claim_loads,
    load_deliveries,
    read_load_outcomes,
    record_load,
)
from tillsift.plans.publish import publish_passing_batches
from tillsift.plans.refresh import refresh, refresh_by_merging
from tillsift.plans.silver import (
    backfill_silver,
    merge_into_silver,
    rebuild_silver,
    withdraw_batches,
)
from tillsift.plans.upkeep import compact_tables
from tillsift.streaming.silver import upsert_silver

FIRST_BATCH = [
    Sale("a"),
    Sale("a"),
    Sale("b", sold=after(days=1), ingested=after(days=1)),
]
SECOND_BATCH = [Sale("a"), Sale("c", sold=None, ingested=None)]


class SimulatedCrash(Exception):
    pass


@contextmanager
def stopping_at(target: str):
    with patch(f"tillsift.{target}", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        yield


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.root)


@pytest.mark.parametrize(
    ("job", "step"),
    [
        (refresh, "sources.tables.BronzeTable.append"),
        (refresh, "plans.ingest.record_load"),
        (refresh, "plans.refresh.rebuild_silver"),
        (refresh_by_merging, "plans.refresh.merge_into_silver"),
        (refresh_by_merging, "plans.ingest.record_load"),
    ],
)
def test_restarted_refresh_loads_each_file_exactly_once(
    warehouse, landing, deliver, job, step
):
    job(warehouse, str(landing))
    deliver("2.csv", *FIRST_BATCH)
    with stopping_at(step):
        job(warehouse, str(landing))
    deliver("1.csv", *SECOND_BATCH)
    job(reopen_warehouse(warehouse), str(landing))
    assert bag(warehouse.bronze.raw_rows()) == bag(FIRST_BATCH + SECOND_BATCH)
    assert bag(read_load_outcomes(warehouse), "delivery") == bag(
        [("1.csv",), ("2.csv",)]
    )
    assert_silver_is_built_from(warehouse, FIRST_BATCH + SECOND_BATCH)


def test_interrupted_incremental_refresh_resumes_without_rebuild(
    warehouse, landing, deliver
):
    deliver("1.csv", *FIRST_BATCH)
    refresh(warehouse, str(landing))
    unaffected_file = max(list_data_files(warehouse, "silver"))
    deliver("2.csv", *SECOND_BATCH)
    with stopping_at("sources.tables.SilverTable._publish"):
        refresh_by_merging(warehouse, str(landing))
    refresh_by_merging(reopen_warehouse(warehouse), str(landing))
    assert_silver_is_built_from(warehouse, FIRST_BATCH + SECOND_BATCH)
    assert unaffected_file.exists()


def test_retry_completes_partially_committed_append(warehouse, landing, deliver):
    deliver("1.csv", *FIRST_BATCH)
    with stopping_at("plans.ingest.record_load"):
        load_deliveries(warehouse, str(landing))
    min(list_data_files(warehouse, "bronze")).unlink()
    load_deliveries(reopen_warehouse(warehouse), str(landing))
    assert bag(warehouse.bronze.raw_rows()) == bag(FIRST_BATCH)


def test_uncommitted_files_from_failed_append_are_not_published(
    warehouse, landing, deliver
):
    deliver("1.csv", *FIRST_BATCH)
    with stopping_at("plans.ingest.record_load"):
        load_deliveries(warehouse, str(landing))
    task_output = (
        Path(warehouse.path("bronze")) / "_temporary/0/task_20240305_0001_m_000000"
    )
    task_output.mkdir(parents=True)
    partition = min(list_data_files(warehouse, "bronze")).parent
    partition.rename(task_output / partition.name)
    load_deliveries(reopen_warehouse(warehouse), str(landing))
    assert bag(warehouse.bronze.raw_rows()) == bag(FIRST_BATCH)


def test_truncated_claim_file_is_recreated(warehouse, landing, deliver):
    deliver("1.csv", *FIRST_BATCH)
    claim_path = Path(warehouse.path("load_log/claims/load-00000001.json"))
    claim_path.parent.mkdir(parents=True)
    claim_path.write_text('{"load_id": "load-0')
    load_deliveries(warehouse, str(landing))
    assert bag(warehouse.bronze.raw_rows()) == bag(FIRST_BATCH)


def test_silver_is_rebuilt_only_on_corruption_or_policy_change(
    spark, warehouse, landing, deliver
):
    deliver("1.csv", *FIRST_BATCH)
    refresh(warehouse, str(landing))
    files_before = list_data_files(warehouse, "bronze") | list_data_files(
        warehouse, "silver"
    )
    refresh(reopen_warehouse(warehouse), str(landing))
    assert (
        list_data_files(warehouse, "bronze") | list_data_files(warehouse, "silver")
        == files_before
    )

    min(list_data_files(warehouse, "silver")).unlink()
    refresh(reopen_warehouse(warehouse), str(landing))
    assert_silver_is_built_from(warehouse, FIRST_BATCH)

    strict_warehouse = Warehouse(spark, warehouse.root, QualityPolicy(late_minutes=5))
    refresh(strict_warehouse, str(landing))
    assert_silver_is_built_from(strict_warehouse, FIRST_BATCH)


def test_merge_retry_recovers_partition_lost_during_publish(spark, warehouse):
    rebuild_silver(warehouse, raw(spark, [*FIRST_BATCH, Sale("e")]))
    incoming = [Sale("d"), Sale("b", ingested=after(days=2)), Sale("e", batch="b2")]
    with stopping_at("sources.tables.SilverTable._publish"):
        merge_into_silver(warehouse, raw(spark, incoming))
    min(list_data_files(warehouse, "silver")).unlink()
    merge_into_silver(reopen_warehouse(warehouse), raw(spark, incoming))
    assert_silver_is_built_from(warehouse, FIRST_BATCH + incoming)


@pytest.mark.parametrize("step", ["SummaryTable.replace_dates", "SilverTable._publish"])
def test_daily_revenue_is_correct_after_merge_retry(spark, warehouse, step):
    rebuild_silver(warehouse, raw(spark, [Sale("a")]))
    rebuild_daily_revenue(warehouse)
    incoming_df = raw(spark, [Sale("a", "south", "A", "5")])
    with stopping_at(f"sources.tables.{step}"):
        merge_into_silver(warehouse, incoming_df)
    merge_into_silver(reopen_warehouse(warehouse), incoming_df)
    assert bag(warehouse.daily_revenue.read(), "store_id", "total_revenue") == bag(
        [("south", 50.0)]
    )


def test_successful_merge_cleans_up_staging_files(spark, warehouse):
    merge_into_silver(warehouse, raw(spark, FIRST_BATCH))
    assert not list(Path(warehouse.path("silver")).glob("_staged*"))


@contextmanager
def stopping_after_moves(count: int):
    allowed_moves = iter([Folder.move_into] * count)

    def move_or_crash(folder: Folder, target: Folder) -> None:
        if (original_move := next(allowed_moves, None)) is None:
            raise SimulatedCrash
        original_move(folder, target)

    with patch.object(Folder, "move_into", move_or_crash), pytest.raises(
        SimulatedCrash
    ):
        yield


def test_failed_rebuild_preserves_existing_silver_for_reads_and_merges(
    spark, warehouse
):
    rebuild_silver(warehouse, raw(spark, FIRST_BATCH))
    warehouse.bronze.append(raw(spark, [Sale("other")]))
    simulate_failed_rebuild(warehouse)
    assert_silver_is_built_from(warehouse, FIRST_BATCH)
    merge_into_silver(warehouse, raw(spark, SECOND_BATCH))
    assert_silver_is_built_from(warehouse, FIRST_BATCH + SECOND_BATCH)


@pytest.mark.parametrize("moves", [1, 2])
def test_merge_completes_partially_published_rebuild_first(spark, warehouse, moves):
    rebuild_silver(warehouse, raw(spark, [Sale("old")]))
    with stopping_after_moves(moves):
        rebuild_silver(warehouse, raw(spark, FIRST_BATCH))
    merge_into_silver(reopen_warehouse(warehouse), raw(spark, SECOND_BATCH))
    assert_silver_is_built_from(warehouse, FIRST_BATCH + SECOND_BATCH)


def test_writes_from_other_jobs_do_not_trigger_rebuild(
    spark, warehouse, landing, deliver
):
    deliver("1.csv", *FIRST_BATCH)
    refresh(warehouse, str(landing))
    unaffected_file = max(list_data_files(warehouse, "silver"))
    publish_passing_batches(warehouse, raw(spark, [Sale("published")]), "monday")
    backfill_silver(
        warehouse, warehouse.bronze.raw_rows(), date(2024, 3, 5), date(2024, 3, 5)
    )
    warehouse.bronze.append(raw(spark, [Sale("streamed")]))
    upsert_silver(warehouse, warehouse.bronze.path).awaitTermination()
    warehouse.bronze.append(raw(spark, [Sale("only appended")]))
    deliver("2.csv", *SECOND_BATCH)
    refresh_by_merging(reopen_warehouse(warehouse), str(landing))
    assert_silver_is_built_from(
        warehouse,
        [
            *FIRST_BATCH,
            *SECOND_BATCH,
            *map(Sale, ["published", "streamed", "only appended"]),
        ],
    )
    assert unaffected_file.exists()


def test_old_claims_are_not_reread(warehouse, landing, deliver):
    for file_name in "123":
        deliver(file_name)
        [load] = claim_loads(warehouse, str(landing))
        record_load(warehouse, load)
    Path(warehouse.path("load_log/claims/load-00000001.json")).unlink()
    assert claim_loads(warehouse, str(landing)) == []


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(spark, warehouse):
    for sales in (FIRST_BATCH, [Sale("d")], SECOND_BATCH):
        warehouse.bronze.append(raw(spark, sales))
        merge_into_silver(warehouse, raw(spark, sales))
    rows_before = [bag(table.read()) for table in (warehouse.bronze, warehouse.silver)]
    files_before = list_data_files(warehouse, "bronze")
    with stopping_after_moves(1):
        compact_tables(warehouse)
    compact_tables(reopen_warehouse(warehouse))
    assert [
        bag(table.read()) for table in (warehouse.bronze, warehouse.silver)
    ] == rows_before
    assert {
        *warehouse.bronze.file_counts().values(),
        *warehouse.silver.file_counts().values(),
    } == {1}
    assert len(files_before & list_data_files(warehouse, "bronze")) == 2


def test_batch_withdrawal_is_resumable_and_persists_across_merges_and_rebuilds(
    spark, warehouse
):
    bad_batch = [
        Sale("a", "south", sold=after(days=-3), batch="bad"),
        Sale("only here", batch="bad"),
    ]
    sales = [*FIRST_BATCH, *bad_batch, Sale("unnamed", batch=None)]
    warehouse.bronze.append(raw(spark, sales))
    rebuild_silver(warehouse, raw(spark, sales))
    with stopping_after_moves(1):
        withdraw_batches(warehouse, ["bad"])
    withdraw_batches(reopen_warehouse(warehouse), ["bad"])
    assert not merge_into_silver(warehouse, raw(spark, bad_batch))
    assert_silver_is_built_from(warehouse, [*FIRST_BATCH, sales[-1]])
    rebuild_silver(reopen_warehouse(warehouse), raw(spark, sales))
    assert_silver_is_built_from(warehouse, [*FIRST_BATCH, sales[-1]])
    assert bag(warehouse.bronze.raw_rows()) == bag(sales)
