import math
from collections import Counter
from datetime import timedelta

import pytest

from tests.odd_data import generate_clean_sales
from tests.support import Sale, bag, raw, collect_tuples, write_data_folder
from tillsift import QualityPolicy, Warehouse
from tillsift.operators.faults import (
    LatenessFault,
    inject_bad_values,
    inject_lateness,
    inject_replays,
)
from tillsift.plans.drills import run_fault_injection
from tillsift.queries import faults

SALES = {sale.id: sale for sale in generate_clean_sales(30_000)}


@pytest.fixture(scope="module")
def clean(spark):
    return raw(spark, SALES.values())


def assert_count_close(count: int, expected: float) -> None:
    assert abs(count - expected) <= 3 + 5 * math.sqrt(expected)


def test_bad_values_are_injected_independently_and_preserve_other_fields(clean):
    fault_counts, overlap_count = Counter(), 0
    for *fields, bad_product, bad_quantity, bad_price in collect_tuples(
        inject_bad_values(clean)
    ):
        sale = Sale(*fields)
        fault_flags = {
            "product": bad_product,
            "quantity": bad_quantity,
            "price": bad_price,
        }
        changes = {
            field: getattr(sale, field)
            for field, is_injected in fault_flags.items()
            if is_injected
        }
        assert sale == SALES[sale.id]._replace(**changes)
        fault_counts.update(changes.items())
        overlap_count += bad_quantity and bad_price
    rates = {("product", ""): 0.01275}
    rates |= dict.fromkeys([("quantity", "0"), ("quantity", "-3")], 0.01281 / 2)
    rates |= dict.fromkeys([("price", "N/A"), ("price", "-1.00")], 0.01219 / 2)
    assert fault_counts.keys() == rates.keys()
    for fault, rate in rates.items():
        assert_count_close(fault_counts[fault], rate * len(SALES))
    assert_count_close(overlap_count, 0.01281 * 0.01219 * len(SALES))


def test_inject_lateness_shifts_only_transaction_time_in_later_batches(clean):
    fault_counts = Counter()
    for *fields, hours in collect_tuples(inject_lateness(clean)):
        sale, original = Sale(*fields), SALES[fields[0]]
        assert sale == (
            original._replace(sold=original.ingested - timedelta(hours=hours))
            if hours
            else original
        )
        if hours:
            assert 3 <= hours <= 12 or 25 <= hours <= 72
            fault_counts[sale.batch, hours > 24] += 1
    rates = {
        ("batch_02.csv", False): 0.00525,
        ("batch_03.csv", False): 0.00525,
        ("batch_03.csv", True): 0.0045,
    }
    assert fault_counts.keys() == rates.keys()
    for fault, rate in rates.items():
        assert_count_close(fault_counts[fault], rate * len(SALES) / 3)


def test_injected_delays_are_uniformly_distributed(clean):
    hour_counts = bag(
        inject_lateness(
            clean, [LatenessFault(("batch_01.csv",), 3, 12, rate=1)]
        ).dropna(),
        "hours_late",
    )
    assert sorted(hour_counts) == [(hour,) for hour in range(3, 13)]
    for count in hour_counts.values():
        assert_count_close(count, len(SALES) / 30)


def test_replays_duplicate_first_batch_rows_with_later_ingestion_time(clean):
    result_df = inject_replays(clean)
    assert bag(result_df.filter("NOT is_replay").drop("is_replay")) == bag(
        SALES.values()
    )
    replays = [
        Sale(*row)
        for row in collect_tuples(result_df.filter("is_replay").drop("is_replay"))
    ]
    assert len({replay.id for replay in replays}) == len(replays)
    for replay in replays:
        assert (
            replay._replace(ingested=SALES[replay.id].ingested, batch="batch_01.csv")
            == SALES[replay.id]
        )
        assert (replay.ingested - SALES[replay.id].ingested) / timedelta(
            minutes=1
        ) in range(10, 91)
    for target_batch in ("batch_02.csv", "batch_03.csv"):
        assert_count_close(
            sum(replay.batch == target_batch for replay in replays),
            0.0372 * len(SALES) / 6,
        )


@pytest.mark.parametrize("inject", [inject_bad_values, inject_lateness, inject_replays])
def test_injection_depends_on_seed_not_row_order_or_partitioning(spark, inject):
    sales = generate_clean_sales(3000)
    baseline = bag(inject(raw(spark, sales)))
    assert bag(inject(raw(spark, sales[::-1]).repartition(3))) == baseline
    assert bag(inject(raw(spark, sales), seed=43)) != baseline


def test_all_injected_faults_are_detected(spark, warehouse):
    valid_edge_cases = [
        Sale('"quoted",\nid', product="a\\b", batch="batch_02.csv"),
        Sale("", batch="other"),
    ]
    scores = run_fault_injection(
        warehouse, raw(spark, generate_clean_sales(3000) + valid_edge_cases)
    ).collect()
    assert [score.fault for score in scores] == [
        "product",
        "quantity",
        "price",
        "late",
        "replay",
    ]
    assert all(
        0 < score.planted == score.detected and score.missed == 0 for score in scores
    )
    assert {score.silver_rows for score in scores} == {3002}


def test_fault_injection_reports_faults_missed_by_lenient_policy(spark, warehouse):
    lenient_warehouse = Warehouse(
        spark, warehouse.root, QualityPolicy(late_minutes=9999, very_late_minutes=9999)
    )
    scores_df = run_fault_injection(
        lenient_warehouse, raw(spark, generate_clean_sales(3000))
    )
    assert collect_tuples(scores_df.filter("missed > 0"), "fault", "detected") == [
        ("late", 0)
    ]


def test_fault_queries_cover_all_pos_transactions(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, pos_transactions=generate_clean_sales(300))
    for query in (
        faults.inject_bad_values,
        faults.inject_lateness,
        faults.inject_replays,
    ):
        assert query(spark, data_dir).select("transaction_id").distinct().count() == 300
    assert (
        collect_tuples(faults.fault_drill(spark, data_dir), "missed", "silver_rows")
        == [(0, 300)] * 5
    )
