"""Validate sketches and control limits against exact results computed in plain Python."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from random import Random

import pytest

from tests.support import Sale, after, raw, collect_tuples, write_data_folder
from tillsift.operators import sketches
from tillsift.operators.silver import build_silver
from tillsift.operators.timeliness import freshness_control_limits
from tillsift.plans.reports import estimate_distinct_ids
from tillsift.queries import profiling, timeliness


@pytest.fixture(scope="module")
def sales():
    rng = Random(8)
    rows = [
        Sale("", ingested=after(days=-3)),
        Sale(None, ingested=after(days=-4)),
        Sale("x", sold=None, ingested=None),
    ]
    for _ in range(60_000):
        ingestion_time = after(days=rng.randrange(3))
        placeholder_id = rng.choices([None, "", "rare placeholder"], [6, 3, 1])[0]
        delay = int(rng.lognormvariate(5, 2)) - 20 if rng.random() < 0.9 else 0
        rows.append(
            Sale(
                placeholder_id if rng.random() < 0.008 else str(rng.randrange(90_000)),
                rng.choice([None, "é", "north"]),
                str(int(rng.paretovariate(0.4))),
                sold=ingestion_time - timedelta(minutes=delay),
                ingested=ingestion_time,
            )
        )
    return rows


@pytest.fixture(scope="module")
def bronze(spark, sales):
    return raw(spark, sales)


def test_distinct_id_estimates_are_within_five_percent(warehouse, bronze, sales):
    estimates = sorted(collect_tuples(estimate_distinct_ids(warehouse, bronze)))
    assert [row[1:] for row in estimates[:2]] == [(1, 0, 0), (1, 1, 1)]
    assert len(estimates) == 5
    seen_ids = set()
    for day, row_count, daily_distinct, cumulative_distinct in estimates:
        ids = [
            sale.id for sale in sales if sale.ingested and sale.ingested.date() == day
        ]
        seen_ids |= set(ids) - {None}
        assert row_count == len(ids)
        assert daily_distinct == pytest.approx(len(set(ids) - {None}), rel=0.05)
        assert cumulative_distinct == pytest.approx(len(seen_ids), rel=0.05)


def test_approx_percentiles_are_observed_values_within_rank_tolerance(bronze, sales):
    delays_by_date = defaultdict(list)
    for sale in sales:
        if sale.sold and sale.ingested:
            delays_by_date[sale.ingested.date()].append(
                int((sale.ingested - sale.sold) / timedelta(minutes=1))
            )
    estimates = collect_tuples(sketches.approx_freshness_percentiles(bronze))
    assert {row[:2] for row in estimates} == {
        (day, len(delays)) for day, delays in delays_by_date.items()
    }
    for day, count, *percentiles in estimates:
        ordered = sorted(delays_by_date[day])
        tolerance = 1 + 0.002 * count
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert value in ordered
            assert (
                bisect_left(ordered, value) + 1 - tolerance
                <= quantile * count
                <= bisect_right(ordered, value) + tolerance
            )


@pytest.mark.parametrize("tasks", [1, 300])
def test_approx_frequent_keys_includes_heavy_hitters_and_excludes_rare_keys(
    bronze, sales, tasks
):
    columns = ("transaction_id", "store_id", "product_id")
    exact_counts = Counter(
        (column, value) for sale in sales for column, value in zip(columns, sale)
    )
    estimates = {
        row[:2]: row[2]
        for row in collect_tuples(
            sketches.approx_frequent_keys(bronze.repartition(tasks))
        )
    }
    assert {
        key for key, count in exact_counts.items() if count > 0.002 * len(sales)
    } <= estimates.keys()
    assert {("transaction_id", None), ("transaction_id", "")} <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.001 * len(sales)
        assert abs(estimate - exact_counts[key]) <= 0.001 * len(sales)


def test_sketches_return_no_rows_for_empty_input(spark, warehouse):
    empty_df = raw(spark, [])
    assert not collect_tuples(sketches.approx_frequent_keys(empty_df))
    assert not collect_tuples(sketches.approx_freshness_percentiles(empty_df))
    assert not collect_tuples(estimate_distinct_ids(warehouse, empty_df))


def reference_sigma_clip(delays):
    inliers, iterations = delays, 0
    while True:
        mean = Fraction(sum(inliers), len(inliers))
        variance = sum((delay - mean) ** 2 for delay in inliers) / len(inliers)
        next_inliers = [
            delay for delay in inliers if (delay - mean) ** 2 <= 9 * variance
        ]
        if next_inliers == inliers:
            stddev = math.sqrt(variance)
            return (
                iterations,
                len(inliers),
                len(delays) - len(inliers),
                float(mean),
                stddev,
                mean + 3 * stddev,
            )
        inliers, iterations = next_inliers, iterations + 1


def test_control_limits_match_reference_sigma_clipping(spark):
    rng = Random(9)
    delays_by_store = {
        "long tail": [int(rng.lognormvariate(4, 1.5)) for _ in range(600)]
        + [-4_000_000, 12_000_000],
        "exactly three deviations": [7] * 9 + [18],
        "exactly three below": [-7] * 9 + [-18],
        "both tails": [
            int(30 * math.tan(rng.uniform(-1.57, 1.57))) for _ in range(400)
        ],
        "constant": [5] * 20,
        None: [-3],
    }
    sales = [
        Sale(f"{store}{i}", store, sold=after(minutes=-delay), ingested=after())
        for store, delays in delays_by_store.items()
        for i, delay in enumerate(delays)
    ]
    silver_df = build_silver(raw(spark, [*sales, Sale("untimed", "closed", sold=None)]))
    limits = {
        store: stats
        for store, *stats in collect_tuples(freshness_control_limits(silver_df))
    }
    assert limits == {
        store: pytest.approx(reference_sigma_clip(delays))
        for store, delays in delays_by_store.items()
    }
    assert limits["long tail"][0] > 5 and limits["exactly three deviations"][0] == 0


def test_estimate_queries_run_end_to_end_on_data_folder(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, bronze_transactions=[Sale("a"), Sale("a"), Sale("b"), [None] * 8]
    )
    assert collect_tuples(profiling.approx_distinct_transactions(spark, data_dir)) == [
        (after().date(), 3, 2, 2)
    ]
    assert collect_tuples(profiling.approx_freshness_percentiles(spark, data_dir)) == [
        (after().date(), 3, 10, 10, 10)
    ]
    assert ("store_id", "north", 3) in collect_tuples(
        profiling.approx_frequent_keys(spark, data_dir)
    )
    assert collect_tuples(timeliness.freshness_control_limits(spark, data_dir)) == [
        ("north", 0, 2, 0, 10, 0, 10)
    ]
