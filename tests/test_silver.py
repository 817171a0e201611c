"""Tests for Silver and the scheduled reports, using 19 rows with hand-calculated expected results."""

from datetime import UTC, datetime

import pytest

from tests.odd_data import generate_dirty_sales
from tests.support import NOON, Sale, after, bag, raw, collect_tuples
from tillsift import DEFAULT_POLICY, QualityPolicy, Rule
from tillsift.operators import monitoring, profiling
from tillsift.operators.revenue import revenue_by_store
from tillsift.operators.silver import restore_bronze_rows, judge, build_silver
from tillsift.operators.versions import dedup_latest
from tillsift.queries.silver import audit_stamp
from tillsift.schema import SILVER_SCHEMA

# Each raw row with its expected (total_amount, freshness_minutes, invalid_reason), or None if deduplication drops it.
CASES = [
    (
        Sale("T01", "north", "A", "2", "10.50", NOON, after(minutes=30), "b1"),
        (21.0, 30, None),
    ),
    (Sale("T02", "north", "A", "1", "5.00", NOON, after(minutes=31), "b1"), None),
    (
        Sale("T02", "north", "A", "1", "N/A", NOON, after(minutes=121), "b2"),
        (None, 121, "Invalid unit_price format"),
    ),
    (Sale("T03", "south", "B", "3", "2.00", NOON, after(minutes=60), "b2"), None),
    (
        Sale("T03", "south", "B", "4", "2.00", NOON, after(minutes=60), "b3"),
        (8.0, 60, None),
    ),
    (
        Sale(
            "T04", "south", "B", "1", "1.00", NOON, after(minutes=120, seconds=59), "b1"
        ),
        (1.0, 120, None),
    ),
    (
        Sale("T05", "north", "", "2", "3.00", NOON, after(minutes=31), "b1"),
        (6.0, 31, "Missing product_id"),
    ),
    (
        Sale("T06", "north", None, "0", "-1.00", batch="b1"),
        (None, 10, "Missing product_id"),
    ),
    (
        Sale("T07", "south", "C", "3.7", "4.00", batch="b2"),
        (None, 10, "Invalid quantity format"),
    ),
    (
        Sale("T08", "south", "C", "-3", "N/A", batch="b2"),
        (None, 10, "Invalid quantity value"),
    ),
    (
        Sale("T09", "north", "C", "1", "-1.00", batch="b2"),
        (None, 10, "Invalid unit_price value"),
    ),
    (
        Sale("T10", "north", "D", "1", "7.00", None, batch="b3"),
        (7.0, None, "Missing transaction_time"),
    ),
    (
        Sale("T11", "south", "D", "1", "9.00", after(days=-1), after(seconds=59), "b3"),
        (9.0, 1440, None),
    ),
    (
        Sale("T12", "south", "D", "1", "9.00", after(days=-1), after(minutes=1), "b3"),
        (9.0, 1441, None),
    ),
    (
        Sale("T13", "north", "E", "5", "1.25", after(seconds=90), NOON, "b1"),
        (6.25, -1, None),
    ),
    (Sale(None, "north", "E", "1", "2.00", NOON, after(minutes=5), "b1"), None),
    (
        Sale(None, "south", "E", "1", "3.00", NOON, after(minutes=6), "b2"),
        (3.0, 6, "Missing transaction_id"),
    ),
    (
        Sale("\t", "south", "E", "1", "4.00", NOON, after(minutes=7), "b3"),
        (4.0, 7, "Missing transaction_id"),
    ),
    (Sale("T14", "north", "F", "2", "NaN", batch="b3"), (None, 10, None)),
]


@pytest.fixture(scope="module")
def bronze(spark):
    return raw(spark, [sale for sale, _ in CASES])


@pytest.fixture(scope="module")
def silver(bronze):
    return build_silver(bronze, at=NOON)


def test_latest_records_are_cast_enriched_and_validated(silver):
    columns = (
        "transaction_id",
        "source_batch",
        "total_amount",
        "freshness_minutes",
        "invalid_reason",
    )
    assert bag(silver, *columns) == bag(
        (sale.id, sale.batch, *expected) for sale, expected in CASES if expected
    )
    assert silver.dtypes == [
        (field.name, field.dataType.simpleString()) for field in SILVER_SCHEMA
    ]
    assert set(collect_tuples(silver, "silver_processed_at")) == {(NOON,)}


def test_bronze_profiles(bronze):
    assert collect_tuples(profiling.duplicate_keys(bronze)) == [
        (None, 2, "b1, b2"),
        ("T02", 2, "b1, b2"),
        ("T03", 2, "b2, b3"),
    ]
    assert collect_tuples(profiling.missing_fields(bronze)) == [
        (19, 3, 15.79, 2, 10.53)
    ]
    assert collect_tuples(profiling.invalid_numerics(bronze)) == [
        (19, 3, 15.79, 4, 21.05)
    ]
    assert collect_tuples(profiling.late_arrivals(bronze)) == [(19, 3, 15.79)]
    assert collect_tuples(profiling.very_late_arrivals(bronze)) == [(19, 1, 5.26)]
    assert collect_tuples(profiling.batch_quality(bronze)) == [
        ("b1", 7, 1, 14.29, 2, 28.57, 0, 0.0),
        ("b2", 6, 2, 33.33, 4, 66.67, 1, 16.67),
        ("b3", 6, 1, 16.67, 0, 0.0, 2, 33.33),
    ]


def test_silver_report_values_and_sort_order(silver):
    assert collect_tuples(monitoring.late_rate(silver)) == [(16, 3, 18.75)]
    assert collect_tuples(monitoring.very_late_rate(silver)) == [(16, 1, 6.25)]
    assert collect_tuples(monitoring.late_rate_by_store(silver)) == [
        ("south", 8, 2, 25.0),
        ("north", 8, 1, 12.5),
    ]
    assert [
        row[1:] for row in collect_tuples(monitoring.invalid_by_reason(silver))
    ] == [(2, 12.5)] * 2 + [(1, 6.25)] * 5
    assert collect_tuples(monitoring.freshness_distribution(silver)) == [
        ("0-30 mins", 9),
        ("31-120 mins", 3),
        ("121 mins - 24 hrs", 2),
        (">24 hrs", 2),
    ]
    assert collect_tuples(revenue_by_store(silver)) == [
        ("north", 27.25, 3),
        ("south", 27.0, 4),
    ]


def test_reconciliation(bronze, silver):
    assert collect_tuples(monitoring.reconcile_totals(bronze, silver)) == [(19, 16, 3)]
    assert collect_tuples(monitoring.reconcile_batches(bronze, silver)) == [
        ("b1", 7, 5, 2),
        ("b2", 6, 5, 1),
        ("b3", 6, 6, 0),
    ]


def test_fully_superseded_and_null_batches_are_not_reconciled(spark):
    bronze = raw(
        spark, [Sale("a", batch="b1"), Sale("a", batch="b2"), Sale("b", batch=None)]
    )
    assert collect_tuples(
        monitoring.reconcile_batches(bronze, build_silver(bronze))
    ) == [
        (None, 1, None, None),
        ("b1", 1, None, None),
        ("b2", 1, 1, 0),
    ]


def test_quality_gate_fails_when_rates_exceed_thresholds(bronze, silver):
    assert collect_tuples(monitoring.quality_gate(bronze, silver)) == [
        ("late_rate", 18.75, 10, False),
        ("invalid_rate", 56.25, 5, False),
        ("duplicate_ids", 0, 0, True),
        ("reconciliation_gap", 0, 0, True),
    ]


def test_quality_gate_detects_duplicates_in_silver(bronze):
    assert collect_tuples(monitoring.quality_gate(bronze, judge(bronze)))[2:] == [
        ("duplicate_ids", 3, 0, False),
        ("reconciliation_gap", 3, 0, False),
    ]


@pytest.mark.parametrize(("punctual", "passed"), [(9, False), (10, True)])
def test_quality_gate_passes_only_strictly_below_threshold(spark, punctual, passed):
    bronze = raw(
        spark,
        [
            Sale("late", ingested=after(hours=3)),
            *(Sale(str(i)) for i in range(punctual)),
        ],
    )
    assert (
        monitoring.quality_gate(bronze, build_silver(bronze)).first().passed is passed
    )


def test_dedup_keeps_latest_version_regardless_of_order_or_duplicates(spark):
    def version_sort_key(sale):
        fields = (
            sale.ingested,
            sale.batch,
            sale.store,
            sale.product,
            sale.quantity,
            sale.price,
            sale.sold,
        )
        return [() if field is None else (field,) for field in fields]

    sales = generate_dirty_sales(400, seed=3)
    expected = bag(
        {sale.id: sale for sale in sorted(sales, key=version_sort_key)}.values()
    )
    assert bag(dedup_latest(raw(spark, sales))) == expected
    assert (
        bag(dedup_latest(dedup_latest(raw(spark, sales[::-1] * 2).repartition(5))))
        == expected
    )


def test_bronze_rows_can_be_restored_after_validation(spark):
    sales = generate_dirty_sales(100, seed=4)
    assert bag(restore_bronze_rows(judge(raw(spark, sales)))) == bag(sales)


def test_custom_policy_overrides_rules_and_thresholds(spark):
    policy = QualityPolicy(
        (Rule("Buyer's limit", "quantity > 100"), *DEFAULT_POLICY.rules), late_minutes=5
    )
    silver = build_silver(
        raw(spark, [Sale("bulk", product=None, quantity="101"), Sale("plain")]), policy
    )
    assert bag(
        silver, "transaction_id", "invalid_reason", "is_valid", "is_late"
    ) == bag([("bulk", "Buyer's limit", False, True), ("plain", None, True, True)])


@pytest.mark.parametrize("settings", [{"rules": ()}, {"late_minutes": 2000}])
def test_invalid_policy_is_rejected(settings):
    with pytest.raises(ValueError):
        QualityPolicy(**settings)


def test_audit_timestamp_is_utc_processing_time(strained_spark, sample_data):
    started_at = datetime.now(UTC)
    [(processed_at,)] = set(
        collect_tuples(
            audit_stamp(strained_spark, str(sample_data / "sf0.001")),
            "silver_processed_at",
        )
    )
    assert started_at <= processed_at.replace(tzinfo=UTC) <= datetime.now(UTC)
