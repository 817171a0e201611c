from datetime import date

import pytest

from tests.odd_data import generate_dirty_sales
from tests.support import (
    Sale,
    after,
    assert_silver_is_built_from,
    bag,
    list_data_files,
    partitions,
    raw,
    collect_tuples,
)
from tillsift import QualityPolicy, Warehouse
from tillsift.operators.changes import (
    prefilter_affected_rows,
    silver_change_feed,
    stale_dates,
)
from tillsift.plans.daily_revenue import rebuild_daily_revenue
from tillsift.plans.publish import (
    QUARANTINED_ROWS,
    BATCH_VERDICTS,
    publish_passing_batches,
)
from tillsift.plans.silver import backfill_silver, merge_into_silver, rebuild_silver

MARCH_1, MARCH_4, MARCH_5 = (date(2024, 3, day) for day in (1, 4, 5))
UNTOUCHED = Sale("untouched", sold=after(days=-4))
MISDATED = Sale(None, sold=after(days=-1))
CORRECTED = Sale(None, "south", ingested=after(hours=1))


def test_merge_moves_rows_across_partitions_and_rewrites_only_affected_ones(
    spark, warehouse
):
    rebuild_silver(
        warehouse, raw(spark, [UNTOUCHED, MISDATED, Sale("undated", sold=None)])
    )
    files_before = list_data_files(warehouse, "silver")
    assert merge_into_silver(warehouse, raw(spark, [CORRECTED, Sale("undated")])) == {
        MARCH_4,
        MARCH_5,
        None,
    }
    assert_silver_is_built_from(warehouse, [UNTOUCHED, CORRECTED, Sale("undated")])
    assert partitions(files_before & list_data_files(warehouse, "silver")) == {
        "2024-03-01"
    }


def test_merging_older_or_identical_versions_is_noop(spark, warehouse):
    rebuild_silver(warehouse, raw(spark, [CORRECTED]))
    files_before = list_data_files(warehouse, "silver")
    assert not merge_into_silver(warehouse, raw(spark, [MISDATED, CORRECTED]))
    assert list_data_files(warehouse, "silver") == files_before


def test_merge_breaks_ties_with_existing_rows_by_raw_text(spark, warehouse):
    rebuild_silver(
        warehouse, raw(spark, [Sale("a", quantity="10"), Sale("b", quantity="two")])
    )
    merge_into_silver(
        warehouse, raw(spark, [Sale("a", quantity="9"), Sale("b", quantity="9")])
    )
    assert bag(warehouse.silver.read(), "transaction_id", "quantity") == bag(
        [("a", 9), ("b", None)]
    )


def test_merge_is_order_independent(spark, warehouse):
    sales = generate_dirty_sales(240, seed=5)
    for start in (160, 0, 80):
        merge_into_silver(warehouse, raw(spark, sales[start : start + 80]))
    assert_silver_is_built_from(warehouse, sales)


@pytest.mark.parametrize(
    ("limit", "extra"), [(10_000, []), (100, []), (0, ["same date"])]
)
def test_prefilter_selectivity_depends_on_broadcast_threshold(spark, limit, extra):
    session = spark.newSession()
    session.conf.set("spark.tillsift.broadcastBytes", limit)
    existing_df = raw(
        session, [UNTOUCHED, Sale("named"), Sale(None, sold=None), Sale("same date")]
    )
    incoming_df = raw(
        session, [Sale("named"), Sale(None), *(Sale(f"new {i}") for i in range(50))]
    )
    assert bag(
        prefilter_affected_rows(existing_df, incoming_df), "transaction_id"
    ) == bag([key] for key in ["named", None, *extra])


def test_change_feed_compares_typed_values(spark):
    existing = [
        Sale("respelled", price="nan"),
        Sale("spoiled"),
        Sale("same"),
        [None] * 8,
    ]
    incoming = [
        Sale("respelled", quantity="+2", price="NaN", batch="b2"),
        Sale("spoiled", quantity="0", batch="b2"),
        Sale("same", batch="b0"),
        Sale("new"),
        [None] * 8,
    ]
    assert bag(silver_change_feed(raw(spark, existing), raw(spark, incoming))) == bag(
        [
            ("respelled", "restamp", None, None, True, True),
            ("spoiled", "update", 20.0, None, True, False),
            ("same", "none", 20.0, 20.0, True, True),
            ("new", "insert", None, 20.0, None, True),
            (None, "none", None, None, False, False),
        ]
    )


def test_backfill_repairs_only_ids_in_date_range(spark, warehouse):
    rebuild_silver(warehouse, raw(spark, [UNTOUCHED, MISDATED]))
    bronze_df = raw(
        spark, [UNTOUCHED, UNTOUCHED._replace(batch="b2"), MISDATED, CORRECTED]
    )
    assert bag(stale_dates(bronze_df, warehouse.silver.read())) == bag(
        [(MARCH_1, 1, 1), (MARCH_4, 0, 1), (MARCH_5, 1, 0)]
    )

    assert backfill_silver(warehouse, bronze_df, MARCH_4, MARCH_4) == {MARCH_4, MARCH_5}
    assert_silver_is_built_from(warehouse, [UNTOUCHED, CORRECTED])
    assert collect_tuples(stale_dates(bronze_df, warehouse.silver.read())) == [
        (MARCH_1, 1, 1)
    ]


def test_backfill_applies_updated_policy(spark, warehouse):
    bronze_df = raw(spark, [Sale("a")])
    rebuild_silver(warehouse, bronze_df)
    backfill_silver(
        Warehouse(spark, warehouse.root, QualityPolicy(late_minutes=5)),
        bronze_df,
        MARCH_5,
        MARCH_5,
    )
    assert collect_tuples(warehouse.silver.read(), "is_late") == [(True,)]


def test_daily_revenue_stays_in_sync_with_silver_and_drops_empty_groups(
    spark, warehouse
):
    rebuild_silver(
        warehouse,
        raw(spark, [UNTOUCHED, Sale("spoiled", sold=after(days=-1)), Sale("moved")]),
    )
    rebuild_daily_revenue(warehouse)
    files_before = list_data_files(warehouse, "daily_revenue")
    incoming_df = raw(
        spark,
        [
            Sale("spoiled", price="0", sold=after(days=-1), batch="b2"),
            Sale("moved", "south"),
        ],
    )
    for _ in range(2):
        merge_into_silver(warehouse, incoming_df)
        assert bag(warehouse.daily_revenue.read()) == bag(
            [("north", 1, 20.0, MARCH_1), ("south", 1, 20.0, MARCH_5)]
        )
    assert partitions(files_before & list_data_files(warehouse, "daily_revenue")) == {
        "2024-03-01"
    }

    rebuild_silver(warehouse, raw(spark, [UNTOUCHED]))
    assert collect_tuples(warehouse.daily_revenue.read()) == [
        ("north", 1, 20.0, MARCH_1)
    ]


def test_batch_at_threshold_is_quarantined_and_batch_below_is_fully_published(
    spark, warehouse
):
    def make_batch(name, size):
        return [
            Sale(f"{name}{i}", price="N/A" if i == 0 else "1", batch=name)
            for i in range(size)
        ]

    failing = make_batch("held", 20)
    passing = make_batch(None, 21)
    warehouse.bronze.create()
    for _ in range(2):
        publish_passing_batches(warehouse, raw(spark, failing * 2 + passing), "monday")
    assert bag(warehouse.bronze.raw_rows()) == bag(passing)
    assert bag(warehouse.load(BATCH_VERDICTS)) == bag(
        [("held", 20, 0, 1, False, "monday"), (None, 21, 0, 1, True, "monday")]
    )
    assert bag(warehouse.load(QUARANTINED_ROWS).drop("run_id")) == bag(failing * 2)
    assert_silver_is_built_from(warehouse, passing)


def test_insert_only_merge_preserves_existing_partition_files(spark, warehouse):
    rebuild_silver(warehouse, raw(spark, [Sale("a")]))
    rebuild_daily_revenue(warehouse)
    files_before = list_data_files(warehouse, "silver")
    assert merge_into_silver(warehouse, raw(spark, [Sale("a"), Sale("b")])) == {MARCH_5}
    assert files_before < list_data_files(warehouse, "silver")
    assert collect_tuples(warehouse.daily_revenue.read()) == [
        ("north", 2, 40.0, MARCH_5)
    ]
