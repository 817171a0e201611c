"""Boundary tests that run reports on a few synthetic sales and compare them with hand-computed values."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from hashlib import sha256

import pytest

from tests.support import Sale, after, bag, write_data_folder
from tillsift.queries import (
    audit,
    monitoring,
    profiling,
    replays,
    revenue,
    silver,
    timeliness,
)

MARCH_1, MARCH_4, MARCH_5, MARCH_6, MARCH_11 = (
    date(2024, 3, day) for day in (1, 4, 5, 6, 11)
)
CUTOFF = datetime(2024, 3, 1)
OTHER_TABLES = {
    "stores": [("north", "North", "N")],
    "products": [("A", "Apple", "Fruit", 10.0)],
    "incoming_transactions": [Sale("a"), Sale("b", "new", quantity="+2")],
}


def make_sale_on_day(transaction_id, day, delay=10, **fields):
    return Sale(
        transaction_id,
        sold=after(days=day),
        ingested=after(days=day, minutes=delay),
        **fields,
    )


def make_sales(id_prefix, count, **fields):
    return [Sale(f"{id_prefix}{i}", **fields) for i in range(count)]


# Maps each query to (input sales, columns to compare, expected rows).
CASES = {
    profiling.column_profile: (
        [Sale("b", " ", None, sold=None), Sale("a", "éé", None, sold=None)],
        "null_count, distinct_count, top_count, blank_count, max_length, top_value",
        [
            (0, 2, 1, 0, 1, "a"),
            (0, 2, 1, 1, 2, " "),
            (2, 0, 0, 0, None, None),
            (0, 1, 2, 0, 1, "2"),
        ]
        + [
            (0, 1, 2, 0, 5, "10.00"),
            (2, 0, 0, None, None, None),
            (0, 1, 2, None, None, None),
            (0, 1, 2, 0, 2, "b1"),
        ],
    ),
    silver.silver_as_of: (
        [
            Sale("a", ingested=CUTOFF),
            Sale("a", "south", ingested=CUTOFF.replace(microsecond=1)),
            Sale("later"),
        ]
        + [Sale(None, ingested=CUTOFF), Sale(None, "south", ingested=None)],
        "transaction_id, store_id, superseded_later",
        [("a", "north", True), (None, "north", False)],
    ),
    monitoring.daily_quality_trend: (
        [
            make_sale_on_day("a", 0, delay=121),
            make_sale_on_day("b", 6),
            make_sale_on_day("c", 6, delay=120),
            make_sale_on_day("d", 7),
        ],
        "total_rows, late_pct, total_rows_7d, late_pct_7d",
        [(1, 100, 1, 100), (2, 0, 3, 33.33), (1, 0, 3, 0)],
    ),
    monitoring.sla_breach_streaks: (
        [
            make_sale_on_day(f"{day}-{i}", day, 10 if i else 121)
            for day, row_count in {0: 10, 1: 1, 2: 11, 6: 1}.items()
            for i in range(row_count)
        ],
        "check_name, first_date, last_date, total_rows, bad_rows",
        [
            ("late_rate", MARCH_5, MARCH_6, 11, 2),
            ("late_rate", MARCH_11, MARCH_11, 1, 1),
        ],
    ),
    replays.transaction_history: (
        [
            Sale("a", batch="b10"),
            Sale("a", batch="b10"),
            Sale("a", batch="b9"),
            Sale("a", ingested=None),
            Sale(" "),
        ],
        "source_batch, version_no, copies, replaced_at, is_current",
        [
            ("b1", 1, 1, after(minutes=10), False),
            ("b10", 2, 2, after(minutes=10), False),
            ("b9", 3, 1, None, True),
        ],
    ),
    replays.replay_conflicts: (
        [
            Sale("a"),
            Sale("a", quantity="+2"),
            Sale("b"),
            Sale("b", None, price="0", batch="b2"),
        ]
        + [Sale("c"), Sale("c", batch="b2")],
        "transaction_id, changed_fields, outcome",
        [("a", "quantity", "all_valid"), ("b", "store_id,unit_price", "spoiled")],
    ),
    replays.replay_batch_flows: (
        [
            Sale("a", batch=None),
            Sale("a"),
            Sale("a", ingested=after(minutes=11, seconds=59)),
            Sale("a", ingested=None),
        ],
        "*",
        [(None, "b1", 2, 1, 0, 1)],
    ),
    replays.repeated_batches: (
        [
            *make_sales("a", 10),
            *make_sales("a", 9, batch="b2"),
            *make_sales("a", 8, batch="b3"),
        ],
        "*",
        [("b1", "b2", "resent", 10, 9)],
    ),
    replays.reconcile_row_fates: (
        [
            Sale("a"),
            Sale("a"),
            Sale("a", quantity="1"),
            Sale(None),
            Sale(None),
            Sale(None, "east"),
        ],
        "*",
        [("b1", 6, 1, 1, 2, 1, 1)],
    ),
    replays.replay_induced_lateness: (
        [
            make_sale_on_day("a", 0, 120.9),
            make_sale_on_day("a", 0, 200),
            make_sale_on_day("b", 0, 121),
            make_sale_on_day("b", 0, 200),
            make_sale_on_day("c", 0, 121),
        ],
        "*",
        [("north", 3, 2, 1)],
    ),
    replays.suspected_double_scans: (
        [
            Sale("a"),
            Sale("b"),
            Sale("c", sold=after(seconds=60)),
            Sale("d", sold=after(seconds=120, microseconds=1)),
        ],
        "transaction_id, previous_id, gap_seconds",
        [("b", "a", 0), ("c", "b", 60)],
    ),
    revenue.daily_store_revenue: (
        [
            Sale("february", sold=after(days=-7)),
            Sale("first", price="1", sold=CUTOFF),
            make_sale_on_day("c", 1, price="3"),
        ],
        "transaction_date, total_revenue, month_to_date_revenue, week_before_revenue",
        [(MARCH_5, 0, 2, 20), (MARCH_6, 6, 8, 0)],
    ),
    revenue.revenue_rollup: (
        [Sale("a"), Sale("b", "unlisted", price="nan")],
        "sales_region, category, valid_transaction_count, product_count, total_revenue",
        [
            ("N", "Fruit", 1, 1, 20),
            ("Unknown", "Fruit", 1, 1, None),
            ("N", None, 1, 1, 20),
        ]
        + [
            ("Unknown", None, 1, 1, None),
            (None, "Fruit", 2, 1, 20),
            (None, None, 2, 1, 20),
        ],
    ),
    revenue.top_products_by_store: (
        [
            Sale(name, product=name, price="10.002" if name == "K" else "10")
            for name in "ABCDEFGHIJK"
        ],
        "product_rank, product_id",
        list(enumerate("ABCDEFGHIJ", 1)),
    ),
    revenue.product_movement: (
        [
            Sale("a", sold=datetime(2024, 3, 10, 23, 59, 59)),
            Sale("b", sold=datetime(2024, 3, 11)),
        ]
        + [Sale("b", quantity="0", batch="b2")],
        "*",
        [("A", MARCH_4, 2, 0, 1), ("A", MARCH_11, 0, 2, 0)],
    ),
    revenue.revenue_restatement: (
        [
            Sale("a", ingested=after(hours=14)),
            Sale("a", price="1", ingested=after(hours=15)),
        ]
        + [Sale("b", ingested=after(hours=14, microseconds=1))],
        "*",
        [("north", MARCH_5, 1, 20, 2, 22)],
    ),
    revenue.price_outliers: (
        [Sale(price, price=price) for price in ("1.99", "2", "9", "11", "50", "50.01")],
        "unit_price, median_price",
        [(1.99, 10), (50.01, 10)],
    ),
    revenue.unpriced_revenue_estimate: (
        [
            Sale("a"),
            Sale("z", price="7"),
            Sale("next", sold=after(microseconds=1)),
            Sale("m", price="N/A"),
        ]
        + [Sale("early", price="0", sold=after(microseconds=-1))],
        "transaction_id, donor_id, estimated_amount",
        [("m", "z", 14), ("early", None, None)],
    ),
    audit.audit_sample: (
        make_sales("a", 26),
        "draw_no, transaction_id, weight",
        [
            (rank, sale.id, 1.04)
            for rank, sale in enumerate(
                sorted(
                    make_sales("a", 26),
                    key=lambda s: sha256(f"42:{s.id}".encode()).digest(),
                ),
                1,
            )
        ][:25],
    ),
    audit.fault_hotspots: (
        [*make_sales("a", 5, store="south", price="0"), *make_sales("b", 5)],
        "sliced_by, store_id, lift",
        [
            (dimensions, "south", 2)
            for dimensions in ("store", "store+product", "store+batch")
        ],
    ),
    timeliness.freshness_percentiles: (
        [make_sale_on_day(str(delay), 0, delay) for delay in range(-1, 9)],
        "is_total, row_count, min_minutes, p50, p90, p99",
        [(is_total, 10, -1, 3, 7, 8) for is_total in (False, True)],
    ),
    timeliness.arrival_completeness: (
        [
            make_sale_on_day("a", 0, 30.9),
            make_sale_on_day("b", 0, 721),
            make_sale_on_day("c", 0, 4321),
        ],
        "wait_minutes, arrived_pct, arrived_revenue",
        [
            (30, 33.33, 20),
            (120, 33.33, 20),
            (720, 33.33, 20),
            (1440, 66.67, 40),
            (4320, 66.67, 40),
        ],
    ),
    timeliness.out_of_order_by_store: (
        [
            Sale("a"),
            Sale("together", sold=after(hours=-5)),
            make_sale_on_day("same time", 0, 20),
        ]
        + [Sale("behind", sold=after(seconds=-119), ingested=after(minutes=11))],
        "*",
        [("north", 4, 1, 25, 1)],
    ),
    timeliness.clock_faults: (
        [
            *(
                make_sale_on_day(str(delay), 0, delay)
                for delay in (-1, -0.9, 43200, 43201)
            ),
            Sale("m", sold=CUTOFF),
        ],
        "fault, sale_count",
        [("future", 1), ("ancient", 1), ("midnight", 1)],
    ),
    timeliness.store_delivery_gaps: (
        [
            make_sale_on_day("a", 0, 0),
            make_sale_on_day("b", 1, 0),
            make_sale_on_day("c", 1, 1441),
            make_sale_on_day("d", 2, 1),
        ],
        "gap_start, gap_minutes, backlog_rows",
        [(after(days=1), 1441, 1)],
    ),
    timeliness.hourly_volume_anomalies: (
        [
            Sale("a", ingested=after(days=day, hours=hour))
            for day in range(8)
            for hour, last_day_count in enumerate([0, 1, 4, 5])
            for _ in range(last_day_count if day == 7 else 2)
        ],
        "baseline_rows, status",
        [(None, None)] * 168 + [(2, "low"), (2, "normal"), (2, "normal"), (2, "high")],
    ),
    timeliness.delivery_drift: (
        [*make_sales("a", 3, store="old"), Sale("b")],
        "*",
        [("store_id", 0.75, 1, 1)]
        + [
            (feature, 0, 0, 0)
            for feature in (
                "product_id",
                "quantity",
                "invalid_reason",
                "freshness_bucket",
            )
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_query(query, folder):
        sales, columns, _ = CASES[query]
        data_dir = write_data_folder(folder, bronze_transactions=sales, **OTHER_TABLES)
        return bag(query(spark, data_dir), *columns.split(", "))

    with ThreadPoolExecutor(6) as pool:
        yield {
            query: pool.submit(run_query, query, tmp_path_factory.mktemp("case"))
            for query in CASES
        }


@pytest.mark.parametrize("query", CASES)
def test_report_matches_expected_values(query, results):
    assert results[query].result() == bag(CASES[query][2])


def test_duplicate_revenue_keeps_precision_alongside_extreme_amounts(spark, tmp_path):
    duplicate_sales = [Sale("cents", price="0.07"), Sale("finer", price="0.004")] * 2
    sales = [
        *duplicate_sales,
        Sale("huge", price="1e300"),
        Sale("endless", price="inf"),
    ]
    bridge_df = revenue.revenue_bridge(
        spark, write_data_folder(tmp_path, bronze_transactions=sales)
    )
    assert bag(bridge_df, "duplicate_revenue", "raw_revenue") == bag(
        [(0.15, float("inf"))]
    )
