from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.odd_data import write_dirty_data_folder
from tests.support import (
    Sale,
    after,
    assert_silver_is_built_from,
    bag,
    collect_tuples,
    write_data_folder,
)
from tillsift.cli import ANALYSES, EXIT_GATE_FAILED, main
from tillsift.plans.refresh import ensure_silver
from tillsift.sources.csv_batches import read_export
from tillsift.sources.datasets import read_bronze

SCHEDULED_REPORTS = [
    "batch_quality",
    "bronze_profile",
    "duplicate_keys",
    "freshness_distribution",
    "invalid_by_reason",
    "late_rate_by_store",
    "quality_gate",
    "reconcile_batches",
    "revenue_by_store",
    "silver_summary",
]


def test_run_writes_all_reports_and_exit_code_reflects_quality_gate(
    warehouse, landing, deliver
):
    deliver("1.csv", Sale("a"), Sale("a"))
    assert main(["run", warehouse.root, str(landing)]) == 0
    deliver("2.csv", Sale("b", ingested=after(hours=3)))
    assert main(["run", warehouse.root, str(landing)]) == EXIT_GATE_FAILED
    assert warehouse.folder("reports").names() == SCHEDULED_REPORTS
    assert collect_tuples(warehouse.load("reports/revenue_by_store")) == [
        ("north", 40.0, 2)
    ]


def test_refresh_backfill_report_and_export(
    spark, warehouse, landing, deliver, tmp_path
):
    sales = [Sale("a"), Sale("b", "south", ingested=after(days=1))]
    deliver("1.csv", *sales)
    main(["refresh", warehouse.root, str(landing), "--merge"])
    main(["backfill", warehouse.root, "2024-03-05", "2024-03-05"])
    assert_silver_is_built_from(warehouse, sales)

    with pytest.raises(SystemExit, match="--data"):
        main(["report", warehouse.root, "orphan_references"])
    data_dir = write_data_folder(
        tmp_path, stores=[("north", None, None)], products=[("A", None, None, None)]
    )
    main(["report", warehouse.root, "orphan_references", "--data", data_dir])
    assert collect_tuples(warehouse.load("reports/orphan_references")) == [
        ("store", "south", "unknown", 1, 20.0)
    ]

    main(
        ["export", warehouse.root, "2024-03-06", "2024-03-06", str(tmp_path / "export")]
    )
    assert bag(read_export(spark, str(tmp_path / "export"))) == bag(sales[1:])


def test_policy_file_applies_to_tables_and_reports(
    warehouse, landing, deliver, tmp_path, capsys
):
    policy_path = tmp_path / "policy.json"
    policy_path.write_text('{"late_minutes": 5, "rules": {"Too many": "quantity > 1"}}')
    deliver("1.csv", Sale("a"))
    main(["refresh", warehouse.root, str(landing), "--policy", str(policy_path)])
    main(
        [
            "sql",
            warehouse.root,
            "SELECT concat(invalid_reason, ', ', is_late) FROM silver_transactions",
        ]
    )
    assert "Too many, true" in capsys.readouterr().out
    main(["report", warehouse.root, "revenue_bridge", "--policy", str(policy_path)])
    assert collect_tuples(
        warehouse.load("reports/revenue_bridge"), "invalid_revenue", "valid_revenue"
    ) == [(20, 0)]


def test_every_analysis_runs_on_stored_tables(spark, warehouse, tmp_path):
    data_dir = write_dirty_data_folder(tmp_path)
    warehouse.bronze.append(read_bronze(spark, data_dir))
    ensure_silver(warehouse)
    with ThreadPoolExecutor(6) as pool:
        exit_codes = set(
            pool.map(
                lambda name: main(["report", warehouse.root, name, "--data", data_dir]),
                ANALYSES,
            )
        )
    assert exit_codes == {0}
    assert warehouse.folder("reports").names() == sorted(ANALYSES)


def test_streams_can_be_chained(warehouse, landing, deliver):
    deliver("1.csv", Sale("a"), Sale("a", "south"))
    main(["stream", warehouse.root, "bronze", str(landing)])
    main(["stream", warehouse.root, "silver", warehouse.path("bronze")])
    assert_silver_is_built_from(warehouse, [Sale("a", "south")])
