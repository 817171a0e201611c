import os
from pathlib import Path

import pytest

from tests.odd_data import generate_dirty_sales
from tests.support import (
    Sale,
    after,
    assert_tables_equal,
    assert_silver_is_built_from,
    bag,
    list_data_files,
    raw,
    collect_tuples,
)
from tillsift.operators.revenue import revenue_by_store
from tillsift.operators.silver import build_silver
from tillsift.plans.ingest import MALFORMED_LINES, claim_loads
from tillsift.streaming import monitors, piece_log
from tillsift.streaming.ingest import load_as_delivered
from tillsift.streaming.playback import simulate_row_stream
from tillsift.streaming.revenue import current_store_revenue, track_store_revenue
from tillsift.streaming.runner import start, stream_bronze
from tillsift.streaming.silver import upsert_silver


def append_and_run_stream(job, warehouse, sales=None):
    """Append `sales` to Bronze and run `job` until it has processed all available data."""
    if sales:
        warehouse.bronze.append(raw(warehouse.spark, sales))
    job(warehouse, warehouse.bronze.path).awaitTermination()


def uncommit_last_microbatch(warehouse):
    """Delete the last checkpoint commit to simulate a crash after processing, so the micro-batch is replayed."""
    last_commit = max(Path(warehouse.path("checkpoints")).glob("*/commits/[0-9]*"))
    for file in last_commit.parent.glob(f"*{last_commit.name}*"):
        file.unlink()


def test_files_are_loaded_once_and_only_malformed_lines_are_quarantined(
    warehouse, landing, deliver
):
    deliver("first.csv", Sale("a"), "made up,and cut off", Sale("a"))
    load_as_delivered(warehouse, str(landing)).awaitTermination()
    uncommit_last_microbatch(warehouse)
    deliver("second.csv", Sale("b"))
    load_as_delivered(warehouse, str(landing)).awaitTermination()
    assert bag(warehouse.bronze.raw_rows()) == bag([Sale("a"), Sale("a"), Sale("b")])
    assert collect_tuples(warehouse.load(MALFORMED_LINES), "file_name", "line_no") == [
        ("first.csv", 3)
    ]


def test_upsert_ignores_out_of_order_older_version(warehouse):
    newer = Sale("a", "south", ingested=after(days=9))
    older = Sale("a")
    null_timestamp_sale = Sale("b", sold=None, ingested=None)
    append_and_run_stream(upsert_silver, warehouse, [newer])
    uncommit_last_microbatch(warehouse)
    append_and_run_stream(upsert_silver, warehouse, [older, null_timestamp_sale])
    assert_silver_is_built_from(warehouse, [newer, null_timestamp_sale])


def test_very_late_row_updates_its_window_and_only_changes_are_emitted(warehouse):
    append_and_run_stream(
        monitors.watch_quality,
        warehouse,
        [Sale("a"), Sale("b", sold=after(days=400), ingested=after(days=400))],
    )
    uncommit_last_microbatch(warehouse)
    append_and_run_stream(
        monitors.watch_quality,
        warehouse,
        [Sale("c", price="0"), Sale("d", ingested=None)],
    )
    assert bag(monitors.current_quality_windows(warehouse)) == bag(
        [("north", after(), 2, 0, 1, True), ("north", after(days=400), 1, 0, 0, False)]
    )
    assert bag(warehouse.load(monitors.QUALITY_WINDOWS), "piece") == bag(
        [(0,), (0,), (1,)]
    )


def test_duplicates_raise_alerts_without_double_counting_on_restart(spark, warehouse):
    append_and_run_stream(
        monitors.watch_replays,
        warehouse,
        [Sale("a"), Sale("b"), Sale("b"), Sale(" "), Sale(" "), Sale("once")],
    )
    append_and_run_stream(
        monitors.watch_replays,
        warehouse,
        [Sale("a", quantity="+2", ingested=after(days=400))],
    )
    uncommit_last_microbatch(warehouse)
    append_and_run_stream(monitors.watch_replays, warehouse, [Sale("b", ingested=None)])
    first_seen = after(minutes=10)
    assert bag(monitors.current_replay_alerts(warehouse)) == bag(
        [
            ("a", 2, first_seen, after(days=400), True),
            ("b", 3, first_seen, first_seen, False),
        ]
    )
    assert bag(
        warehouse.load(monitors.REPLAY_ALERTS), "transaction_id", "piece"
    ) == bag([("b", 0), ("a", 1), ("b", 2)])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_alerts_compare_payload_fields_with_null_safe_equality(warehouse):
    append_and_run_stream(
        monitors.watch_replays,
        warehouse,
        [Sale("moved", "x", None), Sale("same", None), Sale("emptied", None)],
    )
    append_and_run_stream(
        monitors.watch_replays,
        warehouse,
        [Sale("moved", None, "x"), Sale("same", None), Sale("emptied", "")],
    )
    alerts = bag(
        monitors.current_replay_alerts(warehouse), "transaction_id", "payload_changed"
    )
    assert alerts == bag([("moved", True), ("same", False), ("emptied", True)])


def test_streaming_revenue_matches_batch_report_after_each_microbatch(spark, warehouse):
    sales = generate_dirty_sales(300, seed=6)
    for end in (100, 200, 300):
        append_and_run_stream(track_store_revenue, warehouse, sales[end - 100 : end])
        expected = revenue_by_store(build_silver(raw(spark, sales[:end])))
        assert_tables_equal(
            current_store_revenue(warehouse).toArrow(), expected.toArrow()
        )
        uncommit_last_microbatch(warehouse)


def test_infinite_and_large_amounts_are_retracted_exactly(warehouse):
    initial_sales = [
        Sale("a", price="0.05"),
        Sale("b", price="inf"),
        Sale("c", price="1e30"),
        Sale("d", "south"),
    ]
    append_and_run_stream(track_store_revenue, warehouse, initial_sales)
    append_and_run_stream(
        track_store_revenue,
        warehouse,
        [sale._replace(quantity="0", batch="b2") for sale in initial_sales[1:]],
    )
    assert collect_tuples(current_store_revenue(warehouse)) == [("north", 0.1, 1)]


def test_job_with_trigger_interval_keeps_running(spark, warehouse):
    warehouse.bronze.append(raw(spark, [Sale("a")]))
    query = upsert_silver(warehouse, warehouse.bronze.path, every="100 milliseconds")
    try:
        query.processAllAvailable()
        warehouse.bronze.append(raw(spark, [Sale("b")]), load_id="second")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_silver_is_built_from(warehouse, [Sale("a"), Sale("b")])


def test_simulated_stream_splits_single_batch_into_microbatches(spark, warehouse):
    batch_sizes = []

    def start_count_query(source_dir):
        return start(
            warehouse,
            "count",
            stream_bronze(spark, source_dir),
            lambda df, _: batch_sizes.append(df.count()),
            None,
        )

    simulate_row_stream(
        raw(spark, [Sale(str(i)) for i in range(90)]), start_count_query
    )
    assert len(batch_sizes) == 3 and sum(batch_sizes) == 90 and min(batch_sizes) > 20


def backdate(*files):
    for file in files:
        os.utime(file, (0, file.stat().st_mtime - 30 * 86400))


def test_csv_file_with_old_modification_time_is_loaded(warehouse, landing, deliver):
    deliver("new.csv", Sale("a"))
    load_as_delivered(warehouse, str(landing)).awaitTermination()
    deliver("backlog.csv", Sale("b"))
    backdate(landing / "backlog.csv")
    for _ in range(2):
        load_as_delivered(warehouse, str(landing)).awaitTermination()
    assert bag(warehouse.bronze.raw_rows()) == bag([Sale("a"), Sale("b")])


@pytest.mark.parametrize(
    ("job", "result", "figure"),
    [
        (upsert_silver, lambda warehouse: warehouse.silver.read(), "count(*) = 2"),
        (
            monitors.watch_quality,
            monitors.current_quality_windows,
            "sum(total_rows) = 3",
        ),
        (monitors.watch_replays, monitors.current_replay_alerts, "sum(sightings) = 2"),
        (track_store_revenue, current_store_revenue, "sum(total_revenue) = 40"),
    ],
)
def test_bronze_file_with_old_modification_time_is_read_once(
    spark, warehouse, job, result, figure
):
    append_and_run_stream(job, warehouse, [Sale("a")])
    processed_files = list_data_files(warehouse, "bronze")
    warehouse.bronze.append(raw(spark, [Sale("a"), Sale("b")]))
    backdate(*list_data_files(warehouse, "bronze") - processed_files)
    for _ in range(2):
        append_and_run_stream(job, warehouse)
    assert result(warehouse).selectExpr(figure).first()[0]


def test_batch_and_streaming_loaders_cannot_share_landing_dir(
    warehouse, landing, tmp_path_factory
):
    batch_landing_dir = str(tmp_path_factory.mktemp("other"))
    claim_loads(warehouse, batch_landing_dir)
    load_as_delivered(warehouse, str(landing)).awaitTermination()
    with pytest.raises(ValueError, match="would repeat its files"):
        claim_loads(warehouse, str(landing))
    with pytest.raises(ValueError, match="would repeat its files"):
        load_as_delivered(warehouse, batch_landing_dir)


def test_log_compaction_limits_directories_read(spark, warehouse, monkeypatch):
    monkeypatch.setattr(piece_log, "FOLDERS_PER_LEVEL", 2)
    log = piece_log.MicroBatchLog(warehouse, "log", "key bigint, value int", ["key"])
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6):
        log.add(
            batch_id,
            spark.range(batch_id, batch_id + 2, numPartitions=1).selectExpr(
                "id % 5 AS key", f"{batch_id} AS value"
            ),
        )
    assert dict(collect_tuples(log.current())) == {0: 5, 1: 6, 2: 6, 3: 3, 4: 4}
    assert set(collect_tuples(log.entries(7), "piece")) == {(3,), (5,), (6,)}
