"""Command-line interface with one subcommand per job, each operating on a single warehouse."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from tillsift.models import anomalies, segments, volume
from tillsift.operators import (
    audit,
    changes,
    deliveries,
    lookalikes,
    prices,
    profiling,
    replays,
    revenue,
    sketches,
    timeliness,
    trends,
)
from tillsift.plans.refresh import refresh, refresh_by_merging, run_all
from tillsift.plans.silver import backfill_silver, withdraw_batches
from tillsift.plans.upkeep import TARGET_FILE_BYTES, compact_tables
from tillsift.policy import DEFAULT_POLICY, QualityPolicy
from tillsift.session import build_session
from tillsift.sources import datasets
from tillsift.sources.csv_batches import export_batches
from tillsift.sources.warehouse import Warehouse
from tillsift.streaming.ingest import load_as_delivered
from tillsift.streaming.monitors import watch_quality, watch_replays
from tillsift.streaming.revenue import track_store_revenue
from tillsift.streaming.silver import upsert_silver

EXIT_GATE_FAILED = 3

# Ad hoc analyses for the `report` command, each with its input tables. These are not part of the scheduled run.
ANALYSES: dict[str, tuple[Callable[..., DataFrame], Sequence[str]]] = {
    "approx_frequent_keys": (sketches.approx_frequent_keys, ["bronze"]),
    "approx_freshness_percentiles": (sketches.approx_freshness_percentiles, ["bronze"]),
    "arrival_completeness": (timeliness.arrival_completeness, ["silver"]),
    "audit_sample": (audit.audit_sample, ["silver"]),
    "clock_faults": (timeliness.clock_faults, ["silver"]),
    "column_profile": (profiling.column_profile, ["bronze"]),
    "daily_quality_trend": (trends.daily_quality_trend, ["silver"]),
    "daily_store_revenue": (
        revenue.daily_store_revenue,
        ["bronze", "silver", "stores"],
    ),
    "delivery_drift": (deliveries.delivery_drift, ["bronze", "incoming"]),
    "fault_hotspots": (audit.fault_hotspots, ["bronze"]),
    "freshness_control_limits": (timeliness.freshness_control_limits, ["silver"]),
    "freshness_percentiles": (timeliness.freshness_percentiles, ["silver"]),
    "hourly_volume_anomalies": (deliveries.hourly_volume_anomalies, ["bronze"]),
    "invalid_record_audit": (audit.invalid_record_audit, ["silver"]),
    "orphan_references": (audit.orphan_references, ["silver", "stores", "products"]),
    "out_of_order_by_store": (timeliness.out_of_order_by_store, ["silver"]),
    "price_outliers": (prices.price_outliers, ["silver"]),
    "product_movement": (revenue.product_movement, ["bronze"]),
    "reconcile_row_fates": (replays.reconcile_row_fates, ["bronze"]),
    "rekeyed_replay_clusters": (lookalikes.rekeyed_replay_clusters, ["bronze"]),
    "repeated_batches": (replays.repeated_batches, ["bronze"]),
    "replay_batch_flows": (replays.replay_batch_flows, ["bronze"]),
    "replay_conflicts": (replays.replay_conflicts, ["bronze"]),
    "replay_induced_lateness": (replays.replay_induced_lateness, ["bronze"]),
    "revenue_bridge": (revenue.revenue_bridge, ["bronze"]),
    "revenue_restatement": (revenue.revenue_restatement, ["bronze"]),
    "revenue_rollup": (revenue.revenue_rollup, ["silver", "stores", "products"]),
    "silver_change_feed": (changes.silver_change_feed, ["bronze", "incoming"]),
    "silver_stale_dates": (changes.stale_dates, ["bronze", "silver"]),
    "sla_breach_streaks": (trends.sla_breach_streaks, ["silver"]),
    "store_delivery_gaps": (deliveries.store_delivery_gaps, ["bronze", "stores"]),
    "store_quality_segments": (segments.store_quality_segments, ["bronze", "stores"]),
    "store_volume_forecast": (volume.backtest_volumes, ["bronze", "stores"]),
    "suspected_double_scans": (lookalikes.suspected_double_scans, ["silver"]),
    "top_products_by_store": (revenue.top_products_by_store, ["silver", "products"]),
    "transaction_anomaly_scores": (
        anomalies.transaction_anomaly_scores,
        ["silver", "products"],
    ),
    "transaction_history": (replays.transaction_history, ["bronze"]),
    "unpriced_revenue_estimate": (prices.unpriced_revenue_estimate, ["silver"]),
    "validation_results": (profiling.validation_results, ["bronze"]),
}

STREAMING_JOBS = {
    "bronze": load_as_delivered,
    "silver": upsert_silver,
    "quality": watch_quality,
    "replays": watch_replays,
    "revenue": track_store_revenue,
}

_TABLE_READERS = {
    "stores": datasets.read_stores,
    "products": datasets.read_products,
    "incoming": datasets.read_incoming,
}


def _run(warehouse: Warehouse, options: argparse.Namespace) -> int:
    result = run_all(warehouse, options.landing, options.merge, options.multiline)
    result.gate.checks.show(truncate=False)
    return 0 if result.gate.passed else EXIT_GATE_FAILED


def _refresh(warehouse: Warehouse, options: argparse.Namespace) -> None:
    (refresh_by_merging if options.merge else refresh)(
        warehouse, options.landing, options.multiline
    )


def _backfill(warehouse: Warehouse, options: argparse.Namespace) -> None:
    dates = backfill_silver(
        warehouse, warehouse.bronze.raw_rows(), options.first, options.last
    )
    print(f"rewrote {len(dates)} dates")


def _withdraw(warehouse: Warehouse, options: argparse.Namespace) -> None:
    print(f"changed {len(withdraw_batches(warehouse, options.batches))} dates")


def _compact(warehouse: Warehouse, options: argparse.Namespace) -> None:
    for layer, dates in compact_tables(warehouse, options.file_bytes).items():
        print(f"rewrote {len(dates)} dates of {layer}")


def _report(warehouse: Warehouse, options: argparse.Namespace) -> None:
    def read_table(table: str) -> DataFrame:
        if table not in _TABLE_READERS:
            return (
                warehouse.bronze.raw_rows()
                if table == "bronze"
                else warehouse.silver.read()
            )
        if not options.data:
            raise SystemExit(
                f"{options.name} needs the {table} table: name its folder with --data"
            )
        return _TABLE_READERS[table](warehouse.spark, options.data)

    analysis, tables = ANALYSES[options.name]
    kwargs = (
        {"policy": warehouse.policy}
        if "policy" in inspect.signature(analysis).parameters
        else {}
    )
    warehouse.save(
        f"reports/{options.name}", analysis(*map(read_table, tables), **kwargs)
    ).show(truncate=40)


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    warehouse.create_views()
    warehouse.spark.sql(options.statement).show(options.rows, truncate=False)


def _export(warehouse: Warehouse, options: argparse.Namespace) -> None:
    export_batches(
        warehouse.bronze.read_period(options.first, options.last), options.folder
    )


def _stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    STREAMING_JOBS[options.job](
        warehouse, options.source, options.every
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillsift", description="Bronze-to-Silver quality for till transactions."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("warehouse", help="the folder that holds the tables")
        subparser.add_argument(
            "--policy",
            type=Path,
            help="a JSON file with rules or limits other than the default",
        )
        subparser.set_defaults(handler=handler)
        return subparser

    run_parser = add_command(
        "run",
        _run,
        f"load, rebuild and report; exits with {EXIT_GATE_FAILED} if the quality gate fails",
    )
    refresh_parser = add_command(
        "refresh",
        _refresh,
        "load new deliveries and bring Silver up to date, without reports",
    )
    for subparser in (run_parser, refresh_parser):
        subparser.add_argument("landing", help="the folder of delivered CSV files")
        subparser.add_argument(
            "--merge",
            action="store_true",
            help="merge into Silver instead of rebuilding it",
        )
        subparser.add_argument(
            "--multiline",
            action="store_true",
            help="let quoted fields hold line breaks",
        )

    withdraw_parser = add_command(
        "withdraw",
        _withdraw,
        "take batches out of Silver and restore the versions that they replaced",
    )
    withdraw_parser.add_argument("batches", nargs="+", help="values of source_batch")
    compact_parser = add_command(
        "compact", _compact, "combine the small files of Bronze and Silver"
    )
    compact_parser.add_argument(
        "--file-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the size that files should have",
    )

    backfill_parser = add_command(
        "backfill", _backfill, "judge a range of event dates again from Bronze"
    )
    export_parser = add_command(
        "export", _export, "write a range of ingestion dates from Bronze as CSV batches"
    )
    for subparser in (backfill_parser, export_parser):
        subparser.add_argument(
            "first", type=date.fromisoformat, help="the first date, as YYYY-MM-DD"
        )
        subparser.add_argument(
            "last", type=date.fromisoformat, help="the last date, included"
        )
    export_parser.add_argument("folder", help="a folder that does not exist yet")

    report_parser = add_command(
        "report", _report, "store one analysis below reports/ and show its first rows"
    )
    report_parser.add_argument(
        "name", choices=ANALYSES, metavar="name", help=", ".join(ANALYSES)
    )
    report_parser.add_argument(
        "--data",
        help="the folder with the stores, products and incoming_transactions tables",
    )

    sql_parser = add_command(
        "sql", _sql, "query the views bronze_transactions and silver_transactions"
    )
    sql_parser.add_argument("statement", help="a query in Spark SQL")
    sql_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    stream_parser = add_command("stream", _stream, "run a streaming job")
    stream_parser.add_argument("job", choices=STREAMING_JOBS)
    stream_parser.add_argument(
        "source",
        help="the landing folder for the bronze job, a Bronze folder for the others",
    )
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes', instead of catching up",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    policy = (
        QualityPolicy.from_json(options.policy.read_text(encoding="utf-8"))
        if options.policy
        else DEFAULT_POLICY
    )
    return (
        options.handler(Warehouse(build_session(), options.warehouse, policy), options)
        or 0
    )
