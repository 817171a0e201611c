"""Scheduled pipeline: ingest CSV deliveries into Bronze, update Silver, write reports and run the quality gate."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillsift.plans.ingest import load_deliveries, read_load_outcomes
from tillsift.plans.reports import GateVerdict, write_all_reports
from tillsift.plans.silver import (
    read_processed_appends,
    merge_into_silver,
    rebuild_silver,
    record_processed_appends,
)
from tillsift.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """Output of a full run: rejected deliveries, stored reports by name, and the quality gate result."""

    rejected: DataFrame
    reports: dict[str, DataFrame]
    gate: GateVerdict


def ensure_silver(warehouse: Warehouse, merge: bool = False) -> None:
    """Sync Silver with Bronze through a full rebuild or, if `merge` is set, by merging unprocessed appends.

    Nothing is written if Silver is up to date. Missing files or a policy change always trigger a full rebuild.
    """
    warehouse.bronze.create()
    warehouse.silver.recover()
    appends = warehouse.bronze.appends()
    processed_appends = (
        read_processed_appends(warehouse) if warehouse.silver.is_intact() else None
    )
    if processed_appends is not None and appends <= processed_appends:
        return
    if processed_appends is not None and merge:
        merge_into_silver(
            warehouse, warehouse.bronze.rows_of(appends - processed_appends), appends
        )
        return
    if merge and warehouse.silver.exists():
        logger.warning(
            "rebuilding Silver: it has lost files, or was not built from this Bronze under this policy"
        )
    rebuild_silver(warehouse, warehouse.bronze.raw_rows())
    record_processed_appends(warehouse, appends)


def refresh(warehouse: Warehouse, landing: str, multiline: bool = False) -> None:
    """Ingest new deliveries from `landing` and rebuild Silver. Safe to interrupt at any point and rerun."""
    load_deliveries(warehouse, landing, multiline=multiline)
    ensure_silver(warehouse)


def refresh_by_merging(
    warehouse: Warehouse, landing: str, multiline: bool = False
) -> None:
    """Like `refresh`, but merge new rows into Silver incrementally, so only the affected date partitions change."""
    load_deliveries(warehouse, landing, multiline=multiline)
    ensure_silver(warehouse, merge=True)


def run_all(
    warehouse: Warehouse, landing: str, merge: bool = False, multiline: bool = False
) -> RunResult:
    """Refresh the tables and write all reports. Rejected files and quality gate failures do not abort the run."""
    (refresh_by_merging if merge else refresh)(warehouse, landing, multiline)
    reports = write_all_reports(warehouse)
    return RunResult(
        read_load_outcomes(warehouse).filter("NOT accepted"),
        reports,
        GateVerdict.of(reports["quality_gate"]),
    )
