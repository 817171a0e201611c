"""Write the standard reports as tables under `reports/` in the warehouse."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.common.scratch import checkpoint
from tillsift.operators import audit, monitoring, profiling, revenue, sketches
from tillsift.plans.silver import exclude_withdrawn_batches, read_withdrawn_batches
from tillsift.schema import KEY
from tillsift.sources.warehouse import Warehouse


@dataclass(frozen=True)
class GateVerdict:
    """Stored quality gate results and the names of the failed checks."""

    checks: DataFrame
    failed: tuple[str, ...]

    @classmethod
    def of(cls, checks: DataFrame) -> "GateVerdict":
        return cls(
            checks,
            tuple(check.check_name for check in checks.collect() if not check.passed),
        )

    @property
    def passed(self) -> bool:
        return not self.failed


def write_reports(
    warehouse: Warehouse, reports: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write independent reports as concurrent Spark jobs and return the stored tables by name."""
    with ThreadPoolExecutor(len(reports)) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(warehouse.spark)(warehouse.save),
                f"reports/{name}",
                report,
            )
            for name, report in reports.items()
        }
        return {name: future.result() for name, future in futures.items()}


@dataclass(frozen=True)
class _BronzeCounts:
    """Two small aggregates, per-batch counts and duplicate ids, that supply all Bronze data for standard reports."""

    batches: DataFrame
    repeats: DataFrame

    @classmethod
    def of(cls, warehouse: Warehouse, bronze: DataFrame) -> "_BronzeCounts":
        batch_counts = profiling.count_faults(
            bronze, "source_batch", policy=warehouse.policy
        )
        with ThreadPoolExecutor(1) as pool:
            counts_future = pool.submit(
                inheritable_thread_target(warehouse.spark)(checkpoint), batch_counts
            )
            duplicate_ids = checkpoint(profiling.find_duplicate_ids(bronze))
            return cls(counts_future.result(), duplicate_ids)

    def reports(self) -> dict[str, DataFrame]:
        duplicates = self.repeats.filter(f"{KEY} IS NOT NULL").selectExpr(
            "source_batch", "copies AS duplicate_rows"
        )
        return {
            "bronze_profile": profiling.aggregate_fault_rates(self.batches),
            "duplicate_keys": profiling.summarize_duplicates(self.repeats),
            "batch_quality": profiling.score_batches(self.batches, duplicates),
        }

    def id_counts(self) -> DataFrame:
        """Return row counts and negative adjustments for duplicates, which together sum to the distinct id count."""
        adjustments = (
            self.repeats.groupBy(KEY)
            .agg(F.expr("1 - sum(copies) AS bronze_ids"))
            .drop(KEY)
        )
        return self.batches.selectExpr("total_rows AS bronze_ids").unionByName(
            adjustments
        )


def _build_silver_reports(
    bronze: DataFrame, silver: DataFrame, weight: str = "1"
) -> dict[str, DataFrame]:
    return {
        "silver_summary": monitoring.silver_summary(bronze, silver, weight),
        "late_rate_by_store": monitoring.late_rate_by_store(silver),
        "invalid_by_reason": monitoring.invalid_by_reason(silver),
        "reconcile_batches": monitoring.reconcile_batches(bronze, silver, weight),
        "freshness_distribution": monitoring.freshness_distribution(silver),
        "revenue_by_store": revenue.revenue_by_store(silver),
    }


def profile_bronze(warehouse: Warehouse, bronze: DataFrame) -> dict[str, DataFrame]:
    """Write the `bronze_profile` (all fault rates), `duplicate_keys` and `batch_quality` reports."""
    return write_reports(warehouse, _BronzeCounts.of(warehouse, bronze).reports())


def monitor_silver(warehouse: Warehouse, bronze: DataFrame) -> dict[str, DataFrame]:
    """Write `silver_summary` and the five detailed reports for the stored Silver table."""
    return write_reports(
        warehouse, _build_silver_reports(bronze, warehouse.silver.read())
    )


def check_quality(warehouse: Warehouse, bronze: DataFrame) -> GateVerdict:
    """Write the `quality_gate` report for the stored Silver table. Failed checks are reported, not raised."""
    checks = monitoring.quality_gate(bronze, warehouse.silver.read(), warehouse.policy)
    return GateVerdict.of(
        write_reports(warehouse, {"quality_gate": checks})["quality_gate"]
    )


def write_all_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Write the `profile_bronze`, `monitor_silver` and `check_quality` reports concurrently from the stored tables.

    The quality gate excludes withdrawn batches, so their ids are not reported as missing.
    """
    counts = _BronzeCounts.of(warehouse, warehouse.bronze.raw_rows())
    silver = warehouse.silver.read()
    gate = {
        "quality_gate": monitoring.evaluate_quality_checks(
            counts.id_counts(), silver, warehouse.policy
        )
    }
    if read_withdrawn_batches(warehouse):
        active_rows = exclude_withdrawn_batches(warehouse, warehouse.bronze.raw_rows())
        gate = {
            "quality_gate": monitoring.quality_gate(
                active_rows, silver, warehouse.policy
            )
        }
    return write_reports(
        warehouse,
        counts.reports()
        | gate
        | _build_silver_reports(counts.batches, silver, "total_rows"),
    )


def extract_invalid_records(warehouse: Warehouse, silver: DataFrame) -> DataFrame:
    """Write `invalid_records`, partitioned by reason so that each partition can be routed to the owner of the issue."""
    invalid_records = audit.invalid_record_audit(silver, warehouse.policy).hint(
        "rebalance", "invalid_reason"
    )
    return warehouse.save("reports/invalid_records", invalid_records, "invalid_reason")


def estimate_distinct_ids(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Write `id_sketches`, one per ingestion date, and estimate distinct id counts from the stored sketches only."""
    daily_sketches = warehouse.save(
        "reports/id_sketches", sketches.build_daily_id_sketches(bronze)
    )
    return sketches.estimate_distinct_ids_from_sketches(daily_sketches)
