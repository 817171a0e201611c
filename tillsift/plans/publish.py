"""Publish batches to Silver only if they meet the quality thresholds."""

from pyspark.sql import DataFrame

from tillsift.common.skew import skew_aware_join
from tillsift.operators.monitoring import batch_verdicts
from tillsift.plans.silver import merge_into_silver
from tillsift.sources.warehouse import Warehouse

BATCH_VERDICTS = "batch_verdicts"
QUARANTINED_ROWS = "quarantine/held_batches"


def publish_passing_batches(
    warehouse: Warehouse, incoming: DataFrame, run_id: str
) -> DataFrame:
    """Validate each batch in `incoming`, merge passing batches in full, and quarantine the raw rows of the rest.

    Verdicts and quarantined rows are partitioned by `run_id`, so a rerun overwrites only its own output.
    If the warehouse has a Bronze table, passing rows are also appended to it so that a rebuild preserves them.
    Returns the stored verdicts.
    """
    verdicts = warehouse.save(
        f"{BATCH_VERDICTS}/run_id={run_id}", batch_verdicts(incoming, warehouse.policy)
    )
    flagged_rows = skew_aware_join(
        incoming, verdicts.select("source_batch", "published"), ["source_batch"]
    )
    warehouse.save(
        f"{QUARANTINED_ROWS}/run_id={run_id}",
        flagged_rows.filter("NOT published").drop("published"),
    )
    passing_rows = flagged_rows.filter("published").drop("published")
    if warehouse.bronze.exists():
        warehouse.bronze.append(passing_rows, load_id=f"publish-{run_id}")
    merge_into_silver(
        warehouse, passing_rows, warehouse.bronze.appends(f"publish-{run_id}")
    )
    return verdicts
