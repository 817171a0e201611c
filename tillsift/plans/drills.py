"""Fault injection and recovery drills that verify fault detection and restart safety at any scale."""

import math
from dataclasses import replace

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.common.files import Folder
from tillsift.functions.numbers import is_null_or_non_positive
from tillsift.functions.text import is_missing
from tillsift.operators.faults import (
    DEFAULT_SEED,
    inject_bad_values,
    inject_lateness,
    inject_replays,
)
from tillsift.plans.ingest import append_load, claim_loads, load_deliveries
from tillsift.plans.refresh import refresh
from tillsift.plans.silver import rebuild_silver
from tillsift.policy import Rule
from tillsift.schema import KEY
from tillsift.sources.csv_batches import export_batches
from tillsift.sources.warehouse import Warehouse

# Maps each fault type to the SQL predicate that identifies the rows it was injected into.
_FAULT_MARKERS = {
    "product": "product_hit",
    "quantity": "quantity_hit",
    "price": "price_hit",
    "late": "hours_late IS NOT NULL",
    "replay": "is_replay",
}


def run_fault_injection(
    warehouse: Warehouse, clean_rows: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject faults into `clean_rows`, run them through CSV, Bronze and Silver, and measure detection.

    `warehouse` must be empty. Returns one row per fault type with the number of ids injected (`planted`), `detected`
    in the stored tables and `missed`, plus the Silver row count. The ground truth is stored separately from the data,
    so injection markers cannot leak into detection.
    """
    corrupted = inject_replays(
        inject_lateness(inject_bad_values(clean_rows, seed=seed), seed=seed), seed=seed
    )
    # Empty strings become null in a CSV round trip, so record empty ids as null.
    fault_labels = corrupted.filter(" OR ".join(_FAULT_MARKERS.values())).selectExpr(
        f"nullif({KEY}, '') AS {KEY}",
        *(f"{marker} AS planted_{fault}" for fault, marker in _FAULT_MARKERS.items()),
    )
    injected_faults = warehouse.save("planted_faults", fault_labels)
    export_batches(corrupted, warehouse.path("export"))
    load_deliveries(warehouse, warehouse.path("export"), multiline=True)
    bronze = warehouse.bronze.raw_rows()
    rebuild_silver(warehouse, bronze)
    return _score_fault_detection(injected_faults, bronze, warehouse.silver.read())


def _score_fault_detection(
    injected_faults: DataFrame, bronze: DataFrame, silver: DataFrame
) -> DataFrame:
    detection_checks = {
        "product": F.bool_or(F.col("in_silver") & is_missing("product_id")),
        "quantity": F.bool_or(F.col("in_silver") & is_null_or_non_positive("quantity")),
        "price": F.bool_or(F.col("in_silver") & is_null_or_non_positive("unit_price")),
        "late": F.bool_or("is_late"),
        "replay": F.count_if("in_bronze") > 1,
    }
    flags_by_id = (
        silver.withColumn("in_silver", F.lit(True))
        .unionByName(
            bronze.selectExpr(KEY, "true AS in_bronze"), allowMissingColumns=True
        )
        .unionByName(injected_faults, allowMissingColumns=True)
        .groupBy(KEY)
        .agg(
            F.count_if("in_silver").alias("silver_rows"),
            *(
                F.expr(f"bool_or(planted_{fault}) AS planted_{fault}")
                for fault in _FAULT_MARKERS
            ),
            *(
                check.alias(f"shows_{fault}")
                for fault, check in detection_checks.items()
            ),
        )
    )
    score_structs = ", ".join(
        f"struct('{fault}' AS fault, count_if(planted_{fault}) AS planted,"
        f" count_if(planted_{fault} AND shows_{fault}) AS detected)"
        for fault in _FAULT_MARKERS
    )
    return (
        flags_by_id.selectExpr(
            f"array({score_structs}) AS scores",
            "coalesce(sum(silver_rows), 0) AS silver_rows",
        )
        .selectExpr("inline(scores)", "silver_rows")
        .selectExpr(
            "fault",
            "planted",
            "detected",
            "planted - detected AS missed",
            "silver_rows",
        )
    )


def restart_drill(warehouse: Warehouse, landing: str) -> None:
    """Simulate a worst-case refresh interruption, restart from persisted state only, then refresh once more.

    The interruption occurs when half of the deliveries are in Bronze but not yet recorded as loaded. The final
    warehouse state must match that of a single uninterrupted refresh.
    """
    half_count = max(1, math.ceil(len(Folder(warehouse.spark, landing).names()) / 2))
    loads = claim_loads(warehouse, landing, deliveries_per_load=half_count)
    if loads:
        append_load(warehouse, loads[0])
    for _ in range(2):
        refresh(Warehouse(warehouse.spark, warehouse.root, warehouse.policy), landing)


def simulate_failed_rebuild(warehouse: Warehouse) -> None:
    """Run a rebuild whose first validation rule raises an error during the write. Silver must remain unchanged."""
    failing_rule = Rule("Drill", "CAST(raise_error('stopped by the drill') AS BOOLEAN)")
    policy = replace(warehouse.policy, rules=(failing_rule, *warehouse.policy.rules))
    try:
        rebuild_silver(
            Warehouse(warehouse.spark, warehouse.root, policy),
            warehouse.bronze.raw_rows(),
        )
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
