"""Table maintenance queries: catalog registration, batch rollback and compaction."""

from collections.abc import Collection, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsift.common.scratch import checkpoint
from tillsift.common.skew import bitmap_filtered_join
from tillsift.functions.draws import uniform
from tillsift.functions.numbers import money
from tillsift.plans import upkeep
from tillsift.plans.drills import simulate_failed_rebuild
from tillsift.plans.refresh import ensure_silver
from tillsift.plans.silver import withdraw_batches
from tillsift.queries.definitions import (
    BRONZE_WITH_INCOMING,
    SILVER,
    SILVER_COLUMNS,
    SILVER_WITH_INCOMING,
    validated_rows_sql,
    revenue,
    latest_versions_sql,
)
from tillsift.schema import KEY, NON_AUDIT_COLUMNS
from tillsift.sources.datasets import read_bronze, read_incoming
from tillsift.sources.warehouse import Warehouse
from tillsift.streaming.playback import split_into_micro_batches

BAD_BATCHES = tuple(f"batch_{number}.csv" for number in (307, *range(417, 429)))


def named_tables(
    spark: SparkSession, data_dir: str, namespace: str = "retail"
) -> DataFrame:
    """Summarize the catalog tables after the initial build, an append with a failed rebuild, and a successful rebuild."""

    def snapshot_metrics(stage: str) -> DataFrame:
        bronze_df = spark.table(f"{namespace}.bronze_transactions").selectExpr(
            "'bronze' AS layer",
            "ingestion_date AS partition_date",
            "double(NULL) AS amount",
        )
        silver_df = spark.table(f"{namespace}.silver_transactions").selectExpr(
            "'silver' AS layer",
            "transaction_date AS partition_date",
            "if(is_valid, total_amount, NULL) AS amount",
        )
        grouped = silver_df.union(bronze_df).groupBy(
            F.lit(stage).alias("stage"), "layer", "partition_date"
        )
        return checkpoint(
            grouped.agg(
                F.count("*").alias("row_count"),
                money("sum(amount)").alias("total_revenue"),
            )
        )

    warehouse = Warehouse.temporary(spark)
    warehouse.name_tables(namespace)
    warehouse.bronze.append(read_bronze(spark, data_dir))
    ensure_silver(warehouse)
    built_df = snapshot_metrics("built")
    warehouse.bronze.append(read_incoming(spark, data_dir))
    simulate_failed_rebuild(warehouse)
    appended_df = snapshot_metrics("appended")
    ensure_silver(warehouse)
    return built_df.unionByName(appended_df).unionByName(snapshot_metrics("rebuilt"))


def _stage_sql(stage: str, bronze_relation: str, silver_relation: str) -> str:
    return f"""
    SELECT '{stage}' AS stage, 'silver' AS layer, transaction_time::DATE AS partition_date, count(*) AS row_count,
        {revenue("is_valid")} AS total_revenue FROM {silver_relation} GROUP BY 3
    UNION ALL SELECT '{stage}', 'bronze', ingestion_time::DATE, count(*), NULL FROM {bronze_relation} GROUP BY 3"""


NAMED_TABLES_SQL = f"""{_stage_sql("built", "bronze_transactions", SILVER)}
UNION ALL {_stage_sql("appended", BRONZE_WITH_INCOMING, SILVER)}
UNION ALL {_stage_sql("rebuilt", BRONZE_WITH_INCOMING, SILVER_WITH_INCOMING)}"""


def silver_withdraw_batches(
    spark: SparkSession, data_dir: str, batches: Collection[str] = BAD_BATCHES
) -> DataFrame:
    """Roll back `batches` in the Silver table and return it; `restored` flags rows reverted to an earlier version."""
    warehouse = Warehouse.temporary(spark)
    warehouse.bronze.append(read_bronze(spark, data_dir))
    ensure_silver(warehouse)
    affected_df = warehouse.silver.read().filter(
        F.col("source_batch").isin(list(batches))
    )
    affected_df = checkpoint(affected_df.selectExpr(KEY, "true AS restored"))
    withdraw_batches(warehouse, batches)
    silver_df = warehouse.silver.read().select(*NON_AUDIT_COLUMNS)
    return bitmap_filtered_join(silver_df, affected_df, [KEY], "left").fillna(
        False, ["restored"]
    )


SILVER_WITHDRAW_BATCHES_SQL = f"""
SELECT {SILVER_COLUMNS}, EXISTS (
    FROM {latest_versions_sql("bronze_transactions")} old
    WHERE old.source_batch IN {BAD_BATCHES} AND old.transaction_id IS NOT DISTINCT FROM new.transaction_id
) AS restored
FROM {validated_rows_sql(latest_versions_sql(f"(FROM bronze_transactions WHERE (source_batch IN {BAD_BATCHES}) IS NOT TRUE)"))} new"""


def _lookup_count_by_date(counts: Mapping[date | None, int]) -> Column:
    entries = ", ".join(f"'{day or ''}', {count}" for day, count in counts.items())
    return F.expr(
        f"CAST(map({entries}) AS MAP<STRING, BIGINT>)[coalesce(string(partition_date), '')]"
    )


def compact_tables(
    spark: SparkSession, data_dir: str, num_batches: int = 4
) -> DataFrame:
    """Load and merge the history in micro-batches, compact both layers, and count rows, IDs and files per partition."""
    warehouse = Warehouse.temporary(spark)
    for batch_df in split_into_micro_batches(
        read_bronze(spark, data_dir), uniform(KEY, 0, "pieces"), num_batches
    ):
        warehouse.bronze.append(batch_df)
        ensure_silver(warehouse, merge=True)
    layers = {"bronze": warehouse.bronze, "silver": warehouse.silver}
    file_counts_before = {layer: table.file_counts() for layer, table in layers.items()}
    upkeep.compact_tables(warehouse)
    summary_dfs = (
        table.read()
        .groupBy(
            F.lit(layer).alias("layer"),
            F.col(table.date_column).alias("partition_date"),
        )
        .agg(
            F.count("*").alias("row_count"), F.count_distinct(KEY).alias("distinct_ids")
        )
        .withColumns(
            {
                "files_before": _lookup_count_by_date(file_counts_before[layer]),
                "files_after": _lookup_count_by_date(table.file_counts()),
            }
        )
        for layer, table in layers.items()
    )
    return reduce(DataFrame.unionByName, summary_dfs)
