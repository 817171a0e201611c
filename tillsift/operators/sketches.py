"""Low-cost approximate statistics on Bronze. Only bounded-size sketches are shuffled, never raw rows."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsift.functions.times import date_of
from tillsift.operators.silver import freshness
from tillsift.schema import KEY

KEY_COLUMNS = (KEY, "store_id", "product_id")

# Sketches are first merged into this many groups, so that no task receives one from every input partition.
_MERGE_GROUPS = 256


def build_daily_id_sketches(bronze: DataFrame, precision: int = 14) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of the non-null IDs for each ingestion date.

    A sketch has `2 ** precision` registers: 8 KB by default, for a standard error below 1%. IDs are hashed first
    because the sketch would otherwise ignore empty strings.
    """
    return (
        bronze.filter("ingestion_time IS NOT NULL")
        .groupBy(date_of("ingestion_time").alias("ingestion_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.expr(
                f"hll_sketch_agg(if({KEY} IS NULL, NULL, xxhash64({KEY})), {precision}) AS id_sketch"
            ),
        )
    )


def estimate_distinct_ids_from_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct ID counts from one sketch per date."""
    cumulative_window = Window.orderBy("ingestion_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return daily_sketches.select(
        "ingestion_date",
        "row_count",
        F.hll_sketch_estimate("id_sketch").alias("distinct_ids"),
        F.hll_sketch_estimate(
            F.hll_union_agg("id_sketch").over(cumulative_window)
        ).alias("distinct_ids_to_date"),
    )


def approx_freshness_percentiles(
    bronze: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the p50, p90 and p99 delay per ingestion date, with a relative rank error of at most `rank_error`."""
    percentiles_sql = f"percentile_approx(freshness_minutes, array(0.5, 0.9, 0.99), {math.ceil(1 / rank_error)})"
    return (
        freshness(bronze.dropna(subset=["transaction_time", "ingestion_time"]))
        .groupBy(date_of("ingestion_time").alias("ingestion_date"))
        .agg(F.count("*").alias("row_count"), F.expr(percentiles_sql).alias("delays"))
        .selectExpr(
            "ingestion_date",
            "row_count",
            "delays[0] AS p50",
            "delays[1] AS p90",
            "delays[2] AS p99",
        )
    )


def approx_frequent_keys(bronze: DataFrame, share: float = 0.002) -> DataFrame:
    """Find the heavy hitters in each ID column, including null, using one frequent-items sketch per column.

    Values in more than `share` of the rows are always returned, and values in less than `share / 2` never are.
    A sketch tracking `m` items has an error below `3 / m` of the row count, so it is sized for an error of `share / 4`
    and the threshold is set midway between the two bounds.
    """
    max_items = math.ceil(12 / share)
    threshold = 0.75 * share
    partial_sketches = bronze.groupBy(
        (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
    ).agg(
        F.count("*").alias("row_count"),
        *(
            F.expr(f"approx_top_k_accumulate({name}, {max_items}) AS {name}")
            for name in KEY_COLUMNS
        ),
    )
    top_k_sql = f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / share)})) AS (key_value, estimated_rows)"
    return (
        partial_sketches.unpivot(
            "row_count", list(KEY_COLUMNS), "column_name", "sketch"
        )
        .groupBy("column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.expr(f"approx_top_k_combine(sketch, {max_items}) AS sketch"),
        )
        .selectExpr("row_count", "column_name", top_k_sql)
        .filter(f"estimated_rows >= {threshold} * row_count")
        .drop("row_count")
    )
