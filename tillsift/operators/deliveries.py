"""Ingestion health checks: store delivery gaps, volume anomalies and data drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsift.common.scratch import checkpoint
from tillsift.common.skew import skew_aware_join
from tillsift.functions.times import (
    date_of,
    freshness_bucket,
    hour_start,
    minutes_between,
)
from tillsift.operators.silver import judge
from tillsift.policy import DEFAULT_POLICY, QualityPolicy
from tillsift.schema import BRONZE_COLUMNS

DRIFT_FEATURES = (
    "store_id",
    "product_id",
    "quantity",
    "invalid_reason",
    "freshness_bucket",
)


def store_delivery_gaps(
    bronze: DataFrame, stores: DataFrame, longer_than_minutes: int = 1440
) -> DataFrame:
    """Find delivery gaps for each store in `stores`, with the backlog of sales made in each gap and ingested later.

    Timestamps are bucketed into periods of `longer_than_minutes`. A reportable gap cannot fit inside one period, so
    only the first and last delivery of each period matter. A period overlaps at most two gaps, so the backlog can be
    computed with an equi-join.
    """

    def period_expr(time_col: str) -> str:
        return f"({time_col} - TIMESTAMP_NTZ '0001-01-01') div INTERVAL {longer_than_minutes} MINUTES"

    ingested_df = bronze.select(
        "store_id", "transaction_time", "ingestion_time"
    ).filter("ingestion_time IS NOT NULL")
    gaps = checkpoint(
        ingested_df.groupBy(
            "store_id", F.expr(period_expr("ingestion_time")).alias("period")
        )
        .agg(
            F.min("ingestion_time").alias("gap_end"),
            F.max("ingestion_time").alias("last_delivery"),
        )
        .withColumn(
            "gap_start",
            F.lag("last_delivery").over(
                Window.partitionBy("store_id").orderBy("period")
            ),
        )
        .select(
            "store_id",
            "gap_start",
            "gap_end",
            minutes_between("gap_start", "gap_end").alias("gap_minutes"),
        )
        .filter(f"gap_minutes > {longer_than_minutes}")
        .join(stores, "store_id", "left_semi")
    )
    gap_periods = gaps.withColumn(
        "period",
        F.expr(
            f"explode(sequence({period_expr('gap_start')}, {period_expr('gap_end')}))"
        ),
    )
    sales = ingested_df.filter("transaction_time < ingestion_time").withColumn(
        "period", F.expr(period_expr("transaction_time"))
    )
    backlog = (
        skew_aware_join(sales, gap_periods, ["store_id", "period"])
        .filter(
            "gap_start < transaction_time AND transaction_time < gap_end AND gap_end <= ingestion_time"
        )
        .selectExpr(*gaps.columns, "1 AS backlog_rows")
    )
    return (
        backlog.unionByName(gaps.withColumn("backlog_rows", F.lit(0)))
        .groupBy(*gaps.columns)
        .agg(F.sum("backlog_rows").alias("backlog_rows"))
    )


def hourly_volume_anomalies(bronze: DataFrame, factor: float = 2) -> DataFrame:
    """Compare hourly ingestion counts, including empty hours, with the same hour's median over the previous week.

    An hour is `low` or `high` if it differs from that baseline by more than a factor of `factor`. The first week has
    no baseline and no status.
    """
    hourly_counts = (
        bronze.filter("ingestion_time IS NOT NULL")
        .groupBy(hour_start("ingestion_time").alias("hour_start"))
        .agg(F.count("*").alias("row_count"))
    )
    # Explode days first so that a timestamp that is off by centuries cannot overflow a single array of hours.
    hour_spine = (
        hourly_counts.selectExpr(
            "min(hour_start) AS first_hour", "max(hour_start) AS last_hour"
        )
        .withColumn(
            "day", F.explode(F.sequence(date_of("first_hour"), date_of("last_hour")))
        )
        .withColumn("hour", F.expr("explode(sequence(0, 23))"))
        .withColumn(
            "hour_start",
            F.expr("CAST(day AS TIMESTAMP_NTZ) + make_dt_interval(0, hour)"),
        )
        .filter("hour_start BETWEEN first_hour AND last_hour")
        .selectExpr("hour_start", "0 AS row_count")
    )
    baseline_window = (
        Window.partitionBy(F.hour("hour_start"))
        .orderBy("hour_start")
        .rowsBetween(-7, -1)
    )
    status_expr = f"""CASE WHEN {factor} * row_count < baseline_rows THEN 'low'
                      WHEN row_count > {factor} * baseline_rows THEN 'high'
                      WHEN baseline_rows IS NOT NULL THEN 'normal' END"""
    return (
        hourly_counts.unionByName(hour_spine)
        .groupBy("hour_start")
        .agg(F.sum("row_count").alias("row_count"))
        .withColumn("week", F.collect_list("row_count").over(baseline_window))
        .selectExpr(
            "hour_start",
            "row_count",
            "if(size(week) = 7, get(sort_array(week), 3), NULL) AS baseline_rows",
        )
        .withColumn("status", F.expr(status_expr))
    )


def delivery_drift(
    bronze: DataFrame, incoming: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Measure per-feature drift of `incoming` from the `bronze` history, and count new and absent values.

    `distance` is the total variation distance between the two distributions: 0 if they are identical, 1 if they are
    disjoint, and null if either table is empty.
    """
    combined_df = bronze.selectExpr(*BRONZE_COLUMNS, "false AS is_new").unionByName(
        incoming.selectExpr(*BRONZE_COLUMNS, "true AS is_new")
    )
    value_frequencies = (
        judge(combined_df, policy)
        .withColumn("quantity", F.expr("string(quantity)"))
        .withColumn("freshness_bucket", freshness_bucket("freshness_minutes"))
        .unpivot("is_new", list(DRIFT_FEATURES), "feature", "value")
        .groupBy("feature", "value")
        .agg(
            F.expr("count_if(NOT is_new) AS old_rows"),
            F.expr("count_if(is_new) AS new_rows"),
        )
        .withColumns(
            {
                "old_share": F.try_divide(
                    "old_rows", bronze.selectExpr("count(*)").scalar()
                ),
                "new_share": F.try_divide(
                    "new_rows", incoming.selectExpr("count(*)").scalar()
                ),
            }
        )
    )
    all_features = bronze.sparkSession.range(1).select(
        F.explode(F.lit(list(DRIFT_FEATURES))).alias("feature")
    )
    return (
        value_frequencies.unionByName(all_features, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            F.expr("sum(abs(new_share - old_share)) / 2 AS distance"),
            F.expr("count_if(old_rows = 0) AS new_values"),
            F.expr("count_if(new_rows = 0) AS absent_values"),
        )
    )
