"""Data quality trends per store. Rows are pre-aggregated, so window functions process one row per store and day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsift.functions.numbers import percentage, reaches_percentage
from tillsift.functions.times import date_of
from tillsift.operators.monitoring import quality_counts
from tillsift.policy import DEFAULT_POLICY, QualityPolicy


def _daily_counts(silver: DataFrame) -> DataFrame:
    return (
        silver.filter("ingestion_time IS NOT NULL")
        .groupBy("store_id", date_of("ingestion_time").alias("ingestion_date"))
        .agg(*quality_counts())
    )


def daily_quality_trend(silver: DataFrame) -> DataFrame:
    """Return late and invalid rates per store and ingestion date, both daily and over a rolling 7 calendar days."""
    window_7d = (
        Window.partitionBy("store_id")
        .orderBy(F.unix_date("ingestion_date"))
        .rangeBetween(-6, 0)
    )
    rolling_sums = {
        f"{name}_7d": F.sum(name).over(window_7d)
        for name in ("total_rows", "late_rows", "invalid_rows")
    }
    return (
        _daily_counts(silver)
        .withColumns(rolling_sums)
        .select(
            "store_id",
            "ingestion_date",
            "total_rows",
            percentage("late_rows", "total_rows").alias("late_pct"),
            percentage("invalid_rows", "total_rows").alias("invalid_pct"),
            "total_rows_7d",
            percentage("late_rows_7d", "total_rows_7d").alias("late_pct_7d"),
            percentage("invalid_rows_7d", "total_rows_7d").alias("invalid_pct_7d"),
        )
    )


def sla_breach_streaks(
    silver: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find streaks of consecutive days on which a store breached an SLA threshold. A day with no rows ends a streak."""
    checks = """stack(2, 'late_rate', late_rows, too_late, 'invalid_rate', invalid_rows, too_invalid)
                AS (check_name, bad_rows, breached)"""
    row_number = F.row_number().over(
        Window.partitionBy("store_id", "check_name").orderBy("ingestion_date")
    )
    return (
        _daily_counts(silver)
        .withColumns(
            {
                "too_late": reaches_percentage(
                    "late_rows", "total_rows", policy.late_pct_limit
                ),
                "too_invalid": reaches_percentage(
                    "invalid_rows", "total_rows", policy.invalid_pct_limit
                ),
            }
        )
        .selectExpr("store_id", "ingestion_date", "total_rows", checks)
        .filter("breached")
        # Gaps and islands: date minus row number is constant within a run of consecutive days.
        .withColumn("streak", F.unix_date("ingestion_date") - row_number)
        .groupBy("store_id", "check_name", "streak")
        .agg(
            F.min("ingestion_date").alias("first_date"),
            F.max("ingestion_date").alias("last_date"),
            F.expr("int(count(*)) AS day_count"),
            F.sum("total_rows").alias("total_rows"),
            F.sum("bad_rows").alias("bad_rows"),
        )
        .drop("streak")
    )
