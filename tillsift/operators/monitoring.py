"""Silver monitoring reports, Bronze-to-Silver reconciliation and the quality gate.

All reports include invalid rows. Tables are compared by unioning and summing their counts rather than by joining.
In those comparisons, Bronze may be pre-aggregated, with `weight` naming its count column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsift.functions.numbers import money, percentage, reaches_percentage
from tillsift.functions.times import date_of, freshness_bucket
from tillsift.operators.silver import judge
from tillsift.operators.versions import dedup_latest
from tillsift.policy import DEFAULT_POLICY, QualityPolicy
from tillsift.schema import KEY


def quality_counts() -> list[Column]:
    """Return the aggregates used in threshold checks: `total_rows`, `late_rows` and `invalid_rows`."""
    return [
        F.expr("count(*) AS total_rows"),
        F.expr("count_if(is_late) AS late_rows"),
        F.expr("count_if(NOT is_valid) AS invalid_rows"),
    ]


def breaches_thresholds(policy: QualityPolicy = DEFAULT_POLICY) -> Column:
    """Return a predicate that is true if `quality_counts` reach the policy's late or invalid rate threshold."""
    breaches_late_limit = reaches_percentage(
        "late_rows", "total_rows", policy.late_pct_limit
    )
    return breaches_late_limit | reaches_percentage(
        "invalid_rows", "total_rows", policy.invalid_pct_limit
    )


def _union_layers(
    bronze: DataFrame, silver: DataFrame, *keys: str, weight: str
) -> DataFrame:
    """Union the Bronze `keys`, with `weight` as `bronze_rows`, and the full Silver rows, flagged by `in_silver`."""
    return bronze.selectExpr(
        *keys, f"{weight} AS bronze_rows", "false AS in_silver"
    ).unionByName(
        silver.withColumns({"bronze_rows": F.lit(0), "in_silver": F.lit(True)}),
        allowMissingColumns=True,
    )


def _flag_rate(silver: DataFrame, flag: str, *keys: str) -> DataFrame:
    counts = silver.groupBy(*keys).agg(
        F.count("*").alias("total_rows"), F.count_if(f"is_{flag}").alias(f"{flag}_rows")
    )
    return counts.withColumn(
        f"{flag}_percentage", percentage(f"{flag}_rows", "total_rows")
    )


def late_rate(silver: DataFrame) -> DataFrame:
    """Return the percentage of transactions that arrived late. An unknown delay does not count as late."""
    return _flag_rate(silver, "late")


def very_late_rate(silver: DataFrame) -> DataFrame:
    """Return the percentage of transactions that arrived significantly late."""
    return _flag_rate(silver, "significantly_late")


def late_rate_by_store(silver: DataFrame) -> DataFrame:
    """Return `late_rate` per store, highest first."""
    return _flag_rate(silver, "late", "store_id").orderBy(
        F.desc("late_percentage"), "store_id"
    )


def invalid_by_reason(silver: DataFrame) -> DataFrame:
    """Count invalid rows by first failed rule, with their percentage of all Silver rows, most common first."""
    # There is one count per rule plus one for valid rows, so the collect_list below is bounded.
    counts = silver.groupBy("invalid_reason").agg(
        F.count("*").alias("invalid_record_count")
    )
    return (
        counts.agg(
            F.collect_list(F.struct("*")).alias("reasons"),
            F.sum("invalid_record_count").alias("total_rows"),
        )
        .selectExpr("inline(reasons)", "total_rows")
        .filter("invalid_reason IS NOT NULL")
        .withColumn(
            "invalid_percentage", percentage("invalid_record_count", "total_rows")
        )
        .drop("total_rows")
        .orderBy(F.desc("invalid_record_count"), "invalid_reason")
    )


def freshness_distribution(silver: DataFrame) -> DataFrame:
    """Count rows per ingestion delay bucket, highest count first. Empty buckets are omitted."""
    return (
        silver.groupBy(freshness_bucket("freshness_minutes").alias("freshness_bucket"))
        .agg(F.count("*").alias("row_count"))
        .orderBy(F.desc("row_count"), "freshness_bucket")
    )


def silver_summary(
    bronze: DataFrame, silver: DataFrame, weight: str = "1"
) -> DataFrame:
    """Return one row with the Bronze and Silver row counts, the number of duplicates removed and both late rates."""
    counts = _union_layers(bronze, silver, weight=weight).selectExpr(
        "coalesce(sum(bronze_rows), 0) AS total_bronze_rows",
        "count_if(in_silver) AS total_silver_rows",
        "count_if(is_late) AS late_rows",
        "count_if(is_significantly_late) AS significantly_late_rows",
    )
    return counts.select(
        "total_bronze_rows",
        "total_silver_rows",
        F.expr("total_bronze_rows - total_silver_rows AS removed_duplicate_rows"),
        "late_rows",
        percentage("late_rows", "total_silver_rows").alias("late_percentage"),
        "significantly_late_rows",
        percentage("significantly_late_rows", "total_silver_rows").alias(
            "significantly_late_percentage"
        ),
    )


def reconcile_totals(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return both layers' row counts and their difference, which includes sales deduplicated on a null or blank id."""
    return silver_summary(bronze, silver).select(
        "total_bronze_rows", "total_silver_rows", "removed_duplicate_rows"
    )


def layer_counts(
    bronze: DataFrame, silver: DataFrame, key: str, weight: str = "1"
) -> DataFrame:
    """Return Bronze, Silver, late and valid row counts and valid revenue per value of `key`, including null."""
    return (
        _union_layers(bronze, silver, key, weight=weight)
        .groupBy(key)
        .agg(
            F.expr("sum(bronze_rows) AS bronze_rows"),
            F.expr("count_if(in_silver) AS silver_rows"),
            F.expr("count_if(is_late) AS late_rows"),
            F.expr("count_if(is_valid) AS valid_rows"),
            money("sum(total_amount) FILTER (WHERE is_valid)").alias("total_revenue"),
        )
    )


def reconcile_batches(
    bronze: DataFrame, silver: DataFrame, weight: str = "1"
) -> DataFrame:
    """Compare Bronze and Silver row counts per batch.

    A removed duplicate is attributed to its own batch, not to that of the retained row. A batch that cannot be traced
    to Silver, because none of its rows were retained or its name is null, shows null instead of a count.
    """
    return (
        layer_counts(bronze, silver, "source_batch", weight)
        .filter("bronze_rows > 0")
        .withColumn(
            "silver_rows",
            F.expr(
                "CASE WHEN source_batch IS NOT NULL THEN nullif(silver_rows, 0) END"
            ),
        )
        .selectExpr(
            "source_batch",
            "bronze_rows",
            "silver_rows",
            "bronze_rows - silver_rows AS removed_rows",
        )
        .orderBy("source_batch")
    )


def date_summary(silver: DataFrame) -> DataFrame:
    """Return total, valid and late row counts and valid revenue per event date, including null."""
    return silver.groupBy(date_of("transaction_time").alias("transaction_date")).agg(
        F.count("*").alias("row_count"),
        F.count_if("is_valid").alias("valid_rows"),
        F.count_if("is_late").alias("late_rows"),
        money("sum(total_amount) FILTER (WHERE is_valid)").alias("total_revenue"),
    )


def quality_gate(
    bronze: DataFrame, silver: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Run four checks on Silver: late rate, invalid rate, duplicate ids and row count against distinct Bronze ids.

    Rates are compared without rounding. An empty Silver table has null rates and fails both rate checks.
    """
    return evaluate_quality_checks(
        bronze.select(KEY).distinct().selectExpr("1 AS bronze_ids"), silver, policy
    )


def evaluate_quality_checks(
    id_counts: DataFrame, silver: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Run the `quality_gate` checks using `id_counts`, whose `bronze_ids` sum to the distinct Bronze id count."""
    counts_by_id = (
        silver.groupBy(KEY)
        .agg(*quality_counts())
        .withColumnRenamed("total_rows", "silver_rows")
    )
    metrics = counts_by_id.unionByName(id_counts, allowMissingColumns=True).selectExpr(
        "try_divide(100 * sum(late_rows), sum(silver_rows)) AS late_rate",
        "try_divide(100 * sum(invalid_rows), sum(silver_rows)) AS invalid_rate",
        "double(count_if(silver_rows > 1)) AS duplicate_ids",
        "double(abs(coalesce(sum(silver_rows), 0) - coalesce(sum(bronze_ids), 0))) AS reconciliation_gap",
    )
    checks = metrics.selectExpr(f"""stack(4,
            'late_rate', late_rate, double({policy.late_pct_limit}), true,
            'invalid_rate', invalid_rate, double({policy.invalid_pct_limit}), true,
            'duplicate_ids', duplicate_ids, double(0), false,
            'reconciliation_gap', reconciliation_gap, double(0), false
        ) AS (check_name, observed, threshold, is_rate)""")
    passed = F.expr(
        "coalesce(if(is_rate, observed < threshold, observed = threshold), false)"
    )
    return checks.withColumn("passed", passed).drop("is_rate")


def batch_verdicts(
    incoming: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Deduplicate and validate each batch independently; `published` is true if it breaches no threshold."""
    return (
        judge(dedup_latest(incoming, "source_batch"), policy)
        .groupBy("source_batch")
        .agg(*quality_counts())
        .withColumn("published", ~breaches_thresholds(policy))
        .withColumnRenamed("total_rows", "checked_rows")
    )
