"""Bronze-to-Silver transformations: cast, enrich and validate. Invalid rows are flagged rather than dropped."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsift.functions.numbers import as_price, as_quantity
from tillsift.functions.text import string_literal
from tillsift.functions.times import minutes_between, timestamp_literal
from tillsift.operators.versions import (
    LATEST_VERSION,
    dedup_latest,
    unpack_version,
    version,
)
from tillsift.policy import DEFAULT_POLICY, QualityPolicy
from tillsift.schema import (
    AUDIT_TIMESTAMP_COLUMN,
    BRONZE_COLUMNS,
    KEY,
    RAW_NUMERIC_SCHEMA,
    SILVER_COLUMNS,
    NON_AUDIT_COLUMNS,
)


def _cast_numeric_columns(quantity_col: str, unit_price_col: str) -> dict[str, Column]:
    return {
        "quantity": as_quantity(quantity_col),
        "unit_price": as_price(unit_price_col),
        "raw_quantity": F.expr(quantity_col),
        "raw_unit_price": F.expr(unit_price_col),
    }


def safe_cast(bronze: DataFrame) -> DataFrame:
    """Cast `quantity` and `unit_price` to numeric types, returning null for malformed values.

    The original strings are preserved in `raw_quantity` and `raw_unit_price`.
    """
    return bronze.withColumns(_cast_numeric_columns("quantity", "unit_price"))


def restore_bronze_rows(typed: DataFrame) -> DataFrame:
    """Reconstruct the original Bronze rows from typed rows. This is the inverse of `safe_cast`."""
    return typed.selectExpr(
        *(
            (
                f"raw_{name} AS {name}"
                if f"raw_{name}" in RAW_NUMERIC_SCHEMA.names
                else name
            )
            for name in BRONZE_COLUMNS
        )
    )


def line_amount(typed: DataFrame) -> DataFrame:
    """Add `total_amount` as quantity times unit price, or null unless both are positive.

    Spark treats NaN as greater than zero, so it is excluded explicitly; one NaN would make a store's revenue NaN.
    """
    amount = "CASE WHEN quantity > 0 AND nanvl(unit_price, 0) > 0 THEN quantity * unit_price END"
    return typed.withColumn("total_amount", F.expr(amount))


def freshness(rows: DataFrame) -> DataFrame:
    """Add `freshness_minutes`, the ingestion delay in whole minutes, or null if either timestamp is null."""
    return rows.withColumn(
        "freshness_minutes", minutes_between("transaction_time", "ingestion_time")
    )


def late_flags(rows: DataFrame, policy: QualityPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add `is_late` and `is_significantly_late`, true when `freshness_minutes` strictly exceeds each threshold."""
    return rows.withColumns(
        {
            "is_late": F.expr(f"freshness_minutes > {policy.late_minutes}"),
            "is_significantly_late": F.expr(
                f"freshness_minutes > {policy.very_late_minutes}"
            ),
        }
    )


def invalid_reason(
    typed: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add `invalid_reason`, the label of the first rule that the row fails, or null."""
    when_clauses = " ".join(
        f"WHEN {rule.fails_when} THEN {string_literal(rule.label)}"
        for rule in policy.rules
    )
    return typed.withColumn("invalid_reason", F.expr(f"CASE {when_clauses} END"))


def validity_flag(labelled: DataFrame) -> DataFrame:
    """Add `is_valid`, true if the row has no `invalid_reason`."""
    return labelled.withColumn("is_valid", F.expr("invalid_reason IS NULL"))


def failed_rules(policy: QualityPolicy = DEFAULT_POLICY) -> Column:
    """Return an array column with the labels of all rules that a typed row fails, in order of precedence."""
    labels = ", ".join(
        f"CASE WHEN {rule.fails_when} THEN {string_literal(rule.label)} END"
        for rule in policy.rules
    )
    return F.expr(f"array_compact(array({labels}))")


def add_audit_timestamp(rows: DataFrame, at: datetime | None = None) -> DataFrame:
    """Add `silver_processed_at`, set to `at` or the current UTC time. The value is constant across rows and retries."""
    return rows.withColumn(
        AUDIT_TIMESTAMP_COLUMN, timestamp_literal(at or datetime.now(UTC))
    )


def _enrich_and_validate(typed: DataFrame, policy: QualityPolicy) -> DataFrame:
    return (
        typed.transform(line_amount)
        .transform(freshness)
        .transform(late_flags, policy)
        .transform(invalid_reason, policy)
        .transform(validity_flag)
    )


def judge(bronze: DataFrame, policy: QualityPolicy = DEFAULT_POLICY) -> DataFrame:
    """Cast, enrich and validate every raw row, without deduplicating. Other columns pass through."""
    return _enrich_and_validate(safe_cast(bronze), policy)


def get_latest_validated_rows(
    bronze: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the latest row per ID with validation results and raw numeric strings, but no audit timestamp.

    Uses one shuffle. Casting happens in the aggregation so that Spark cannot inline the parsing expressions into every
    downstream filter.
    """
    typed = dedup_latest(
        bronze,
        **_cast_numeric_columns(
            f"{LATEST_VERSION}.quantity", f"{LATEST_VERSION}.unit_price"
        ),
    )
    return _enrich_and_validate(typed, policy)


def build_silver(
    bronze: DataFrame,
    policy: QualityPolicy = DEFAULT_POLICY,
    at: datetime | None = None,
) -> DataFrame:
    """Build the Silver table from `bronze`, with the columns of `SILVER_SCHEMA`."""
    return add_audit_timestamp(get_latest_validated_rows(bronze, policy), at).select(
        *SILVER_COLUMNS
    )


def build_silver_as_of(
    bronze: DataFrame, cutoff: datetime, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build a point-in-time Silver snapshot as of `cutoff`. `superseded_later` flags IDs ingested again after it.

    Rows with a null ingestion time cannot be compared with the cutoff and are excluded.
    """
    is_ingested = F.col("ingestion_time") <= timestamp_literal(cutoff)
    latest = (
        bronze.filter("ingestion_time IS NOT NULL")
        .groupBy(KEY)
        .agg(
            F.max(F.when(is_ingested, version())).alias("winner"),
            F.bool_or(~is_ingested).alias("superseded_later"),
        )
        .filter("winner IS NOT NULL")
    )
    return judge(unpack_version(latest, "winner", "superseded_later"), policy).select(
        *NON_AUDIT_COLUMNS, "superseded_later"
    )
