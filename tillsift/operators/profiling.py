"""Data quality profiling of raw Bronze rows, before cleaning or deduplication."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillsift.common.skew import skew_aware_join
from tillsift.functions.numbers import (
    as_price,
    as_quantity,
    is_null_or_non_positive,
    percentage,
)
from tillsift.functions.text import is_missing, is_missing_sql
from tillsift.operators.silver import judge
from tillsift.operators.versions import count_copies
from tillsift.policy import DEFAULT_POLICY, QualityPolicy
from tillsift.schema import BRONZE_SCHEMA, KEY


def _fault_conditions() -> Mapping[str, Column]:
    """Map each fault name to its predicate on validated rows. A row can match several predicates."""
    return {
        "missing_transaction_id": is_missing(KEY),
        "missing_product_id": is_missing("product_id"),
        "invalid_quantity": is_null_or_non_positive("quantity"),
        "invalid_unit_price": is_null_or_non_positive("unit_price"),
        "late_arriving": F.col("is_late"),
        "significantly_late": F.col("is_significantly_late"),
    }


def count_faults(
    bronze: DataFrame, *by: str, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return `total_rows`, a count per fault and `invalid_rows` (as defined in `batch_quality`), grouped by `by`."""
    conditions = _fault_conditions()
    is_invalid = (
        conditions["missing_product_id"]
        | conditions["invalid_quantity"]
        | conditions["invalid_unit_price"]
    )
    count_exprs = (
        F.count_if(condition).alias(f"{name}_count")
        for name, condition in conditions.items()
    )
    grouped = judge(bronze, policy).groupBy(*by)
    return grouped.agg(
        F.count("*").alias("total_rows"),
        *count_exprs,
        F.count_if(is_invalid).alias("invalid_rows"),
    )


def aggregate_fault_rates(
    fault_counts: DataFrame, *fault_names: str, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate `count_faults` output by `by` into a count and percentage for each named fault (default: all)."""
    agg_exprs = [F.expr("coalesce(sum(total_rows), 0) AS total_rows")]
    for name in fault_names or _fault_conditions():
        count = f"coalesce(sum({name}_count), 0)"
        agg_exprs += [
            F.expr(count).alias(f"{name}_count"),
            percentage(count, "sum(total_rows)").alias(f"{name}_pct"),
        ]
    return fault_counts.groupBy(*by).agg(*agg_exprs)


def fault_rates(
    bronze: DataFrame,
    *fault_names: str,
    by: Sequence[str] = (),
    policy: QualityPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return `total_rows` and a count and percentage per named fault (default: all), optionally grouped by `by`."""
    return aggregate_fault_rates(
        count_faults(bronze, *by, policy=policy), *fault_names, by=by
    )


def missing_fields(bronze: DataFrame) -> DataFrame:
    """Return counts and percentages of missing transaction IDs and missing product IDs."""
    return fault_rates(bronze, "missing_transaction_id", "missing_product_id")


def invalid_numerics(bronze: DataFrame) -> DataFrame:
    """Return counts and percentages of malformed or non-positive quantities and prices."""
    return fault_rates(bronze, "invalid_quantity", "invalid_unit_price")


def late_arrivals(
    bronze: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the count and percentage of late-arriving rows."""
    return fault_rates(bronze, "late_arriving", policy=policy)


def very_late_arrivals(
    bronze: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the count and percentage of significantly late rows."""
    return fault_rates(bronze, "significantly_late", policy=policy)


def find_duplicate_ids(bronze: DataFrame) -> DataFrame:
    """Return the row count (`copies`) per `source_batch` for each duplicate ID, including null.

    Nearly all IDs are unique, so duplicates are identified first and only those are broken down by batch.
    """
    duplicate_ids = count_copies(bronze.select(KEY)).filter("copies > 1").select(KEY)
    return count_copies(
        skew_aware_join(
            bronze.select(KEY, "source_batch"), duplicate_ids, [KEY], "left_semi"
        )
    )


def duplicate_keys(bronze: DataFrame) -> DataFrame:
    """Return duplicate IDs, including null, with their source batches, most frequent first."""
    return summarize_duplicates(find_duplicate_ids(bronze))


def summarize_duplicates(duplicate_counts: DataFrame) -> DataFrame:
    """Build the `duplicate_keys` report from the output of `find_duplicate_ids`."""
    return (
        duplicate_counts.groupBy(KEY)
        .agg(
            F.sum("copies").alias("duplicate_count"),
            F.collect_list("source_batch").alias("batches"),
        )
        .selectExpr(
            KEY,
            "duplicate_count",
            "CASE WHEN size(batches) > 0 THEN array_join(sort_array(batches), ', ') END AS batches_present",
        )
        .orderBy(F.desc("duplicate_count"), KEY)
    )


def _duplicate_count_terms(bronze: DataFrame) -> DataFrame:
    """Emit +1 per row with a non-null ID and -1 per unique ID. Summing by batch counts duplicates without a join."""
    rows_with_id = bronze.filter(f"{KEY} IS NOT NULL")
    id_counts = rows_with_id.groupBy(KEY).agg(
        F.count("*").alias("copies"), F.max("source_batch").alias("source_batch")
    )
    unique_id_offsets = id_counts.filter("copies = 1").selectExpr(
        "source_batch", "-1 AS duplicate_rows"
    )
    return rows_with_id.selectExpr("source_batch", "1 AS duplicate_rows").unionByName(
        unique_id_offsets
    )


def batch_quality(
    bronze: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return counts and percentages of duplicate, invalid and late rows per batch.

    A row is a duplicate if its non-null ID appears more than once anywhere in Bronze, so first occurrences count too.
    Here, invalid means a missing product ID or an invalid quantity or price; transaction IDs and timestamps are not
    checked.
    """
    return score_batches(
        count_faults(bronze, "source_batch", policy=policy),
        _duplicate_count_terms(bronze),
    )


def score_batches(fault_counts: DataFrame, duplicate_counts: DataFrame) -> DataFrame:
    """Build the `batch_quality` report from per-batch `count_faults` output and partial `duplicate_rows` counts."""
    agg_exprs = [F.sum("total_rows").alias("total_rows")]
    for name, column in (
        ("duplicate", "duplicate_rows"),
        ("invalid", "invalid_rows"),
        ("late", "late_arriving_count"),
    ):
        count = f"coalesce(sum({column}), 0)"
        agg_exprs += [
            F.expr(count).alias(f"{name}_rows"),
            percentage(count, "sum(total_rows)").alias(f"{name}_rows_pct"),
        ]
    combined_counts = fault_counts.unionByName(
        duplicate_counts, allowMissingColumns=True
    )
    return (
        combined_counts.groupBy("source_batch").agg(*agg_exprs).orderBy("source_batch")
    )


def validation_results(
    bronze: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return load sign-off metrics per batch, plus a grand total row (`is_total`) if the input is not empty.

    Counts are independent, so a row can contribute to several. Duplicates are counted as in `batch_quality`.
    """
    metric_columns = {
        "total_rows": "total_rows",
        "duplicate_rows": "duplicate_rows",
        "invalid_quantity_rows": "invalid_quantity_count",
        "invalid_unit_price_rows": "invalid_unit_price_count",
        "missing_product_id_rows": "missing_product_id_count",
        "late_rows": "late_arriving_count",
        "significantly_late_rows": "significantly_late_count",
    }
    sum_exprs = (
        F.expr(f"coalesce(sum({column}), 0) AS {name}")
        for name, column in metric_columns.items()
    )
    return (
        count_faults(bronze, "source_batch", policy=policy)
        .unionByName(_duplicate_count_terms(bronze), allowMissingColumns=True)
        .rollup("source_batch")
        .agg((F.grouping("source_batch") == 1).alias("is_total"), *sum_exprs)
        .select("is_total", "source_batch", *metric_columns)
    )


def profile_numeric_formats(bronze: DataFrame) -> DataFrame:
    """Return each distinct raw quantity and price string with its parsed value and row count."""
    return (
        bronze.unpivot([], ["quantity", "unit_price"], "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
        .select(
            "column_name",
            "raw_value",
            F.when(F.expr("column_name = 'quantity'"), as_quantity("raw_value")).alias(
                "as_quantity"
            ),
            F.when(F.expr("column_name = 'unit_price'"), as_price("raw_value")).alias(
                "as_price"
            ),
            "row_count",
        )
    )


def column_profile(bronze: DataFrame) -> DataFrame:
    """Profile each Bronze column: null, blank and exact distinct counts, most frequent value and maximum length.

    All columns share one scan and one shuffle of value counts. Timestamps keep their type to avoid string formatting.
    """
    text_columns = [
        field.name for field in BRONZE_SCHEMA if isinstance(field.dataType, StringType)
    ]
    stack_args = ", ".join(
        f"'{name}', {name}, NULL" if name in text_columns else f"'{name}', NULL, {name}"
        for name in BRONZE_SCHEMA.names
    )
    value_counts = (
        bronze.selectExpr(
            f"stack({len(BRONZE_SCHEMA)}, {stack_args}) AS (column_name, text_value, time_value)"
        )
        .groupBy("column_name", "text_value", "time_value")
        .agg(F.count("*").alias("row_count"))
    )
    all_columns = bronze.sparkSession.range(1).select(
        F.explode(F.lit(BRONZE_SCHEMA.names)).alias("column_name")
    )
    blank_count = F.expr(
        f"sum(if(has_value AND {is_missing_sql('text_value')}, row_count, 0))"
    )
    return (
        value_counts.unionByName(
            all_columns.withColumn("row_count", F.lit(0)), allowMissingColumns=True
        )
        .withColumn(
            "has_value", F.expr("text_value IS NOT NULL OR time_value IS NOT NULL")
        )
        .groupBy("column_name")
        .agg(
            F.expr("sum(if(has_value, 0, row_count)) AS null_count"),
            F.expr("count_if(has_value) AS distinct_count"),
            F.expr("max(if(has_value, row_count, 0)) AS top_count"),
            F.when(F.col("column_name").isin(text_columns), blank_count).alias(
                "blank_count"
            ),
            F.expr("max(length(text_value)) AS max_length"),
            F.expr(
                "min(if(text_value IS NULL, NULL, struct(-row_count, text_value))).text_value AS top_value"
            ),
        )
    )
