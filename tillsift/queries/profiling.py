"""Data profiling queries and approximate statistics for the Bronze table."""

from pyspark.sql import DataFrame, SparkSession

from tillsift.operators import profiling, sketches
from tillsift.plans.reports import estimate_distinct_ids, profile_bronze
from tillsift.queries.definitions import (
    VALIDATED_BRONZE,
    RAW_COLUMNS,
    count_where,
    missing,
    pct,
)
from tillsift.sources.datasets import read_bronze
from tillsift.sources.warehouse import Warehouse

_FAULTS = {
    "missing_transaction_id": missing("transaction_id"),
    "missing_product_id": missing("product_id"),
    "invalid_quantity": "(quantity > 0) IS NOT TRUE",
    "invalid_unit_price": "(unit_price > 0) IS NOT TRUE",
    "late_arriving": "is_late",
    "significantly_late": "is_significantly_late",
}


def _rates_sql(*check_names: str) -> str:
    count_exprs = {name: count_where(_FAULTS[name]) for name in check_names}
    columns = ", ".join(
        f"{expr} AS {name}_count, {pct(expr)} AS {name}_pct"
        for name, expr in count_exprs.items()
    )
    return f"SELECT count(*) AS total_rows, {columns} FROM {VALIDATED_BRONZE}"


def missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rates of missing transaction IDs and product IDs."""
    return profiling.missing_fields(read_bronze(spark, data_dir))


MISSING_FIELDS_SQL = _rates_sql("missing_transaction_id", "missing_product_id")


def invalid_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rates of invalid quantities and unit prices."""
    return profiling.invalid_numerics(read_bronze(spark, data_dir))


INVALID_NUMERICS_SQL = _rates_sql("invalid_quantity", "invalid_unit_price")


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of Bronze rows that arrived more than two hours late."""
    return profiling.late_arrivals(read_bronze(spark, data_dir))


LATE_ARRIVALS_SQL = _rates_sql("late_arriving")


def very_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of Bronze rows that arrived more than a day late."""
    return profiling.very_late_arrivals(read_bronze(spark, data_dir))


VERY_LATE_ARRIVALS_SQL = _rates_sql("significantly_late")


def bronze_profile_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate all profiling reports and return the failure rate of each quality check in a single row."""
    return profile_bronze(Warehouse.temporary(spark), read_bronze(spark, data_dir))[
        "bronze_profile"
    ]


BRONZE_PROFILE_RUN_SQL = _rates_sql(*_FAULTS)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate transaction IDs and the batches they appear in."""
    return profiling.duplicate_keys(read_bronze(spark, data_dir))


DUPLICATE_KEYS_SQL = """
FROM (
    SELECT transaction_id, count(*) AS duplicate_count,
        list_aggregate(list_sort(list_distinct(list(source_batch))), 'string_agg', ', ') AS batches_present
    FROM bronze_transactions GROUP BY ALL
) WHERE duplicate_count > 1"""


def batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and rates of duplicate, invalid and late rows per batch."""
    return profiling.batch_quality(read_bronze(spark, data_dir))


_BATCH_FAULTS = {
    "duplicate_rows": count_where("sightings > 1"),
    "invalid_rows": count_where(
        " OR ".join(
            _FAULTS[name]
            for name in ("missing_product_id", "invalid_quantity", "invalid_unit_price")
        )
    ),
    "late_rows": count_where("is_late"),
}
BATCH_QUALITY_SQL = f"""
SELECT source_batch, count(*) AS total_rows,
    {", ".join(f"{expr} AS {name}, {pct(expr)} AS {name}_pct" for name, expr in _BATCH_FAULTS.items())}
FROM (SELECT *, count(transaction_id) OVER (PARTITION BY transaction_id) AS sightings FROM {VALIDATED_BRONZE})
GROUP BY source_batch"""


def validation_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation metrics per batch, plus a grand total row."""
    return profiling.validation_results(read_bronze(spark, data_dir))


VALIDATION_RESULTS_SQL = f"""
SELECT grouping(source_batch) = 1 AS is_total, source_batch, count(*) AS total_rows,
    {count_where("sightings > 1")} AS duplicate_rows,
    {count_where(_FAULTS["invalid_quantity"])} AS invalid_quantity_rows,
    {count_where(_FAULTS["invalid_unit_price"])} AS invalid_unit_price_rows,
    {count_where(_FAULTS["missing_product_id"])} AS missing_product_id_rows,
    {count_where("is_late")} AS late_rows, {count_where("is_significantly_late")} AS significantly_late_rows
FROM (SELECT *, count(transaction_id) OVER (PARTITION BY transaction_id) AS sightings FROM {VALIDATED_BRONZE})
GROUP BY ROLLUP (source_batch) HAVING total_rows > 0"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's null, blank and distinct counts and its most frequent value."""
    return profiling.column_profile(read_bronze(spark, data_dir))


def _column_sql(column: str) -> str:
    string_stats_sql = f"""coalesce(sum(n) FILTER (WHERE v NOTNULL AND {missing("v")}), 0)::BIGINT AS blank_count,
        max(length(v))::INT AS max_length, first(v ORDER BY n DESC, v) FILTER (WHERE v NOTNULL) AS top_value"""
    return f"""
    SELECT '{column}' AS column_name, coalesce(sum(n) FILTER (WHERE v IS NULL), 0)::BIGINT AS null_count,
        count(v) AS distinct_count, coalesce(max(n) FILTER (WHERE v NOTNULL), 0) AS top_count,
        {"NULL, NULL, NULL" if column.endswith("_time") else string_stats_sql}
    FROM (SELECT {column} AS v, count(*) AS n FROM bronze_transactions GROUP BY ALL)"""


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _column_sql(name) for name in RAW_COLUMNS.split(", ")
)


def approx_distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct transaction ID counts by ingestion date from stored sketches."""
    return estimate_distinct_ids(
        Warehouse.temporary(spark), read_bronze(spark, data_dir)
    )


def approx_freshness_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion delay percentiles per ingestion date."""
    return sketches.approx_freshness_percentiles(read_bronze(spark, data_dir))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction, store and product IDs found in more than 0.2% of rows, with approximate counts."""
    return sketches.approx_frequent_keys(read_bronze(spark, data_dir))
