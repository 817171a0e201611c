"""Audit extracts for fixing data quality issues upstream."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tillsift.operators import audit
from tillsift.plans.reports import extract_invalid_records
from tillsift.queries.definitions import (
    VALIDATED_BRONZE,
    SILVER,
    WHITESPACE_PATTERN,
    count_where,
    missing,
    revenue_or_zero,
)
from tillsift.queries.silver import read_silver
from tillsift.sources.datasets import read_bronze, read_products, read_stores
from tillsift.sources.warehouse import Warehouse


def invalid_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the invalid transactions with all their failed rules, partitioned by reason."""
    return extract_invalid_records(
        Warehouse.temporary(spark), read_silver(spark, data_dir)
    )


INVALID_RECORD_AUDIT_SQL = f"""
SELECT transaction_id, store_id, product_id, source_batch, raw_quantity, raw_unit_price, invalid_reason,
    concat_ws('; ',
        if({missing("transaction_id")}, 'Missing transaction_id', NULL),
        if({missing("product_id")}, 'Missing product_id', NULL),
        'Invalid quantity ' || if(quantity IS NULL, 'format', if(quantity <= 0, 'value', NULL)),
        'Invalid unit_price ' || if(unit_price IS NULL, 'format', if(unit_price <= 0, 'value', NULL)),
        if(transaction_time IS NULL, 'Missing transaction_time', NULL)
    ) AS failed_rules,
    len(string_split(failed_rules, '; '))::INT AS failed_count
FROM {SILVER} WHERE NOT is_valid"""


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted stratified sample of 25 valid rows and 25 rows per invalid reason."""
    return audit.audit_sample(read_silver(spark, data_dir))


AUDIT_SAMPLE_SQL = f"""
SELECT *, stratum_rows / count(*) OVER (PARTITION BY stratum) AS weight
FROM (
    SELECT coalesce(invalid_reason, 'Valid') AS stratum,
        row_number() OVER (PARTITION BY stratum ORDER BY sha256('42:' || transaction_id) NULLS FIRST)::INT AS draw_no,
        transaction_id, store_id, source_batch, count(*) OVER (PARTITION BY stratum) AS stratum_rows
    FROM {SILVER}
) WHERE draw_no <= 25"""


def fault_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores, products, batches and their pairwise combinations with at least twice the overall invalid rate."""
    return audit.fault_hotspots(read_bronze(spark, data_dir))


_SLICE_COLUMNS = {"store": "store_id", "product": "product_id", "batch": "source_batch"}


def _slices_sql(dimensions: tuple[str, ...]) -> str:
    select_list = ", ".join(
        f"{column if name in dimensions else 'NULL'} AS {column}"
        for name, column in _SLICE_COLUMNS.items()
    )
    return f"""
    SELECT '{"+".join(dimensions)}' AS sliced_by, {select_list}, count(*) AS total_rows,
        {count_where("NOT is_valid")} AS invalid_rows
    FROM judged GROUP BY ALL"""


FAULT_HOTSPOTS_SQL = f"""
WITH judged AS {VALIDATED_BRONZE}
SELECT *, invalid_rows * (SELECT count(*) FROM judged)
    / (total_rows * (SELECT count(*) FROM judged WHERE NOT is_valid)) AS lift
FROM ({" UNION ALL ".join(_slices_sql(dimensions) for size in (1, 2) for dimensions in combinations(_SLICE_COLUMNS, size))})
WHERE invalid_rows >= 5 AND lift >= 2"""


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store and product ids that appear only in Silver or only in the dimension tables."""
    stores = read_stores(spark, data_dir)
    products = read_products(spark, data_dir)
    return audit.orphan_references(read_silver(spark, data_dir), stores, products)


def _orphans_sql(dimension: str) -> str:
    key = f"{dimension}_id"
    dimension_keys = f"(SELECT {key} FROM {dimension}s)"
    normalized_key = f"""translate(regexp_replace({key}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g'),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"""
    return f"""
    SELECT '{dimension}' AS dimension, {key} AS key_value,
        if({normalized_key} IN {dimension_keys}, 'misspelled', 'unknown') AS status,
        count(*) AS row_count, {revenue_or_zero("is_valid")} AS valid_revenue
    FROM silver WHERE NOT {missing(key)} AND {key} NOT IN {dimension_keys} GROUP BY {key}
    UNION ALL
    SELECT '{dimension}', {key}, 'unused', 0, 0
    FROM {dimension_keys} ANTI JOIN (FROM silver WHERE NOT {missing(key)}) USING ({key})"""


ORPHAN_REFERENCES_SQL = f"WITH silver AS {SILVER} {_orphans_sql('store')} UNION ALL {_orphans_sql('product')}"
