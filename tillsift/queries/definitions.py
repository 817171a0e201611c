"""Shared DuckDB SQL fragments used to build this package's `_SQL` reference queries."""

RAW_COLUMNS = "transaction_id, store_id, product_id, quantity, unit_price, transaction_time, ingestion_time, source_batch"
SILVER_COLUMNS = f"{RAW_COLUMNS}, total_amount, freshness_minutes, is_late, is_significantly_late, is_valid, invalid_reason"
LATEST_FIRST_ORDER = """ingestion_time DESC NULLS LAST, source_batch DESC NULLS LAST, store_id DESC NULLS LAST,
    product_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
    transaction_time DESC NULLS LAST"""
WHITESPACE_PATTERN = r"[\s\x0B\x{85}\p{Z}]"
BRONZE_WITH_INCOMING = "(FROM bronze_transactions UNION ALL FROM incoming_transactions)"


def missing(column: str) -> str:
    return f"({column} IS NULL OR regexp_full_match({column}, '{WHITESPACE_PATTERN}*'))"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def pct(numerator: str, denominator: str = "count(*)") -> str:
    return f"((20000 * {numerator} + {denominator}) // nullif(2 * {denominator}, 0))::DOUBLE / 100"


def revenue(condition: str = "true") -> str:
    return f"round(sum(total_amount) FILTER (WHERE {condition}), 2)"


def revenue_or_zero(condition: str = "true") -> str:
    return f"coalesce({revenue(condition)}, 0)"


def minutes(start: str, end: str) -> str:
    return f"date_sub('minute', {start}, {end})"


def rank_versions_sql(source: str, per: str = "transaction_id") -> str:
    """Return SQL that ranks the versions of each id in `source`. The latest version has `place` 1."""
    return f"(SELECT *, row_number() OVER (PARTITION BY {per} ORDER BY {LATEST_FIRST_ORDER}) AS place FROM {source})"


def latest_versions_sql(source: str, per: str = "transaction_id") -> str:
    return f"(SELECT * EXCLUDE (place) FROM {rank_versions_sql(source, per)} WHERE place = 1)"


def validated_rows_sql(source: str) -> str:
    """Return SQL that casts, enriches and validates the raw rows in `source`."""
    return rf"""(
    SELECT *, invalid_reason IS NULL AS is_valid, freshness_minutes > 120 AS is_late,
        freshness_minutes > 1440 AS is_significantly_late,
        CASE WHEN freshness_minutes IS NULL OR freshness_minutes > 1440 THEN '>24 hrs'
             WHEN freshness_minutes > 120 THEN '121 mins - 24 hrs'
             WHEN freshness_minutes > 30 THEN '31-120 mins' ELSE '0-30 mins' END AS freshness_bucket
    FROM (
        SELECT *, {minutes("transaction_time", "ingestion_time")} AS freshness_minutes,
            if(quantity > 0 AND unit_price > 0 AND NOT isnan(unit_price), quantity * unit_price, NULL) AS total_amount,
            coalesce(
                if({missing("transaction_id")}, 'Missing transaction_id', NULL),
                if({missing("product_id")}, 'Missing product_id', NULL),
                if(quantity IS NULL, 'Invalid quantity format', NULL),
                if(quantity <= 0, 'Invalid quantity value', NULL),
                if(unit_price IS NULL, 'Invalid unit_price format', NULL),
                if(unit_price <= 0, 'Invalid unit_price value', NULL),
                if(transaction_time IS NULL, 'Missing transaction_time', NULL)
            ) AS invalid_reason
        FROM (
            SELECT * REPLACE (
                try_cast(regexp_extract(quantity, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS quantity,
                try_cast(
                    regexp_extract(unit_price, '(?i)^ *([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan)) *$', 1)
                    AS DOUBLE
                ) AS unit_price
            ), quantity AS raw_quantity, unit_price AS raw_unit_price
            FROM {source}
        )
    ))"""


VALIDATED_BRONZE = validated_rows_sql("bronze_transactions")
SILVER = validated_rows_sql(latest_versions_sql("bronze_transactions"))
SILVER_WITH_INCOMING = validated_rows_sql(latest_versions_sql(BRONZE_WITH_INCOMING))
