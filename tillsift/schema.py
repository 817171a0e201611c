"""Schemas of the Bronze and Silver tables, and the column groups that identify a transaction version."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Bronze stores numeric fields as strings so that malformed values still load. Timestamps are UTC and stored as
# TIMESTAMP_NTZ, which keeps every result independent of the session time zone.
BRONZE_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("store_id", StringType()),
        StructField("product_id", StringType()),
        StructField("quantity", StringType()),
        StructField("unit_price", StringType()),
        StructField("transaction_time", TimestampNTZType()),
        StructField("ingestion_time", TimestampNTZType()),
        StructField("source_batch", StringType()),
    ]
)

SILVER_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("store_id", StringType()),
        StructField("product_id", StringType()),
        StructField("quantity", LongType()),
        StructField("unit_price", DoubleType()),
        StructField("transaction_time", TimestampNTZType()),
        StructField("ingestion_time", TimestampNTZType()),
        StructField("source_batch", StringType()),
        StructField("total_amount", DoubleType()),
        StructField("freshness_minutes", LongType()),
        StructField("is_late", BooleanType()),
        StructField("is_significantly_late", BooleanType()),
        StructField("is_valid", BooleanType()),
        StructField("invalid_reason", StringType()),
        StructField("silver_processed_at", TimestampNTZType()),
    ]
)

# Raw numeric strings before casting. The Silver table retains them as tie-breakers between versions.
RAW_NUMERIC_SCHEMA = StructType(
    [
        StructField("raw_quantity", StringType()),
        StructField("raw_unit_price", StringType()),
    ]
)

KEY = "transaction_id"
AUDIT_TIMESTAMP_COLUMN = "silver_processed_at"
BRONZE_COLUMNS = tuple(BRONZE_SCHEMA.names)
SILVER_COLUMNS = tuple(SILVER_SCHEMA.names)
NON_AUDIT_COLUMNS = tuple(
    name for name in SILVER_COLUMNS if name != AUDIT_TIMESTAMP_COLUMN
)

# Business columns of a transaction, excluding ingestion metadata.
PAYLOAD_COLUMNS = (
    "store_id",
    "product_id",
    "quantity",
    "unit_price",
    "transaction_time",
)

# Transaction versions are ordered by these raw columns, ascending with nulls first; deduplication keeps the last.
VERSION_ORDER = ("ingestion_time", "source_batch", *PAYLOAD_COLUMNS)
