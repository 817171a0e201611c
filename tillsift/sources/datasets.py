"""Readers for the input tables at `<data_dir>/<name>.parquet`. Explicit schemas avoid an inference job per read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillsift.schema import BRONZE_SCHEMA


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table_name}.parquet")


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw Bronze history, with one row per ingested transaction version."""
    return _read(spark, data_dir, "bronze_transactions", BRONZE_SCHEMA)


def read_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw rows that have been delivered but not yet loaded into Bronze."""
    return _read(spark, data_dir, "incoming_transactions", BRONZE_SCHEMA)


def read_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clean sales used as input for fault injection, with one row per transaction."""
    return _read(spark, data_dir, "pos_transactions", BRONZE_SCHEMA)


def read_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered CSV files, with one row per line."""
    return _read(
        spark,
        data_dir,
        "batch_file_lines",
        "file_name string, line_no bigint, line_text string",
    )


def read_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the store master data."""
    return _read(
        spark,
        data_dir,
        "stores",
        "store_id string, store_name string, sales_region string",
    )


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product master data."""
    schema = (
        "product_id string, product_name string, category string, list_price double"
    )
    return _read(spark, data_dir, "products", schema)
