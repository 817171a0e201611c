"""Inject faults into clean point-of-sale data."""

from pyspark.sql import DataFrame, SparkSession

from tillsift.operators import faults
from tillsift.plans import drills
from tillsift.sources.datasets import read_clean_sales
from tillsift.sources.warehouse import Warehouse


def inject_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales rows with some product ids removed and some numeric values corrupted."""
    return faults.inject_bad_values(read_clean_sales(spark, data_dir))


def inject_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales rows with some transactions in later batches turned into late or very late arrivals."""
    return faults.inject_lateness(read_clean_sales(spark, data_dir))


def inject_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales rows with some rows from the first batch duplicated in later batches."""
    return faults.inject_replays(read_clean_sales(spark, data_dir))


def fault_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject all fault types, run the rows through CSV, Bronze and Silver, and count the detected faults."""
    return drills.run_fault_injection(
        Warehouse.temporary(spark), read_clean_sales(spark, data_dir)
    )
