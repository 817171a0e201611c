"""Model queries. Predictions are returned alongside actual values on held-out data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsift.functions.numbers import is_finite
from tillsift.functions.text import is_missing
from tillsift.models import anomalies, segments
from tillsift.models.lateness import predict_lateness
from tillsift.models.prices import fit_price_model
from tillsift.models.volume import backtest_volumes
from tillsift.operators.changes import resolve_versions
from tillsift.operators.silver import judge
from tillsift.operators.versions import unpack_version
from tillsift.queries.silver import checkpointed_silver, read_silver
from tillsift.schema import KEY, PAYLOAD_COLUMNS
from tillsift.sources.datasets import (
    read_bronze,
    read_incoming,
    read_products,
    read_stores,
)


def late_arrival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual lateness for transactions whose ID ends in 0, 1 or 2, training on the rest."""
    silver_df = checkpointed_silver(
        spark, data_dir, KEY, "store_id", "transaction_time", "is_late"
    )
    labeled_df = silver_df.filter("is_late IS NOT NULL").filter(~is_missing(KEY))
    is_held_out = F.col(KEY).rlike(r"[012]\z")
    predictions_df = predict_lateness(
        labeled_df.filter(~is_held_out), labeled_df.filter(is_held_out)
    )
    return predictions_df.select(KEY, "is_late", "late_probability")


def unit_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on historical data and predict each new transaction's unit price, including the actual price if valid."""
    model = fit_price_model(
        read_silver(spark, data_dir), read_products(spark, data_dir)
    )
    inserts_df = resolve_versions(
        read_bronze(spark, data_dir), read_incoming(spark, data_dir)
    ).filter("old IS NULL")
    sales_df = judge(unpack_version(inserts_df, "new")).filter(
        ~is_missing(KEY) & ~is_missing("product_id")
    )
    valid_price = F.when(
        is_finite("unit_price") & (F.col("unit_price") > 0), F.col("unit_price")
    )
    return model.predict(sales_df).select(
        KEY, "product_id", valid_price.alias("unit_price"), "predicted_price"
    )


def store_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual row counts over the last seven ingestion dates for each store in `stores`."""
    return backtest_volumes(read_bronze(spark, data_dir), read_stores(spark, data_dir))


def store_quality_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stores in `stores` into four segments by their rates of late, invalid and replayed rows."""
    return segments.store_quality_segments(
        read_bronze(spark, data_dir), read_stores(spark, data_dir)
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score and rank for each valid transaction."""
    silver_df = checkpointed_silver(
        spark, data_dir, KEY, *PAYLOAD_COLUMNS, "freshness_minutes", "is_valid"
    )
    return anomalies.transaction_anomaly_scores(
        silver_df, read_products(spark, data_dir)
    )
