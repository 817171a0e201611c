"""Outlier detection for valid prices and imputation for invalid ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.common.scratch import checkpoint
from tillsift.common.skew import (
    Groups,
    group_sum,
    skew_aware_join,
    max_before,
    running_sum,
)
from tillsift.functions.numbers import is_finite
from tillsift.operators.versions import count_copies
from tillsift.policy import PRICE_FORMAT_RULE, PRICE_VALUE_RULE
from tillsift.schema import KEY


def priced_sales(silver: DataFrame) -> DataFrame:
    """Return the valid rows with a finite price."""
    return silver.filter("is_valid").filter(is_finite("unit_price"))


def get_list_prices(products: DataFrame) -> DataFrame:
    """Return each product's `list_price`, keeping only positive, finite prices."""
    return (
        products.select("product_id", "list_price")
        .filter("list_price > 0")
        .filter(is_finite("list_price"))
    )


def compute_median_prices(sales: DataFrame) -> DataFrame:
    """Compute the exact `median_price` and the `sale_count` of each product.

    The median is derived from cumulative counts of distinct prices, so no single task collects a product's sales.
    """
    price_counts = checkpoint(count_copies(sales.select("product_id", "unit_price")))
    frequency = F.col("copies")
    return (
        Groups.of(price_counts, "product_id")
        .with_scans(
            ["unit_price"],
            reached=running_sum(frequency),
            sale_count=group_sum(frequency),
        )
        .groupBy("product_id", "sale_count")
        .agg(
            F.expr(
                "min(unit_price) FILTER (WHERE 2 * reached >= sale_count) AS lower_middle"
            ),
            F.expr(
                "min(unit_price) FILTER (WHERE 2 * reached > sale_count) AS upper_middle"
            ),
        )
        .selectExpr(
            "product_id",
            "sale_count",
            "if(lower_middle = upper_middle, lower_middle, lower_middle / 2 + upper_middle / 2) AS median_price",
        )
    )


def price_outliers(
    silver: DataFrame, factor: float = 5, min_sales: int = 5
) -> DataFrame:
    """Find sales priced more than `factor` times above or below their product's median, such as decimal point errors.

    Products with fewer than `min_sales` sales have no reliable baseline and are skipped. The ratio is compared at six
    decimal places so that floating-point error never flags a price of exactly `factor` times the median.
    """
    sales = priced_sales(silver).select(KEY, "store_id", "product_id", "unit_price")
    medians = (
        compute_median_prices(sales)
        .filter(f"sale_count >= {min_sales}")
        .drop("sale_count")
    )
    return (
        skew_aware_join(sales, medians, ["product_id"])
        .withColumn("price_ratio", F.expr("unit_price / median_price"))
        .filter(~F.round("price_ratio", 6).between(1 / factor, factor))
    )


def unpriced_revenue_estimate(silver: DataFrame) -> DataFrame:
    """Estimate revenue for sales rejected by a price rule, using the product's last valid price as of the sale time.

    This is an as-of join implemented as a forward fill over each product's valid and unpriced sales, which avoids
    generating row pairs. On timestamp ties, valid sales sort first and the one with the greatest id supplies the price.
    """
    is_unpriced = F.col("invalid_reason").isin(
        PRICE_FORMAT_RULE.label, PRICE_VALUE_RULE.label
    )
    sales = silver.filter(
        is_unpriced | (F.col("is_valid") & is_finite("unit_price"))
    ).selectExpr(
        KEY,
        "product_id",
        "quantity",
        "unit_price",
        "transaction_time",
        "NOT is_valid AS is_unpriced",
    )
    price_source = F.expr(
        f"if(is_unpriced, NULL, struct(transaction_time, {KEY}, unit_price))"
    )
    return (
        Groups.of(sales, "product_id")
        .with_scans(
            ["transaction_time", "is_unpriced", KEY], donor=max_before(price_source)
        )
        .filter("is_unpriced")
        .selectExpr(
            KEY,
            "product_id",
            "quantity",
            f"donor.{KEY} AS donor_id",
            "donor.unit_price AS estimated_price",
            "quantity * donor.unit_price AS estimated_amount",
        )
    )
