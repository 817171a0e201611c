"""Predict prices as the product's regular price times the store's markup.

Both are medians, so they are robust to misplaced decimal points. They are fitted on shelf prices, one per product,
store and week, so that neither a high-volume store nor a popular promotion dominates. Promotions run weekly, so the
regular price is the median across weeks, with the list price acting as a prior.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsift.common.scratch import checkpoint
from tillsift.common.skew import skew_aware_join
from tillsift.functions.times import week_start
from tillsift.operators.prices import get_list_prices, priced_sales

# Weight of the list price in weeks: it dominates for rarely sold products and is outweighed by a longer history.
_LIST_PRICE_WEEKS = 3

# Stores with fewer shelf prices than this are assumed to have no markup.
_MIN_PRODUCTS_PER_STORE = 3

# Log prices are clamped to this magnitude so that exp() cannot overflow to infinity or underflow to zero.
_MAX_LOG_PRICE = 700


@dataclass(frozen=True)
class PriceModel:
    """Log-scale parameters: regular price per product, markup per store, and fallback price for unknown products."""

    regular_prices: DataFrame
    markups: DataFrame
    log_fallback: float

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add a finite, positive `predicted_price` to `sales`, using only `store_id` and `product_id`."""
        log_price = (
            f"coalesce(log_regular, {self.log_fallback}D) + coalesce(log_markup, 0)"
        )
        price = F.expr(
            f"exp(least(greatest({log_price}, -{_MAX_LOG_PRICE}), {_MAX_LOG_PRICE}))"
        )
        with_product = skew_aware_join(
            sales, self.regular_prices, ["product_id"], "left"
        )
        with_store = skew_aware_join(with_product, self.markups, ["store_id"], "left")
        return with_store.withColumn("predicted_price", price).drop(
            "log_regular", "log_markup"
        )


def _approx_median(expr: str) -> Column:
    return F.expr(f"percentile_approx({expr}, 0.5, 1000)")


def fit_price_model(silver: DataFrame, products: DataFrame) -> PriceModel:
    """Fit a `PriceModel` on the valid rows of `silver` that have a finite price."""
    list_prices = get_list_prices(products).selectExpr(
        "product_id", "ln(list_price) AS log_list"
    )
    shelf_prices = checkpoint(
        priced_sales(silver)
        .groupBy("product_id", "store_id", week_start("transaction_time").alias("week"))
        .agg(F.expr("avg(ln(unit_price)) AS log_price"))
    )
    markups = checkpoint(
        shelf_prices.join(list_prices, "product_id")
        .groupBy("store_id")
        .agg(
            _approx_median("log_price - log_list").alias("log_markup"),
            F.count("*").alias("shelves"),
        )
        .filter(f"shelves >= {_MIN_PRODUCTS_PER_STORE}")
        .drop("shelves")
    )
    list_price_prior = list_prices.selectExpr(
        "product_id", f"explode(array_repeat(log_list, {_LIST_PRICE_WEEKS})) AS vote"
    )
    regular_prices = (
        skew_aware_join(shelf_prices, markups, ["store_id"], "left")
        .groupBy("product_id", "week")
        .agg(_approx_median("log_price - coalesce(log_markup, 0)").alias("vote"))
        .drop("week")
        .unionByName(list_price_prior)
        .groupBy("product_id")
        .agg(F.median("vote").alias("log_regular"))
    )
    return PriceModel(
        regular_prices,
        markups,
        shelf_prices.agg(_approx_median("log_price")).first()[0] or 0.0,
    )
