"""Anomaly scores for valid sales, based jointly on price, quantity, hour and delay.

The score is the sum of rarity and distance. For rarity, the four features are binned and sales are counted per
combination of bins (a cell). A cell's expected frequency assumes independent features and is then adjusted by the
observed count of other sales in that cell. A sale can therefore score high on one rare feature value or on a rare
combination of common values. For distance, each factor of two by which price, quantity or delay deviates from the
median adds one bit, so the more extreme of two equally rare sales ranks first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.common.scratch import checkpoint, materialize_to_parquet
from tillsift.common.skew import skew_aware_join, running_sum, apply_global_scans
from tillsift.functions.numbers import is_finite
from tillsift.operators.prices import get_list_prices
from tillsift.operators.versions import count_copies
from tillsift.schema import KEY

_MIN_PRODUCT_SALES = 5

# Numeric features on a log2 scale. An infinite price maps to a value beyond the log ratio of any two finite doubles.
_LOG2_FEATURES = {
    "price": "if(unit_price = double('Infinity'), 2100, nanvl(log2(unit_price) - log2(usual), NULL))",
    "quantity": "log2(quantity)",
    "delay": "sign(freshness_minutes + 0.5) * log2(2 + abs(freshness_minutes) / 30)",
}

# Bin expression per feature. Log2 bin widths are 0.25 for price (around the reference) and 1 for quantity and delay.
# A null price or delay gets its own bin.
_FEATURE_BINS = {
    "price": "round(4 * octaves.price)",
    "quantity": "octaves.quantity",
    "hour": "hour(transaction_time)",
    "delay": "octaves.delay",
}


def _compute_reference_prices(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's median price, or its list price if it has too few sales for a reliable median."""
    return (
        sales.filter(is_finite("unit_price"))
        .groupBy("product_id")
        .agg(
            F.expr("percentile_approx(unit_price, 0.5, 1000) AS median"),
            F.count("*").alias("sales"),
        )
        .join(get_list_prices(products), "product_id", "left")
        .selectExpr(
            "product_id",
            f"if(sales < {_MIN_PRODUCT_SALES}, coalesce(list_price, median), median) AS usual",
        )
    )


def _compute_rarity(binned: DataFrame, num_sales: int) -> DataFrame:
    """Return the `rarity` in bits and the `rarest_trait` of each non-empty cell."""
    stack_args = ", ".join(f"'{feature}', cell.{feature}" for feature in _FEATURE_BINS)
    cell_counts = checkpoint(count_copies(binned.select("cell")))
    cell_counts = cell_counts.selectExpr(
        "*", f"stack({len(_FEATURE_BINS)}, {stack_args}) AS (trait, bin)"
    )
    marginals = cell_counts.groupBy("trait", "bin").agg(
        (F.sum("copies") / num_sales).alias("share")
    )
    return (
        skew_aware_join(cell_counts, marginals, ["trait", "bin"])
        .groupBy("cell", "copies")
        .agg(
            F.product("share").alias("independent"),
            F.expr("min(struct(share, trait)).trait AS rarest_trait"),
        )
        .selectExpr(
            "cell",
            f"log2(({num_sales} * independent + 1) / (copies * independent)) AS rarity",
            "rarest_trait",
        )
    )


def transaction_anomaly_scores(silver: DataFrame, products: DataFrame) -> DataFrame:
    """Return every valid sale with its `anomaly_score` (surprisal in bits), `anomaly_rank` and `rarest_trait`.

    Rank 1 is the most anomalous, and sales with equal scores share a rank.
    """
    sale_columns = (
        KEY,
        "store_id",
        "product_id",
        "quantity",
        "unit_price",
        "transaction_time",
        "freshness_minutes",
    )
    sales = silver.filter("is_valid").select(*sale_columns)
    binned = materialize_to_parquet(
        skew_aware_join(
            sales, _compute_reference_prices(sales, products), ["product_id"], "left"
        )
        .withColumn("price_ratio", F.expr("nanvl(unit_price / usual, NULL)"))
        .withColumn(
            "octaves",
            F.struct(
                *(
                    F.expr(log2_sql).alias(feature)
                    for feature, log2_sql in _LOG2_FEATURES.items()
                )
            ),
        )
        .withColumn(
            "cell",
            F.struct(
                *(
                    F.expr(f"int({bin_sql})").alias(feature)
                    for feature, bin_sql in _FEATURE_BINS.items()
                )
            ),
        )
    )
    # Rounding limits the number of distinct values that the exact median must hold in memory.
    median_exprs = (
        f"coalesce(median(round(octaves.{feature}, 2)), 0) AS {feature}"
        for feature in _LOG2_FEATURES
    )
    stats = binned.selectExpr("greatest(count(*), 1) AS sales", *median_exprs).first()
    distance = sum(
        F.zeroifnull(F.abs(F.col(f"octaves.{feature}") - stats[feature]))
        for feature in _LOG2_FEATURES
    )
    scored = skew_aware_join(binned, _compute_rarity(binned, stats.sales), ["cell"])
    scored = scored.withColumn("anomaly_score", F.round(F.col("rarity") + distance, 4))

    score_counts = checkpoint(
        count_copies(scored.selectExpr("anomaly_score", "-anomaly_score AS place"))
    )
    ranks = apply_global_scans(
        score_counts, ["place"], through=running_sum(F.col("copies"))
    )
    ranks = ranks.selectExpr("anomaly_score", "through - copies + 1 AS anomaly_rank")
    ranked = skew_aware_join(scored, ranks, ["anomaly_score"])
    return ranked.select(
        *sale_columns, "price_ratio", "anomaly_score", "anomaly_rank", "rarest_trait"
    )
