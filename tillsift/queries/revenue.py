"""Queries for revenue, units sold and prices."""

from pyspark.sql import DataFrame, SparkSession

from tillsift.operators import prices, revenue
from tillsift.queries import definitions as sql
from tillsift.queries.silver import checkpointed_silver, read_silver
from tillsift.schema import KEY, PAYLOAD_COLUMNS
from tillsift.sources.datasets import read_bronze, read_products, read_stores

_SALES = f"(SELECT *, transaction_time::DATE AS day FROM {sql.SILVER} WHERE is_valid)"
_RANKED_BRONZE = sql.validated_rows_sql(sql.rank_versions_sql("bronze_transactions"))


def revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per store from valid, deduplicated transactions, in descending order."""
    return revenue.revenue_by_store(read_silver(spark, data_dir))


REVENUE_BY_STORE_SQL = f"""
SELECT store_id, {sql.revenue()} AS total_revenue, count(*) AS valid_transaction_count FROM {_SALES} GROUP BY ALL"""


def daily_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue for each store in `stores`, zero-filling dates with no sales."""
    bronze_df = read_bronze(spark, data_dir)
    stores_df = read_stores(spark, data_dir)
    return revenue.daily_store_revenue(
        bronze_df, read_silver(spark, data_dir), stores_df
    )


DAILY_STORE_REVENUE_SQL = f"""
WITH calendar AS (
    SELECT store_id, unnest((
        SELECT generate_series(min(ingestion_time)::DATE, max(ingestion_time)::DATE, INTERVAL 1 DAY)
        FROM bronze_transactions
    ))::DATE AS transaction_date
    FROM stores
)
SELECT store_id, transaction_date, {sql.count_where("day = transaction_date")} AS valid_transaction_count,
    {sql.revenue_or_zero("day = transaction_date")} AS total_revenue,
    {sql.revenue_or_zero("day BETWEEN date_trunc('month', transaction_date) AND transaction_date")}
        AS month_to_date_revenue,
    {sql.revenue_or_zero("day = transaction_date - 7")} AS week_before_revenue
FROM calendar LEFT JOIN {_SALES} USING (store_id) GROUP BY store_id, transaction_date"""


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by sales region and product category, with subtotals."""
    stores_df = read_stores(spark, data_dir)
    products_df = read_products(spark, data_dir)
    return revenue.revenue_rollup(read_silver(spark, data_dir), stores_df, products_df)


REVENUE_ROLLUP_SQL = f"""
SELECT CASE WHEN sales_region IS NULL THEN if(category IS NULL, 'total', 'category')
            ELSE if(category IS NULL, 'region', 'region_category') END AS grain,
    sales_region, category, count(*) AS valid_transaction_count, count(DISTINCT product_id) AS product_count,
    {sql.revenue()} AS total_revenue
FROM (
    SELECT coalesce(sales_region, 'Unknown') AS sales_region, coalesce(category, 'Unknown') AS category, product_id,
        total_amount
    FROM {_SALES} LEFT JOIN stores USING (store_id) LEFT JOIN products USING (product_id)
) GROUP BY CUBE (sales_region, category) HAVING count(*) > 0"""


def top_products_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each store."""
    return revenue.top_products_by_store(
        read_silver(spark, data_dir), read_products(spark, data_dir)
    )


TOP_PRODUCTS_BY_STORE_SQL = f"""
SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY total_revenue DESC, product_id)::INT AS product_rank,
    product_id, product_name, units, total_revenue
FROM (
    SELECT store_id, product_id, try_cast(sum(quantity) AS BIGINT) AS units, {sql.revenue()} AS total_revenue
    FROM {_SALES} WHERE total_amount IS NOT NULL GROUP BY ALL
) LEFT JOIN products USING (product_id)
QUALIFY product_rank <= 10"""


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each store's raw Bronze revenue into duplicate, invalid and valid revenue."""
    return revenue.revenue_bridge(read_bronze(spark, data_dir))


REVENUE_BRIDGE_SQL = f"""
SELECT store_id, {sql.revenue_or_zero()} AS raw_revenue, {sql.revenue_or_zero("place > 1")} AS duplicate_revenue,
    {sql.revenue_or_zero("place = 1 AND NOT is_valid")} AS invalid_revenue,
    {sql.revenue_or_zero("place = 1 AND is_valid")} AS valid_revenue
FROM {_RANKED_BRONZE} GROUP BY store_id"""


def product_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly units sold per product, along with the duplicate units from replays."""
    return revenue.product_movement(read_bronze(spark, data_dir))


PRODUCT_MOVEMENT_SQL = f"""
SELECT product_id, date_trunc('week', transaction_time)::DATE AS week_start,
    try_cast(sum(if(place = 1, quantity, 0)) AS BIGINT) AS units_sold,
    try_cast(sum(if(place > 1, quantity, 0)) AS BIGINT) AS duplicate_units,
    count(DISTINCT store_id) FILTER (WHERE place = 1) AS store_count
FROM {_RANKED_BRONZE} WHERE is_valid GROUP BY ALL"""


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily store revenue as of 02:00 the next day with its final value."""
    return revenue.revenue_restatement(read_bronze(spark, data_dir))


REVENUE_RESTATEMENT_SQL = f"""
WITH known_at_close AS (
    FROM (SELECT DISTINCT transaction_time::DATE AS day FROM bronze_transactions)
    JOIN bronze_transactions ON ingestion_time <= day + INTERVAL 26 HOURS
), closing AS (
    FROM {sql.validated_rows_sql(sql.latest_versions_sql("known_at_close", per="day, transaction_id"))}
    WHERE transaction_time::DATE = day AND is_valid
)
SELECT store_id, day AS transaction_date, {sql.count_where("at_close")} AS closing_count,
    {sql.revenue_or_zero("at_close")} AS closing_revenue, {sql.count_where("NOT at_close")} AS final_count,
    {sql.revenue_or_zero("NOT at_close")} AS final_revenue
FROM (SELECT *, true AS at_close FROM closing UNION ALL BY NAME SELECT *, false AS at_close FROM {_SALES})
GROUP BY store_id, day"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales priced at more than five times, or less than one fifth of, the product's median price."""
    silver_df = checkpointed_silver(
        spark, data_dir, KEY, "store_id", "product_id", "unit_price", "is_valid"
    )
    return prices.price_outliers(silver_df)


PRICE_OUTLIERS_SQL = f"""
SELECT transaction_id, store_id, product_id, unit_price, median(unit_price) OVER product AS median_price,
    unit_price / median_price AS price_ratio
FROM {_SALES} WHERE isfinite(unit_price)
WINDOW product AS (PARTITION BY product_id)
QUALIFY count(*) OVER product >= 5 AND round(price_ratio, 6) NOT BETWEEN 0.2 AND 5"""


def unpriced_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue for sales with an invalid price by forward-filling the product's last valid price."""
    silver_df = checkpointed_silver(
        spark, data_dir, KEY, *PAYLOAD_COLUMNS, "is_valid", "invalid_reason"
    )
    return prices.unpriced_revenue_estimate(silver_df)


UNPRICED_REVENUE_ESTIMATE_SQL = f"""
SELECT sale.transaction_id, sale.product_id, sale.quantity, donor.transaction_id AS donor_id,
    donor.unit_price AS estimated_price, sale.quantity * donor.unit_price AS estimated_amount
FROM (FROM {sql.SILVER} WHERE invalid_reason LIKE 'Invalid unit_price %') sale
LEFT JOIN (FROM {_SALES} WHERE isfinite(unit_price)) donor
    ON donor.product_id = sale.product_id AND donor.transaction_time <= sale.transaction_time
QUALIFY row_number() OVER (
    PARTITION BY sale.transaction_id ORDER BY donor.transaction_time DESC, donor.transaction_id DESC
) = 1"""
