"""Revenue and unit sales reports. Invalid rows never count as sales, even if they have an amount."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsift.common.skew import Groups
from tillsift.functions.numbers import money, money_or_zero
from tillsift.functions.times import date_of, week_start
from tillsift.operators.silver import get_latest_validated_rows, judge
from tillsift.operators.versions import dedup_latest
from tillsift.policy import DEFAULT_POLICY, QualityPolicy
from tillsift.schema import BRONZE_COLUMNS, KEY

UNKNOWN = "Unknown"


def _sale_date() -> Column:
    return date_of("transaction_time").alias("transaction_date")


def _union_raw_and_latest(bronze: DataFrame, policy: QualityPolicy) -> DataFrame:
    """Validate and union all raw rows with the latest row per ID, flagging the latter with `is_winner`.

    Duplicate totals can then be computed as raw minus latest, without joining rows to their latest versions.
    """
    all_rows = judge(bronze.selectExpr(*BRONZE_COLUMNS, "false AS is_winner"), policy)
    return all_rows.unionByName(
        get_latest_validated_rows(bronze, policy).withColumn("is_winner", F.lit(True))
    )


def revenue_by_store(silver: DataFrame) -> DataFrame:
    """Return revenue and sales count per store, highest revenue first."""
    return (
        silver.filter("is_valid")
        .groupBy("store_id")
        .agg(
            money("sum(total_amount)").alias("total_revenue"),
            F.count("*").alias("valid_transaction_count"),
        )
        .orderBy(F.desc("total_revenue"), "store_id")
    )


def revenue_by_store_and_date(silver: DataFrame) -> DataFrame:
    """Return sales count and revenue for each store and event date that has sales."""
    return (
        silver.filter("is_valid")
        .groupBy("store_id", _sale_date())
        .agg(
            F.count("*").alias("valid_transaction_count"),
            money("sum(total_amount)").alias("total_revenue"),
        )
    )


def daily_store_revenue(
    bronze: DataFrame, silver: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return gap-filled daily revenue for each store in `stores`, with month-to-date and same-day-last-week revenue.

    The date spine covers Bronze's ingestion date range. Earlier sales still contribute to both lookback metrics.
    Sales are aggregated to one row per store and day before the window functions run.
    """
    date_range = bronze.selectExpr(
        "sequence(date(min(ingestion_time)), date(max(ingestion_time)))"
    ).scalar()
    date_spine = stores.select("store_id", date_range.alias("days")).selectExpr(
        "store_id", "explode(days) AS transaction_date", "true AS is_reported"
    )
    sales = silver.filter("is_valid").select(
        "store_id", _sale_date(), "total_amount", F.lit(False).alias("is_reported")
    )
    order_by_day = "ORDER BY unix_date(transaction_date)"
    month_to_date = f"sum(amount) OVER (PARTITION BY store_id, trunc(transaction_date, 'MONTH') {order_by_day})"
    week_before = f"sum(amount) OVER (PARTITION BY store_id {order_by_day} RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING)"
    return (
        sales.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("store_id", "transaction_date")
        .agg(
            F.expr("count_if(NOT is_reported) AS valid_transaction_count"),
            F.expr("sum(total_amount) AS amount"),
            F.expr("bool_or(is_reported) AS is_reported"),
        )
        .withColumn("week_before_revenue", money_or_zero(week_before))
        .withColumn("month_to_date_revenue", money_or_zero(month_to_date))
        .filter("is_reported")
        .select(
            "store_id",
            "transaction_date",
            "valid_transaction_count",
            money_or_zero("amount").alias("total_revenue"),
            "month_to_date_revenue",
            "week_before_revenue",
        )
    )


def revenue_rollup(
    silver: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sales by region and category, with subtotals and a grand total.

    Stores and products missing from the dimension tables are grouped under `Unknown`. Sales are pre-aggregated by
    store and product, so the joins process one row per pair regardless of sales volume.
    """
    return (
        silver.filter("is_valid")
        .groupBy("store_id", "product_id")
        .agg(F.count("*").alias("sales"), F.sum("total_amount").alias("amount"))
        .join(stores.select("store_id", "sales_region"), "store_id", "left")
        .join(products.select("product_id", "category"), "product_id", "left")
        .fillna(UNKNOWN, ["sales_region", "category"])
        .cube("sales_region", "category")
        .agg(
            F.expr(
                "elt(grouping_id() + 1, 'region_category', 'region', 'category', 'total') AS grain"
            ),
            F.sum("sales").alias("valid_transaction_count"),
            F.count_distinct("product_id").alias("product_count"),
            money("sum(amount)").alias("total_revenue"),
        )
        .select(
            "grain",
            "sales_region",
            "category",
            "valid_transaction_count",
            "product_count",
            "total_revenue",
        )
    )


def top_products_by_store(
    silver: DataFrame, products: DataFrame, top: int = 10
) -> DataFrame:
    """Return each store's `top` products by revenue, breaking ties by ascending product ID.

    Spark applies the rank limit before the shuffle.
    """
    rank_window = Window.partitionBy("store_id").orderBy(
        F.desc("total_revenue"), "product_id"
    )
    return (
        silver.filter("is_valid AND total_amount IS NOT NULL")
        .groupBy("store_id", "product_id")
        .agg(
            F.try_sum("quantity").alias("units"),
            money("sum(total_amount)").alias("total_revenue"),
        )
        .withColumn("product_rank", F.row_number().over(rank_window))
        .filter(f"product_rank <= {top}")
        .join(products.select("product_id", "product_name"), "product_id", "left")
        .select(
            "store_id",
            "product_rank",
            "product_id",
            "product_name",
            "units",
            "total_revenue",
        )
    )


def revenue_bridge(
    bronze: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Break down each store's raw Bronze revenue into duplicates, invalid latest rows and valid latest rows.

    Duplicate revenue is the raw total minus the deduplicated total. To keep that difference exact, typical amounts are
    summed as whole cents. Rare very large, infinite or fractional-cent amounts would corrupt the subtraction, so each
    distinct value is grouped separately and its occurrences are counted instead.
    """
    cents = "rint(total_amount * 100)"
    fits_in_cents = f"abs(total_amount) < 1e6 AND abs(total_amount * 100 - {cents}) <= abs({cents}) * 1e-15"
    unit_totals = (
        _union_raw_and_latest(bronze, policy)
        .withColumn("units", F.expr(f"if({fits_in_cents}, {cents}, 1)"))
        .groupBy(
            "store_id",
            F.expr(f"if({fits_in_cents}, 0.01D, total_amount)").alias("unit"),
        )
        .agg(
            F.expr("sum(if(is_winner, 0, units)) AS raw_units"),
            F.expr("sum(if(is_winner, -units, units)) AS duplicate_units"),
            F.expr("sum(if(is_winner AND NOT is_valid, units, 0)) AS invalid_units"),
            F.expr("sum(if(is_winner AND is_valid, units, 0)) AS valid_units"),
        )
    )
    return unit_totals.groupBy("store_id").agg(
        *(
            money_or_zero(f"sum(unit * nullif({component}_units, 0))").alias(
                f"{component}_revenue"
            )
            for component in ("raw", "duplicate", "invalid", "valid")
        )
    )


def product_movement(
    bronze: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return units sold, duplicate units from replays and the number of selling stores per product and week.

    Units are summed as decimals, so a total that overflows BIGINT is reported as null instead of failing the job.
    """
    return (
        _union_raw_and_latest(bronze, policy)
        .withColumn(
            "units", F.expr("CAST(if(is_valid, quantity, NULL) AS DECIMAL(19))")
        )
        .groupBy(
            "product_id",
            week_start("transaction_time").alias("week_start"),
            "is_winner",
            F.expr("if(is_winner, store_id, NULL) AS selling_store"),
        )
        .agg(F.sum("units").alias("units"))
        .filter("units IS NOT NULL")
        .groupBy("product_id", "week_start")
        .agg(
            F.expr("try_cast(sum(if(is_winner, units, 0)) AS BIGINT) AS units_sold"),
            F.expr(
                "try_cast(sum(if(is_winner, -units, units)) AS BIGINT) AS duplicate_units"
            ),
            F.count("selling_store").alias("store_count"),
        )
    )


def revenue_restatement(
    bronze: DataFrame,
    grace: timedelta = timedelta(hours=2),
    policy: QualityPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare each store's daily sales as of the daily close (end of day plus `grace`) with the final figures.

    To avoid rebuilding Silver for every day, rows are deduplicated to the latest version per ID and close. A version
    is effective from the first close that includes it until the first close that includes its successor. The window
    therefore processes at most one row per ID and calendar day.
    """
    first_close = date_of(
        f"ingestion_time - INTERVAL {grace // timedelta(microseconds=1) + 1} MICROSECONDS"
    )
    next_close = F.lead("first_close").over(
        Window.partitionBy(KEY).orderBy("first_close")
    )
    versions = (
        Groups.of(bronze.select(*BRONZE_COLUMNS, first_close.alias("first_close")), KEY)
        .map(
            lambda rows: dedup_latest(rows, "first_close").withColumn(
                "next_close", next_close
            )
        )
        .rows()
    )
    is_effective_at_close = "first_close <= transaction_date AND (next_close IS NULL OR transaction_date < next_close)"
    return (
        judge(versions, policy)
        .withColumn("transaction_date", date_of("transaction_time"))
        .withColumns(
            {
                "is_closing": F.expr(is_effective_at_close),
                "is_final": F.expr("next_close IS NULL"),
            }
        )
        .filter("is_valid AND (is_closing OR is_final)")
        .groupBy("store_id", "transaction_date")
        .agg(
            F.count_if("is_closing").alias("closing_count"),
            money_or_zero("sum(total_amount) FILTER (WHERE is_closing)").alias(
                "closing_revenue"
            ),
            F.count_if("is_final").alias("final_count"),
            money_or_zero("sum(total_amount) FILTER (WHERE is_final)").alias(
                "final_revenue"
            ),
        )
    )
