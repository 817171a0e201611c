"""Streaming revenue per store that stays correct when a replay updates, reassigns or invalidates an earlier sale.

Each micro-batch records its new current versions in a ledger, adds their amounts, and retracts the amounts of the
versions they supersede. A batch reads only earlier batches' output and overwrites only its own partitions, so it is
idempotent. It scans the ledger's IDs and reads full versions only from partitions that contain the batch's IDs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillsift.functions.numbers import money
from tillsift.operators.changes import find_affected_partitions, find_changed_versions
from tillsift.operators.silver import judge
from tillsift.operators.versions import unpack_version
from tillsift.policy import QualityPolicy
from tillsift.schema import BRONZE_SCHEMA, KEY, VERSION_ORDER
from tillsift.sources.warehouse import Warehouse
from tillsift.streaming.piece_log import MicroBatchLog
from tillsift.streaming.runner import start, stream_bronze

TOTALS = "store_revenue/totals"
_LEDGER = "store_revenue/ledger"
_BALANCES = "store_revenue/balances"

_TOTALS_SCHEMA = "store_id string, total_revenue double, valid_transaction_count bigint"
_BALANCE_SCHEMA = "store_id string, outsized double, sales long, priced_sales long, amount decimal(38,8), piece long"
_LEDGER_SCHEMA = f"{KEY} string, new {StructType([BRONZE_SCHEMA[name] for name in VERSION_ORDER]).simpleString()}"


def _build_postings(changes_df: DataFrame, policy: QualityPolicy) -> DataFrame:
    """Build a credit for each valid new version and a debit for each valid superseded version.

    Amounts are posted as decimals, so a debit cancels its credit exactly. Amounts that do not fit the decimal type,
    such as infinity, are counted separately, keyed by the `outsized` column.
    """
    versions_df = changes_df.selectExpr(
        KEY, "stack(2, 1, new, -1, old) AS (sales, version)"
    ).filter("version IS NOT NULL")
    return (
        judge(unpack_version(versions_df, "version", "sales"), policy)
        .filter("is_valid")
        .withColumn("exact_amount", F.expr("try_cast(total_amount AS DECIMAL(24, 8))"))
        .selectExpr(
            "store_id",
            "if(exact_amount IS NULL, total_amount, NULL) AS outsized",
            "sales",
            "if(total_amount IS NULL, 0, sales) AS priced_sales",
            "coalesce(if(sales > 0, exact_amount, -exact_amount), 0) AS amount",
        )
    )


def _aggregate_balances(postings_df: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in ("sales", "priced_sales", "amount")
    )
    return (
        postings_df.groupBy("store_id", "outsized").agg(*sum_exprs).filter("sales > 0")
    )


def _aggregate_totals(balances_df: DataFrame) -> DataFrame:
    revenue_expr = "if(sum(priced_sales) > 0, double(sum(amount)) + coalesce(sum(outsized * sales), 0), NULL)"
    return balances_df.groupBy("store_id").agg(
        money(revenue_expr).alias("total_revenue"),
        F.sum("sales").alias("valid_transaction_count"),
    )


def track_store_revenue(
    warehouse: Warehouse, bronze_path: str, every: str | None = None
) -> StreamingQuery:
    """Stream raw rows from `bronze_path` and publish cumulative revenue per store after each micro-batch."""
    ledger = MicroBatchLog(warehouse, _LEDGER, _LEDGER_SCHEMA, [KEY])

    def update_revenue(batch_df: DataFrame, batch_id: int) -> None:
        history_df = ledger.entries(batch_id)
        affected_batch_ids = [
            row.piece
            for row in find_affected_partitions(history_df, batch_df, "piece").collect()
        ]
        changes_df = ledger.add(
            batch_id,
            find_changed_versions(
                unpack_version(
                    history_df.filter(F.col("piece").isin(affected_batch_ids)), "new"
                ),
                batch_df,
            ),
        )
        opening_balances_df = (
            warehouse.load(_BALANCES, _BALANCE_SCHEMA)
            .filter(f"piece = {batch_id - 1}")
            .drop("piece")
        )
        closing_balances_df = _aggregate_balances(
            opening_balances_df.unionByName(
                _build_postings(changes_df, warehouse.policy)
            )
        )
        warehouse.save(
            TOTALS,
            _aggregate_totals(
                warehouse.save(f"{_BALANCES}/piece={batch_id}", closing_balances_df)
            ),
        )

    for table in (_BALANCES, TOTALS):
        warehouse.folder(table).create()
    return start(
        warehouse,
        "store_revenue",
        stream_bronze(warehouse.spark, bronze_path),
        update_revenue,
        every,
    )


def current_store_revenue(warehouse: Warehouse) -> DataFrame:
    """Return the latest totals published by `track_store_revenue`."""
    return warehouse.load(TOTALS, _TOTALS_SCHEMA)
