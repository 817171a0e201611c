"""Extracts and searches that tell people upstream what to repair, and where."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.common.scratch import materialize_to_parquet
from tillsift.common.skew import top_n_per_group
from tillsift.functions.numbers import money_or_zero
from tillsift.functions.text import is_missing, normalized_id
from tillsift.operators.silver import failed_rules, judge
from tillsift.policy import DEFAULT_POLICY, QualityPolicy
from tillsift.schema import KEY

_DIMENSIONS = {"store": "store_id", "product": "product_id", "batch": "source_batch"}


def invalid_record_audit(
    silver: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Invalid rows with their numbers as delivered and every rule they fail. `silver` must have its raw numbers."""
    return (
        silver.filter("NOT is_valid")
        .withColumn("failures", failed_rules(policy))
        .selectExpr(
            KEY,
            "store_id",
            "product_id",
            "source_batch",
            "raw_quantity",
            "raw_unit_price",
            "invalid_reason",
            "array_join(failures, '; ') AS failed_rules",
            "size(failures) AS failed_count",
        )
    )


def audit_sample(silver: DataFrame, per_stratum: int = 25, seed: int = 42) -> DataFrame:
    """A weighted sample of the valid rows and of each kind of invalid row, which any tool can draw again.

    A stratum gives the rows with the smallest SHA-256 of `'<seed>:<transaction_id>'`, the null id first. `silver` is
    read once, and the large valid stratum never meets in one task, however many rows are drawn.
    """
    stratum = "coalesce(invalid_reason, 'Valid') AS stratum"
    rows = materialize_to_parquet(
        silver.selectExpr(stratum, KEY, "store_id", "source_batch")
    )
    sizes = rows.groupBy("stratum").agg(F.count("*").alias("stratum_rows"))
    lots = rows.withColumn("lot", F.expr(f"sha2(concat('{seed}:', {KEY}), 256)"))
    return (
        top_n_per_group(lots, ["stratum"], ["lot"], per_stratum, "draw_no")
        .select("stratum", "draw_no", KEY, "store_id", "source_batch")
        .join(sizes, "stratum")
        .withColumn(
            "weight", F.expr(f"stratum_rows / least(stratum_rows, {per_stratum})")
        )
    )


def fault_hotspots(
    bronze: DataFrame,
    min_invalid_rows: int = 5,
    min_lift: float = 2,
    policy: QualityPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Stores, products, batches and pairs of them whose share of invalid rows is `min_lift` times the table's or more.

    `sliced_by` names the columns in use; the others are null. Shares are compared as exact products of counts.
    """
    rows = judge(bronze, policy).select(*_DIMENSIONS.values(), "is_valid")
    whole = rows.selectExpr(
        "struct(count(*) AS total_rows, count_if(NOT is_valid) AS invalid_rows)"
    ).scalar()
    slicings = [
        list(columns)
        for size in (1, 2)
        for columns in combinations(_DIMENSIONS.values(), size)
    ]
    in_use = ", ".join(
        f"if(grouping({column}) = 0, '{name}', NULL)"
        for name, column in _DIMENSIONS.items()
    )
    return (
        rows.groupingSets(slicings, *_DIMENSIONS.values())
        .agg(
            F.expr(f"concat_ws('+', {in_use}) AS sliced_by"),
            F.expr("count(*) AS total_rows"),
            F.expr("count_if(NOT is_valid) AS invalid_rows"),
        )
        .filter(f"invalid_rows >= {max(min_invalid_rows, 1)}")
        .withColumn("whole", whole)
        .withColumns(
            {
                "observed": F.expr(
                    "CAST(invalid_rows AS DECIMAL(16)) * CAST(whole.total_rows AS DECIMAL(16))"
                ),
                "expected": F.expr(
                    "CAST(total_rows AS DECIMAL(16)) * CAST(whole.invalid_rows AS DECIMAL(16))"
                ),
            }
        )
        .filter(f"observed >= {min_lift} * expected")
        .withColumn("lift", F.expr("double(observed) / double(expected)"))
        .select(
            "sliced_by", *_DIMENSIONS.values(), "total_rows", "invalid_rows", "lift"
        )
    )


def orphan_references(
    silver: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Store and product ids found only in Silver or only in the master lists.

    A listed id that never sells is `unused`. An unlisted one is `misspelled` if padding or letter case is all that
    separates it from a listed id, and `unknown` otherwise. Missing ids are left to the validation rules.
    """
    listed = stores.selectExpr(
        "'store' AS dimension", "store_id AS key_value"
    ).unionByName(
        products.selectExpr("'product' AS dimension", "product_id AS key_value")
    )
    used = (
        silver.selectExpr(
            "store_id AS store",
            "product_id AS product",
            "if(is_valid, total_amount, NULL) AS amount",
        )
        .unpivot("amount", ["store", "product"], "dimension", "key_value")
        .groupBy("dimension", "key_value")
        .agg(F.count("*").alias("row_count"), F.sum("amount").alias("amount"))
        .filter(~is_missing("key_value"))
    )
    corrections = listed.selectExpr(
        "dimension", "key_value AS corrected", "true AS is_correctable"
    )
    status = "CASE WHEN is_listed THEN 'unused' WHEN is_correctable THEN 'misspelled' ELSE 'unknown' END"
    return (
        used.join(
            listed.withColumn("is_listed", F.lit(True)),
            ["dimension", "key_value"],
            "full",
        )
        .filter("is_listed IS NULL OR row_count IS NULL")
        .withColumn("corrected", normalized_id("key_value"))
        .join(corrections, ["dimension", "corrected"], "left")
        .select(
            "dimension",
            "key_value",
            F.expr(status).alias("status"),
            F.zeroifnull("row_count").alias("row_count"),
            money_or_zero("amount").alias("valid_revenue"),
        )
    )
