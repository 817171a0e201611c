"""Timeliness metrics: ingestion delay and out-of-order arrivals."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import pyarrow as pa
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
from tillsift.functions.numbers import money_or_zero, percentage
from tillsift.functions.times import date_of, minutes_between
from tillsift.operators.versions import count_copies

PERCENTILES = (50, 90, 99)
WAIT_MINUTES = (30, 120, 720, 1440, 4320)


def delay_histogram(silver: DataFrame) -> DataFrame:
    """Return the row count (`copies`) per store and non-null delay.

    Delays are whole minutes, so the size of a store's histogram is bounded by its delay range, not its sales volume.
    """
    return count_copies(
        silver.select("store_id", "freshness_minutes").filter(
            "freshness_minutes IS NOT NULL"
        )
    )


def freshness_percentiles(
    silver: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact nearest-rank delay percentiles per store, plus an `is_total` row covering all stores."""
    histograms = checkpoint(
        delay_histogram(silver)
        .groupingSets(
            [["store_id", "freshness_minutes"], ["freshness_minutes"]],
            "store_id",
            "freshness_minutes",
        )
        .agg(
            F.expr("grouping(store_id) = 1 AS is_total"),
            F.sum("copies").alias("copies"),
        )
    )
    bin_count = F.col("copies")
    return (
        Groups.of(histograms, "is_total", "store_id")
        .with_scans(
            ["freshness_minutes"],
            reached=running_sum(bin_count),
            row_count=group_sum(bin_count),
        )
        .groupBy("is_total", "store_id", "row_count")
        .agg(
            F.min("freshness_minutes").alias("min_minutes"),
            *(
                F.expr(
                    f"min(freshness_minutes) FILTER (WHERE 100 * reached >= {pct} * row_count) AS p{pct}"
                )
                for pct in percentiles
            ),
            F.max("freshness_minutes").alias("max_minutes"),
        )
    )


def freshness_control_limits(silver: DataFrame, deviations: int = 3) -> DataFrame:
    """Compute each store's baseline delay and upper control limit using iterative sigma clipping.

    Each iteration removes delays more than `deviations` standard deviations from the mean of the remaining values.
    Clipping runs on the store's `delay_histogram`, so Silver is read once however many iterations it takes to converge.
    Arbitrary-precision integer arithmetic ensures that a delay exactly on the limit is retained.
    """
    if deviations < 1:
        raise ValueError(
            "deviations must be at least 1, or every delay could be removed"
        )

    # Nested so that it is pickled by value and executors do not need this library installed.
    def sigma_clip(histogram: pa.Table) -> pa.Table:
        bins = histogram.sort_by("freshness_minutes")
        delays = bins["freshness_minutes"].to_numpy()
        bin_counts = bins["copies"].to_numpy()

        def power_sum(power: int, *spans: range) -> int:
            return sum(
                int(bin_counts[index]) * int(delays[index]) ** power
                for span in spans
                for index in span
            )

        retained, iterations = range(len(delays)), 0
        count, total, sum_squares = (power_sum(power, retained) for power in range(3))
        initial_count = count
        while True:
            scaled_variance = count * sum_squares - total**2
            # Retain a delay if `abs(count * delay - total) <= scaled_threshold`.
            scaled_threshold = math.isqrt(deviations**2 * scaled_variance)
            lower = -((scaled_threshold - total) // count)
            upper = (total + scaled_threshold) // count
            inliers = range(
                bisect_left(delays, lower, retained.start),
                bisect_right(delays, upper, 0, retained.stop),
            )
            if inliers == retained:
                break
            outliers = range(retained.start, inliers.start), range(
                inliers.stop, retained.stop
            )
            count -= power_sum(0, *outliers)
            total -= power_sum(1, *outliers)
            sum_squares -= power_sum(2, *outliers)
            retained, iterations = inliers, iterations + 1
        return pa.table(
            {
                "store_id": histogram["store_id"][:1],
                "rounds": pa.array([iterations], pa.int32()),
                "kept_rows": [count],
                "removed_rows": [initial_count - count],
                "mean_minutes": [total / count],
                "stddev_minutes": [(scaled_variance / count**2) ** 0.5],
            }
        )

    output_schema = "store_id string, rounds int, kept_rows bigint, removed_rows bigint, mean_minutes double, stddev_minutes double"
    return (
        delay_histogram(silver)
        .groupBy("store_id")
        .applyInArrow(sigma_clip, output_schema)
        .withColumn(
            "upper_limit", F.expr(f"mean_minutes + {deviations} * stddev_minutes")
        )
    )


def arrival_completeness(
    silver: DataFrame, waits: Sequence[int] = WAIT_MINUTES
) -> DataFrame:
    """Return the percentage of sales and the revenue ingested within each of `waits` (minutes), per event date."""
    arrival_structs = ", ".join(
        f"""struct({wait} AS wait_minutes, count_if(freshness_minutes <= {wait}) AS arrived_rows,
                   sum(total_amount) FILTER (WHERE freshness_minutes <= {wait}) AS amount)"""
        for wait in waits
    )
    return (
        silver.filter("is_valid AND freshness_minutes IS NOT NULL")
        .groupBy(date_of("transaction_time").alias("transaction_date"))
        .agg(
            F.count("*").alias("total_rows"),
            F.expr(f"array({arrival_structs}) AS arrivals"),
        )
        .selectExpr("transaction_date", "total_rows", "inline(arrivals)")
        .select(
            "transaction_date",
            "wait_minutes",
            "total_rows",
            "arrived_rows",
            percentage("arrived_rows", "total_rows").alias("arrived_pct"),
            money_or_zero("amount").alias("arrived_revenue"),
        )
    )


def out_of_order_by_store(silver: DataFrame) -> DataFrame:
    """Return the count, percentage and maximum lag of out-of-order sales per store.

    To avoid pairwise comparisons, a high-water mark is computed for each store and ingestion time: the latest event
    time among previously ingested rows. A sale is out of order if its event time is before that mark.
    """
    events = silver.filter("freshness_minutes IS NOT NULL").select(
        "store_id", "ingestion_time", "transaction_time"
    )
    arrivals = events.groupBy("store_id", "ingestion_time").agg(
        F.max("transaction_time").alias("latest_sale")
    )
    high_water_marks = (
        Groups.of(checkpoint(arrivals), "store_id")
        .with_scans(["ingestion_time"], frontier=max_before(F.col("latest_sale")))
        .drop("latest_sale")
    )
    is_out_of_order = F.expr("transaction_time < frontier")
    return (
        skew_aware_join(events, high_water_marks, ["store_id", "ingestion_time"])
        .groupBy("store_id")
        .agg(
            F.count("*").alias("timed_rows"),
            F.count_if(is_out_of_order).alias("out_of_order_rows"),
            F.max(
                F.when(is_out_of_order, minutes_between("transaction_time", "frontier"))
            ).alias("max_behind_minutes"),
        )
        .withColumn("out_of_order_pct", percentage("out_of_order_rows", "timed_rows"))
        .select(
            "store_id",
            "timed_rows",
            "out_of_order_rows",
            "out_of_order_pct",
            "max_behind_minutes",
        )
    )


def clock_faults(silver: DataFrame, plausible_days: int = 30) -> DataFrame:
    """Return the count and revenue of valid sales with implausible timestamps, per store and fault type.

    Validation rules do not check timestamp values. A sale is `future` if dated at least a minute after ingestion,
    `ancient` if dated more than `plausible_days` before ingestion, and `midnight` if it has a date but no time of day.
    """
    fault = f"""CASE WHEN freshness_minutes < 0 THEN 'future'
                     WHEN freshness_minutes > {plausible_days * 1440} THEN 'ancient'
                     WHEN transaction_time = CAST(date(transaction_time) AS TIMESTAMP_NTZ) THEN 'midnight' END"""
    return (
        silver.withColumn("fault", F.expr(fault))
        .filter("fault IS NOT NULL AND is_valid")
        .groupBy("store_id", "fault")
        .agg(
            F.count("*").alias("sale_count"),
            money_or_zero("sum(total_amount)").alias("misdated_revenue"),
            F.min("ingestion_time").alias("first_seen"),
            F.max("ingestion_time").alias("last_seen"),
        )
    )
