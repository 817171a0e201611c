"""Forecast daily row counts per store as the expected chain-wide volume times the store's median share.

All estimates are medians, so the forecast is robust to outages, backlogs and duplicate batch loads. The full history
is used, with recent days weighted more heavily.
"""

from collections.abc import Mapping
from datetime import date, timedelta
from itertools import accumulate
from math import ceil, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.common.scratch import checkpoint
from tillsift.functions.times import date_of

_WEEK = timedelta(weeks=1)


def daily_volumes(bronze: DataFrame) -> DataFrame:
    """Count rows per store and ingestion date as `actual_rows`."""
    return (
        bronze.filter("ingestion_time IS NOT NULL")
        .groupBy("store_id", date_of("ingestion_time").alias("ingestion_date"))
        .agg(F.count("*").alias("actual_rows"))
    )


def _weighted_median_day(
    values: Mapping[date, float], weights: Mapping[date, int]
) -> date:
    """Return the day whose value is the weighted median of `values`."""
    days = sorted(values, key=lambda day: (values[day], day))
    cumulative_weights = list(accumulate(weights[day] for day in days))
    return next(
        day
        for day, weight in zip(days, cumulative_weights)
        if 2 * weight >= cumulative_weights[-1]
    )


def _forecast_chain_volume(
    totals: Mapping[date, int], weights: Mapping[date, int], day: date
) -> float:
    """Forecast chain-wide volume from past days with the same weekday, extrapolated at the median weekly growth."""
    if not totals:
        return 0.0
    growth_rates = {
        past: total / totals[past - _WEEK]
        for past, total in totals.items()
        if past - _WEEK in totals
    }
    growth = (
        growth_rates[_weighted_median_day(growth_rates, weights)] if growth_rates else 1
    )
    comparable_days = [
        past for past in totals if past.weekday() == day.weekday()
    ] or totals
    median_day = _weighted_median_day(
        {
            past: log(totals[past]) + log(growth) * ((day - past) / _WEEK)
            for past in comparable_days
        },
        weights,
    )
    return float(totals[median_day] * growth ** ((day - median_day) / _WEEK))


def _expand_by_date(
    stores: DataFrame, values: Mapping[date, float], column: str
) -> DataFrame:
    """Repeat each row of `stores` for every `ingestion_date` in `values`, with that day's value in `column`."""
    entries_sql = ", ".join(
        f"DATE '{day}', {float(value)}D" for day, value in values.items()
    )
    return stores.selectExpr(
        "*",
        f"explode(CAST(map({entries_sql}) AS MAP<DATE, DOUBLE>)) AS (ingestion_date, {column})",
    )


def forecast_volumes(
    volumes: DataFrame,
    stores: DataFrame,
    first_day: date,
    days: int = 7,
    half_life_weeks: float = 8,
) -> DataFrame:
    """Return `forecast_rows` per store in `stores` for `days` days from `first_day`, using all earlier `daily_volumes`.

    Weights decay exponentially from the latest day with a half-life of `half_life_weeks`, down to a floor of 1/1000.
    """
    store_ids = stores.select("store_id")
    history = volumes.filter(F.col("ingestion_date") < first_day).join(
        store_ids, "store_id", "left_semi"
    )
    totals = dict(history.groupBy("ingestion_date").agg(F.sum("actual_rows")).collect())
    latest_day = max(totals, default=first_day)
    weights = {
        day: ceil(1000 * 0.5 ** ((latest_day - day) / _WEEK / half_life_weeks)) or 1
        for day in totals
    }
    weights_sql = ", ".join(
        f"DATE '{day}', {weight}" for day, weight in weights.items()
    )
    shares = (
        _expand_by_date(store_ids, totals, "chain_rows")
        .join(history, ["store_id", "ingestion_date"], "left")
        .withColumn(
            "weight",
            F.expr(f"CAST(map({weights_sql}) AS MAP<DATE, INT>)[ingestion_date]"),
        )
        .groupBy("store_id")
        .agg(
            F.expr(
                "percentile(coalesce(actual_rows, 0) / chain_rows, 0.5, weight) AS share"
            )
        )
    )
    horizon = (first_day + timedelta(days=offset) for offset in range(days))
    chain_forecast = {
        day: _forecast_chain_volume(totals, weights, day) for day in horizon
    }
    return _expand_by_date(
        store_ids.join(shares, "store_id", "left"), chain_forecast, "chain_rows"
    ).selectExpr(
        "store_id", "ingestion_date", "coalesce(share, 0) * chain_rows AS forecast_rows"
    )


def backtest_volumes(bronze: DataFrame, stores: DataFrame, days: int = 7) -> DataFrame:
    """Hold out the last `days` ingestion dates, forecast them from earlier data, and return actuals and forecasts."""
    volumes = checkpoint(daily_volumes(bronze))
    last_day = volumes.agg(F.max("ingestion_date")).first()[0]
    if last_day is None:
        return volumes.withColumn("forecast_rows", F.lit(0.0))
    return (
        forecast_volumes(volumes, stores, last_day - timedelta(days=days - 1), days)
        .join(volumes, ["store_id", "ingestion_date"], "left")
        .selectExpr(
            "store_id",
            "ingestion_date",
            "coalesce(actual_rows, 0) AS actual_rows",
            "forecast_rows",
        )
    )
