"""Maintain the table of revenue aggregated by store and event date.

Once the table exists, every job that modifies Silver keeps it in sync.
"""

from pyspark.sql import DataFrame

from tillsift.operators.revenue import revenue_by_store_and_date
from tillsift.sources.tables import Dates
from tillsift.sources.warehouse import Warehouse


def rebuild_daily_revenue(warehouse: Warehouse) -> None:
    """Recompute daily revenue from the full Silver table."""
    warehouse.daily_revenue.replace(revenue_by_store_and_date(warehouse.silver.read()))


def update_daily_revenue(
    warehouse: Warehouse, silver_rows: DataFrame, dates: Dates
) -> None:
    """Recompute daily revenue for `dates` only. `silver_rows` must contain all Silver rows for those dates.

    Partitions are recomputed rather than adjusted by deltas, so the update is idempotent and empty groups are removed.
    """
    warehouse.daily_revenue.replace_dates(revenue_by_store_and_date(silver_rows), dates)
