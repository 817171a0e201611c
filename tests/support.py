"""Helpers for building small test inputs and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from tillsift import Warehouse
from tillsift.operators.silver import build_silver
from tillsift.schema import BRONZE_SCHEMA, NON_AUDIT_COLUMNS

NOON = datetime(2024, 3, 5, 12)

_BRONZE_ARROW_SCHEMA = to_arrow_schema(BRONZE_SCHEMA)
TABLE_SCHEMAS = {
    "bronze_transactions": _BRONZE_ARROW_SCHEMA,
    "incoming_transactions": _BRONZE_ARROW_SCHEMA,
    "pos_transactions": _BRONZE_ARROW_SCHEMA,
    "batch_file_lines": pa.schema(
        {"file_name": pa.string(), "line_no": pa.int64(), "line_text": pa.string()}
    ),
    "stores": pa.schema(
        {
            "store_id": pa.string(),
            "store_name": pa.string(),
            "sales_region": pa.string(),
        }
    ),
    "products": pa.schema(
        {
            "product_id": pa.string(),
            "product_name": pa.string(),
            "category": pa.string(),
            "list_price": pa.float64(),
        }
    ),
}


class Sale(NamedTuple):
    """A raw transaction row. Defaults to a valid sale totaling 20.00 with a ten-minute ingestion delay."""

    id: str | None
    store: str | None = "north"
    product: str | None = "A"
    quantity: str | None = "2"
    price: str | None = "10.00"
    sold: datetime | None = NOON
    ingested: datetime | None = NOON + timedelta(minutes=10)
    batch: str | None = "b1"


def after(**offset: float) -> datetime:
    """Return the timestamp at the given offset from `NOON`."""
    return NOON + timedelta(**offset)


def _to_arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(rows, TABLE_SCHEMAS[name]),
        from_arrow_schema(TABLE_SCHEMAS[name], prefer_timestamp_ntz=True),
    )


def raw(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, "bronze_transactions", rows)


def write_data_folder(folder: Path, **rows: Iterable[Sequence]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(rows.get(name, []), schema),
            folder / f"{name}.parquet",
            row_group_size=200,
        )
    return str(folder)


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(sql))


def collect_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order and optionally selecting only `columns`."""
    return [
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    ]


def bag(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Return the rows as a multiset for order-independent comparison, normalizing NaNs so they compare equal."""
    records = collect_tuples(rows, *columns) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple("NaN" if value != value else value for value in row) for row in records
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles with a small tolerance."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )

    def sort_rows(rows: pa.Table) -> list[tuple]:
        records = [tuple(row.values()) for row in rows.to_pylist()]
        return sorted(
            records,
            key=lambda row: repr(
                [value for value in row if not isinstance(value, float)]
            ),
        )

    def values_equal(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-12) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            map(values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def list_data_files(warehouse: Warehouse, name: str) -> set[Path]:
    """Return the Parquet files of a partitioned table."""
    return set(Path(warehouse.path(name)).glob("*=*/*.parquet"))


def partitions(files: Iterable[Path]) -> set[str]:
    return {file.parent.name.partition("=")[2] for file in files}


def assert_silver_is_built_from(warehouse: Warehouse, sales: Iterable[Sale]) -> None:
    expected_df = build_silver(raw(warehouse.spark, sales), warehouse.policy)
    assert bag(warehouse.silver.read(), *NON_AUDIT_COLUMNS) == bag(
        expected_df, *NON_AUDIT_COLUMNS
    )
