from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    Sale,
    after,
    bag,
    list_data_files,
    partitions,
    raw,
    collect_tuples,
)
from tillsift.common.scratch import create_scratch_dir, get_checkpoint_dir
from tillsift.plans.reports import extract_invalid_records
from tillsift.plans.silver import merge_into_silver, rebuild_silver
from tillsift.queries.upkeep import compact_tables
from tillsift.sources.datasets import read_bronze

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def test_new_bronze_table_is_empty_with_expected_schema(spark, warehouse):
    warehouse.bronze.create()
    assert warehouse.bronze.raw_rows().schema == raw(spark, []).schema
    assert warehouse.bronze.raw_rows().isEmpty()
    assert (
        spark.read.parquet(warehouse.path("bronze")).columns
        == warehouse.bronze.schema.names
    )


def test_append_preserves_duplicates_and_existing_files(spark, warehouse):
    sales = [Sale("a"), Sale("a"), Sale("b", ingested=None)]
    warehouse.bronze.append(raw(spark, sales))
    initial_files = list_data_files(warehouse, "bronze")
    warehouse.bronze.create()
    warehouse.bronze.append(raw(spark, sales))
    assert bag(warehouse.bronze.raw_rows()) == bag(sales * 2)
    assert initial_files < list_data_files(warehouse, "bronze")
    assert partitions(initial_files) == {"2024-03-05", NULL_PARTITION}


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.drop("store_id"),
        lambda df: df.withColumn("extra", F.lit(1)),
        lambda df: df.withColumn("quantity", F.lit(1)),
    ],
    ids=["missing", "extra", "retyped"],
)
def test_bronze_rejects_schema_mismatch(spark, warehouse, damage):
    with pytest.raises(ValueError, match="Bronze takes"):
        warehouse.bronze.append(damage(raw(spark, [Sale("a")])))


def test_rebuild_removes_stale_partitions(spark, warehouse):
    rebuild_silver(warehouse, raw(spark, [Sale("a", sold=after(days=-1))]))
    rebuild_silver(warehouse, raw(spark, [Sale("a"), Sale("b", sold=None)]))
    assert partitions(list_data_files(warehouse, "silver")) == {
        "2024-03-05",
        NULL_PARTITION,
    }


def test_silver_files_stay_sorted_by_store_and_validity(spark, warehouse):
    sales = [
        Sale(str(n), f"s{n % 7}", quantity=str(n % 3), sold=after(days=-(n % 2)))
        for n in range(300)
    ]
    for write, rows in (
        (rebuild_silver, sales[:200]),
        (merge_into_silver, sales[200:]),
    ):
        write(warehouse, raw(spark, rows))
        for file in list_data_files(warehouse, "silver"):
            sort_keys = [
                (row["store_id"], row["is_valid"])
                for row in pq.ParquetFile(file).read().to_pylist()
            ]
            assert sort_keys == sorted(sort_keys)


def test_date_range_read_prunes_partitions(spark, warehouse):
    sales = [
        Sale("wanted"),
        Sale("invalid", price="0"),
        Sale("elsewhere", "south"),
        Sale("old", sold=after(days=-9)),
    ]
    rebuild_silver(warehouse, raw(spark, sales))
    [old_file] = Path(warehouse.path("silver")).glob("*=2024-02-25/*.parquet")
    old_file.write_text("made unreadable for this test")
    week_df = warehouse.silver.store_sales("north", date(2024, 3, 4), date(2024, 3, 10))
    assert collect_tuples(week_df, "transaction_id") == [("wanted",)]


def test_directory_with_unrelated_files_is_not_overwritten(spark, warehouse):
    unrelated_file = Path(warehouse.path("silver")) / "notes.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep")
    with pytest.raises(ValueError, match="refusing to overwrite"):
        rebuild_silver(warehouse, raw(spark, [Sale("a")]))
    assert unrelated_file.exists()


@pytest.mark.parametrize("name", ["", "..", "reports/../../elsewhere", "/absolute"])
def test_table_name_cannot_escape_warehouse_root(warehouse, name):
    with pytest.raises(ValueError, match="not a table name"):
        warehouse.path(name)


def test_invalid_records_are_partitioned_by_reason(spark, warehouse):
    rebuild_silver(
        warehouse,
        raw(
            spark,
            [Sale("a"), Sale("b", product=" ", price="N/A"), Sale("c", quantity="-3")],
        ),
    )
    invalid_df = extract_invalid_records(warehouse, warehouse.silver.read())
    assert bag(invalid_df, "raw_unit_price", "failed_rules") == bag(
        [
            ("N/A", "Missing product_id; Invalid unit_price format"),
            ("10.00", "Invalid quantity value"),
        ]
    )
    partition_values = partitions(list_data_files(warehouse, "reports/invalid_records"))
    assert partition_values == {"Missing product_id", "Invalid quantity value"}


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = create_scratch_dir(spark, "test")
    second_dir = create_scratch_dir(spark, "test")
    assert first_dir != second_dir
    assert first_dir.startswith(spark.sparkContext.getCheckpointDir())


def make_cluster_session(checkpoint_dir):
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_requires_and_uses_configured_checkpoint_dir():
    session = make_cluster_session("hdfs:///shared")
    get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session(None))


def test_catalog_tables_reflect_merge_that_empties_partition(spark, warehouse):
    rebuild_silver(warehouse, raw(spark, [Sale("a", sold=after(days=-1))]))
    warehouse.name_tables("shop")
    assert collect_tuples(
        spark.sql("SELECT transaction_date FROM shop.silver_transactions")
    ) == [(date(2024, 3, 4),)]
    merge_into_silver(warehouse, raw(spark, [Sale("a", sold=None, batch="b2")]))
    assert collect_tuples(
        spark.sql("SELECT transaction_date FROM shop.silver_transactions")
    ) == [(None,)]
    assert not spark.catalog.getTable("shop.bronze_transactions").isTemporary


def test_compaction_writes_one_file_per_partition_and_preserves_row_counts(
    spark, sample_data
):
    bronze = read_bronze(spark, str(sample_data / "sf0.001"))
    stats_by_layer = compact_tables(spark, str(sample_data / "sf0.001")).groupBy(
        "layer"
    )
    assert bag(
        stats_by_layer.agg(
            F.sum("row_count"), F.max("files_before") >= 4, F.max("files_after")
        )
    ) == bag(
        [
            ("bronze", bronze.count(), True, 1),
            ("silver", bronze.select("transaction_id").distinct().count(), True, 1),
        ]
    )
