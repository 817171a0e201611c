"""The warehouse directory that holds all of a pipeline's stored data."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillsift.common.files import Folder, without_globbing
from tillsift.common.scratch import create_scratch_dir
from tillsift.functions.text import string_literal
from tillsift.policy import DEFAULT_POLICY, QualityPolicy
from tillsift.sources.tables import BronzeTable, SilverTable, SummaryTable

DAILY_REVENUE_SCHEMA = (
    StructType()
    .add("store_id", "string")
    .add("valid_transaction_count", "long")
    .add("total_revenue", "double")
)


class Warehouse:
    """Bronze, Silver and supporting tables under one `root`, with the quality policy used to validate rows."""

    def __init__(
        self, spark: SparkSession, root: str, policy: QualityPolicy = DEFAULT_POLICY
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.policy = policy

    @classmethod
    def temporary(
        cls, spark: SparkSession, policy: QualityPolicy = DEFAULT_POLICY
    ) -> "Warehouse":
        """Create an empty warehouse in shared scratch space that is deleted when the application ends."""
        return cls(spark, create_scratch_dir(spark, "warehouse"), policy)

    @cached_property
    def bronze(self) -> BronzeTable:
        return BronzeTable(self.spark, self.path("bronze"))

    @cached_property
    def silver(self) -> SilverTable:
        return SilverTable(self.spark, self.path("silver"))

    @cached_property
    def daily_revenue(self) -> SummaryTable:
        return SummaryTable(
            self.spark,
            self.path("daily_revenue"),
            DAILY_REVENUE_SCHEMA,
            "transaction_date",
        )

    def create_views(self) -> None:
        """Register both layers' current data as the temp views `bronze_transactions` and `silver_transactions`."""
        self.bronze.read().createOrReplaceTempView("bronze_transactions")
        self.silver.read().createOrReplaceTempView("silver_transactions")

    def name_tables(self, namespace: str = "retail") -> None:
        """Register both layers as session catalog tables that reflect later writes, named like the temp views."""
        location = string_literal(self.folder("catalog").path)
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {location}"
        )
        self.bronze.register(f"{namespace}.bronze_transactions")
        self.silver.register(f"{namespace}.silver_transactions")

    def path(self, name: str) -> str:
        """Return the path of table `name`. Nested names are allowed, but path traversal is rejected."""
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"{name!r} is not a table name")
        return f"{self.root}/{name}"

    def folder(self, name: str) -> Folder:
        return Folder(self.spark, self.path(name))

    def save(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write `df` to table `name`, overwriting any existing data, and return the table read back from storage."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(self.path(name))
        saved_df = self.load(name, df.schema)
        return saved_df.select(*df.columns) if partition_by else saved_df

    def load(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the stored table `name`."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(without_globbing(self.path(name)))
