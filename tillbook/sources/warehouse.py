"""The warehouse folder that holds a shop's tables, run log and streaming checkpoints."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillbook.sources.files import Folder
from tillbook.sources.scratch import new_scratch_folder
from tillbook.sources.tables import BucketedTable, CsvTable, Table


class Warehouse:
    """Provides access to tables by name. Tables shared by several jobs are attributes."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        """Open the warehouse at `root`, or in scratch space that is deleted on application exit."""
        self.spark = spark
        self.root = root.rstrip("/") if root else new_scratch_folder(spark)
        self.raw = self.table("orders_raw")
        self.clean = self.table("orders_clean")
        self.quarantine = self.table("orders_quarantine")
        self.rates = self.table("fx_rates")
        self.spend = self.table("customer_spend_eur")
        self.revenue = self.table("country_category_revenue")
        self.merged_messages = self.table("feed_merged")
        self.rejected_messages = self.table("feed_quarantine")
        self.line_changes = self.table("orders_clean_changes")
        self.approved_rules = self.table("approved_rules")

    def path(self, name: str) -> str:
        """Return the path of the named table or folder."""
        return f"{self.root}/{name}"

    def table(self, name: str) -> Table:
        """Return the named Parquet table."""
        return Table(self.spark, self.path(name))

    def buckets(self, name: str, *bucket_columns: str) -> BucketedTable:
        """Return the named table, hash-partitioned by `bucket_columns`."""
        return BucketedTable(self.table(name), bucket_columns)

    def csv(self, name: str) -> CsvTable:
        """Return the named CSV export, for consumers outside Spark."""
        return CsvTable(self.spark, self.path(f"exports/{name}"))

    def main_tables(self) -> tuple[Table, ...]:
        """Return the six tables intended for downstream consumers."""
        return (
            self.raw,
            self.clean,
            self.quarantine,
            self.rates,
            self.spend,
            self.revenue,
        )

    def register_views(self) -> None:
        """Register each existing main table as a temporary view for `spark.sql`."""
        for table in filter(Table.exists, self.main_tables()):
            table.read().createOrReplaceTempView(table.name)

    def superseded(self) -> list[str]:
        """List folders no longer used by any table or export, for a retention job to remove."""
        return [
            folder
            for prefix in ("", "exports/", "published/")
            for name in Folder(self.spark, self.path(f"{prefix}_work")).names()
            for folder in self.table(prefix + name).superseded()
        ]
