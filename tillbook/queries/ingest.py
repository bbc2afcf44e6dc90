"""Ingestion of order API responses into raw order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import landing
from tillbook.plans import orders
from tillbook.plans.reporting import log_dataframe
from tillbook.queries.shop import DEFAULT_SETTINGS, Settings, Shop


def ingest_order_pages(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    preview_rows: int = 500,
) -> DataFrame:
    """Load paginated JSON responses into the all-string raw table without losing or duplicating rows.

    Overwrites the raw table, reconciles its row count with the source totals and logs a preview.
    """
    shop = Shop(spark, data_dir, settings)
    orders.land_pages(shop.warehouse, shop.pages())
    raw_df = shop.warehouse.raw.read()
    log_dataframe("Preview of the raw table", raw_df, preview_rows)
    return raw_df


def reconcile_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile the records ingested by each pull with the total reported by the source."""
    shop = Shop(spark, data_dir, settings)
    return landing.reconcile_pulls(shop.pages())


def pages_to_refetch(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the offsets that must be refetched to complete each pull."""
    shop = Shop(spark, data_dir, settings)
    return landing.page_gaps(shop.pages())


def profile_source_fields(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count JSON types per field in the API records, along with missing and unexpected fields."""
    shop = Shop(spark, data_dir, settings)
    return landing.source_fields(shop.pages())
