"""Data profiling of the raw order lines before cleaning rules are applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import profiling, sketches
from tillbook.plans import orders
from tillbook.queries.shop import DEFAULT_SETTINGS, Settings, Shop


def profile_raw_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store a single-row profile of the raw lines and their label counts, and return the profile."""
    shop = Shop(spark, data_dir, settings)
    return orders.store_profile(shop.warehouse, shop.raw())


def profile_columns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile each raw column's missing values, padding, cardinality, lengths and most frequent value."""
    shop = Shop(spark, data_dir, settings)
    return profiling.column_profile(shop.raw())


def profile_value_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return value counts for status, category, currency and country, most frequent first."""
    shop = Shop(spark, data_dir, settings)
    return profiling.value_counts(shop.raw()).orderBy(
        "field", F.desc("how_many"), "value"
    )


def profile_timestamp_formats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the order timestamp formats used by each channel."""
    shop = Shop(spark, data_dir, settings)
    return profiling.timestamp_formats(shop.raw())


def profile_key_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Evaluate every combination of identifier columns as a candidate key."""
    shop = Shop(spark, data_dir, settings)
    return profiling.key_candidates(shop.raw())


def profile_dependencies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the strength of the functional dependency from each identifier to every other column."""
    shop = Shop(spark, data_dir, settings)
    return profiling.functional_dependencies(shop.raw())


def line_key_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List line keys shared by rows with conflicting values."""
    shop = Shop(spark, data_dir, settings)
    return profiling.key_conflicts(shop.raw(), shop.rules)


def feed_label_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find feed labels that are new or whose relative frequency has drifted from the raw snapshot."""
    shop = Shop(spark, data_dir, settings)
    return profiling.label_drift(shop.snapshot(), shop.feed())


def approx_key_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate all distinct counts in one scan to shortlist candidate keys for an exact check."""
    shop = Shop(spark, data_dir, settings)
    return sketches.key_profile(shop.raw())


def approx_frequent_values(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    share: float = 0.01,
) -> DataFrame:
    """Find frequent values (heavy hitters) among IDs, addresses, products and prices."""
    shop = Shop(spark, data_dir, settings)
    return sketches.frequent_values(shop.raw(), share=share)
