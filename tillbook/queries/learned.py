"""Queries backed by models trained on the order lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import categories, prices, rule_suggestions, segments, volume
from tillbook.plans.reporting import log_dataframe
from tillbook.queries.shop import (
    DEFAULT_SETTINGS,
    PERIOD_END,
    PERIOD_START,
    Settings,
    Shop,
)
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialize


def predict_missing_category(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict a category for every product name and log the held-out accuracy."""
    shop = Shop(spark, data_dir, settings)
    product_names = categories.product_names(shop.raw(), shop.rules)
    predictions = materialize(categories.predict_categories(product_names))
    log_dataframe(
        "Category model on held-out names", categories.held_out_accuracy(predictions)
    )
    return predictions


def estimate_placeholder_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the actual price of lines with a placeholder price and log the held-out error."""
    shop = Shop(spark, data_dir, settings)
    clean_df = shop.clean("order_id", "sku", "currency", "unit_price")
    histogram = materialize(prices.price_histogram(clean_df))
    placeholder_df = prices.placeholder_lines(shop.raw(), shop.rules)
    estimates, _ = run_concurrently(
        spark,
        lambda: prices.PriceModel(histogram).estimate(materialize(placeholder_df)),
        lambda: log_dataframe(
            "Price model on held-out lines", prices.held_out_error(histogram)
        ),
    )
    return estimates


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    count: int = 5,
) -> DataFrame:
    """Cluster customers by spend, order count and recency."""
    shop = Shop(spark, data_dir, settings)
    sales = shop.in_euros(shop.sales("customer_id", "order_id", "order_ts"))
    return segments.segment_customers(segments.customer_features(sales), count)


def daily_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    first_day: date = PERIOD_START,
    last_day: date = PERIOD_END,
) -> DataFrame:
    """Flag days whose line count is anomalous given the trend and day-of-week seasonality."""
    shop = Shop(spark, data_dir, settings)
    return volume.volume_anomalies(shop.clean("order_ts"), first_day, last_day)


def suggest_cleaning_rules(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Suggest quarantine rules for bad records that the current rules miss."""
    shop = Shop(spark, data_dir, settings)
    return rule_suggestions.suggest_rules(shop.raw(), shop.rules)
