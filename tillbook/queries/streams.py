"""Streaming jobs. By default, each processes all available files and then stops.

The next call on the same warehouse resumes from the checkpoint and reads only new files. Pass a
trigger `interval` such as '1 minute' to keep a job running instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.queries.shop import DEFAULT_SETTINGS, Settings, Shop
from tillbook.streaming.lines import CurrentLinesJob, LineCleaningJob, RefundMatchingJob
from tillbook.streaming.money import HourlyRevenueJob, CustomerSpendJob
from tillbook.streaming.monitors import QualityMonitor, FreshnessMonitor
from tillbook.streaming.pages import PageIngestionJob


def stream_ingest_pages(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Ingest API pages as they arrive, keeping the latest usable response for each page."""
    shop = Shop(spark, data_dir, settings)
    job = PageIngestionJob(shop.warehouse)
    job.run(shop.stream("order_pages"), interval)
    return job.records.read()


def stream_clean_orders(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Clean the streaming feed and return the clean table."""
    shop = Shop(spark, data_dir, settings)
    job = LineCleaningJob(shop.warehouse, shop.rules)
    job.run(shop.stream("order_feed"), interval)
    return job.clean.read()


def stream_quarantine_orders(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Clean the streaming feed and return the quarantine table."""
    shop = Shop(spark, data_dir, settings)
    job = LineCleaningJob(shop.warehouse, shop.rules)
    job.run(shop.stream("order_feed"), interval)
    return job.quarantine.read()


def stream_upsert_lines(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the latest version of each line in the feed."""
    shop = Shop(spark, data_dir, settings)
    job = CurrentLinesJob(shop.warehouse, shop.rules)
    job.run(shop.stream("order_feed"), interval)
    return job.lines.read()


def stream_customer_spend(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Maintain spend per customer from the feed, retracting amounts from superseded line versions."""
    shop = Shop(spark, data_dir, settings)
    job = CustomerSpendJob(shop.warehouse, shop.quotes(), shop.policy)
    job.run(shop.stream("order_feed"), interval)
    return job.read()


def stream_hourly_revenue(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate revenue, as originally booked, by order hour and country."""
    shop = Shop(spark, data_dir, settings)
    job = HourlyRevenueJob(shop.warehouse, shop.quotes(), shop.policy)
    job.run(shop.stream("order_feed"), interval)
    return job.read()


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Count rejected, unpriceable and late messages over a one-day sliding window."""
    shop = Shop(spark, data_dir, settings)
    job = QualityMonitor(shop.warehouse, shop.quotes(), shop.policy)
    job.run(shop.stream("order_feed"), interval)
    return job.windows.read()


def stream_refund_matches(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Match each refund in the feed to its sale and report unmatched refunds."""
    shop = Shop(spark, data_dir, settings)
    job = RefundMatchingJob(shop.warehouse, shop.snapshot())
    job.run(shop.stream("order_feed"), interval)
    return job.matches.read()


def stream_refresh_silence(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Record a freshness alert for each gap of more than 24 hours without a successful refresh."""
    shop = Shop(spark, data_dir, settings)
    job = FreshnessMonitor(shop.warehouse)
    job.run(shop.stream("refresh_steps"), interval)
    return job.alerts.read()
