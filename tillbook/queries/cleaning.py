"""Queries that clean raw order lines and audit what the cleaning caught and missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import audit, cleaning, proposals, recovery
from tillbook.plans import orders
from tillbook.queries.shop import DEFAULT_SETTINGS, Settings, Shop


def clean_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split raw lines into the typed clean table and the quarantine; return the clean table.

    Overwrites both tables, and fails if their row counts do not reconcile with the raw input.
    """
    ctx = Shop(spark, data_dir, settings)
    orders.clean_orders(ctx.warehouse, ctx.raw(), ctx.rules)
    return ctx.warehouse.clean.read()


def quarantine_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store and return the rejected raw lines, each with the first rule it violates."""
    ctx = Shop(spark, data_dir, settings)
    orders.store_quarantine(ctx.warehouse, ctx.raw(), ctx.rules)
    return ctx.warehouse.quarantine.read()


def quarantine_breakdown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the rows that each rule would quarantine, without storing anything."""
    ctx = Shop(spark, data_dir, settings)
    return cleaning.validated_reason_breakdown(
        cleaning.validate_and_select(ctx.raw(), [], ctx.rules)
    )


def tag_order_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every raw line with its copy number and validation result."""
    ctx = Shop(spark, data_dir, settings)
    tagged = cleaning.tag_raw_rows(
        cleaning.validate_lines(ctx.raw(), ctx.rules, sift=False)
    )
    return tagged.withColumn("copy_number", F.col("copy_number").cast("int"))


def cleaning_step_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the rows rejected by each rule and the rows remaining after it."""
    ctx = Shop(spark, data_dir, settings)
    return audit.step_counts(ctx.raw(), ctx.rules)


def rule_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the rows for each combination of violated rules."""
    ctx = Shop(spark, data_dir, settings)
    return audit.rule_overlap(ctx.raw(), ctx.rules)


def cast_failures(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List string values that pass validation but cannot be cast to their target type."""
    ctx = Shop(spark, data_dir, settings)
    return audit.cast_failures(ctx.raw(), ctx.rules)


def daily_reject_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report reject rates by day and channel."""
    ctx = Shop(spark, data_dir, settings)
    return audit.daily_reject_rates(ctx.raw(), ctx.rules)


def duplicates_after_typing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find double-counted lines that differ in raw formatting but are duplicates after casting."""
    ctx = Shop(spark, data_dir, settings)
    return audit.duplicates_after_typing(ctx.raw(), ctx.rules)


def price_outliers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    factor: float = 8,
) -> DataFrame:
    """Find clean lines whose price is an outlier relative to the product's median."""
    ctx = Shop(spark, data_dir, settings)
    return audit.price_outliers(
        ctx.clean("order_id", "sku", "currency", "unit_price"), factor
    )


def reconcile_money(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile raw line amounts across quarantine, refunds, missing rates and spend."""
    ctx = Shop(spark, data_dir, settings)
    return audit.reconcile_money(ctx.raw(), ctx.quotes(), ctx.policy)


def quarantine_review_sample(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    per_reason: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible sample of quarantined rows per reject reason for manual review."""
    ctx = Shop(spark, data_dir, settings)
    return audit.review_sample(ctx.raw(), per_reason, seed, ctx.rules)


def recover_missing_category(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Propose categories for quarantined lines from the same product's clean lines."""
    ctx = Shop(spark, data_dir, settings)
    return recovery.propose_categories(ctx.raw(), ctx.rules)


def recover_missing_customer(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Propose customers for quarantined lines with an unambiguous order or address match."""
    ctx = Shop(spark, data_dir, settings)
    return recovery.propose_customers(ctx.raw(), ctx.rules)


def preview_cleaning_rules(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the lines, EUR amount and qualifying countries each proposed rule would remove."""
    ctx = Shop(spark, data_dir, settings)
    valid_lines = ctx.admitted().filter(cleaning.passes(ctx.rules))
    return proposals.preview_impact(
        valid_lines, ctx.read("rule_proposals"), ctx.in_euros, ctx.policy
    )
