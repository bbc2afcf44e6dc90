"""Customer spend reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import accounts, sketches, spend
from tillbook.plans import money
from tillbook.queries.shop import DEFAULT_SETTINGS, MONEY_COLUMNS, Settings, Shop


def customer_spend_eur(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store each customer's EUR spend on completed orders and return it in descending order."""
    ctx = Shop(spark, data_dir, settings)
    money.store_spend(
        ctx.warehouse, ctx.priced("customer_id"), ctx.policy, ctx.money_inputs()
    )
    return spend.sort_by_spend_desc(ctx.warehouse.spend.read())


def customer_spend_total(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the customer count and total spend as control totals for finance."""
    ctx = Shop(spark, data_dir, settings)
    return spend.spend_summary(ctx.spend())


def top_customers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    limit: int = 1000,
) -> DataFrame:
    """Return the top customers by spend."""
    ctx = Shop(spark, data_dir, settings)
    return spend.top_customers(ctx.spend(), limit)


def customer_spend_ranking(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank all customers by spend, with the cumulative share of spend at each rank."""
    ctx = Shop(spark, data_dir, settings)
    return spend.spend_ranking(ctx.spend())


def customer_spend_with_refunds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report how much including refunded lines would add to each customer's spend."""
    ctx = Shop(spark, data_dir, settings)
    return spend.spend_with_refunds(ctx.priced("customer_id"))


def trace_nonpositive_spend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Explain each customer total that is zero, negative or null."""
    ctx = Shop(spark, data_dir, settings)
    return spend.nonpositive_spend(ctx.priced("customer_id"), ctx.policy.statuses)


def customer_spend_other_base(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    currency: str = "RON",
) -> DataFrame:
    """Report spend in the given currency, including orders in every quoted currency."""
    ctx = Shop(spark, data_dir, settings)
    clean_lines = ctx.clean("customer_id", *MONEY_COLUMNS)
    return spend.spend_in_currency(
        clean_lines, ctx.quotes(), currency, ctx.policy.statuses
    )


def customer_cohort_spend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report monthly spend for customer cohorts defined by first-purchase month."""
    ctx = Shop(spark, data_dir, settings)
    return spend.cohort_spend(
        ctx.priced("customer_id", "order_ts"), ctx.policy.statuses
    )


def order_totals_eur(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each order's EUR total and flag orders with a rejected or unpriced line."""
    ctx = Shop(spark, data_dir, settings)
    return spend.order_totals(ctx.raw(), ctx.quotes(), ctx.policy)


def linked_customer_accounts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group the accounts that shared addresses connect, with each group's spend."""
    ctx = Shop(spark, data_dir, settings)
    return accounts.linked_accounts(ctx.clean_with_copies(), ctx.spend())


def approx_buyer_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate daily, rolling 30-day and cumulative distinct buyers per country."""
    ctx = Shop(spark, data_dir, settings)
    clean_lines = ctx.clean("status", "country", "customer_id", "order_ts")
    return sketches.buyer_counts(clean_lines, statuses=ctx.policy.statuses)
