"""Reports on revenue by country."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import revenue, sketches
from tillbook.plans import money
from tillbook.queries.shop import (
    DEFAULT_SETTINGS,
    MONEY_COLUMNS,
    PERIOD_END,
    PERIOD_START,
    Settings,
    Shop,
)

_MARKET = ("country", "category")


def country_category_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store and return Books and Electronics revenue for countries above the threshold."""
    shop = Shop(spark, data_dir, settings)
    money.store_revenue(
        shop.warehouse, shop.priced(*_MARKET), shop.policy, shop.money_inputs()
    )
    return revenue.sort_by_revenue_desc(shop.warehouse.revenue.read())


def countries_below_threshold(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the countries excluded by the revenue threshold, with their shortfall."""
    shop = Shop(spark, data_dir, settings)
    return revenue.below_threshold(shop.priced(*_MARKET), shop.policy)


def revenue_lost_to_spelling(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report revenue excluded per country due to unnormalized labels such as 'books' or 'RON '."""
    shop = Shop(spark, data_dir, settings)
    clean_df = shop.clean(*_MARKET, *MONEY_COLUMNS)
    return revenue.revenue_lost_to_label_variants(clean_df, shop.quotes(), shop.policy)


def revenue_subtotals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute revenue, refund and buyer subtotals by country, category and channel."""
    shop = Shop(spark, data_dir, settings)
    return revenue.subtotals(shop.priced(*_MARKET, "channel", "customer_id"))


def daily_revenue_trend(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    first_day: date = PERIOD_START,
    last_day: date = PERIOD_END,
) -> DataFrame:
    """Report each country's daily revenue over a date range and its progress against the threshold."""
    shop = Shop(spark, data_dir, settings)
    return revenue.daily_trend(
        shop.priced(*_MARKET, "order_ts"), first_day, last_day, shop.policy
    )


def top_products_by_country(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    limit: int = 10,
) -> DataFrame:
    """List the top products by revenue for each country in the revenue table."""
    shop = Shop(spark, data_dir, settings)
    return revenue.top_products(shop.priced(*_MARKET, "sku", "qty"), limit, shop.policy)


def country_revenue_by_run_day(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    first_run: date = date(2025, 6, 28),
    last_run: date = date(2025, 7, 11),
) -> DataFrame:
    """Replay daily refreshes to show how newly published rates affect the revenue table."""
    shop = Shop(spark, data_dir, settings)
    clean_df = shop.clean(*_MARKET, *MONEY_COLUMNS)
    return revenue.revenue_by_run_day(
        clean_df, shop.quotes(), first_run, last_run, policy=shop.policy
    )


def approx_line_value_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the median and upper percentiles of line values per country and category."""
    shop = Shop(spark, data_dir, settings)
    return sketches.line_value_quantiles(
        shop.priced(*_MARKET), statuses=shop.policy.statuses
    )
