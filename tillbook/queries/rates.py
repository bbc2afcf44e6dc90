"""Queries that build, audit and apply FX rates for the orders' reference dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import cleaning, landing, rate_audit
from tillbook.plans import money
from tillbook.queries.shop import DEFAULT_SETTINGS, MONEY_COLUMNS, Settings, Shop
from tillbook.schemas import RATE_KEY

_RATE_COLUMNS = ("currency", "fx_reference_date")


def build_fx_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store and return the rate table for the clean orders' dates, built from published quotes."""
    shop = Shop(spark, data_dir, settings)
    money.store_quoted_rates(
        shop.warehouse, shop.clean_with_copies(), shop.quotes(), shop.policy
    )
    return shop.warehouse.rates.read().orderBy(*RATE_KEY)


def pull_fx_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store and return the rate table for newly fetched orders, built from rate API responses."""
    shop = Shop(spark, data_dir, settings)
    lines = cleaning.passing_lines(landing.landed_lines(shop.pages()), shop.rules)
    money.store_rates_from_responses(
        shop.warehouse, lines, shop.read("fx_responses"), shop.policy
    )
    return shop.warehouse.rates.read()


def rate_pull_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report how often the rate API failed or changed its response for the fetched orders' dates."""
    shop = Shop(spark, data_dir, settings)
    raw_df = landing.landed_lines(shop.pages())
    clean_df = cleaning.clean_columns(raw_df, _RATE_COLUMNS, shop.rules)
    return rate_audit.audit_rate_responses(
        clean_df, shop.read("fx_responses"), shop.policy.currencies
    )


def fx_needs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the currencies and date range for which the clean orders require rates."""
    shop = Shop(spark, data_dir, settings)
    return rate_audit.rate_requirements(shop.clean(*_RATE_COLUMNS))


def fx_rates_as_of(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Look up the rate for each date and currency in use, flagging forward-filled and provisional rates."""
    shop = Shop(spark, data_dir, settings)
    return rate_audit.rates_in_use(shop.clean(*_RATE_COLUMNS), shop.quotes())


def fx_coverage_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the dates and currencies with no rate, and the amounts left unconverted as a result."""
    shop = Shop(spark, data_dir, settings)
    return rate_audit.coverage_gaps(
        shop.clean(*MONEY_COLUMNS), shop.quotes(), shop.policy
    )


def fx_correction_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the EUR impact of each quote correction on the sales converted at that quote."""
    shop = Shop(spark, data_dir, settings)
    return rate_audit.correction_impact(
        shop.sales(), shop.quotes(), shop.policy.currencies
    )


def fx_date_effect(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    currency: str = "RON",
) -> DataFrame:
    """Compare conversion at the reference date with conversion at the order date."""
    shop = Shop(spark, data_dir, settings)
    return rate_audit.rate_date_effect(
        shop.sales("country", "order_ts"), shop.quotes(), currency
    )


def order_lines_eur(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Convert each clean line to EUR using the rate for its reference date."""
    shop = Shop(spark, data_dir, settings)
    return shop.in_euros(shop.clean())
