"""Incremental jobs that apply the change feed, new FX quotes and approved rules to the shared tables.

Each job first initializes any tables it needs that are missing from the warehouse.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import changes, cleaning
from tillbook.operators.frames import union_by_name
from tillbook.operators.rates import quotes_as_of
from tillbook.plans import incremental_lines, incremental_money, money, orders
from tillbook.plans.incremental_money import RunningRevenue, RunningSpend
from tillbook.queries.shop import CLOSING_RUN_TIME, DEFAULT_SETTINGS, Settings, Shop
from tillbook.schemas import LINE_KEY
from tillbook.sources.scratch import materialize


def incremental_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert feed lines newer than the high watermark (the latest stored order timestamp)."""
    shop = _setup_partitioned_lines(spark, data_dir, settings)
    incremental_lines.load_after_watermark(shop.warehouse, shop.feed(), shop.rules)
    return _read_clean_with_metadata(
        shop, "order_date", "_merge_action AS merge_action"
    )


def merge_changed_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge all new and changed lines so that the clean table matches a full refresh."""
    shop = _setup_partitioned_lines(spark, data_dir, settings)
    incremental_lines.merge_feed(shop.warehouse, shop.feed(), shop.rules)
    return _read_clean_with_metadata(
        shop, "if(_feed_id IS NULL, 'snapshot', 'feed') AS origin"
    )


def incremental_customer_spend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Update customer spend from the feed and FX quotes, and return current and previous totals."""
    shop = _setup_money_tables(spark, data_dir, settings)
    previous_spend = materialize(shop.warehouse.spend.read())
    _load_feed_and_quotes(shop)
    current_spend = shop.warehouse.spend.read()
    return incremental_money.with_previous_spend(
        current_spend, previous_spend, "previous_spend_eur"
    )


def incremental_country_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply the feed and return a snapshot of the revenue table after each weekly load."""
    shop = _setup_money_tables(spark, data_dir, settings)
    _load_feed_and_quotes(shop)
    return incremental_money.store_revenue_by_load(
        shop.warehouse, shop.snapshot(), shop.quotes(), shop.policy
    )


def reprice_running_totals(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    first_run: datetime = CLOSING_RUN_TIME,
) -> DataFrame:
    """Update running spend and revenue from new quotes, repricing only lines whose rate changed.

    Missing running totals are initialized from the merged feed, using rates as of `first_run`.
    """
    shop = _setup_partitioned_lines(spark, data_dir, settings)
    totals = RunningSpend(shop.warehouse, shop.policy), RunningRevenue(
        shop.warehouse, shop.policy
    )
    if not all(total.balances.table.exists() for total in totals):
        incremental_lines.merge_feed(shop.warehouse, shop.feed(), shop.rules)
        initial_quotes = quotes_as_of(shop.quotes(), first_run)
        incremental_money.sync_money_tables(shop.warehouse, initial_quotes, shop.policy)
    return incremental_money.reprice(shop.warehouse, shop.quotes(), shop.policy).select(
        "total_kind",
        "customer_id",
        "country",
        "previous_eur",
        "total_eur",
        "repriced_lines",
        "qualifies",
    )


def apply_approved_rules(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply the approved `rule_proposals` and exclude matching lines from spend and revenue.

    Returns the updated spend and revenue tables, plus the clean and quarantined row counts.
    """
    shop = Shop(spark, data_dir, settings)
    warehouse = shop.warehouse

    def refresh_stale_tables() -> None:
        shop.store_lines()
        table_inputs = [
            money.get_table_inputs(table)
            for table in (warehouse.spend, warehouse.revenue)
        ]
        if table_inputs != 2 * [shop.money_inputs()]:
            money.store_money_tables(
                warehouse, shop.clean(), shop.quotes(), shop.policy
            )

    refresh_stale_tables()
    # Rules match on raw strings, which the clean table does not retain, so its history is revalidated.
    orders.approve_rules(warehouse, shop.read("rule_proposals"))
    refresh_stale_tables()
    line_count = F.count("*").alias("line_count")
    summarizers = {
        warehouse.quarantine: lambda df: df.groupBy("reject_reason").agg(line_count),
        warehouse.clean: lambda df: df.agg(line_count),
        warehouse.spend: lambda df: df.toDF("customer_id", "amount_eur"),
        warehouse.revenue: lambda df: df.toDF("country", "amount_eur"),
    }
    return union_by_name(
        *(
            summarize(t.read()).withColumn("table_name", F.lit(t.name))
            for t, summarize in summarizers.items()
        )
    ).select(
        "table_name",
        "reject_reason",
        "customer_id",
        "country",
        "line_count",
        "amount_eur",
    )


def merge_fx_rates(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    first_run: datetime = CLOSING_RUN_TIME,
) -> DataFrame:
    """Upsert rates for the feed's dates and for quotes published since the rate table was built."""
    shop = Shop(spark, data_dir, settings)
    if not shop.warehouse.rates.exists():
        initial_quotes = quotes_as_of(shop.quotes(), first_run)
        money.store_quoted_rates(
            shop.warehouse, shop.clean_with_copies(), initial_quotes, shop.policy
        )
    lines = union_by_name(
        shop.clean_with_copies(), cleaning.passing_lines(shop.feed(), shop.rules)
    )
    return incremental_money.merge_rates(
        shop.warehouse, lines, shop.quotes(), shop.policy
    )


def restate_customer_spend(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    first_run: datetime = CLOSING_RUN_TIME,
) -> DataFrame:
    """Restate spend for customers whose lines were converted at a superseded rate."""
    shop = Shop(spark, data_dir, settings)
    warehouse = shop.warehouse
    clean_df = shop.clean_for_reuse("customer_id")
    if not warehouse.rates.exists():
        money.store_quoted_rates(
            warehouse, clean_df, quotes_as_of(shop.quotes(), first_run), shop.policy
        )
    return incremental_money.restate_spend(
        warehouse, clean_df, shop.quotes(), shop.policy
    )


def release_quarantined_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Release quarantined lines corrected by the feed and report the status of the rest."""
    shop = _setup_partitioned_lines(spark, data_dir, settings)
    return incremental_lines.release_quarantine(
        shop.warehouse, shop.feed(), shop.rules
    ).select(
        *LINE_KEY, "reject_reason", "feed_id", "new_reason", "resolution", "line_total"
    )


def line_change_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each feed line's versions with their validity intervals, excluding no-op changes."""
    shop = Shop(spark, data_dir, settings)
    return changes.change_history(shop.feed(), shop.snapshot())


def lines_missed_by_mark(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the late-arriving and updated lines missed by the watermark in `incremental_load`."""
    shop = Shop(spark, data_dir, settings)
    return changes.missed_by_watermark(shop.feed(), shop.snapshot(), shop.rules)


def feed_delay_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the lookback window a load by order timestamp needs to capture late-arriving messages."""
    shop = Shop(spark, data_dir, settings)
    return changes.delay_profile(shop.feed())


def _setup_partitioned_lines(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Shop:
    shop = Shop(spark, data_dir, settings)
    shop.store_lines(by_date=True)
    return shop


def _setup_money_tables(spark: SparkSession, data_dir: str, settings: Settings) -> Shop:
    shop = _setup_partitioned_lines(spark, data_dir, settings)
    if not shop.warehouse.spend.exists():
        incremental_money.sync_money_tables(shop.warehouse, shop.quotes(), shop.policy)
    return shop


def _load_feed_and_quotes(shop: Shop) -> None:
    incremental_lines.merge_feed(shop.warehouse, shop.feed(), shop.rules)
    incremental_money.sync_money_tables(shop.warehouse, shop.quotes(), shop.policy)


def _read_clean_with_metadata(shop: Shop, *metadata_exprs: str) -> DataFrame:
    clean_table = shop.warehouse.clean
    return clean_table.read_stored().selectExpr(
        *clean_table.read().columns, *metadata_exprs
    )
