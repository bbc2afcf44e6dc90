"""End-to-end pipeline runs, data quality checks and exports.

If a warehouse is configured, the checks and the export read its tables as is and fail if one is
missing. Otherwise they first build the tables from the data directory.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import changes, cleaning, quality
from tillbook.operators.frames import combine_single_rows, union_by_name
from tillbook.plans import export, money, publishing
from tillbook.plans.refresh import DailyRefresh, IncrementalRefresh, first_load
from tillbook.plans.steps import TIMEOUT_SECONDS
from tillbook.queries.shop import CLOSING_RUN_TIME, DEFAULT_SETTINGS, Settings, Shop
from tillbook.sources.scratch import materialize

_RUN_METRICS = (
    "fx_rows",
    *quality.REPORT_METRICS,
    "grand_total_eur",
    "revenue_total_eur",
)
_CATCH_UP_RUNS = tuple(
    CLOSING_RUN_TIME + timedelta(days=days) for days in (0, 1, 2, 31)
)
_GROUPED_BY = ("customer_id", "country", "category")


def source_to_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the initial full load, building all tables and the quality report from API responses.

    A failed step aborts the run. Pages and dates with no usable response are only reported.
    """
    shop = Shop(spark, data_dir, settings)
    pages = shop.pages()
    responses = shop.read("fx_responses")
    metrics = first_load(shop.warehouse, pages, responses, shop.policy)
    return metrics.select(
        "raw_rows", "clean_rows", "quarantine_rows", *_RUN_METRICS, "report"
    )


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    run_time: datetime = CLOSING_RUN_TIME,
    rates_from: str = money.QUOTES,
    timeout_seconds: float = TIMEOUT_SECONDS,
) -> DataFrame:
    """Refresh the rate, spend and revenue tables from the clean table and return the run metrics.

    Rates come from `fx_quotes` or `fx_responses` as of `run_time`. Restarting an interrupted run
    with the same `run_time` resumes from the step where it stopped.
    """
    shop = Shop(spark, data_dir, settings)
    refresh = replace(
        _build_daily_refresh(shop, rates_from), timeout_seconds=timeout_seconds
    )
    return refresh.run(run_time).select("run_date", *_RUN_METRICS, "message")


def incremental_daily_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    run_times: Sequence[datetime] = _CATCH_UP_RUNS,
    timeout_seconds: float = TIMEOUT_SECONDS,
) -> DataFrame:
    """Merge each day's new lines, updates and quotes into the stored tables and return the run metrics.

    After each run, the tables match a full refresh of the data available at that run time.
    """
    shop = Shop(spark, data_dir, settings)
    shop.store_lines(by_date=True)
    refresh = IncrementalRefresh(
        shop.warehouse,
        shop.rate_source(money.QUOTES),
        shop.policy,
        timeout_seconds=timeout_seconds,
        feed=shop.feed(),
    )
    reports = union_by_name(*map(refresh.run, run_times))
    return reports.select(
        "run_date", "clean_rows", "rejected_rows", *_RUN_METRICS, "message"
    )


def gated_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    sources: Sequence[str] = ("orders_raw", "order_feed"),
) -> DataFrame:
    """Refresh from each source in turn, publishing only runs that pass the quality gate.

    Expectations come from the policy, falling back to the metrics of the published tables. Each
    source is `orders_raw` or another input with its columns. The feed has no historical data, so
    with the default sources the second run demonstrates the gate blocking publication.
    """
    shop = Shop(spark, data_dir, settings)
    if not (shop.warehouse.spend.exists() and shop.warehouse.revenue.exists()):
        _build_daily_refresh(shop).run(CLOSING_RUN_TIME)
    expected = publishing.resolve_expectations(shop.warehouse, shop.policy.expected)
    refresh = publishing.GatedRefresh(
        shop.warehouse, shop.quotes(), expected, shop.policy
    )
    source_dfs = (
        shop.raw() if name == "orders_raw" else shop.read(name) for name in sources
    )
    runs = map(refresh.run, source_dfs)
    return union_by_name(
        *(run.select(F.lit(n).alias("run_no"), "*") for n, run in enumerate(runs, 1))
    )


def publish_named_tables(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    database: str = "tillbook",
) -> DataFrame:
    """Publish the six main tables to the catalog, built from the raw lines with the feed applied.

    A warehouse's first publication uses only the raw lines and is overwritten immediately.
    Returns control totals for each column, read back by table name in a separate session.
    """
    shop = Shop(spark, data_dir, settings)
    sources = [changes.apply_change_feed(shop.raw(), shop.feed())]
    if not shop.warehouse.table("published/orders_raw").exists():
        sources.insert(0, shop.raw())
    for source in sources:
        publishing.publish_tables(
            shop.warehouse, source, shop.quotes(), database, shop.policy
        )
    table_names = [table.name for table in shop.warehouse.main_tables()]
    return publishing.describe_published(spark, database, table_names)


def daily_refresh_restart(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    run_time: datetime = CLOSING_RUN_TIME + timedelta(days=1),
    stop_at: str = "customer_spend",
) -> DataFrame:
    """Simulate a restart: complete one daily run, interrupt the next at `stop_at`, then resume it.

    Returns the resulting rows of the rate, spend and revenue tables.
    """
    shop = Shop(spark, data_dir, settings)
    refresh = _build_daily_refresh(shop)
    refresh.run(run_time - timedelta(days=1))
    refresh.rehearse_stop(run_time, stop_at)

    restarted_shop = Shop(
        spark, data_dir, replace(settings, warehouse_dir=shop.warehouse.root)
    )
    _build_daily_refresh(restarted_shop).run(run_time)
    warehouse = restarted_shop.warehouse
    return union_by_name(
        _with_table_name("fx_rates", warehouse.rates.read(), "rate_to_eur"),
        _with_table_name(
            "customer_spend_eur", warehouse.spend.read(), "total_spend_eur"
        ),
        _with_table_name(
            "country_category_revenue", warehouse.revenue.read(), "revenue_eur"
        ),
    ).select("table_name", "fx_date", "currency", "customer_id", "country", "amount")


def data_quality_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check the rate, spend and revenue tables, primarily for orders with a missing FX rate."""
    shop = Shop(spark, data_dir, settings)
    return _quality_row(shop)


def quality_verdicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a pass/fail result for each data quality expectation, for a scheduler to gate on.

    Expectations set in the policy tighten the bounds on `customers` and add further checks.
    """
    shop = Shop(spark, data_dir, settings)
    if shop.is_persistent:
        clean_df = shop.warehouse.clean.read()
        breakdown = cleaning.reason_breakdown(shop.warehouse.quarantine.read())
    else:
        columns = [*_GROUPED_BY, *cleaning.PRICING_COLUMNS]
        lines = materialize(
            cleaning.cast_lines(
                cleaning.validate_and_select(shop.raw(), columns, shop.rules)
            )
        )
        clean_df = lines.filter("reject_reason IS NULL")
        breakdown = cleaning.validated_reason_breakdown(lines)
        money.store_money_tables(shop.warehouse, clean_df, shop.quotes(), shop.policy)
    reconciliation = quality.reconciliation_metrics(
        shop.raw(), clean_df, breakdown, shop.policy.currencies
    )
    warehouse = shop.warehouse
    expected = shop.policy.expected
    metrics = [money.stored_quality_metrics(warehouse, clean_df), reconciliation]
    if quality.configured_expectations(expected):
        money_tables = warehouse.spend.read(), warehouse.revenue.read()
        metrics.append(quality.expectation_metrics(*money_tables, expected))
    return quality.evaluate_expectations(
        combine_single_rows(*metrics), quality.all_expectations(expected)
    )


def export_results_csv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export the result tables as CSV, and return control totals read back from the files."""
    shop = Shop(spark, data_dir, settings)
    return export.export_results(shop.warehouse, _quality_row(shop))


def _build_daily_refresh(shop: Shop, rates_from: str = money.QUOTES) -> DailyRefresh:
    """Create the daily refresh job, first rebuilding the clean table if it is missing or stale."""
    shop.store_lines()
    rate_source = shop.rate_source(rates_from)
    return DailyRefresh(shop.warehouse, rate_source, shop.policy, rates_from=rates_from)


def _quality_row(shop: Shop) -> DataFrame:
    if shop.is_persistent:
        clean_df = shop.warehouse.clean.read()
    else:
        clean_df = shop.clean_for_reuse(*_GROUPED_BY)
        money.store_money_tables(shop.warehouse, clean_df, shop.quotes(), shop.policy)
    return money.check_tables(shop.warehouse, clean_df).drop("revenue_total_eur")


def _with_table_name(table_name: str, rows: DataFrame, amount_col: str) -> DataFrame:
    return rows.withColumnRenamed(amount_col, "amount").withColumn(
        "table_name", F.lit(table_name)
    )
