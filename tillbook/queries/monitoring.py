"""Reports on the run history of the daily refresh."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import monitoring
from tillbook.queries.shop import DEFAULT_SETTINGS, Settings, Shop


def refresh_freshness(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    check_time: datetime = datetime(2025, 7, 28, 18),
) -> DataFrame:
    """Flag workspaces with no successful refresh in the 24 hours before `check_time`."""
    shop = Shop(spark, data_dir, settings)
    return monitoring.freshness(shop.steps(), check_time)


def refresh_run_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each run's outcome and the step at which it stopped."""
    shop = Shop(spark, data_dir, settings)
    return monitoring.run_outcomes(shop.steps())


def refresh_step_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report daily failure and duration statistics per step, across all workspaces."""
    shop = Shop(spark, data_dir, settings)
    return monitoring.step_statistics(shop.steps())


def report_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find successful runs whose report is unparseable, fails checks or drifts from the previous one."""
    shop = Shop(spark, data_dir, settings)
    return monitoring.report_drift(shop.steps())
