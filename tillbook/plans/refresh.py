"""Pipelines that produce the data quality report: the initial full load and daily refreshes."""

from __future__ import annotations

import json
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.times import as_utc, timestamp_literal
from tillbook.operators.frames import row_counts, combine_single_rows
from tillbook.operators.rates import RateSource, required_rate_dates
from tillbook.plans import money, orders
from tillbook.plans.incremental_lines import merge_feed
from tillbook.plans.incremental_money import RunningRevenue, RunningSpend
from tillbook.plans.reporting import log
from tillbook.plans.steps import (
    TIMEOUT_SECONDS,
    ExitValues,
    Step,
    StepFailed,
    run_steps,
)
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.sources.run_log import Run, RunLog
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Table
from tillbook.sources.warehouse import Warehouse

MESSAGE_FORMAT = "This is today's report ({run_date}): {report}"


def refresh_log(warehouse: Warehouse, workspace_id: int = 0) -> RunLog:
    """Return the run log for a warehouse's daily refreshes."""
    return RunLog(warehouse.spark, warehouse.path("runs/daily_refresh"), workspace_id)


def first_load_log(warehouse: Warehouse) -> RunLog:
    """Return the run log for a warehouse's full loads."""
    return RunLog(warehouse.spark, warehouse.path("runs/first_load"))


def quality_report(warehouse: Warehouse) -> Table:
    """Return the single-row table holding the latest run's data quality metrics."""
    return warehouse.table("data_quality")


@dataclass(frozen=True)
class DailyRefresh:
    """Rebuilds rates, spend and revenue from stored clean lines, then checks and reports quality.

    Order lines rarely change, but rates change daily as actual quotes replace those forward-filled
    to future reference dates. `clean` is an optional clean table outside the warehouse, and
    `rates_from` names the input that `rate_source` reads. `send` receives the report and `alert`
    receives failure messages; pass callbacks that post to chat or email.
    """

    warehouse: Warehouse
    rate_source: RateSource
    policy: Policy = DEFAULT_POLICY
    clean: Table | None = None
    rates_from: str = money.QUOTES
    rate_retries: int = 2
    retry_seconds: float = 90
    timeout_seconds: float = TIMEOUT_SECONDS
    workspace_id: int = 0
    send: Callable[[str], None] = log.info
    alert: Callable[[str], None] = log.error

    def run(self, run_time: datetime) -> DataFrame:
        """Refresh using rates as of `run_time` and return the quality metrics with the run date.

        If the latest run had the same inputs and did not finish, resume at the step where it
        stopped. Data quality issues are reported but don't fail the run.
        """
        run = self._open_run(run_time)
        exit_values = run_steps(
            run, self.steps(run_time), self.alert, self.timeout_seconds
        )
        return (
            quality_report(self.warehouse)
            .read()
            .withColumn("run_date", F.lit(as_utc(run_time).date()))
            .withColumn("message", F.lit(exit_values["send_report"]))
        )

    def rehearse_stop(self, run_time: datetime, step_name: str) -> None:
        """Run with a failure injected into one step, to test alerting and restart."""

        def inject_failure(_: ExitValues) -> None:
            raise RuntimeError("stopped on purpose for a restart drill")

        steps = self.steps(run_time)
        step_index = [step.name for step in steps].index(step_name)
        steps[step_index] = replace(steps[step_index], action=inject_failure, retries=0)
        with suppress(StepFailed):
            run_steps(self._open_run(run_time), steps, self.alert)

    def steps(self, run_time: datetime) -> list[Step]:
        """Build the steps for one run. Steps exchange data only through stored tables."""
        read_clean = self._clean_table().read

        def store_rates(_: ExitValues) -> None:
            rates = self.rate_source(
                required_rate_dates(read_clean()), run_time, self.policy.currencies
            )
            money.store_rates(self.warehouse, rates, self.policy, self.rates_from)

        def send_report(exit_values: ExitValues) -> str:
            run_date = as_utc(run_time).date()
            message = MESSAGE_FORMAT.format(
                run_date=run_date, report=exit_values["data_quality_check"]
            )
            self.send(message)
            return message

        return [
            Step("fx_rates", store_rates, self.rate_retries, self.retry_seconds),
            *_money_steps(self.warehouse, read_clean, self.policy),
            Step("send_report", send_report),
        ]

    def _clean_table(self) -> Table:
        return self.clean or self.warehouse.clean

    def _open_run(self, run_time: datetime) -> Run:
        clean_table = self._clean_table()
        inputs = {
            "run_time": as_utc(run_time).isoformat(),
            "clean_table": f"{clean_table.path}@{clean_table.head().version}",
            "policy": repr(replace(self.policy, rules=())),
        }
        return refresh_log(self.warehouse, self.workspace_id).open_run(inputs)


@dataclass(frozen=True, kw_only=True)
class IncrementalRefresh(DailyRefresh):
    """A daily refresh that first merges the `feed` and updates only the affected rows.

    The clean table must be partitioned by date. Each run's metrics are stored in `daily_reports`.
    """

    feed: DataFrame

    def run(self, run_time: datetime) -> DataFrame:
        """Ingest messages and rates as of `run_time` and return the metrics with the run date.

        Tables are never rolled back: once a later run has started, an earlier one is a no-op and
        returns the metrics stored for its date, if any.
        """
        reports = self.warehouse.table("daily_reports")
        run_time_utc = as_utc(run_time)
        if run_time_utc.isoformat() >= self.warehouse.clean.head().notes.get(
            "run_time", ""
        ):
            self.warehouse.clean.note(run_time=run_time_utc.isoformat())
            metrics = super().run(run_time)
            counts = row_counts(
                clean_rows=self.warehouse.clean.read(),
                rejected_rows=self.warehouse.quarantine.read(),
            )
            reports.put_partition(
                combine_single_rows(counts, metrics), "run_date", run_time_utc.date()
            )
        return materialize(reports.read_stored([run_time_utc.date()]))

    def steps(self, run_time: datetime) -> list[Step]:
        warehouse, policy = self.warehouse, self.policy

        def merge_messages(_: ExitValues) -> None:
            arrived_messages = self.feed.filter(
                F.col("arrived_at") <= timestamp_literal(run_time)
            )
            merge_feed(warehouse, arrived_messages, policy.rules)

        def update_rates(_: ExitValues) -> None:
            dates = required_rate_dates(warehouse.clean.read())
            rates = self.rate_source(dates, run_time, policy.currencies)
            money.update_rates(warehouse, rates, policy, self.rates_from)

        def update_spend(_: ExitValues) -> None:
            RunningSpend(warehouse, policy).catch_up()

        def update_revenue(_: ExitValues) -> None:
            RunningRevenue(warehouse, policy).catch_up()

        *rebuild_steps, quality_step, report_step = super().steps(run_time)
        step_actions = zip(
            rebuild_steps, (update_rates, update_spend, update_revenue), strict=True
        )
        incremental_steps = (
            replace(step, action=action) for step, action in step_actions
        )
        return [
            Step("merge_feed", merge_messages),
            *incremental_steps,
            quality_step,
            report_step,
        ]


def first_load(
    warehouse: Warehouse,
    pages: DataFrame,
    responses: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    alert: Callable[[str], None] = log.error,
) -> DataFrame:
    """Build all six tables from both APIs' raw responses; return row counts and quality metrics."""

    def land_orders(_: ExitValues) -> str:
        return str(orders.land_pages(warehouse, pages).asDict())

    def clean_orders(_: ExitValues) -> str:
        counts = orders.clean_orders(
            warehouse, orders.source_lines(warehouse), policy.rules
        )
        return json.dumps(counts.asDict())

    def store_rates(_: ExitValues) -> None:
        money.store_rates_from_responses(
            warehouse, warehouse.clean.read(), responses, policy
        )

    steps = [
        Step("land_orders", land_orders),
        Step("clean_orders", clean_orders),
        Step("fx_rates", store_rates),
        *_money_steps(warehouse, warehouse.clean.read, policy),
    ]
    # Never resume a full load: new responses may have arrived since the previous attempt.
    exit_values = run_steps(
        first_load_log(warehouse).open_run({}, resume=False), steps, alert
    )
    counts = {
        name: F.expr(f"{count}L")
        for name, count in json.loads(exit_values["clean_orders"]).items()
    }
    return quality_report(warehouse).read().withColumns(counts)


def _money_steps(
    warehouse: Warehouse, read_clean: Callable[[], DataFrame], policy: Policy
) -> list[Step]:
    @cache
    def get_priced_lines() -> DataFrame:
        return money.price_at_stored_rates(warehouse, read_clean())

    def store_spend(_: ExitValues) -> None:
        money.store_spend(warehouse, get_priced_lines(), policy)

    def store_revenue(_: ExitValues) -> None:
        money.store_revenue(warehouse, get_priced_lines(), policy)

    def check_data_quality(_: ExitValues) -> str:
        report_table = quality_report(warehouse)
        report_table.replace(money.check_tables(warehouse, read_clean()))
        return report_table.read().first()["report"]

    return [
        Step("customer_spend", store_spend),
        Step("country_revenue", store_revenue),
        Step("data_quality_check", check_data_quality),
    ]
