"""Tests for the daily refresh and initial load: step ordering, retries, alerts and restarts."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime, timedelta
from threading import Event
from unittest.mock import Mock

import pytest

from tests.compare import collect_sorted_rows
from tests.faults import stopped_before_commit
from tests.rows import make_df, make_line, make_page, make_quote
from tillbook.operators import cleaning, monitoring, rates
from tillbook.plans import steps
from tillbook.plans.refresh import DailyRefresh, first_load, first_load_log, refresh_log
from tillbook.sources.warehouse import Warehouse

MONDAY = datetime(2025, 3, 3, 6)
TUESDAY = datetime(2025, 3, 4, 6)

# EUR value of the single test order at the FX rates available on Monday and Tuesday.
ON_MONDAY, ON_TUESDAY = 100_000.0, 80_000.0


@pytest.fixture
def refresh(spark, warehouse) -> DailyRefresh:
    raw_df = make_df(
        spark, [make_line(currency="RON", unit_price="400000")], "orders_raw"
    )
    warehouse.clean.replace(cleaning.clean_lines(raw_df))
    quotes_df = make_df(
        spark,
        [make_quote(1, "2025-02-28", 4.0), make_quote(2, "2025-03-03", 5.0)],
        "fx_quotes",
    )
    return DailyRefresh(
        warehouse, rates.from_quotes(quotes_df), send=Mock(), alert=Mock()
    )


@pytest.fixture
def sleep(monkeypatch) -> Mock:
    monkeypatch.setattr(steps, "sleep", Mock())
    return steps.sleep


def get_spend_and_revenue(warehouse: Warehouse) -> list[float]:
    return [table.read().first()[1] for table in (warehouse.spend, warehouse.revenue)]


def get_run_outcomes(warehouse: Warehouse) -> list[tuple]:
    runs_df = monitoring.run_outcomes(refresh_log(warehouse).steps())
    return collect_sorted_rows(
        runs_df, "run_id", "run_status", "stopped_step", "retries"
    )


def test_rerun_produces_same_report_and_passes_freshness_check(refresh, warehouse):
    assert collect_sorted_rows(refresh.run(MONDAY)) == collect_sorted_rows(
        refresh.run(MONDAY)
    )
    refresh.send.assert_called_with(
        "This is today's report (2025-03-03): "
        "Data quality — missing_rates=0, negatives=0, customers=1, countries=1"
    )
    assert get_spend_and_revenue(warehouse) == [ON_MONDAY, ON_MONDAY]
    log_df = refresh_log(warehouse).steps()
    now = datetime.now(UTC)
    assert collect_sorted_rows(monitoring.freshness(log_df, now), "overdue") == [
        (False,)
    ]
    assert collect_sorted_rows(
        monitoring.freshness(log_df, now + timedelta(hours=25)), "overdue"
    ) == [(True,)]
    assert collect_sorted_rows(monitoring.report_drift(log_df), "verdict") == [
        ("ok",),
        ("ok",),
    ]


def test_rate_step_alerts_after_three_failed_attempts(refresh, warehouse, sleep):
    with stopped_before_commit(warehouse, "fx_rates"):
        refresh.run(MONDAY)
    assert [call.args for call in sleep.call_args_list] == [(90,), (90,)]
    assert get_run_outcomes(warehouse) == [(1, "failed", "fx_rates", 2)]
    assert collect_sorted_rows(refresh_log(warehouse).alerts(), "step_name") == [
        ("fx_rates",)
    ]
    assert not warehouse.spend.exists()
    refresh.alert.assert_called_once()
    refresh.send.assert_not_called()


def test_timed_out_step_is_cancelled_logged_and_triggers_alert(
    spark, refresh, warehouse
):
    def simulate_hang(dates_df, *args):
        blocking_df = spark.range(1).filter(
            "reflect('java.lang.Thread', 'sleep', 600000L) = ''"
        )
        try:
            blocking_df.count()
        finally:
            job_ended.set()

    job_ended = Event()
    with pytest.raises(steps.StepFailed, match="cancelled after 2 seconds"):
        replace(
            refresh, rate_source=simulate_hang, rate_retries=0, timeout_seconds=2
        ).run(MONDAY)
    assert job_ended.wait(60) and not warehouse.spend.exists()
    attempts_df = refresh_log(warehouse).steps()
    assert collect_sorted_rows(attempts_df, "step_name", "outcome") == [
        ("fx_rates", "TimedOut")
    ]
    refresh.alert.assert_called_once()


def test_successful_retry_does_not_alert(refresh, warehouse, sleep):
    rate_sources = iter(
        [Mock(side_effect=OSError("made-up outage")), refresh.rate_source]
    )
    replace(refresh, rate_source=lambda *args: next(rate_sources)(*args)).run(MONDAY)
    assert get_run_outcomes(warehouse) == [(1, "succeeded", None, 1)]
    refresh.alert.assert_not_called()


@pytest.mark.parametrize(
    ("table", "step", "meanwhile"),
    [
        ("customer_spend_eur", "customer_spend", [ON_MONDAY, ON_MONDAY]),
        ("country_category_revenue", "country_revenue", [ON_TUESDAY, ON_MONDAY]),
        ("data_quality", "data_quality_check", [ON_TUESDAY, ON_TUESDAY]),
    ],
)
def test_failed_run_resumes_from_persisted_state(
    spark, refresh, warehouse, table, step, meanwhile
):
    refresh.run(MONDAY)
    with stopped_before_commit(warehouse, table):
        refresh.run(TUESDAY)
    assert get_spend_and_revenue(warehouse) == meanwhile
    assert get_run_outcomes(warehouse)[1] == (2, "failed", step, 0)

    replace(refresh, warehouse=Warehouse(spark, warehouse.root)).run(TUESDAY)
    assert get_spend_and_revenue(warehouse) == [ON_TUESDAY, ON_TUESDAY]
    assert get_run_outcomes(warehouse)[1] == (2, "succeeded", None, 1)
    assert warehouse.rates.head().version == 2


def test_different_run_time_does_not_resume_interrupted_run(refresh, warehouse):
    refresh.rehearse_stop(MONDAY, "country_revenue")
    refresh.run(TUESDAY)
    assert get_spend_and_revenue(warehouse) == [ON_TUESDAY, ON_TUESDAY]


def test_first_load_stops_at_failed_step_and_can_be_rerun(spark, warehouse):
    records = [make_line(), make_line(), make_line(currency="RON")]
    pages_df = make_df(
        spark,
        [make_page(1, records), make_page(2, None, range_start=1000)],
        "order_pages",
    )
    responses_df = make_df(spark, [], "fx_responses")
    with stopped_before_commit(warehouse, "orders_quarantine"):
        first_load(warehouse, pages_df, responses_df)
    assert not warehouse.rates.exists()
    assert collect_sorted_rows(first_load_log(warehouse).alerts(), "step_name") == [
        ("clean_orders",)
    ]

    metrics_df = first_load(warehouse, pages_df, responses_df)
    metric_columns = (
        "raw_rows",
        "clean_rows",
        "quarantine_rows",
        "missing_rates",
        "grand_total_eur",
    )
    assert collect_sorted_rows(metrics_df, *metric_columns) == [(3, 2, 1, 1, 10.0)]
