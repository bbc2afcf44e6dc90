"""Scenarios that run jobs in sequence on a persistent warehouse and check hand-computed amounts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.compare import collect_sorted_rows
from tests.faults import stopped_before_commit
from tests.rows import (
    add_input_file,
    make_line,
    message,
    make_page,
    make_rule_proposal,
    make_quote,
    write_inputs,
)
from tillbook.plans.publishing import gate_log
from tillbook.policy import DEFAULT_POLICY, Expected, Policy
from tillbook.queries.catalog import all_queries
from tillbook.queries.shop import Settings
from tillbook.sources.warehouse import Warehouse

# This line is worth EUR 100,000 at the forward-filled rate and EUR 80,000 at the actual rate.
RON_LINE = make_line(
    currency="RON", unit_price="400000", fx_reference_date="2025-07-02"
)
CARRIED = make_quote(1, "2025-06-30", 4.0)
REAL = make_quote(2, "2025-07-02", 5.0)


@dataclass
class WarehouseHarness:
    """An input directory that accumulates files, and a warehouse that persists across job runs."""

    spark: SparkSession
    folder: Path

    def __post_init__(self) -> None:
        write_inputs(self.folder)
        self.warehouse = Warehouse(self.spark, f"{self.folder}/tables")

    def add(self, **inputs: list) -> None:
        for input_name, rows in inputs.items():
            add_input_file(self.folder, input_name, rows)

    def run(
        self, query_name: str, policy: Policy = DEFAULT_POLICY, **options
    ) -> DataFrame:
        settings = Settings(self.warehouse.root, policy)
        return all_queries()[query_name](
            self.spark, str(self.folder), settings, **options
        )

    def plain(self, table_name: str) -> list[tuple]:
        """Return a table's sorted rows, read directly from Parquet without the library."""
        return collect_sorted_rows(
            self.spark.read.parquet(self.warehouse.path(table_name))
        )


def running_totals_follow_new_quotes(site):
    site.add(orders_raw=[RON_LINE], fx_quotes=[CARRIED])
    site.add(order_feed=[message(1, "2025-07-01", sku="")])
    assert collect_sorted_rows(
        site.run("incremental_country_revenue"), "revenue_eur"
    ) == [(100_000,)]
    site.add(fx_quotes=[REAL])
    assert collect_sorted_rows(site.run("incremental_customer_spend")) == [
        (1, 80_000, 100_000)
    ]
    assert collect_sorted_rows(
        site.run("incremental_country_revenue"), "revenue_eur"
    ) == [(80_000,)]


def a_repriced_line_is_taken_back_at_its_new_amount(site):
    site.add(orders_raw=[RON_LINE, make_line(sku="P-2")], fx_quotes=[CARRIED])
    site.run("incremental_customer_spend")
    site.add(fx_quotes=[REAL])
    site.run("merge_fx_rates")
    for expected_row in [(100_010, 80_010, 1), (80_010, 80_010, 0)]:
        totals_df = site.run("reprice_running_totals")
        assert collect_sorted_rows(
            totals_df, "previous_eur", "total_eur", "repriced_lines"
        ) == 2 * [expected_row]
    site.add(order_feed=[message(1, "2025-07-03", status="refunded")])
    site.run("incremental_customer_spend")
    assert site.plain("customer_spend_eur") == [(1, 10)]
    assert site.plain("country_category_revenue") == []


def spend_is_restated_although_the_rates_were_merged_first(site):
    site.add(orders_raw=[RON_LINE], fx_quotes=[CARRIED, REAL])
    site.run("daily_refresh")
    assert site.run("quality_verdicts").filter("NOT passed").isEmpty()
    site.run("merge_fx_rates")
    assert collect_sorted_rows(site.run("restate_customer_spend")) == [
        (1, 1, 100_000, 80_000)
    ]
    assert site.plain("customer_spend_eur") == [(1, 80_000)]


def stale_tables_are_passed_over(site):
    site.add(orders_raw=[make_line()])
    site.run("build_fx_rates")
    site.add(
        orders_raw=[
            make_line(sku="P-2", unit_price="90", fx_reference_date="2025-03-05")
        ]
    )
    site.run("clean_orders")
    assert collect_sorted_rows(site.run("customer_spend_eur")) == [(1, 100)]
    site.run("daily_refresh")
    assert site.run("top_customers", Policy(statuses=("refunded",))).isEmpty()
    site.add(order_pages=[make_page(1, [make_line(unit_price="7")])])
    site.run("ingest_order_pages")
    assert collect_sorted_rows(site.run("top_customers")) == [(1, 1, 7)]


def merged_and_released_lines_reach_every_report(site):
    site.add(orders_raw=[make_line(), make_line(), make_line(sku="broken", qty="0")])
    site.run("daily_refresh")
    site.add(order_feed=[message(1, "2025-07-01", sku="P-2", unit_price="90")])
    site.run("merge_changed_lines")
    assert collect_sorted_rows(site.run("top_customers")) == [(1, 1, 100)]
    site.add(order_feed=[message(2, "2025-07-02", sku="broken", qty="2")])
    site.run("release_quarantined_lines")
    assert site.run("daily_refresh").first().grand_total_eur == 120
    reconciliation_df = site.run("quality_verdicts").filter(
        "check_name = 'rows_accounted'"
    )
    assert collect_sorted_rows(reconciliation_df, "observed", "passed") == [(4, True)]
    assert site.run("clean_orders").count() == 3


def a_stopped_or_repeated_day_changes_no_other(site):
    site.add(orders_raw=[RON_LINE], fx_quotes=[CARRIED, REAL])
    site.add(order_feed=[message(1, "2025-07-02", sku="P-2")])
    first_run, second_run, third_run = (datetime(2025, 7, day, 6) for day in (1, 2, 3))
    site.run("incremental_daily_refresh", run_times=[first_run])
    with stopped_before_commit(site.warehouse, "orders_clean"):
        site.run("incremental_daily_refresh", run_times=[second_run])
    reports_df = site.run("incremental_daily_refresh", run_times=[third_run, first_run])
    assert collect_sorted_rows(reports_df, "clean_rows", "grand_total_eur") == [
        (1, 100_000),
        (2, 80_010),
    ]
    assert site.plain("customer_spend_eur") == [(1, 80_010)]


def approved_rules_stay_in_force_and_keep_their_reasons(site):
    site.add(orders_raw=[make_line(), make_line(sku="P-2", unit_price="9999")])
    site.add(rule_proposals=[make_rule_proposal(9, "unit_price", "above", "1e3")])
    site.run("apply_approved_rules")
    site.add(rule_proposals=[make_rule_proposal(3, "sku", "equals", "P-2")])
    site.add(order_feed=[message(1, "2025-07-01", sku="P-3", unit_price="5000")])
    site.run("merge_changed_lines")
    summary_df = site.run("apply_approved_rules")
    assert collect_sorted_rows(
        summary_df, "reject_reason", "line_count", "amount_eur"
    ) == [
        (None, None, 10),
        (None, 1, None),
        ("rule 9", 2, None),
    ]
    versions = [table.head().version for table in site.warehouse.main_tables()]
    site.run("apply_approved_rules")
    assert [table.head().version for table in site.warehouse.main_tables()] == versions


def a_run_far_from_the_expected_figures_is_not_published(site):
    site.add(orders_raw=[make_line()], fx_quotes=[make_quote(1, "2025-03-03", 5.0)])
    site.run("daily_refresh")
    strict_policy = Policy(expected=Expected(customers=100, countries=["RO"]))
    failed_checks_df = site.run("quality_verdicts", strict_policy).filter(
        "NOT passed AND max_allowed IS NOT NULL"
    )
    assert collect_sorted_rows(failed_checks_df.drop("passed")) == [
        ("customers", 1, 90, 110),
        ("missing_countries", 1, 0, 0),
    ]
    site.add(orders_raw=[make_line(customer_id="2", unit_price="1")])
    blocked_run_df = site.run("gated_refresh", strict_policy, sources=["orders_raw"])
    assert collect_sorted_rows(blocked_run_df) == [
        (1, 2, 11, False, True, 1, False, 10)
    ]
    (alert,) = gate_log(site.warehouse).alerts().collect()
    assert "100 customers" in alert.message and "RO" in alert.message
    site.run(
        "gated_refresh", Policy(expected=Expected(customers=2)), sources=["orders_raw"]
    )
    assert site.plain("customer_spend_eur") == [(1, 10), (2, 1)]


def a_second_export_replaces_the_first(site):
    for customer_id in "12":
        site.add(orders_raw=[make_line(customer_id=customer_id)])
        for query_name in ("clean_orders", "daily_refresh", "export_results_csv"):
            site.run(query_name)
    exported_df = site.spark.read.csv(
        site.warehouse.path("exports/customer_spend_eur"), header=True
    )
    assert collect_sorted_rows(exported_df) == [("1", "10.0"), ("2", "10.0")]
    assert (len(site.plain("orders_clean")), site.plain("orders_quarantine")) == (2, [])


def every_unanswered_date_is_reported(site):
    days = [date(2020, 1, 1) + timedelta(days=n) for n in range(1500)]
    site.add(
        order_pages=[
            make_page(1, [make_line(fx_reference_date=str(day)) for day in days])
        ]
    )
    site.run("pull_fx_rates")
    assert site.plain("fx_unanswered_dates") == [(day, "RON") for day in days]


@pytest.fixture(scope="module")
def scenario_checks(spark, start_cases, tmp_path_factory):
    root = tmp_path_factory.mktemp("sites")
    return start_cases(
        test_scenario,
        lambda scenario: scenario(WarehouseHarness(spark, root / uuid4().hex)),
    )


@pytest.mark.parametrize(
    "scenario",
    [
        running_totals_follow_new_quotes,
        a_repriced_line_is_taken_back_at_its_new_amount,
        spend_is_restated_although_the_rates_were_merged_first,
        stale_tables_are_passed_over,
        merged_and_released_lines_reach_every_report,
        a_stopped_or_repeated_day_changes_no_other,
        approved_rules_stay_in_force_and_keep_their_reasons,
        a_run_far_from_the_expected_figures_is_not_published,
        a_second_export_replaces_the_first,
        every_unanswered_date_is_reported,
    ],
)
def test_scenario(scenario_checks, request, scenario):
    scenario_checks[request.node.name].result()
