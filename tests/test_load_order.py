"""Incremental loads must match a full refresh despite failures, replays and out-of-order batches."""

from __future__ import annotations

import pytest

from tests.compare import (
    assert_matches_spec,
    assert_same_rows,
    collect_sorted_rows,
    specified,
)
from tests.faults import stopped_before_commit
from tillbook.operators import cleaning
from tillbook.plans.incremental_lines import merge_feed
from tillbook.plans.incremental_money import sync_money_tables, store_revenue_by_load
from tillbook.queries import incremental
from tillbook.queries.shop import Settings, Shop


def merged_lines_with_stops(shop, loads, warehouse, awkward_dir):
    for batch_df, table_name in zip(
        loads, ["orders_quarantine", "orders_clean", "feed_merged"]
    ):
        with stopped_before_commit(warehouse, table_name):
            merge_feed(warehouse, batch_df)
        merge_feed(warehouse, batch_df)
    files_before = warehouse.clean.read().inputFiles()
    rejected_ids = collect_sorted_rows(warehouse.rejected_messages.read(), "feed_id")

    merged_df = incremental.merge_changed_lines(
        warehouse.spark, awkward_dir, Settings(warehouse.root)
    )
    assert_matches_spec(merged_df, "merge_changed_lines", awkward_dir)
    assert sorted(merged_df.inputFiles()) == sorted(files_before)
    assert collect_sorted_rows(warehouse.rejected_messages.read(), "feed_id") == sorted(
        set(rejected_ids)
    )
    expected_quarantine_df = cleaning.build_quarantine(
        cleaning.validate_lines(shop.raw())
    )
    assert collect_sorted_rows(warehouse.quarantine.read()) == collect_sorted_rows(
        expected_quarantine_df
    )


def running_spend_with_stops(shop, loads, warehouse, awkward_dir):
    sync_money_tables(warehouse, shop.quotes())
    assert_matches_spec(warehouse.spend.read(), "customer_spend_eur", awkward_dir)
    merge_feed(warehouse, loads[0])
    for batch_df, table_name in zip(
        loads[1:], ["customer_spend_eur", "customer_spend_eur_balances"]
    ):
        with stopped_before_commit(warehouse, table_name):
            sync_money_tables(warehouse, shop.quotes().filter("quote_id % 2 = 0"))
        merge_feed(warehouse, batch_df)
    sync_money_tables(warehouse, shop.quotes())
    _, expected = specified("incremental_customer_spend", awkward_dir)
    assert_same_rows(
        collect_sorted_rows(warehouse.spend.read()), [row[:2] for row in expected]
    )


def weekly_revenue_with_a_repeat(shop, loads, warehouse, awkward_dir):
    sync_money_tables(warehouse, shop.quotes())
    for batch_df in [*loads, loads[0]]:
        merge_feed(warehouse, batch_df)
    sync_money_tables(warehouse, shop.quotes())
    history_df = store_revenue_by_load(warehouse, shop.snapshot(), shop.quotes())
    assert_matches_spec(history_df, "incremental_country_revenue", awkward_dir)


@pytest.fixture(scope="module")
def scenario_checks(spark, start_cases, awkward_dir):
    def run_scenario(scenario) -> None:
        shop = Shop(spark, awkward_dir)
        shop.store_lines(by_date=True)
        # The batches overlap and are not in arrival order.
        loads = [
            shop.feed().filter(f"feed_id % 3 = {n} OR feed_id % 7 = 0")
            for n in (2, 0, 1)
        ]
        scenario(shop, loads, shop.warehouse, awkward_dir)

    return start_cases(test_loads_in_any_order, run_scenario)


@pytest.mark.parametrize(
    "scenario",
    [merged_lines_with_stops, running_spend_with_stops, weekly_revenue_with_a_repeat],
)
def test_loads_in_any_order(scenario_checks, request, scenario):
    scenario_checks[request.node.name].result()
