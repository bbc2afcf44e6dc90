"""Tests for reports against hand-computed results for seven synthetic order lines."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.rows import make_line, message, make_page, make_quote, write_inputs
from tillbook.queries.catalog import all_queries

MARCH_4 = date(2025, 3, 4)
MARCH_8 = date(2025, 3, 8)
ORDERED = datetime(2025, 3, 4, 10, 11, 12)
LATER = datetime(2025, 3, 8, 9)

RAW_LINES = [
    make_line(),
    make_line(),
    # A Saturday order uses Friday's corrected rate of 5: RON 250,000 = EUR 50,000.
    make_line(
        order_id="A2",
        order_ts="08/03/2025 09:00",
        currency="RON",
        unit_price="250000",
        fx_reference_date="2025-03-08",
    ),
    make_line(order_id="A3", customer_id="2", status="refunded", country="DE", qty="3"),
    make_line(order_id="A4", status="test", category=None),
    make_line(order_id="A5", qty="two", category="Toys", country=" RO"),
    make_line(order_id="A6", currency="HUF", order_ts="soon"),
]
QUOTES = [
    make_quote(1, "2025-03-07", 4.0),
    make_quote(2, "2025-03-07", 5.0, "2025-03-09 08:00"),
]
FEED = [
    message(1, "2025-03-04 11:00"),
    message(2, "2025-03-06 11:00", status="refunded"),
]
RATE_RESPONSES = [
    {
        "response_id": n,
        "requested_date": MARCH_8,
        "fetched_at": LATER,
        "http_status": status,
    }
    | {"payload": f'{{"rates":{{"RON":{4 + n}}}}}'}
    for n, status in enumerate([200, 200, 503])
]
ATTEMPTS = [
    {"log_id": n, "workspace_id": 1, "run_id": n, "step_name": "fx_rates", "attempt": 1}
    | {
        "started_at": LATER,
        "ended_at": LATER + timedelta(seconds=10 * n),
        "outcome": outcome,
    }
    for n, outcome in enumerate(["Succeeded", "Succeeded", "TimedOut"], 1)
]

# Query name -> (filter predicate, selected columns, expected rows).
CASES = {
    "profile_raw_orders": (
        "true",
        "total_rows duplicate_rows null_category max_qty not_a_whole_number max_price distinct_sku",
        [(7, 1, 1, 3, 1, 250000, 1)],
    ),
    "profile_columns": (
        "column_name = 'country'",
        "*",
        [("country", 0, 0, 0, 1, 3, 2, 3, "RO", 5)],
    ),
    "profile_value_counts": (
        "field = 'category'",
        "value how_many",
        [("Books", 5), ("Toys", 1), (None, 1)],
    ),
    "profile_timestamp_formats": (
        "true",
        "ts_format line_count unreadable latest",
        [("iso", 5, 0, ORDERED), ("day_first", 1, 0, LATER), ("other", 1, 1, None)],
    ),
    "profile_key_candidates": (
        "key_columns IN ('order_id', 'sku+customer_id')",
        "*",
        [("order_id", 6, 0, 0, 1, 0, True), ("sku+customer_id", 2, 1, 5, 5, 0, False)],
    ),
    "profile_dependencies": (
        "determinant = 'sku' AND dependent IN ('category', 'currency')",
        "dependent checked_rows determinant_values conflicting_values minority_rows",
        [("category", 5, 1, 1, 1), ("currency", 6, 1, 1, 2)],
    ),
    "cleaning_step_counts": (
        "step_no IN (0, 1, 2, 3, 6)",
        "step_no quarantined remaining quarantined_so_far",
        [(0, 0, 7, 0), (1, 1, 6, 1), (2, 1, 5, 2), (3, 0, 5, 2), (6, 0, 5, 2)],
    ),
    "quarantine_breakdown": ("true", "*", [("duplicate row", 1), ("test order", 1)]),
    "cast_failures": ("true", "*", [("qty", "two", 1, 1), ("order_ts", "soon", 1, 1)]),
    "reconcile_money": (
        "true",
        "*",
        [
            ("EUR", "counted", 1, 10),
            ("EUR", "duplicate row", 1, 10),
            ("EUR", "test order", 1, 10),
            ("EUR", "refunded", 1, 30),
            ("EUR", "no amount", 1, None),
            ("RON", "counted", 1, 250000),
            ("HUF", "no rate", 1, 10),
        ],
    ),
    "fx_needs": (
        "all_currencies OR currency = 'EUR'",
        "*",
        [
            (True, None, 5, 0, MARCH_4, MARCH_8, 2),
            (False, "EUR", 3, 0, MARCH_4, MARCH_4, 1),
        ],
    ),
    "fx_rates_as_of": (
        "true",
        "currency line_count rate_to_eur stale_days rate_kind",
        [
            ("EUR", 3, 1, 0, "base"),
            ("HUF", 1, None, None, "none"),
            ("RON", 1, 5, 1, "provisional"),
        ],
    ),
    "revenue_subtotals": (
        "grouped_by IN ('total', 'country')",
        "country completed_lines refunded_lines revenue_eur refunded_eur buyers",
        [
            (None, 3, 1, 50010, 30, 1),
            ("RO", 2, 0, 50010, 0, 1),
            (" RO", 1, 0, 0, 0, 1),
            ("DE", 0, 1, 0, 30, 0),
        ],
    ),
    "daily_revenue_trend": (
        "month(order_date) = 3 AND day(order_date) IN (3, 4, 8, 10, 11)",
        "revenue_eur trailing_7d_eur cumulative_eur over_threshold",
        [
            (0, 0, 0, False),
            (10, 10, 10, False),
            (50000, 50010, 50010, True),
            (0, 50010, 50010, True),
            (0, 50000, 50010, True),
        ],
    ),
    "fx_correction_impact": (
        "true",
        "line_count eur_at_first eur_at_final",
        [(1, 62500, 50000)],
    ),
    "rate_pull_audit": ("true", "*", [(MARCH_8, "RON", 1, 3, 2, 2, 5)]),
    "refresh_step_stats": ("true", "*", [(MARCH_8, "fx_rates", 3, 2, 0, 1, 15, 20)]),
    "feed_label_drift": (
        "field = 'status'",
        "value snapshot_rows feed_rows change",
        [
            ("completed", 5, 1, "steady"),
            ("refunded", 1, 1, "up"),
            ("test", 1, 0, "gone"),
        ],
    ),
    "customer_spend_total": ("true", "*", [(1, 50010)]),
    "feed_delay_profile": (
        "look_back_hours IN (1, 72)",
        "*",
        [(1, 1, 1, 0.5), (72, 2, 0, 1)],
    ),
}


@pytest.fixture(scope="module")
def case_checks(spark, start_cases, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("by_hand")
    data_dir = write_inputs(
        tmp_dir,
        orders_raw=RAW_LINES,
        fx_quotes=QUOTES,
        order_feed=FEED,
        order_pages=[make_page(1, RAW_LINES)],
        fx_responses=RATE_RESPONSES,
        refresh_steps=ATTEMPTS,
    )

    def check(name: str) -> None:
        predicate, columns, expected = CASES[name]
        result_df = all_queries()[name](spark, data_dir)
        assert_same_rows(
            collect_sorted_rows(result_df.filter(predicate), *columns.split()), expected
        )

    return start_cases(test_report, check)


@pytest.mark.parametrize("name", CASES)
def test_report(case_checks, request, name):
    case_checks[request.node.name].result()


def test_revenue_lost_to_spelling(spark, tmp_path):
    lines = [
        make_line(unit_price="39995"),
        make_line(category="books "),
        make_line(country="ro", unit_price="1"),
    ]
    result_df = all_queries()["revenue_lost_to_spelling"](
        spark, write_inputs(tmp_path, orders_raw=lines)
    )
    assert collect_sorted_rows(result_df) == [("RO", 39995, 11, 2, True)]
