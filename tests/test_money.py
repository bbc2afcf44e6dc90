"""Tests for FX rates, spend, revenue and quality checks, using small hand-computed cases."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from tests.compare import collect_sorted_rows
from tests.rows import make_df, make_line, make_quote
from tillbook.operators import cleaning, quality, rates, revenue, spend
from tillbook.plans import money
from tillbook.policy import Policy

# 28 February 2025 was a Friday.
QUOTES = [
    make_quote(1, "2025-02-28", 4.0),
    make_quote(2, "2025-03-03", 4.5),
    make_quote(3, "2025-03-03", 5.0, published_at="2025-03-10 09:00"),
    make_quote(4, "2025-03-04", 0.0),
    make_quote(5, "2025-03-01", 400.0, currency="HUF"),
]


@pytest.fixture
def quotes(spark):
    return make_df(spark, QUOTES, "fx_quotes")


@pytest.fixture
def priced(spark, quotes):
    def price_lines(*lines, currencies=("RON",)):
        clean_df = cleaning.clean_lines(make_df(spark, lines, "orders_raw"))
        return rates.price_at_quotes(clean_df, quotes, currencies)

    return price_lines


def test_rate_table_forward_fills_latest_valid_quote(spark, quotes):
    days = [date(2025, 2, 27), date(2025, 3, 2), date(2025, 3, 4), date(2099, 1, 1)]
    rates_df = rates.rate_table(
        make_df(spark, [(day,) for day in days], "fx_date date"), quotes
    )
    assert collect_sorted_rows(rates_df.filter("currency = 'EUR'")) == [
        (day, "EUR", 1.0) for day in days
    ]
    assert collect_sorted_rows(rates_df.filter("currency != 'EUR'")) == [
        (days[1], "RON", 4.0),
        (days[2], "RON", 5.0),
        (days[3], "RON", 5.0),
    ]
    assert collect_sorted_rows(rates.unpriced_dates(rates_df)) == [(days[0], "RON")]


@pytest.mark.parametrize(
    ("moment", "rate"), [("2025-03-10 08:59", 4.5), ("2025-03-10 09:00", 5.0)]
)
def test_quote_correction_applies_from_publication_time(spark, quotes, moment, rate):
    published_df = rates.quotes_as_of(quotes, datetime.fromisoformat(moment))
    rates_df = rates.rate_table(
        make_df(spark, [(date(2025, 3, 3),)], "fx_date date"), published_df
    )
    assert collect_sorted_rows(rates_df, "currency", "rate_to_eur") == [
        ("EUR", 1.0),
        ("RON", rate),
    ]


def test_fx_response_applies_only_to_requested_date_once_fetched(spark):
    fx_date = date(2025, 3, 3)
    next_day = date(2025, 3, 4)
    responses = [
        (n, fx_date, datetime(2025, 3, n), 200, f'{{"rates":{{"RON":{n}}}}}')
        for n in (4, 5)
    ]
    rate_source = rates.from_answers(make_df(spark, responses, "fx_responses"))
    dates_df = make_df(spark, [(fx_date,), (next_day,)], "fx_date date")
    rates_df = rate_source(dates_df, datetime(2025, 3, 4), ["RON"])
    assert collect_sorted_rows(rates_df.filter("currency = 'RON'")) == [
        (fx_date, "RON", 4.0)
    ]


def test_converts_additional_currencies_only_when_requested(priced):
    huf_line = make_line(currency="HUF", unit_price="800")
    assert collect_sorted_rows(priced(huf_line), "amount_eur") == []
    assert collect_sorted_rows(
        priced(huf_line, currencies=("RON", "HUF")), "amount_eur"
    ) == [(2.0,)]


def test_spend_rounds_after_aggregation_and_excludes_refunds_and_duplicates(priced):
    sub_cent_lines = [
        make_line(sku=str(n), currency="RON", unit_price="0.02") for n in range(5)
    ]
    df = priced(
        *sub_cent_lines,
        *sub_cent_lines,
        make_line(status="refunded"),
        make_line(customer_id="2", unit_price="0"),
        make_line(customer_id="3", qty="two"),
        make_line(customer_id="4", fx_reference_date=None),
        make_line(customer_id="guest"),
    )
    assert collect_sorted_rows(spend.customer_spend(df)) == [
        (None, 10.0),
        (1, 0.02),
        (2, 0.0),
        (3, None),
    ]


def test_revenue_threshold_is_exclusive_and_applied_before_rounding(priced):
    ten_cent_lines = [
        make_line(sku=str(n), country="DE", unit_price="0.1") for n in range(1000)
    ]
    df = priced(
        *ten_cent_lines,
        make_line(country="DE", unit_price="39900"),
        make_line(
            country="RO", currency="RON", unit_price="200000.02", category="Electronics"
        ),
        make_line(country="HU", unit_price="50000", category="Toys"),
    )
    assert collect_sorted_rows(revenue.country_revenue(df)) == [("RO", 40000.0)]
    assert collect_sorted_rows(revenue.below_threshold(df)) == [
        ("DE", 40000.0, 0.0, 1001)
    ]
    toys_policy = Policy(categories=("Toys",), threshold=100)
    assert collect_sorted_rows(revenue.country_revenue(df, toys_policy)) == [
        ("HU", 50000.0)
    ]


def test_ties_share_rank_except_in_top_customers(spark):
    totals = [(4, 30.0), (2, 50.0), (3, 30.0), (5, -10.0), (None, 99.0), (6, None)]
    spend_df = make_df(spark, totals, "customer_id bigint, total_spend_eur double")
    assert collect_sorted_rows(spend.top_customers(spend_df, limit=2)) == [
        (1, 2, 50.0),
        (2, 3, 30.0),
    ]
    assert collect_sorted_rows(spend.spend_ranking(spend_df)) == [
        (2, 50.0, 1, 50.0, 0.5),
        (3, 30.0, 2, 110.0, 1.1),
        (4, 30.0, 2, 110.0, 1.1),
        (5, -10.0, 4, 100.0, 1.0),
    ]


def test_quality_check_reports_missing_rates_without_modifying_tables(
    spark, warehouse, quotes
):
    lines = [
        make_line(unit_price="50000"),
        make_line(customer_id="2", unit_price="-1"),
        make_line(customer_id="3", unit_price="0"),
        make_line(currency="RON", fx_reference_date="2025-01-01"),
        make_line(currency="RON", fx_reference_date="2025-01-01", status="refunded"),
    ]
    clean_df = cleaning.clean_lines(make_df(spark, lines, "orders_raw"))
    money.store_money_tables(warehouse, clean_df, quotes)
    metrics_df = money.check_tables(warehouse, clean_df)
    assert collect_sorted_rows(
        metrics_df, "missing_pairs", "grand_total_eur", "report"
    ) == [
        (
            1,
            49999.0,
            "Data quality — missing_rates=2, negatives=1, customers=3, countries=1",
        )
    ]
    tables = (warehouse.rates, warehouse.spend, warehouse.revenue)
    assert [table.head().version for table in tables] == [1, 1, 1]

    expectations = [
        quality.Expectation("negatives", 0, 0),
        quality.Expectation("countries", 1, None),
    ]
    result_df = quality.evaluate_expectations(metrics_df, expectations)
    assert collect_sorted_rows(result_df, "check_name", "passed") == [
        ("countries", True),
        ("negatives", False),
    ]


def test_forward_fills_five_published_quotes_across_twelve_days(spark):
    # EUR/RON reference rates, keyed by day of August 2026. The 21st was a Friday.
    published_rates = {21: 5.2563, 24: 5.2504, 25: 5.2537, 26: 5.2568, 27: 5.2584}
    quote_rows = [
        make_quote(day, f"2026-08-{day}", rate) for day, rate in published_rates.items()
    ]
    days = [date(2026, 8, 23) + timedelta(days=n) for n in range(12)]
    dates_df = make_df(spark, [(day,) for day in days], "fx_date date")
    effective_rates = zip(
        days, [5.2563, 5.2504, 5.2537, 5.2568, *8 * [5.2584]], strict=True
    )
    assert collect_sorted_rows(
        rates.rate_table(dates_df, make_df(spark, quote_rows, "fx_quotes"))
    ) == [
        row
        for day, rate in effective_rates
        for row in [(day, "EUR", 1), (day, "RON", rate)]
    ]
