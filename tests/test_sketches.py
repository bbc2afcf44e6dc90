"""Tests comparing sketch-based approximations with exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.compare import collect_sorted_rows, get_spec_records
from tillbook.operators import sketches
from tillbook.queries import customers, profiles, revenue
from tillbook.schemas import ORDER_COLUMNS
from tillbook.sources.inputs import read_input


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts(spark, data_dir):
    raw_rows = read_input(spark, data_dir, "orders_raw").collect()
    values = {
        name: [row[name] for row in raw_rows if row[name] is not None]
        for name in ORDER_COLUMNS
    }
    values |= {
        "order_id+sku": [(row.order_id, row.sku) for row in raw_rows],
        "all_columns": raw_rows,
    }
    actual = collect_sorted_rows(profiles.approx_key_profile(spark, data_dir))
    assert [candidate_key for candidate_key, *_ in actual] == sorted(values)
    for candidate_key, row_count, estimate in actual:
        assert estimate <= row_count == len(values[candidate_key])
        assert estimate == pytest.approx(
            len(set(values[candidate_key])), rel=0.05, abs=2
        )


def test_approx_frequent_values(spark, data_dir):
    raw_rows = read_input(spark, data_dir, "orders_raw").collect()
    cells = (
        (name, row[name]) for row in raw_rows for name in sketches.HIGH_CARDINALITY
    )
    counts = Counter(cell for cell in cells if cell[1] is not None)
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_rows(profiles.approx_frequent_values(spark, data_dir))
    }
    assert actual.keys() >= {
        cell for cell, count in counts.items() if count >= 0.01 * len(raw_rows)
    }
    for cell, estimate in actual.items():
        assert counts[cell] >= 0.005 * len(raw_rows)
        assert abs(estimate - counts[cell]) <= 0.005 * len(raw_rows)


def test_approx_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    skus_df = spark.range(200_000, numPartitions=8).selectExpr(
        """CASE WHEN id % 100 = 0 THEN 'just in'
                WHEN id % 202 = 1 THEN 'just out'
                WHEN id % 10 != 2 THEN string(id) END AS sku"""
    )
    ((_, value, estimate),) = collect_sorted_rows(
        sketches.frequent_values(skus_df, ["sku"])
    )
    assert (value, estimate) == ("just in", pytest.approx(2000, abs=1000))


def test_approx_quantiles(spark, data_dir):
    amounts = defaultdict(list)
    for sale in get_spec_records("order_lines_eur", data_dir):
        if sale["status"] == "completed" and sale["amount_eur"] is not None:
            amounts[sale["country"], sale["category"]].append(sale["amount_eur"])
    actual = collect_sorted_rows(revenue.approx_line_value_quantiles(spark, data_dir))
    assert len(actual) == len(amounts)
    for country, category, count, *estimates in actual:
        sorted_amounts = sorted(amounts[country, category])
        assert count == len(sorted_amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(1, math.floor((quantile - 0.002) * count))
            max_rank = min(count, math.ceil((quantile + 0.002) * count) + 1)
            assert (
                sorted_amounts[min_rank - 1] <= estimate <= sorted_amounts[max_rank - 1]
            )


def test_approx_buyer_counts(spark, data_dir):
    buyers = defaultdict(lambda: defaultdict(list))
    for sale in get_spec_records("clean_orders", data_dir):
        if sale["status"] == "completed" and None not in (
            sale["customer_id"],
            sale["order_ts"],
        ):
            buyers[sale["country"]][sale["order_ts"].date()].append(sale["customer_id"])
    actual = collect_sorted_rows(customers.approx_buyer_counts(spark, data_dir))
    assert len(actual) == sum(map(len, buyers.values()))
    for country, day, line_count, *estimates in actual:
        assert line_count == len(buyers[country][day])
        for window_days, estimate in zip((1, 30, 100_000), estimates, strict=True):
            window_dates = [
                d for d in buyers[country] if day - timedelta(window_days) < d <= day
            ]
            exact_count = len(set().union(*(buyers[country][d] for d in window_dates)))
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)
