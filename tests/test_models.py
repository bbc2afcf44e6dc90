"""Tests for model estimates against held-out data and ground truth. All names are synthetic."""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from functools import partial
from random import Random
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows, get_spec_records
from tests.rows import make_df, make_line
from tillbook.models import categories, prices, rule_suggestions, segments, volume
from tillbook.operators import cleaning
from tillbook.queries import learned
from tillbook.session import run_concurrently
from tillbook.sources.inputs import read_input

CUSTOMERS_SCHEMA = (
    "customer_id bigint, total_spend_eur double, order_count bigint, recency_days int"
)


def predict(spark, labels: dict[str, str | None]) -> dict[str, str | None]:
    raw_df = make_df(
        spark,
        [make_line(product_name=n, category=c) for n, c in labels.items()],
        "orders_raw",
    )
    predictions_df = categories.predict_categories(categories.product_names(raw_df))
    return dict(collect_sorted_rows(predictions_df, "name_key", "predicted_category"))


def test_category_prediction_has_no_label_leakage(spark):
    labels = {f"{brand} almanac": "Books" for brand in "abc"}
    labels |= {f"{brand} rádió": "Electronics" for brand in "abcde"}
    target_labels = ("Books", "Electronics", "Toys", None)
    variants = [labels | {" D Almanac": label, "???": None} for label in target_labels]
    for actual in run_concurrently(
        spark, *(partial(predict, spark, variant) for variant in variants)
    ):
        assert (actual["d almanac"], actual["???"]) == ("Books", "Electronics")


def test_no_prediction_without_labels(spark):
    assert predict(spark, {"almanac": None, "": "Books"}) == {"almanac": None}


def test_known_categories_and_missing_line_counts_match_spec(spark, awkward_dir):
    def get_name_key(row) -> str:
        return (row["product_name"] or "").strip(" ").lower()

    labels = defaultdict(Counter)
    missing_counts = Counter()
    for row in get_spec_records("clean_orders", awkward_dir):
        labels[get_name_key(row)][row["category"]] += 1
    for row in get_spec_records("quarantine_orders", awkward_dir):
        missing_counts[get_name_key(row)] += row["reject_reason"] == "missing category"
    expected = [
        (
            name,
            min(labels[name], key=lambda c: (-labels[name][c], c), default=None),
            missing_counts[name],
        )
        for name in sorted({*labels, *missing_counts} - {""})
    ]
    result_df = learned.predict_missing_category(spark, awkward_dir)
    assert (
        collect_sorted_rows(result_df, "name_key", "known_category", "missing_lines")
        == expected
    )


def test_category_model_held_out_accuracy(spark, sample_dir):
    predictions_df = learned.predict_missing_category(spark, sample_dir)
    ((name_count, accuracy),) = collect_sorted_rows(
        categories.held_out_accuracy(predictions_df)
    )
    assert name_count >= 500 and accuracy >= 0.7
    assert predictions_df.filter("(confidence BETWEEN 0 AND 1) IS NOT TRUE").isEmpty()


def test_price_model_is_robust_to_outliers_and_generalizes_across_currencies(spark):
    history = [("a", "EUR", "10")] * 5 + [("a", "EUR", "1000"), ("a", "EUR", "0")]
    history += [("a", "RON", "50")] * 3 + [("b", "EUR", "20"), (None, "EUR", "10")]
    lines = [
        make_line(order_id=str(n), sku=sku, currency=currency, unit_price=price)
        for n, (sku, currency, price) in enumerate(history)
    ]
    clean_df = cleaning.clean_lines(make_df(spark, lines, "orders_raw"))
    lookup_keys = [(None, None), ("a", "EUR"), ("b", "RON"), ("new", "RON")]
    model = prices.PriceModel(prices.price_histogram(clean_df))
    actual = collect_sorted_rows(
        model.estimate(make_df(spark, lookup_keys, "sku string, currency string"))
    )
    assert [row[2] for row in actual] == [0, 6, 0, 0]
    assert [row[3] for row in actual] == pytest.approx([10, 10, 100, 50], rel=0.01)


def test_placeholder_price_estimates_are_close_to_historical_median(
    spark, sample_dir, caplog
):
    history = defaultdict(list)
    for row in get_spec_records("clean_orders", sample_dir):
        if None not in (row["sku"], row["currency"]) and (row["unit_price"] or 0) > 0:
            history[row["sku"], row["currency"]].append(row["unit_price"])
    with caplog.at_level(logging.INFO, "tillbook"):
        actual = collect_sorted_rows(
            learned.estimate_placeholder_prices(spark, sample_dir)
        )
    assert len(actual) >= 20 and "mean_log_error" in caplog.text
    for _, sku, currency, history_lines, estimate in actual:
        assert history_lines == len(history[sku, currency]) and 0 < estimate < 999999
        if history_lines >= 5:
            assert estimate == pytest.approx(median(history[sku, currency]), rel=0.05)


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    actual = np.array(collect_sorted_rows(learned.customer_segments(spark, sample_dir)))
    log_features = np.log1p(actual[:, 1:4])
    labels = actual[:, 4].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= (points**2).sum() / 2


def test_segment_features(spark, awkward_dir):
    order_ids = defaultdict(set)
    order_dates = defaultdict(set)
    for sale in get_spec_records("order_lines_eur", awkward_dir):
        if sale["status"] == "completed":
            order_ids[sale["customer_id"]] |= {sale["order_id"]} - {None}
            order_dates[sale["customer_id"]] |= (
                {sale["order_ts"].date()} if sale["order_ts"] else set()
            )
    latest_date = max(set().union(*order_dates.values()))
    totals = (
        row.values() for row in get_spec_records("customer_spend_eur", awkward_dir)
    )
    expected = [
        (
            customer,
            total_spend,
            len(order_ids[customer]),
            (latest_date - max(order_dates[customer])).days,
        )
        for customer, total_spend in totals
        if customer is not None and (total_spend or 0) > 0 and order_dates[customer]
    ]
    features_df = learned.customer_segments(spark, awkward_dir).drop("segment")
    assert collect_sorted_rows(features_df) == sorted(expected)


def test_separable_clusters_are_numbered_by_spend_regardless_of_row_order(spark):
    rng = Random(7)
    rows = [(n, 100.0 ** (n % 3) * rng.uniform(9, 11), 1, 5) for n in range(90)]
    for input_rows in (rows, rows[::-1]):
        result_df = segments.segment_customers(
            make_df(spark, input_rows, CUSTOMERS_SCHEMA), segments=3
        )
        assert collect_sorted_rows(result_df, "customer_id", "segment") == [
            (n, n % 3) for n in range(90)
        ]


def test_customers_with_identical_features_form_one_segment(spark):
    customers_df = make_df(spark, [(1, 5.0, 1, 0), (2, 5.0, 1, 0)], CUSTOMERS_SCHEMA)
    assert collect_sorted_rows(segments.segment_customers(customers_df), "segment") == [
        (0,),
        (0,),
    ]


def test_detects_spike_and_outage_despite_trend_and_weekly_seasonality(spark):
    rng, start = Random(8), datetime(2025, 1, 1)
    days = [start + timedelta(n) for n in range(84)]
    counts = [
        round((100 + n) * (0.7 if day.weekday() > 4 else 1) * rng.uniform(0.95, 1.05))
        for n, day in enumerate(days)
    ]
    counts[20], counts[50] = 400, 0
    timestamps = [(day,) for day, count in zip(days, counts) for _ in range(count)]
    clean_df = make_df(
        spark, [*timestamps, (None,), (datetime(2001, 1, 1),)], "order_ts timestamp_ntz"
    )
    result_df = volume.volume_anomalies(clean_df, start.date(), days[-1].date())
    assert [
        count for _, count in collect_sorted_rows(result_df, "order_date", "line_count")
    ] == counts
    anomalous_dates = collect_sorted_rows(result_df.filter("anomalous"), "order_date")
    assert anomalous_dates == [(date(2025, 1, 21),), (date(2025, 2, 20),)]


def test_volume_bands_track_rolling_median(spark, sample_dir):
    actual = collect_sorted_rows(learned.daily_volume_anomalies(spark, sample_dir))
    counts = [row[1] for row in actual]
    false_positives = 0
    for n, (_, count, expected, low, high, anomalous) in enumerate(actual):
        rolling_median = median(counts[max(0, n - 7) : n + 8])
        is_outlier = not rolling_median / 3 <= count <= rolling_median * 2
        assert (
            low <= expected <= high
            and rolling_median / 2 <= expected <= rolling_median * 2
        )
        assert anomalous == (not low <= count <= high) and (anomalous or not is_outlier)
        false_positives += anomalous and not is_outlier
    assert len(actual) == 181 and false_positives <= 9


def test_suggests_rules_only_for_injected_quality_issues(spark):
    valid_lines = [
        make_line(order_id=f"A{n}", sku=f"P-{n % 10}", unit_price=str(10 + n % 10))
        for n in range(600)
    ]
    dirty_lines = [
        *(make_line(sku=f"P-{n}", unit_price="9999") for n in range(4)),
        *(
            make_line(customer_id=str(n), customer_email="guest@shop.example")
            for n in range(12)
        ),
        *(
            make_line(category="books"),
            make_line(order_ts="soon"),
            make_line(fx_reference_date="2085-01-01"),
        ),
        *(make_line(country="\t"), make_line(category=None)),
        *(
            make_line(customer_email=" one@shop.example"),
            make_line(customer_email="ONE@SHOP.EXAMPLE"),
        ),
        *(
            make_line(order_ts="2001-01-01T00:05:00"),
            make_line(order_ts="2001-01-02T00:00:00"),
        ),
    ]
    suggestions_df = rule_suggestions.suggest_rules(
        make_df(spark, valid_lines + dirty_lines, "orders_raw")
    )
    assert collect_sorted_rows(
        suggestions_df, "column_name", "rule_kind", "unflagged_rows"
    ) == [
        ("category", "variant spelling", 1),
        ("country", "blank value", 1),
        ("customer_email", "odd writing", 1),
        ("customer_email", "odd writing", 1),
        ("customer_email", "shared address", 12),
        ("fx_reference_date", "far-off date", 1),
        ("order_ts", "far-off date", 2),
        ("order_ts", "odd format", 1),
        ("unit_price", "placeholder price", 4),
    ]


def test_suggested_predicates_match_reported_row_counts(spark, awkward_dir):
    raw_df = read_input(spark, awkward_dir, "orders_raw")
    suggestions = rule_suggestions.suggest_rules(raw_df).collect()
    count_exprs = [
        F.count_if(F.expr(suggestion.predicate)) for suggestion in suggestions
    ]
    assert len(suggestions) > 20
    assert list(raw_df.agg(*count_exprs).first()) == [
        s.matching_rows for s in suggestions
    ]
    valid_df = raw_df.filter(cleaning.passes())
    assert list(valid_df.agg(*count_exprs).first()) == [
        s.unflagged_rows for s in suggestions
    ]
