"""Tests for the output and idempotency of the incremental jobs."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

from tests.compare import assert_matches_spec, collect_sorted_rows
from tests.faults import stopped_before_commit
from tests.rows import make_df, make_line, message
from tillbook.plans import incremental_lines, incremental_money, orders
from tillbook.queries import incremental
from tillbook.queries.shop import Settings
from tillbook.sources.tables import Table


def store(spark, warehouse, *lines):
    raw_df = make_df(spark, lines, "orders_raw")
    orders.clean_orders(warehouse, raw_df, by_date=True)
    return raw_df


def feed(spark, *messages):
    return make_df(spark, messages, "order_feed")


def capture_upserted_keys(monkeypatch, table_name: str) -> list[tuple]:
    """Spy on Table.upsert and return a list that accumulates the keys upserted into the table."""
    upserted_keys, original_upsert = [], Table.upsert

    def upsert_spy(table, rows, keys, *args, **kwargs):
        if table.name == table_name:
            upserted_keys.extend(collect_sorted_rows(rows, *keys))
        original_upsert(table, rows, keys, *args, **kwargs)

    monkeypatch.setattr(Table, "upsert", upsert_spy)
    return upserted_keys


def test_merge_rewrites_only_affected_date_partitions(spark, warehouse):
    moved, removed, unchanged = (
        {"sku": str(day), "order_ts": f"0{day}/03/2025 10:00"} for day in (1, 2, 3)
    )
    store(
        spark,
        warehouse,
        make_line(**moved),
        make_line(**removed),
        make_line(**unchanged),
    )
    files_before = warehouse.clean.read().inputFiles()
    feed_df = feed(
        spark,
        message(1, "2025-07-01", sku="1", order_ts="09/03/2025 10:00"),
        message(2, "2025-07-01", **removed, status="test"),
        message(3, "2025-07-01", sku=" "),
    )
    incremental_lines.merge_feed(warehouse, feed_df)
    assert collect_sorted_rows(
        warehouse.clean.read_stored(), "sku", "order_date", "_feed_id"
    ) == [
        ("1", date(2025, 3, 9), 1),
        ("3", date(2025, 3, 3), None),
    ]
    files_after = warehouse.clean.read().inputFiles()
    unchanged_partitions = [
        Path(file).parent.name for file in files_after if file in files_before
    ]
    assert unchanged_partitions == ["order_date=2025-03-03"]
    assert collect_sorted_rows(warehouse.quarantine.read(), "sku", "reject_reason") == [
        ("2", "test order")
    ]
    assert collect_sorted_rows(
        warehouse.rejected_messages.read(), "feed_id", "reject_reason"
    ) == [
        (2, "test order"),
        (3, "missing line key"),
    ]


def test_watermark_load_is_idempotent(spark, warehouse):
    store(
        spark,
        warehouse,
        make_line(sku="old"),
        make_line(sku="changed"),
        make_line(sku="x", order_ts=None),
    )
    assert incremental_lines.mark(warehouse) == datetime(2025, 3, 4, 10, 11, 12)
    feed_df = feed(
        spark,
        message(1, "2025-07-01", sku="on the mark"),
        message(2, "2025-07-01", sku="changed", order_ts="05/03/2025 10:00"),
        message(3, "2025-07-01", sku="new", order_ts="07/03/2025 10:00", qty="3"),
        message(4, "2025-07-02", sku="new", order_ts="06/03/2025 10:00", qty="2"),
        message(5, "2025-07-03", sku="new", order_ts="09/03/2025 10:00", qty="0"),
    )
    with stopped_before_commit(warehouse, "feed_merged"):
        incremental_lines.load_after_watermark(warehouse, feed_df)
    versions = set()
    for _ in range(2):
        incremental_lines.load_after_watermark(warehouse, feed_df)
        assert collect_sorted_rows(
            warehouse.clean.read_stored(), "sku", "qty", "_merge_action"
        ) == [
            ("changed", 1, "updated"),
            ("new", 2, "inserted"),
            ("old", 1, "kept"),
            ("x", 1, "kept"),
        ]
        rejected_df = warehouse.rejected_messages.read()
        assert collect_sorted_rows(rejected_df, "feed_id", "reject_reason") == [
            (5, "invalid quantity")
        ]
        assert incremental_lines.mark(warehouse) == datetime(2025, 3, 7, 10)
        versions.add(warehouse.clean.head().version)
    assert len(versions) == 1


def test_load_upserts_only_affected_customers_and_reverses_amounts_exactly(
    spark, warehouse, monkeypatch
):
    store(
        spark,
        warehouse,
        make_line(sku="cent", unit_price="0.01"),
        make_line(sku="typo", unit_price="1e30"),
        make_line(sku="reassigned", customer_id="2"),
        make_line(sku="untouched", customer_id="3"),
    )
    quotes_df = make_df(spark, [], "fx_quotes")
    upserted_keys = capture_upserted_keys(monkeypatch, warehouse.spend.name)
    incremental_money.sync_money_tables(warehouse, quotes_df)
    feed_df = feed(
        spark,
        message(1, "2025-07-01", sku="typo", status="refunded"),
        message(2, "2025-07-01", sku="reassigned", customer_id="4"),
    )
    incremental_lines.merge_feed(warehouse, feed_df)
    incremental_money.sync_money_tables(warehouse, quotes_df)
    assert collect_sorted_rows(warehouse.spend.read()) == [
        (1, 0.01),
        (3, 10.0),
        (4, 10.0),
    ]
    assert upserted_keys == [(1,), (2,), (4,)]


def test_sync_inserts_and_deletes_countries_in_revenue_table(spark, warehouse):
    raw_df = store(spark, warehouse, make_line(unit_price="40000"))
    quotes_df = make_df(spark, [], "fx_quotes")
    update_message = message(2, "2025-07-15", country="DE", unit_price="50000")
    insert_message = message(1, "2025-07-01", sku="P-2")
    for feed_message, expected_row in [
        (insert_message, ("RO", 40010)),
        (update_message, ("DE", 50000)),
    ]:
        incremental_lines.merge_feed(warehouse, feed(spark, feed_message))
        incremental_money.sync_money_tables(warehouse, quotes_df)
        assert collect_sorted_rows(warehouse.revenue.read()) == [expected_row]
    assert collect_sorted_rows(
        incremental_money.store_revenue_by_load(warehouse, raw_df, quotes_df)
    ) == [
        (date(2025, 6, 30), "RO", 40010.0),
        (date(2025, 7, 14), "DE", 50000.0),
    ]


def test_merge_fx_rates_is_idempotent(spark, warehouse, awkward_dir):
    settings = Settings(warehouse.root)
    rate_columns = ("fx_date", "currency", "rate_to_eur")
    first_run_df = incremental.merge_fx_rates(spark, awkward_dir, settings)
    second_run_df = incremental.merge_fx_rates(spark, awkward_dir, settings)
    assert ("updated",) in collect_sorted_rows(first_run_df, "merge_action")
    assert set(collect_sorted_rows(second_run_df, "merge_action")) == {("kept",)}
    assert collect_sorted_rows(second_run_df, *rate_columns) == collect_sorted_rows(
        first_run_df, *rate_columns
    )


def test_restatement_matches_full_refresh_after_failure(
    spark, warehouse, awkward_dir, monkeypatch
):
    settings = Settings(warehouse.root)
    with stopped_before_commit(warehouse, "customer_spend_eur"):
        incremental.restate_customer_spend(spark, awkward_dir, settings)
    upserted_keys = capture_upserted_keys(monkeypatch, warehouse.spend.name)
    restated_df = incremental.restate_customer_spend(spark, awkward_dir, settings)
    assert_matches_spec(restated_df, "restate_customer_spend", awkward_dir)
    assert_matches_spec(warehouse.spend.read(), "customer_spend_eur", awkward_dir)
    assert upserted_keys == collect_sorted_rows(restated_df, "customer_id")
    assert incremental.restate_customer_spend(spark, awkward_dir, settings).isEmpty()


def test_corrected_line_is_released_once_and_replaces_its_quarantined_rows(
    spark, warehouse
):
    raw_lines = [
        make_line(qty="0"),
        make_line(qty="0"),
        make_line(category=None),
        make_line(sku="waits", qty="0"),
    ]
    store(spark, warehouse, *raw_lines)
    for _ in range(2):
        correction_df = feed(spark, message(1, "2025-07-01", qty="2"))
        incremental_lines.release_quarantine(warehouse, correction_df)
        assert collect_sorted_rows(warehouse.clean.read(), "sku", "line_total") == [
            ("P-1", 20.0)
        ]
        assert collect_sorted_rows(
            warehouse.quarantine.read(), "sku", "reject_reason"
        ) == [("waits", "invalid quantity")]
