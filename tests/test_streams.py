"""Each stream must end at its batch result, however its input arrives and wherever it stops."""

from __future__ import annotations

import pytest

from tests.awkward import generate_edge_case_inputs
from tests.compare import assert_matches_spec, collect_sorted_rows
from tests.faults import stopped_before_commit
from tests.rows import add_input_file, make_line, message, make_page
from tillbook.queries import streams
from tillbook.queries.shop import Settings
from tillbook.sources.inputs import stream_input
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.lines import LineCleaningJob
from tillbook.streaming.pages import PageIngestionJob

# Each query, the input that it follows, and the last table that it changes in a batch.
STREAMS = [
    (streams.stream_ingest_pages, "order_pages", "live_page_versions"),
    (streams.stream_clean_orders, "order_feed", "live_orders_quarantine"),
    (streams.stream_quarantine_orders, "order_feed", "live_orders_quarantine"),
    (streams.stream_upsert_lines, "order_feed", "live_orders_current"),
    (streams.stream_customer_spend, "order_feed", "live_customer_spend_lines"),
    (streams.stream_hourly_revenue, "order_feed", "live_hourly_revenue_lines"),
    (streams.stream_quality_monitor, "order_feed", "live_quality_windows"),
    (streams.stream_refund_matches, "order_feed", "live_refund_matches"),
    (streams.stream_refresh_silence, "refresh_steps", "live_refresh_alerts"),
]


@pytest.fixture(scope="module")
def stream_checks(spark, start_cases, tmp_path_factory, awkward_dir):
    root = tmp_path_factory.mktemp("streams")
    inputs = generate_edge_case_inputs()

    def check(query, source: str, last_table: str) -> None:
        data_dir = root / query.__name__ / "data"
        warehouse_dir = root / query.__name__ / "tables"
        for name in ("orders_raw", "fx_quotes"):
            add_input_file(data_dir, name, inputs[name])
        (data_dir / f"{source}.parquet").mkdir()

        def catch_up():
            return query(spark, str(data_dir), Settings(str(warehouse_dir)))

        assert catch_up().isEmpty()

        # The job stops when the tables have its batch, but Spark has not recorded that.
        add_input_file(data_dir, source, inputs[source][0::2])
        catch_up()
        (recorded,) = warehouse_dir.glob("checkpoints/*/commits/0")
        recorded.unlink()
        recorded.with_name(".0.crc").unlink()
        catch_up()

        # The job stops when all but the last of the tables have its batch.
        add_input_file(data_dir, source, inputs[source][1::2])
        with stopped_before_commit(Warehouse(spark, str(warehouse_dir)), last_table):
            catch_up()
        assert_matches_spec(catch_up(), query.__name__, awkward_dir)

    return start_cases(test_shuffled_batches_with_stops, check)


@pytest.mark.parametrize(("query", "source", "last_table"), STREAMS)
def test_shuffled_batches_with_stops(stream_checks, request, query, source, last_table):
    stream_checks[request.node.name].result()


def test_a_backlog_is_worked_off_in_batches(spark, tmp_path, warehouse, awkward_dir):
    messages = generate_edge_case_inputs()["order_feed"]
    for part in range(4):
        add_input_file(tmp_path, "order_feed", messages[part::4])
    job = LineCleaningJob(warehouse)
    job.run(stream_input(spark, str(tmp_path), "order_feed", batch_bytes=1))
    assert job.clean.head().notes == {"batch": 3}
    assert_matches_spec(job.clean.read(), "stream_clean_orders", awkward_dir)
    assert_matches_spec(job.quarantine.read(), "stream_quarantine_orders", awkward_dir)


def test_a_running_job_tells_a_redelivery_from_a_duplicate(spark, tmp_path, warehouse):
    original = message(1, "2025-07-01")
    duplicate = message(2, "2026-07-01")
    add_input_file(tmp_path, "order_feed", [original])
    job = LineCleaningJob(warehouse)
    running = job.start(
        stream_input(spark, str(tmp_path), "order_feed"), "100 milliseconds"
    )
    try:
        running.processAllAvailable()
        add_input_file(tmp_path, "order_feed", [original, duplicate, duplicate])
        running.processAllAvailable()
    finally:
        running.stop()
    assert job.clean.read().count() == 1
    assert collect_sorted_rows(job.quarantine.read(), "reject_reason") == [
        ("duplicate row",)
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_a_newer_empty_page_clears_its_rows_and_an_older_one_does_not_restore_them(
    spark, tmp_path, warehouse
):
    job = PageIngestionJob(warehouse)
    arrivals = [
        [make_page(2, [make_line(), make_line()])],
        [make_page(3, []), make_page(4, "[{")],
        [make_page(1, [make_line()])],
    ]
    sizes = []
    for pages in arrivals:
        add_input_file(tmp_path, "order_pages", pages)
        job.run(stream_input(spark, str(tmp_path), "order_pages"))
        sizes.append(job.records.read().count())
    assert sizes == [2, 0, 0]
    assert collect_sorted_rows(job.unusable.read(), "page_id", "payload") == [(4, "[{")]
