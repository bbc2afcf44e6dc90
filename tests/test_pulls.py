"""Tests for API ingestion. Local files stub the APIs, and the API key and host are fake."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from unittest.mock import MagicMock, Mock
from urllib.error import HTTPError

import pytest

from tests.compare import collect_sorted_rows
from tests.rows import add_input_file, make_line, make_page
from tillbook import cli
from tillbook.plans import pulls
from tillbook.queries import ingest, refresh
from tillbook.queries.shop import Settings
from tillbook.sources import api
from tillbook.sources.api import Endpoint


def test_retries_transient_failures_and_records_every_attempt(monkeypatch):
    response = MagicMock(headers={"Content-Range": "0-1/2"}, read=lambda: b"[]")
    response.__enter__.return_value = response
    rate_limited, forbidden = (
        HTTPError("", status, "no", {}, None) for status in (429, 403)
    )
    monkeypatch.setattr(
        api,
        "urlopen",
        Mock(side_effect=[TimeoutError, rate_limited, response, forbidden]),
    )
    headers = {"Range": "{range_start}-", "Authorization": "made-up-key"}
    endpoint = Endpoint(
        "https://shop.example/{pull_id}", headers, retries=5, retry_seconds=0
    )
    request = {"pull_id": 7, "range_start": 1000}

    assert [attempt.get("http_status") for attempt in endpoint.attempts(request)] == [
        None,
        429,
        200,
    ]
    assert [attempt["http_status"] for attempt in endpoint.attempts(request)] == [403]
    (sent_request,) = api.urlopen.call_args.args
    assert (sent_request.full_url, sent_request.get_header("Range")) == (
        "https://shop.example/7",
        "1000-",
    )
    assert "made-up-key" not in repr(endpoint)


def test_pagination_stops_at_partial_page_and_gaps_can_be_backfilled(spark, tmp_path):
    def write_page(start: int, count: int) -> None:
        records = [make_line(sku=f"{n:02d}") for n in range(start, start + count)]
        (tmp_path / f"{start}-{start + 1}.json").write_text(json.dumps(records))

    def get_ingested_skus() -> list[int]:
        return [
            int(sku)
            for (sku,) in collect_sorted_rows(
                ingest.ingest_order_pages(spark, data_dir), "sku"
            )
        ]

    for start, count in [(0, 2), (4, 2), (6, 1), (8, 2)]:
        write_page(start, count)
    url = f"{tmp_path.as_uri()}/{{range_start}}-{{range_end}}.json"
    data_dir = str(tmp_path / "data")
    endpoint = Endpoint(url, connections=2, retries=0)
    pulls.pull_orders(spark, data_dir, endpoint, pull_id=1, page_size=2)
    assert get_ingested_skus() == [0, 1, 4, 5, 6]

    write_page(2, 2)
    pulls.refetch_gaps(spark, data_dir, endpoint, pull_id=1, page_size=2)
    assert get_ingested_skus() == list(range(7))


def test_interrupted_pull_raises_and_resumes_to_completion(spark, tmp_path):
    def write_pages(*offsets: int) -> None:
        for offset in offsets:
            records = [make_line(sku=str(n)) for n in range(offset, min(offset + 2, 9))]
            (tmp_path / str(offset)).write_text(json.dumps(records))

    data_dir = str(tmp_path / "data")
    endpoint = Endpoint(
        f"{tmp_path.as_uri()}/{{range_start}}", connections=1, retries=0
    )
    write_pages(0)
    with pytest.raises(pulls.IncompletePull):
        pulls.pull_orders(spark, data_dir, endpoint, pull_id=1, page_size=2)
    add_input_file(
        tmp_path / "data", "order_pages", [make_page(0, None, source_total=10**15)]
    )
    write_pages(2, 4, 6, 8)
    pulls.refetch_gaps(spark, data_dir, endpoint, pull_id=1, page_size=2)
    assert ingest.ingest_order_pages(spark, data_dir).count() == 9


def test_rejects_endpoint_without_pagination_placeholder(spark, tmp_path):
    with pytest.raises(ValueError, match="range_start"):
        pulls.pull_orders(
            spark, str(tmp_path), Endpoint("https://shop.example"), pull_id=1
        )


def test_end_to_end_from_apis_to_daily_report(spark, tmp_path, warehouse, monkeypatch):
    def run_fetch(command: str, template: str, *extra_args: str) -> None:
        config_path = tmp_path / "endpoint.toml"
        config_path.write_text(
            f'url = "{tmp_path.as_uri()}/{template}"\nconnections = 1'
        )
        assert cli.main([command, data_dir, str(config_path), *extra_args]) == 0

    monkeypatch.setattr(cli, "get_session", lambda master: spark)
    data_dir = str(tmp_path / "data")
    settings = Settings(warehouse.root)
    (tmp_path / "0").write_text(json.dumps([make_line(currency="RON", unit_price=100)]))
    (tmp_path / "2025-03-04").write_text('{"rates":{"RON":4}}')
    run_fetch("fetch_orders", "{range_start}", "--pull-id", "1")
    run_fetch("fetch_rates", "{fx_date}")
    assert (
        refresh.source_to_report(spark, data_dir, settings).first().grand_total_eur
        == 25
    )

    (tmp_path / "2025-03-04").write_text('{"rates":{"RON":5}}')
    run_fetch("fetch_rates", "{fx_date}", "--warehouse-dir", warehouse.root)
    options = {
        "run_time": datetime.now() + timedelta(days=1),
        "rates_from": "fx_responses",
    }
    assert (
        refresh.daily_refresh(spark, data_dir, settings, **options)
        .first()
        .grand_total_eur
        == 20
    )
