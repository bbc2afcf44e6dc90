"""Tests for the CLI, invoked as a scheduler would invoke it."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.compare import collect_sorted_rows
from tests.rows import make_line, make_page, make_quote, write_inputs
from tillbook import cli


@pytest.fixture
def run(spark, tmp_path, warehouse, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda master: spark)
    records = [
        make_line(),
        make_line(),
        make_line(customer_id="2", currency="RON", unit_price="500"),
    ]
    data_dir = write_inputs(
        tmp_path / "data",
        order_pages=[make_page(1, records)],
        fx_quotes=[make_quote(1, "2025-03-03", 5.0)],
    )
    return lambda command, *args: cli.main(
        [command, data_dir, "--warehouse-dir", warehouse.root, *args]
    )


def test_jobs_run_end_to_end_using_upstream_tables(
    spark, run, warehouse, tmp_path, capsys
):
    policy_path = tmp_path / "policy.toml"
    policy_path.write_text("threshold = 100\n[expected]\ncustomers = 3")
    for command in (
        "ingest_order_pages",
        "clean_orders",
        "build_fx_rates",
        "customer_spend_eur",
    ):
        assert run(command) == 0
    assert run("country_category_revenue") == 0
    assert run("quality_verdicts", "--fail-on", "NOT passed") == cli.EXIT_CONDITION_MET

    assert run("daily_refresh", "--run-time", "now", "--policy", str(policy_path)) == 0
    assert run("quality_verdicts", "--fail-on", "NOT passed") == 0
    customer_check_args = ("--policy", str(policy_path), "--fail-on", "NOT passed")
    assert run("quality_verdicts", *customer_check_args) == cli.EXIT_CONDITION_MET
    assert run("refresh_freshness", "--check-time", "now", "--fail-on", "overdue") == 0
    far_future_args = ("--check-time", "2999-01-01", "--fail-on", "overdue")
    assert run("refresh_freshness", *far_future_args) == cli.EXIT_CONDITION_MET

    assert run("top_customers", "--limit", "1", "--output", str(tmp_path / "top")) == 0
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "top"))) == [
        (1, 2, 100.0)
    ]

    assert run("export_results_csv") == 0
    (csv_path,) = Path(warehouse.csv("customer_spend_eur").path).glob("*.csv")
    assert csv_path.read_text() == "customer_id,total_spend_eur\n2,100.0\n1,10.0\n"
    assert collect_sorted_rows(
        warehouse.csv("data_quality_check").read(), "countries"
    ) == [(1,)]

    capsys.readouterr()
    cli.main(["sql", warehouse.root, "SELECT reject_reason FROM orders_quarantine"])
    assert "duplicate row" in capsys.readouterr().out
    cli.main(["superseded", warehouse.root])
    superseded_tables = [
        Path(path).parents[1].name for path in capsys.readouterr().out.splitlines()
    ]
    assert superseded_tables == [
        "country_category_revenue",
        "customer_spend_eur",
        "fx_rates",
    ]


def test_quality_check_raises_instead_of_building_missing_tables(run):
    with pytest.raises(FileNotFoundError):
        run("data_quality_check")


def test_missing_policy_file_is_usage_error(run, capsys):
    with pytest.raises(SystemExit):
        run("clean_orders", "--policy", "absent.toml")
    assert "absent.toml" in capsys.readouterr().err


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "stream_clean_orders" in capsys.readouterr().out
