"""Publish tables to consumers: catalog registration and quality-gated refreshes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import profiling, quality, spend
from tillbook.operators.frames import union_by_name
from tillbook.plans import money, orders
from tillbook.plans.reporting import log
from tillbook.plans.steps import ExitValues, Step, StepFailed, run_steps
from tillbook.policy import DEFAULT_POLICY, Expected, Policy
from tillbook.schemas import ORDER_COLUMNS
from tillbook.sources.files import Folder
from tillbook.sources.run_log import RunLog
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Table
from tillbook.sources.warehouse import Warehouse


class ExpectationsNotMet(RuntimeError):
    """Raised when a run's tables fail the quality gate."""


def publish_tables(
    warehouse: Warehouse,
    source: DataFrame,
    quotes: DataFrame,
    database: str,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Build the six main tables from raw lines under `published/` and register them in the catalog.

    The tables contain only their documented columns, and any Spark session can read them by name
    or path. A session that read an earlier version needs `REFRESH TABLE`, as after any external
    write.
    """
    published = Warehouse(warehouse.spark, warehouse.path("published"))
    published.raw.replace(source.select(*ORDER_COLUMNS))
    _build_tables(
        published, published.raw.read(), quotes, policy, warehouse.approved_rules
    )
    location = _location_sql(Folder(warehouse.spark, published.path("_catalog")).uri)
    warehouse.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {location}"
    )
    for table in published.main_tables():
        _register_table(table, f"`{database}`.{table.name}")


def describe_published(
    spark: SparkSession, database: str, table_names: list[str]
) -> DataFrame:
    """Return per-column control metrics for the given tables, read through a new session."""
    reader_session = spark.newSession()
    tables = {
        name: reader_session.table(f"`{database}`.{name}") for name in table_names
    }
    metrics = (profiling.control_metrics(name, df) for name, df in tables.items())
    return spark.read.parquet(*materialize(union_by_name(*metrics)).inputFiles())


def gate_log(warehouse: Warehouse) -> RunLog:
    """Return the run log for a warehouse's gated refreshes, including their alerts."""
    return RunLog(warehouse.spark, warehouse.path("runs/gated_refresh"))


def resolve_expectations(warehouse: Warehouse, expected: Expected) -> Expected:
    """Fill in unset expectations with baseline metrics from the stored tables."""
    summary = spend.spend_summary(warehouse.spend.read()).first()
    baseline = {
        "customers": summary.customers,
        "grand_total_eur": summary.grand_total_eur or 0.0,
        "countries": tuple(row.country for row in warehouse.revenue.read().collect()),
    }
    return replace(
        expected,
        **{
            name: baseline[name] for name in baseline if getattr(expected, name) is None
        },
    )


@dataclass(frozen=True)
class GatedRefresh:
    """Builds all tables in a staging area and publishes them only if they pass the quality gate."""

    warehouse: Warehouse
    quotes: DataFrame
    expected: Expected
    policy: Policy = DEFAULT_POLICY
    alert: Callable[[str], None] = log.error

    def run(self, source: DataFrame) -> DataFrame:
        """Refresh from raw lines and return the gate result with the final `published_total_eur`.

        A run that fails the gate sends an alert instead of raising an exception.
        """
        staging = Warehouse(self.warehouse.spark)
        gate_result = staging.table("verdict")

        def build_staging_tables(_: ExitValues) -> None:
            _build_tables(
                staging, source, self.quotes, self.policy, self.warehouse.approved_rules
            )
            gate_result.replace(
                quality.evaluate_quality_gate(
                    staging.spend.read(), staging.revenue.read(), self.expected
                )
            )

        def check_expectations(_: ExitValues) -> None:
            if failures := gate_result.read().first().failures:
                raise ExpectationsNotMet("; ".join(failures))

        steps = [
            Step("build_tables", build_staging_tables),
            Step("check_expectations", check_expectations),
            Step("publish", lambda _: self._publish(staging)),
        ]
        try:
            run_steps(
                gate_log(self.warehouse).open_run({}, resume=False), steps, self.alert
            )
        except StepFailed as error:
            if not isinstance(error.__cause__, ExpectationsNotMet):
                raise
        current_total = (
            spend.spend_summary(self.warehouse.spend.read()).first().grand_total_eur
        )
        published_total = F.lit(current_total).cast("double")
        return (
            gate_result.read()
            .drop("failures")
            .withColumn("published_total_eur", published_total)
        )

    def _publish(self, staging: Warehouse) -> None:
        warehouse, policy = self.warehouse, self.policy
        orders.store_lines(
            warehouse, staging.clean.read(), staging.quarantine.read(), policy.rules
        )
        money.store_rates(warehouse, staging.rates.read(), policy)
        inputs = money.money_inputs(warehouse, policy)
        warehouse.spend.replace(staging.spend.read(), inputs=inputs)
        warehouse.revenue.replace(staging.revenue.read(), inputs=inputs)


def _build_tables(
    target: Warehouse,
    source: DataFrame,
    quotes: DataFrame,
    policy: Policy,
    approved_rules: Table,
) -> None:
    if approved_rules.exists():
        target.approved_rules.replace(approved_rules.read())
    orders.clean_orders(target, source, policy.rules)
    money.store_money_tables(target, target.clean.read(), quotes, policy)


def _register_table(table: Table, name: str) -> None:
    """Create or repoint a catalog entry. Dropping it first would delete a managed table's files."""
    spark = table.spark
    location = _location_sql(Folder(table.spark, table.path).uri)
    schema_ddl = table.read().schema.toDDL()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet LOCATION {location}"
    )
    spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
    spark.catalog.refreshTable(name)


def _location_sql(uri: str) -> str:
    """Format a URI as a SQL literal. Spark treats it as a path, so it must be percent-decoded."""
    return "'" + unquote(uri).replace("\\", "\\\\").replace("'", "\\'") + "'"
