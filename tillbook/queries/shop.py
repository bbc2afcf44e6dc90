"""Data access for queries: read from the warehouse, falling back to the data directory.

Stale tables, meaning those built from different inputs or with a different policy, are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import cleaning, rates, spend
from tillbook.plans import money, orders
from tillbook.plans.refresh import refresh_log
from tillbook.plans.reporting import log
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.session import repartition_small_scan
from tillbook.sources.inputs import read_input, stream_input
from tillbook.sources.scratch import materialize
from tillbook.sources.warehouse import Warehouse

# Defaults for date-based reports: the first half of 2025 and the refresh on the following morning.
PERIOD_START = date(2025, 1, 1)
PERIOD_END = date(2025, 6, 30)
CLOSING_RUN_TIME = datetime(2025, 7, 1, 6)

# Clean table columns required by every financial report.
MONEY_COLUMNS = ("status", "line_total", "currency", "fx_reference_date")


@dataclass(frozen=True)
class Settings:
    """Settings shared by all queries for a shop.

    Without a `warehouse_dir`, a query starts from the inputs alone and writes any tables to
    scratch storage, which lasts for the lifetime of the application.
    """

    warehouse_dir: str | None = None
    policy: Policy = DEFAULT_POLICY


DEFAULT_SETTINGS = Settings()


class Shop:
    """Access to the input datasets and warehouse tables for a single query."""

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self.is_persistent = bool(settings.warehouse_dir)
        self._tables = (
            Warehouse(spark, settings.warehouse_dir) if self.is_persistent else None
        )
        self.policy = settings.policy
        self.rules = settings.policy.rules

    @property
    def warehouse(self) -> Warehouse:
        """The configured warehouse, or a scratch warehouse created on first access."""
        self._tables = self._tables or Warehouse(self._spark)
        return self._tables

    def read(self, name: str) -> DataFrame:
        """Read an input dataset from the data directory."""
        return read_input(self._spark, self._data_dir, name)

    def stream(self, name: str) -> DataFrame:
        """Read an input dataset from the data directory as a file stream."""
        return stream_input(self._spark, self._data_dir, name)

    def quotes(self) -> DataFrame:
        """Read the published FX quotes."""
        return self.read("fx_quotes")

    def rate_source(self, name: str) -> rates.RateSource:
        """Return a rate source backed by the `fx_quotes` or `fx_responses` input."""
        factories = {money.QUOTES: rates.from_quotes, money.ANSWERS: rates.from_answers}
        if name not in factories:
            raise ValueError(
                f"Rates come from {' or '.join(factories)}, not from {name}"
            )
        return factories[name](self.read(name))

    def pages(self) -> DataFrame:
        """Read the order API responses, repartitioned for parallel parsing."""
        return repartition_small_scan(self.read("order_pages"), "page_id")

    def feed(self) -> DataFrame:
        """Read the change feed of new and updated order lines."""
        return self.read("order_feed")

    def steps(self) -> DataFrame:
        """Read the warehouse's daily refresh log, falling back to the `refresh_steps` input."""
        if self.is_persistent and refresh_log(self.warehouse).exists():
            return refresh_log(self.warehouse).steps()
        return self.read("refresh_steps")

    def snapshot(self) -> DataFrame:
        """Read the warehouse's raw table, falling back to the `orders_raw` input."""
        if self._tables and self._tables.raw.exists():
            return self._tables.raw.read()
        return self.read("orders_raw")

    def raw(self) -> DataFrame:
        """Return the `snapshot` with any subsequently merged feed messages applied."""
        snapshot = self.snapshot()
        return orders.source_lines(self._tables, snapshot) if self._tables else snapshot

    def admitted(self) -> DataFrame:
        """Return the raw lines that pass the warehouse's approved rules."""
        if not (self._tables and self._tables.approved_rules.exists()):
            return self.raw()
        validated_df = orders.with_reject_reason(self._tables, self.raw(), rules=())
        return validated_df.filter("reject_reason IS NULL").drop("reject_reason")

    def store_lines(self, by_date: bool = False) -> None:
        """Write the clean and quarantine tables if missing, stale or lacking requested date partitioning."""
        if not self._has_clean_table() or (
            by_date and not orders.is_partitioned_by_date(self.warehouse)
        ):
            orders.clean_orders(self.warehouse, self.raw(), self.rules, by_date)

    def clean(self, *columns: str) -> DataFrame:
        """Return the clean lines. Pass `columns` to select only those, which is cheaper."""
        if self._has_clean_table():
            return self.warehouse.clean.read().select(*(columns or ["*"]))
        if columns:
            return cleaning.clean_columns(self.admitted(), columns, self.rules)
        return cleaning.clean_lines(self.admitted(), self.rules)

    def clean_with_copies(self) -> DataFrame:
        """Return the clean lines without the cost of deduplication, for callers unaffected by duplicates."""
        if self._has_clean_table():
            return self.clean()
        return cleaning.passing_lines(self.admitted(), self.rules)

    def clean_for_reuse(self, *columns: str) -> DataFrame:
        """Return `columns` and `MONEY_COLUMNS` of the clean lines, materialized unless already stored."""
        lines = self.clean(*columns, *MONEY_COLUMNS)
        return lines if self._has_clean_table() else materialize(lines)

    def sales(self, *columns: str) -> DataFrame:
        """Return `columns` and `MONEY_COLUMNS` of the clean lines, filtered to the policy's statuses."""
        return cleaning.with_status(
            self.clean(*columns, *MONEY_COLUMNS), self.policy.statuses
        )

    def in_euros(self, lines: DataFrame) -> DataFrame:
        """Convert clean lines to EUR, dropping those with no rate.

        Uses the stored rate table if it is up to date, and otherwise falls back to its source input.
        """
        if self._has_rate_table():
            return rates.price_at_rates(lines, self.warehouse.rates.read())
        if self._tables and self._tables.rates.exists():
            log.warning(
                "The stored rates may not cover these lines, so they are not used"
            )
            if self._tables.rates.head().notes.get("source") == money.ANSWERS:
                dates = rates.required_rate_dates(lines)
                responses = self.read(money.ANSWERS)
                rates_df = rates.rate_table_from_responses(
                    dates, responses, self.policy.currencies
                )
                return rates.price_at_rates(lines, materialize(rates_df))
        return rates.price_at_quotes(lines, self.quotes(), self.policy.currencies)

    def priced(self, *columns: str) -> DataFrame:
        """Return `columns` and `MONEY_COLUMNS` of the clean lines, converted with `in_euros`."""
        return self.in_euros(self.clean(*columns, *MONEY_COLUMNS))

    def spend(self) -> DataFrame:
        """Read the customer spend table, or compute spend if the table is missing or stale."""
        if (
            self._has_rate_table()
            and money.get_table_inputs(self.warehouse.spend) == self.money_inputs()
        ):
            return self.warehouse.spend.read()
        return spend.customer_spend(self.priced("customer_id"), self.policy.statuses)

    def money_inputs(self) -> money.Inputs:
        """Return the input lineage for aggregates of `priced` lines; 0 means no stored table is used."""
        inputs = money.money_inputs(self.warehouse, self.policy)
        return inputs if self._has_rate_table() else inputs | {"rates": 0}

    def _has_clean_table(self) -> bool:
        return bool(self._tables and orders.current_revision(self._tables, self.rules))

    def _has_rate_table(self) -> bool:
        if not self._has_clean_table():
            return False
        return money.get_table_inputs(self._tables.rates) == money.rate_inputs(
            self._tables, self.policy
        )
