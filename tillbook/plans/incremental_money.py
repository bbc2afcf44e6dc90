"""Incremental updates of the rate, spend and revenue tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import cents_to_amount
from tillbook.functions.times import start_of_week
from tillbook.operators import changes, cleaning, rates, revenue, spend
from tillbook.operators.balances import balance_cents, entries, net
from tillbook.operators.frames import union_by_name
from tillbook.plans import money, orders
from tillbook.plans.balances import Balances
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.schemas import RATE_KEY, AGGREGATION_COLUMNS
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Table, distinct_values
from tillbook.sources.warehouse import Warehouse


class RunningTotals(ABC):
    """Keeps an aggregate table in sync with the stored lines and rates.

    The balances record the line revision and rate version they reflect. `catch_up` applies the
    lines added or removed by later merges at those rates, then reprices the lines whose rate has
    changed. The result is therefore independent of which jobs ran in between, and in what order.
    A full cleaning or a policy change triggers a full rebuild.
    """

    def __init__(
        self, warehouse: Warehouse, policy: Policy, table: Table, group_column: str
    ) -> None:
        self.balances = Balances(warehouse, f"{table.name}_balances", [group_column])
        self.policy = policy
        self.group = group_column
        self._warehouse = warehouse
        self._table = table

    @abstractmethod
    def counted(self, lines: DataFrame) -> DataFrame:
        """Filter to the lines that contribute to these totals, provided they have a rate."""

    @abstractmethod
    def listing(self, balances: DataFrame) -> DataFrame:
        """Project balances to the output schema, flagging rows to exclude with `is_unlisted`."""

    def catch_up(self) -> DataFrame:
        """Update stale totals and return the groups that have `repriced_lines`."""
        inputs = money.money_inputs(self._warehouse, self.policy)
        stored_inputs = money.get_table_inputs(self.balances.table)
        updated = None
        if not self._can_follow(stored_inputs, inputs):
            lines = self.counted(self._warehouse.clean.read())
            priced = money.price_at_stored_rates(self._warehouse, lines)
            self.balances.rebuild(entries(priced, [self.group]), inputs=inputs)
        elif stored_inputs != inputs:
            updated = self.balances.after(self._entries_since(stored_inputs, inputs))
            if money.get_table_inputs(self._table) == stored_inputs:
                rows = self.listing(updated)
                self._table.upsert(
                    rows, [self.group], remove="is_unlisted", inputs=inputs
                )
            self.balances.store(updated, inputs=inputs)
        stored_balances = self.balances.table.read()
        if money.get_table_inputs(self._table) != inputs:
            output = (
                self.listing(stored_balances)
                .filter("NOT is_unlisted")
                .drop("is_unlisted")
            )
            self._table.replace(output, inputs=inputs)
        if updated is None:
            updated = stored_balances.withColumn("repriced_lines", F.expr("0L"))
        return updated.filter("repriced_lines > 0").select(self.group, "repriced_lines")

    def _can_follow(
        self, stored_inputs: dict[str, Any], inputs: dict[str, Any]
    ) -> bool:
        base_revision = self._warehouse.clean.head().notes.get(
            "cleaned_in", inputs["lines"]
        )
        return (
            stored_inputs.get("policy") == inputs["policy"]
            and stored_inputs["lines"] >= base_revision
        )

    def _entries_since(
        self, stored_inputs: dict[str, Any], inputs: dict[str, Any]
    ) -> DataFrame:
        warehouse = self._warehouse
        old_rates = money.rates_as_of(warehouse, stored_inputs["rates"]).toDF(
            *RATE_KEY, "old_rate"
        )
        new_rates = warehouse.rates.read().toDF(*RATE_KEY, "new_rate")
        joined_rates = materialize(old_rates.join(new_rates, list(RATE_KEY), "full"))
        changed_dates = distinct_values(
            joined_rates.filter("NOT old_rate <=> new_rate"), "fx_date"
        )
        # Reference dates correlate with order dates, so Parquet statistics can skip most files.
        date_literals = ", ".join(f"date '{day}'" for day in changed_dates)
        date_filter = f"fx_reference_date IN ({date_literals})"
        lines = warehouse.clean.read().filter(date_filter if changed_dates else "false")
        lines = lines.selectExpr(*AGGREGATION_COLUMNS, "0 AS sign")
        if revisions := range(stored_inputs["lines"] + 1, inputs["lines"] + 1):
            lines = union_by_name(lines, warehouse.line_changes.read_stored(revisions))
        entries_expr = """inline(CASE
            WHEN sign != 0 THEN array(
                (sign AS booked, old_rate AS rate_to_eur, 0 AS repriced_lines))
            WHEN NOT old_rate <=> new_rate THEN array(
                (-1 AS booked, old_rate AS rate_to_eur, 0 AS repriced_lines),
                (1 AS booked, new_rate AS rate_to_eur, 1 AS repriced_lines))
            END)"""
        priced = rates.join_rates(self.counted(lines), joined_rates).selectExpr(
            "*", entries_expr
        )
        return entries(priced, [self.group, "repriced_lines"], sign="booked")


class RunningSpend(RunningTotals):
    """Maintains the customer spend table, updating only the customers affected by each load."""

    def __init__(self, warehouse: Warehouse, policy: Policy = DEFAULT_POLICY) -> None:
        super().__init__(warehouse, policy, warehouse.spend, "customer_id")

    def counted(self, lines: DataFrame) -> DataFrame:
        return cleaning.with_status(lines, self.policy.statuses)

    def listing(self, balances: DataFrame) -> DataFrame:
        total = cents_to_amount(balance_cents()).alias("total_spend_eur")
        return balances.select(
            "customer_id", total, F.expr("line_count = 0 AS is_unlisted")
        )


class RunningRevenue(RunningTotals):
    """Maintains the revenue table, adding or removing countries as they cross the threshold.

    Balances keep accumulating for countries below the threshold.
    """

    def __init__(self, warehouse: Warehouse, policy: Policy = DEFAULT_POLICY) -> None:
        super().__init__(warehouse, policy, warehouse.revenue, "country")

    def counted(self, lines: DataFrame) -> DataFrame:
        return revenue.revenue_lines(lines, self.policy)

    def listing(self, balances: DataFrame) -> DataFrame:
        total = cents_to_amount(balance_cents()).alias("revenue_eur")
        is_unlisted = ~revenue.qualifies(balance_cents(), self.policy)
        return balances.select("country", total, is_unlisted.alias("is_unlisted"))


def sync_money_tables(
    warehouse: Warehouse, quotes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> None:
    """Update rates, spend and revenue to match a full refresh from the stored clean lines."""
    update_quoted_rates(warehouse, quotes, policy)
    running_totals = RunningSpend(warehouse, policy), RunningRevenue(warehouse, policy)
    run_concurrently(warehouse.spark, *(totals.catch_up for totals in running_totals))


def update_quoted_rates(
    warehouse: Warehouse, quotes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> None:
    """Sync the rate table to the effective quotes for only the dates the clean lines require."""
    dates = rates.required_rate_dates(warehouse.clean.read())
    money.update_rates(
        warehouse, rates.rate_table(dates, quotes, policy.currencies), policy
    )


def reprice(
    warehouse: Warehouse, quotes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Reprice existing running totals at these quotes and return each with its `previous_eur`."""

    def reprice_totals(totals: RunningTotals, kind: str) -> DataFrame:
        previous = materialize(
            totals.balances.totals("previous_eur").drop("line_count", "cents")
        )
        repriced = totals.catch_up()
        return (
            union_by_name(totals.balances.totals("total_eur"), previous, repriced)
            .transform(net, [totals.group])
            .filter("line_count > 0")
            .fillna({"repriced_lines": 0})
            .withColumn("total_kind", F.lit(kind))
        )

    update_quoted_rates(warehouse, quotes, policy)
    customers, countries = run_concurrently(
        warehouse.spark,
        lambda: reprice_totals(RunningSpend(warehouse, policy), "customer"),
        lambda: reprice_totals(RunningRevenue(warehouse, policy), "country"),
    )
    countries = countries.withColumn(
        "qualifies", revenue.qualifies(F.col("cents"), policy)
    )
    return union_by_name(customers, countries).drop("line_count", "cents")


def store_revenue_by_load(
    warehouse: Warehouse,
    snapshot: DataFrame,
    quotes: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Store and return the revenue table as of the end of each arrival week.

    Each week is derived from the running totals, which must be up to date, by reversing the deltas
    of later weeks. A backlog thus takes one pass, and late messages or quotes correct past weeks.
    """
    messages = warehouse.merged_messages.read()
    all_messages = union_by_name(messages, warehouse.rejected_messages.read())
    weeks = distinct_values(
        all_messages.withColumn("week", start_of_week("arrived_at")), "week"
    )
    originals = materialize(
        cleaning.deduplicate_lines(changes.LineKeys(messages).among(snapshot))
    )
    deltas = revenue.revenue_lines(changes.weekly_deltas(messages, originals), policy)
    valid = orders.with_reject_reason(warehouse, deltas, policy.rules).filter(
        "reject_reason IS NULL"
    )
    priced = rates.build_quote_calendar(quotes, policy.currencies).with_rate(
        cleaning.cast_lines(valid)
    )
    reversals = net(
        entries(priced, ["country", "week"], sign="-sign"), ["country", "week"]
    )
    weekly_totals = (
        union_by_name(
            RunningRevenue(warehouse, policy).balances.table.read(), reversals
        )
        .withColumn("load_week", F.explode(F.lit(weeks).cast("array<date>")))
        .filter("week IS NULL OR week > load_week")
        .drop("week")
        .transform(net, ["load_week", "country"])
        .select("load_week", "country", balance_cents().alias("cents"))
    )
    history = warehouse.table("country_revenue_by_load")
    history.replace(revenue.above_threshold(weekly_totals, policy))
    return history.read()


def merge_rates(
    warehouse: Warehouse,
    lines: DataFrame,
    quotes: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Upsert the rates required by `lines` or changed by newer quotes, without deleting any.

    Returns the stored table with each row's `previous_rate` and `merge_action`.
    """
    old_rates = materialize(warehouse.rates.read())
    dates = (
        old_rates.select("fx_date").union(rates.required_rate_dates(lines)).distinct()
    )
    new_rates = rates.rate_table(dates, quotes, policy.currencies)
    unmatched = old_rates.join(new_rates, list(RATE_KEY), "left_anti")
    money.update_rates(warehouse, new_rates.unionByName(unmatched), policy)
    return rates.compare_rates(old_rates, warehouse.rates.read())


def restate_spend(
    warehouse: Warehouse,
    clean: DataFrame,
    quotes: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Restate the stored spend and rates using newer quotes, updating only affected customers.

    Changes are detected against the rates that priced the spend table, even if the rate table has
    since changed. Returns those customers with `restated_lines`, `old_spend_eur` and
    `new_spend_eur`.
    """
    stored_inputs = money.get_table_inputs(warehouse.spend)
    inputs = money.money_inputs(warehouse, policy)
    baseline_inputs = inputs | {"rates": stored_inputs.get("rates") or inputs["rates"]}
    old_rates = materialize(money.rates_as_of(warehouse, baseline_inputs["rates"]))
    if stored_inputs != baseline_inputs or not inputs["lines"]:
        money.store_spend(
            warehouse, rates.price_at_rates(clean, old_rates), policy, baseline_inputs
        )
    merge_rates(warehouse, clean, quotes, policy)
    compared_rates = materialize(rates.compare_rates(old_rates, warehouse.rates.read()))
    restated = spend.restated_spend(clean, compared_rates, policy.statuses)
    restated = materialize(
        with_previous_spend(restated, warehouse.spend.read(), "old_spend_eur")
    )
    warehouse.spend.upsert(
        restated.select("customer_id", "total_spend_eur"),
        ["customer_id"],
        inputs=money.money_inputs(warehouse, policy),
    )
    return restated.selectExpr(
        "customer_id",
        "restated_lines",
        "old_spend_eur",
        "total_spend_eur AS new_spend_eur",
    )


def with_previous_spend(
    customers: DataFrame, previous: DataFrame, column_name: str
) -> DataFrame:
    """Add each customer's total from a previous spend table, using a null-safe join on the id."""
    previous = previous.selectExpr(
        "customer_id AS earlier_id", f"total_spend_eur AS {column_name}"
    )
    return customers.join(previous, F.expr("customer_id <=> earlier_id"), "left").drop(
        "earlier_id"
    )
