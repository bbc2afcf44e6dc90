"""Jobs that write and validate the rate, spend and revenue tables.

Each table records its `inputs` in its metadata, so that later jobs can detect when it is stale.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

from tillbook.operators import quality, rates, revenue, spend
from tillbook.plans import orders
from tillbook.plans.reporting import log_dataframe
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.schemas import RATE_KEY
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Table
from tillbook.sources.warehouse import Warehouse

# Maximum rows logged for a table. The log also shows the full row count and the table's path.
LISTED_ROWS = 1000

# Sources that the rate table can be built from.
QUOTES, ANSWERS = "fx_quotes", "fx_responses"

Inputs = dict[str, Any]


def get_table_inputs(table: Table) -> Inputs:
    """Return the inputs recorded in the table's metadata; empty if it was never written."""
    return table.head().notes.get("inputs", {})


def rate_inputs(warehouse: Warehouse, policy: Policy) -> Inputs:
    """Return the rate table's dependencies: the clean line revision and the currencies."""
    return {
        "lines": orders.current_revision(warehouse, policy.rules),
        "currencies": [*policy.currencies],
    }


def money_inputs(warehouse: Warehouse, policy: Policy) -> Inputs:
    """Return the aggregate tables' dependencies: clean line revision, rate version and policy."""
    return {
        "lines": orders.current_revision(warehouse, policy.rules),
        "rates": warehouse.rates.head().version,
        "policy": repr((policy.statuses, policy.categories, policy.threshold_cents)),
    }


def store_rates(
    warehouse: Warehouse,
    new_rates: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    source: str = QUOTES,
) -> None:
    """Overwrite the rate table."""
    _archive_current_rates(warehouse)
    warehouse.rates.replace(
        new_rates, inputs=rate_inputs(warehouse, policy), source=source
    )


def update_rates(
    warehouse: Warehouse,
    new_rates: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    source: str = QUOTES,
) -> None:
    """Sync the rate table to `new_rates`, upserting or deleting only the rows that differ."""
    if not warehouse.rates.exists():
        store_rates(warehouse, new_rates, policy, source)
        return
    stored = warehouse.rates.read().withColumnRenamed("rate_to_eur", "stored")
    changed_rates = materialize(
        new_rates.join(stored, list(RATE_KEY), "full")
        .filter("NOT rate_to_eur <=> stored")
        .selectExpr(*RATE_KEY, "rate_to_eur", "rate_to_eur IS NULL AS is_gone")
    )
    metadata = {"inputs": rate_inputs(warehouse, policy), "source": source}
    if not changed_rates.isEmpty() or warehouse.rates.head().notes != metadata:
        _archive_current_rates(warehouse)
        warehouse.rates.upsert(changed_rates, RATE_KEY, remove="is_gone", **metadata)


def rates_as_of(warehouse: Warehouse, version: int) -> DataFrame:
    """Read the rate table as of the given version."""
    if version == warehouse.rates.head().version:
        return warehouse.rates.read()
    return _rate_history(warehouse).read_stored([version]).drop("version")


def store_quoted_rates(
    warehouse: Warehouse,
    lines: DataFrame,
    quotes: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Overwrite the rate table with the effective quotes for the dates that `lines` require."""
    new_rates = rates.rate_table(
        rates.required_rate_dates(lines), quotes, policy.currencies
    )
    store_rates(warehouse, new_rates, policy)


def store_rates_from_responses(
    warehouse: Warehouse,
    lines: DataFrame,
    responses: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Overwrite the rate table from API responses, and store the dates with no usable response."""
    new_rates = rates.rate_table_from_responses(
        rates.required_rate_dates(lines), responses, policy.currencies
    )
    store_rates(warehouse, new_rates, policy, ANSWERS)
    missing_dates = warehouse.table("fx_unanswered_dates")
    missing_dates.replace(
        rates.unpriced_dates(warehouse.rates.read(), policy.currencies)
    )
    title = f"Needed dates without a usable answer, in {missing_dates.path}"
    log_dataframe(title, missing_dates.read().orderBy("fx_date"), LISTED_ROWS)


def store_spend(
    warehouse: Warehouse,
    priced: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    inputs: Inputs | None = None,
) -> None:
    """Overwrite the customer spend table, and log its row count and grand total.

    If `inputs` is omitted, `priced` is assumed to be the stored clean lines at the stored rates.
    """
    inputs = inputs or money_inputs(warehouse, policy)
    warehouse.spend.replace(
        spend.customer_spend(priced, policy.statuses), inputs=inputs
    )
    log_dataframe("Customer spend", spend.spend_summary(warehouse.spend.read()))


def store_revenue(
    warehouse: Warehouse,
    priced: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    inputs: Inputs | None = None,
) -> None:
    """Overwrite the country revenue table. See `store_spend` for `inputs`."""
    inputs = inputs or money_inputs(warehouse, policy)
    warehouse.revenue.replace(revenue.country_revenue(priced, policy), inputs=inputs)


def price_at_stored_rates(warehouse: Warehouse, clean: DataFrame) -> DataFrame:
    """Price clean lines in EUR using the stored rates."""
    return rates.price_at_rates(clean, warehouse.rates.read())


def store_money_tables(
    warehouse: Warehouse,
    clean: DataFrame,
    quotes: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Overwrite the rate, spend and revenue tables, scanning `clean` once per table."""
    store_quoted_rates(warehouse, clean, quotes, policy)
    priced = price_at_stored_rates(warehouse, clean)
    run_concurrently(
        warehouse.spark,
        lambda: store_spend(warehouse, priced, policy),
        lambda: store_revenue(warehouse, priced, policy),
    )


def stored_quality_metrics(warehouse: Warehouse, clean: DataFrame) -> DataFrame:
    """Compute data quality metrics for the stored tables, given their source clean lines."""
    tables = (warehouse.rates, warehouse.spend, warehouse.revenue)
    return quality.quality_metrics(clean, *(table.read() for table in tables))


def check_tables(warehouse: Warehouse, clean: DataFrame) -> DataFrame:
    """Log the revenue table and return `stored_quality_metrics`, without modifying any table."""
    sorted_revenue = revenue.sort_by_revenue_desc(warehouse.revenue.read())
    log_dataframe(
        f"Country revenue, in {warehouse.revenue.path}", sorted_revenue, LISTED_ROWS
    )
    return stored_quality_metrics(warehouse, clean)


def _rate_history(warehouse: Warehouse) -> Table:
    return warehouse.table("fx_rate_history")


def _archive_current_rates(warehouse: Warehouse) -> None:
    """Archive the current rates, which are needed later to reprice totals computed from them."""
    if version := warehouse.rates.head().version:
        _rate_history(warehouse).put_partition(
            warehouse.rates.read(), "version", version
        )
