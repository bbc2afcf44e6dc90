"""Running EUR totals over `order_feed`. FX quotes are fixed when a job starts."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.times import start_of_hour
from tillbook.operators import changes, cleaning, rates
from tillbook.operators.balances import entries
from tillbook.operators.frames import union_by_name
from tillbook.plans.balances import Balances
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.schemas import LINE_KEY, VERSION_ORDER
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import distinct_values, filter_by_keys
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.job import (
    PARTITION_COLUMN,
    StreamJob,
    is_batch_committed,
    select_version_per_key,
)

_AMOUNT_COLUMNS = ("counted", "line_total", "currency", "fx_reference_date")


class _RunningTotalsJob(StreamJob):
    """Base class for running totals over one version of each line.

    Spark's state tracks each line's version, and the `_booked` table records its contribution to
    the totals. Each batch reverses the previous entries for its lines and adds new ones.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        quotes: DataFrame,
        policy: Policy,
        name: str,
        group_columns: Sequence[str],
    ) -> None:
        super().__init__(warehouse, name)
        self._policy = policy
        self._groups = group_columns
        self._calendar = rates.build_quote_calendar(quotes, policy.currencies)
        self._balances = Balances(warehouse, name, group_columns)
        self._booked = warehouse.table(f"{name}_lines")

    @abstractmethod
    def updates(self, stream: DataFrame) -> DataFrame:
        """Return the selected version's groups, amount and `counted` flag per line in the batch."""

    def store(self, updates: DataFrame, batch: int) -> None:
        rate = F.when(F.col("counted"), F.col("rate_to_eur")).alias("rate_to_eur")
        with_rates = self._calendar.with_rate(updates)
        lines = materialize(
            with_rates.select(
                *LINE_KEY, PARTITION_COLUMN, *self._groups, "line_total", rate
            )
        )
        # Write `_booked` last: a retry needs its previous rows to know which entries to reverse.
        if not is_batch_committed(self._balances.table, lines, batch):
            self._balances.store(
                self._balances.after(self._entries(lines)), batch=batch
            )
        flagged = lines.withColumn("is_unbooked", F.isnull("rate_to_eur"))
        self._booked.upsert(flagged, LINE_KEY, PARTITION_COLUMN, remove="is_unbooked")

    def _entries(self, lines: DataFrame) -> DataFrame:
        new_entries = entries(lines, self._groups)
        if not self._booked.exists():
            return new_entries
        stored_lines = self._booked.read_stored(
            distinct_values(lines, PARTITION_COLUMN)
        )
        previous_lines = filter_by_keys(stored_lines, lines, LINE_KEY, "left_semi")
        return union_by_name(
            new_entries, entries(previous_lines, self._groups, sign="-1")
        )


class CustomerSpendJob(_RunningTotalsJob):
    """Aggregates spend per customer over the latest version of each line in the feed."""

    def __init__(
        self, warehouse: Warehouse, quotes: DataFrame, policy: Policy = DEFAULT_POLICY
    ) -> None:
        super().__init__(
            warehouse, quotes, policy, "live_customer_spend", ["customer_id"]
        )

    def updates(self, stream: DataFrame) -> DataFrame:
        is_counted = cleaning.passes(self._policy.rules) & F.col("status").isin(
            *self._policy.statuses
        )
        lines = cleaning.cast_lines(
            changes.filter_keyed_rows(stream).withColumn("counted", is_counted)
        )
        return select_version_per_key(
            lines, LINE_KEY, VERSION_ORDER, ["customer_id", *_AMOUNT_COLUMNS], F.max_by
        )

    def read(self) -> DataFrame:
        """Return each customer's stored `total_spend_eur` and `line_count`."""
        return self._balances.totals("total_spend_eur").drop("cents")


class HourlyRevenueJob(_RunningTotalsJob):
    """Aggregates revenue per order hour and country as first booked, ignoring later versions.

    If the earliest version arrives out of order, it replaces the later one already counted.
    """

    def __init__(
        self, warehouse: Warehouse, quotes: DataFrame, policy: Policy = DEFAULT_POLICY
    ) -> None:
        group_columns = ["hour_start", "country"]
        super().__init__(
            warehouse, quotes, policy, "live_hourly_revenue", group_columns
        )

    def updates(self, stream: DataFrame) -> DataFrame:
        sales = cleaning.with_status(
            changes.filter_keyed_rows(stream), self._policy.statuses
        )
        lines = cleaning.passing_lines(sales, self._policy.rules).withColumns(
            {
                "hour_start": start_of_hour("order_ts"),
                "counted": F.expr("order_ts IS NOT NULL AND line_total IS NOT NULL"),
            }
        )
        return select_version_per_key(
            lines, LINE_KEY, VERSION_ORDER, [*self._groups, *_AMOUNT_COLUMNS], F.min_by
        )

    def read(self) -> DataFrame:
        """Return the stored `line_count` and `revenue_eur` per `hour_start` and `country`."""
        totals = self._balances.totals("revenue_eur")
        return totals.select(*self._groups, "line_count", "revenue_eur")
