"""Persisted EUR totals, updated incrementally from signed entries to avoid a full recompute."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import cents_to_amount
from tillbook.operators.balances import BALANCE_METRICS, balance_cents, net
from tillbook.operators.frames import union_by_name
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import filter_by_keys
from tillbook.sources.warehouse import Warehouse


class Balances:
    """A table of unrounded aggregates for each group with at least one contributing line."""

    def __init__(
        self, warehouse: Warehouse, name: str, group_columns: Sequence[str]
    ) -> None:
        self._buckets = warehouse.buckets(name, *group_columns)
        self._groups = group_columns
        self.table = self._buckets.table

    def rebuild(self, entries: DataFrame, **metadata: Any) -> None:
        """Overwrite all balances with the aggregates of `entries`."""
        self._buckets.replace(net(entries, self._groups), **metadata)

    def after(self, entries: DataFrame) -> DataFrame:
        """Compute new balances for the groups in `entries`. Extra columns are also summed."""
        deltas = materialize(net(entries, self._groups))
        if not self.table.exists():
            return deltas
        existing = filter_by_keys(
            self._buckets.read_near(deltas), deltas, self._groups, "left_semi"
        )
        return materialize(net(union_by_name(deltas, existing), self._groups))

    def store(self, updated: DataFrame, **metadata: Any) -> None:
        """Upsert the result of `after`, deleting groups with no remaining lines."""
        rows = updated.select(
            *self._groups, *BALANCE_METRICS, F.expr("line_count = 0 AS is_empty")
        )
        self._buckets.upsert(rows, self._groups, remove="is_empty", **metadata)

    def totals(self, amount_column: str) -> DataFrame:
        """Return each group's rounded `amount_column`, `line_count` and unrounded `cents`."""
        return self.table.read().select(
            *self._groups,
            cents_to_amount(balance_cents()).alias(amount_column),
            "line_count",
            balance_cents().alias("cents"),
        )
