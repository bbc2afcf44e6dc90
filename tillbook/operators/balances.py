"""Euro totals that support retracting lines without accumulating floating-point error.

Each amount is split into components that are summed separately. Whole cents add and cancel exactly,
and oversized amounts get their own component so they cannot cause precision loss in the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import to_euro_cents

BALANCE_METRICS = (
    "line_count",
    "priced_lines",
    "whole_cents",
    "part_cents",
    "outsize_cents",
)

_IS_OVERSIZED = "abs(cents) >= 1e13"


def entries(lines: DataFrame, keep_cols: Sequence[str], sign: str = "1") -> DataFrame:
    """Compute `BALANCE_METRICS` for each typed line that has a `rate_to_eur`.

    Every metric is multiplied by the SQL expression `sign`.
    """
    return (
        lines.filter("rate_to_eur IS NOT NULL")
        .withColumns({"cents": to_euro_cents(), "sign": F.expr(f"bigint({sign})")})
        .selectExpr(
            *keep_cols,
            "sign AS line_count",
            "if(cents IS NULL, 0, sign) AS priced_lines",
            f"sign * if(NOT {_IS_OVERSIZED}, rint(cents), 0) AS whole_cents",
            f"sign * if(NOT {_IS_OVERSIZED}, cents - rint(cents), 0) AS part_cents",
            f"sign * if({_IS_OVERSIZED}, cents, 0) AS outsize_cents",
        )
    )


def net(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Group by `groups` and sum all remaining columns."""
    sum_cols = (name for name in rows.columns if name not in groups)
    return rows.groupBy(*groups).agg(*(F.sum(name).alias(name) for name in sum_cols))


def balance_cents() -> Column:
    """Return the unrounded total in cents from `net` metrics, or null if no line has an amount."""
    return F.expr(
        "if(priced_lines > 0, whole_cents + part_cents + outsize_cents, NULL)"
    )
