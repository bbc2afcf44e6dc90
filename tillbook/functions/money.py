"""Cent-accurate monetary arithmetic on doubles.

Amounts are summed in cents. Adding whole cents as doubles is exact and order-independent, so
partitioning cannot introduce floating-point error that pushes a total across a threshold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A half-cent tie such as 3 * 1.115 can fall just below the midpoint in floating point. Allow a
# tolerance of four units in the last place (ULPs), capped at about a thousandth of a cent.
_RELATIVE_SLACK, _MOST_SLACK = 2**-50, 2**-10


def to_cents(col_name: str) -> Column:
    """Convert an amount already rounded to two decimal places to whole cents."""
    return F.expr(f"rint(`{col_name}` * 100)")


def to_euro_cents(rate_col: str = "rate_to_eur") -> Column:
    """Convert `line_total` to unrounded euro cents. Rates are in currency units per euro."""
    return F.try_divide(to_cents("line_total"), rate_col)


def cents_to_amount(cents: Column) -> Column:
    """Convert cents to an amount, rounding once (half away from zero) and avoiding negative zero."""
    rounded, sign = F.rint(cents), F.signum(cents)
    tolerance = F.least(F.abs(cents) * _RELATIVE_SLACK, F.lit(_MOST_SLACK))
    needs_tie_correction = (cents - rounded) * sign >= 0.5 - tolerance
    return (rounded + F.when(needs_tie_correction, sign).otherwise(0.0)) / 100


def sum_money(
    cents: Column, where: Column | None = None, default: float | None = None
) -> Column:
    """Sum cents into an amount, ignoring nulls. Return `default` if there are no values to sum."""
    amount = cents_to_amount(F.sum(cents if where is None else F.when(where, cents)))
    return amount if default is None else F.coalesce(amount, F.lit(default))
