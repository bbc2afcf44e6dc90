"""Predicates, normalization and fingerprints for raw strings. Functions take column names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT_COLUMNS = ("_fingerprint_1", "_fingerprint_2")


def is_missing(col_name: str) -> Column:
    """Check for null, empty or space-only strings. Tabs and non-breaking spaces count as values."""
    return F.expr(f"`{col_name}` IS NULL OR trim(`{col_name}`) = ''")


def is_present(*col_names: str) -> Column:
    """Check that none of the columns has a missing value. The result is never null."""
    return F.expr(
        " AND ".join(
            f"`{name}` IS NOT NULL AND trim(`{name}`) != ''" for name in col_names
        )
    )


def matches(col_name: str, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike `$`, the anchor allows no trailing newline."""
    return F.regexp_like(col_name, F.lit(rf"(?s)\A(?:{pattern})\z"))


def normalize_text(col_name: str) -> Column:
    """Trim spaces and lowercase the string, returning null if the result is empty."""
    return F.expr(f"nullif(lower(trim(`{col_name}`)), '')")


def row_hash(col_names: Sequence[str], seed: int = 0) -> Column:
    """Compute a fast 64-bit hash for sampling and sketching, accounting for which columns are null."""
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in col_names)
    return F.expr(f"xxhash64({seed}, {hash_args})")


def fingerprint(col_names: Sequence[str]) -> dict[str, Column]:
    """Build `FINGERPRINT_COLUMNS`, a 128-bit hash used in place of the full row in shuffles or state.

    The probability of any collision among a trillion distinct rows is about one in 10^15.
    """
    return {
        name: row_hash(col_names, seed)
        for seed, name in enumerate(FINGERPRINT_COLUMNS, 1)
    }


def fingerprint_struct(col_names: Sequence[str]) -> Column:
    """Return the `fingerprint` as a single struct column."""
    return F.struct(
        *(hash_col.alias(name) for name, hash_col in fingerprint(col_names).items())
    )
