"""Helpers for reporting job output through the `tillbook` logger."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row

log = logging.getLogger("tillbook")


def log_dataframe(title: str, df: DataFrame, limit: int = 20) -> list[Row]:
    """Log up to `limit` rows as a table, with the total count if truncated, and return them."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        title, rows = f"{title}: the first {limit} of {df.count()} rows", rows[:limit]
    lines = [df.columns, *([str(value) for value in row] for row in rows)]
    widths = [
        min(40, max(len(line[i]) for line in lines)) for i in range(len(df.columns))
    ]
    formatted_lines = (
        "  ".join(map(str.ljust, line, widths)).rstrip() for line in lines
    )
    log.info("%s\n%s", title, "\n".join(formatted_lines))
    return rows
