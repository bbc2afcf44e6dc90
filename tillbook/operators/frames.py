"""Helpers for combining, reshaping and deduplicating DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import FINGERPRINT_COLUMNS, fingerprint


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row, computing them in parallel."""
    combined = union_by_name(*dfs)
    return combined.selectExpr(
        *(f"max(`{name}`) AS `{name}`" for name in combined.columns)
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], name_col: str, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` to long format, with column names in `name_col` and values in `value`."""
    return df.unpivot(list(id_cols), list(columns), name_col, "value")


def row_counts(**dfs: DataFrame) -> DataFrame:
    """Return one row with each DataFrame's row count in a column named after its keyword."""
    return combine_single_rows(
        *(df.selectExpr(f"count(*) AS {name}") for name, df in dfs.items())
    )


def count_copies(df: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return `keep_cols` and a `copies` count for each distinct row, treating nulls as equal.

    Only these columns and the row fingerprint are shuffled, after partial aggregation in each task.
    """
    return (
        df.withColumns(fingerprint(df.columns))
        .groupBy(*FINGERPRINT_COLUMNS, *keep_cols)
        .agg(F.count("*").alias("copies"))
        .drop(*FINGERPRINT_COLUMNS)
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's latest row by `order_by`, with partial aggregation before the shuffle."""
    values_sql = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    order_sql = ", ".join(f"`{name}`" for name in order_by)
    return (
        df.groupBy(*keys)
        .agg(F.expr(f"max_by(struct({values_sql}), struct({order_sql})) AS _row"))
        .selectExpr(
            *(f"`{name}`" if name in keys else f"_row.`{name}`" for name in df.columns)
        )
    )
