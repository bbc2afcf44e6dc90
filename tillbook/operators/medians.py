"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.ordered import running_sum, scan_in_order


def exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's `size` and the exact `median` of `value_col`, which must be non-null.

    Spark's `median` collects a group's values in one task. This instead counts each distinct value,
    then uses cumulative counts to find the values with at most half of the rows on either side.
    """
    counts = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("_equal"))
    cumulative_counts = scan_in_order(
        counts,
        group_cols,
        [value_col],
        probe=df,
        _up_to=running_sum(F.col("_equal")),
        _from=running_sum(F.col("_equal"), backwards=True),
    )
    return (
        cumulative_counts.withColumn("size", F.expr("_up_to + _from - _equal"))
        .filter("2 * _up_to >= size AND 2 * _from >= size")
        .groupBy(*group_cols)
        .agg(F.avg(value_col).alias("median"), F.max("size").alias("size"))
    )
