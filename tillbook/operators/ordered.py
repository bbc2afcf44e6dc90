"""Running sums and lag/lead values over skewed groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.operators.skew import hot_keys
from tillbook.sources.scratch import materialize


@dataclass(frozen=True)
class Measure:
    """A window calculation that can be computed per range partition and then merged.

    `within` evaluates the window in one partition. `summary` aggregates a partition, given its
    sort key. `carry` aggregates the summaries of preceding partitions, and `stitch` merges the
    partition-local result with that carryover. `backwards` reverses the sort order.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[str], Column]
    stitch: Callable[[Column, Column], Column]
    backwards: bool = False


def running_sum(value: Column, backwards: bool = False) -> Measure:
    """Sum a non-null value from the group's first (or last) row through the current row."""
    return Measure(
        within=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda _: F.sum(value),
        carry=F.sum,
        stitch=lambda local_sum, carryover: local_sum + F.coalesce(carryover, F.lit(0)),
        backwards=backwards,
    )


def previous_value(value: Column) -> Measure:
    """Return a measure for the previous non-null value in the group."""
    return _nearest_non_null(value, F.max_by, backwards=False)


def next_value(value: Column) -> Measure:
    """Return a measure for the next non-null value in the group."""
    return _nearest_non_null(value, F.min_by, backwards=True)


def scan_in_order(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    *,
    probe: DataFrame | None = None,
    **measures: Measure,
) -> DataFrame:
    """Add a column per measure. `order_by` is ascending and must be non-null and unique per group.

    Uses a plain window unless there is a hot key or `group_by` is empty. In those cases, rows are
    evenly range-partitioned by (group_by, order_by). Each partition is computed independently and
    adjusted using one summary row per preceding partition of its group. Hot keys are detected in
    `probe`, a cheaper DataFrame with roughly the same groups, or in `df` if it is omitted.
    """
    if group_by and not hot_keys(df if probe is None else probe, group_by):
        return df.withColumns(
            {
                name: m.within(_window(group_by, order_by, m))
                for name, m in measures.items()
            }
        )
    # Range bounds are resampled on every evaluation, so materialize to keep partition IDs stable.
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    ).withColumn("_group", F.struct(*group_by) if group_by else F.lit(0))
    keys = ["_group", "_slice"]
    # At most two rows per partition are broadcast, regardless of input size.
    joined = partitioned.join(
        F.broadcast(_slice_carryovers(partitioned, order_by, measures)), keys, "left"
    )
    return joined.select(
        *df.columns,
        *(
            m.stitch(
                m.within(_window(keys, order_by, m)), F.col(f"_carry_{name}")
            ).alias(name)
            for name, m in measures.items()
        ),
    )


def _slice_carryovers(
    df: DataFrame, order_by: Sequence[str], measures: dict[str, Measure]
) -> DataFrame:
    """Compute the carryover from other partitions for each partition's first and last group."""
    boundary_groups = (
        df.groupBy("_slice")
        .agg(F.array(F.min("_group"), F.max("_group")).alias("ends"))
        .select("_slice", F.explode("ends").alias("_group"))
    )
    sort_key = F.struct(*order_by)
    summaries = (
        df.join(F.broadcast(boundary_groups), ["_group", "_slice"], "left_semi")
        .groupBy("_group", "_slice")
        .agg(*(m.summary(sort_key).alias(name) for name, m in measures.items()))
    )
    return summaries.select(
        "_group",
        "_slice",
        *(
            m.carry(name)
            .over(_preceding_rows(_window(["_group"], ["_slice"], m)))
            .alias(f"_carry_{name}")
            for name, m in measures.items()
        ),
    )


def _nearest_non_null(
    value: Column, agg_fn: Callable[[Column, Column], Column], backwards: bool
) -> Measure:
    return Measure(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        summary=lambda sort_key: agg_fn(value, F.when(value.isNotNull(), sort_key)),
        carry=lambda name: F.last(name, ignorenulls=True),
        stitch=F.coalesce,
        backwards=backwards,
    )


def _window(
    group_by: Sequence[str], order_by: Sequence[str], measure: Measure
) -> WindowSpec:
    direction = F.desc if measure.backwards else F.asc
    return Window.partitionBy(*group_by).orderBy(*map(direction, order_by))


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
