"""Helpers that measure shuffles, scans and sorts from plan metrics, plus sample order lines."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, Row
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame

from tests.rows import make_line, message

LINES = [
    make_line(order_id=f"A{n}", sku=f"P-{n}", customer_id=str(n)) for n in range(1000)
]

# New order lines, updates to two existing lines, and a second update to the first of those.
FEED = [
    *(
        message(n, "2025-07-01", order_id=f"B{n}", order_ts="1751000000")
        for n in range(500)
    ),
    message(500, "2025-07-01", **LINES[0] | {"qty": "2"}),
    message(501, "2025-07-01", **LINES[1] | {"qty": "2"}),
    message(502, "2025-07-09", **LINES[0] | {"qty": "3"}),
]


class PlanStep(NamedTuple):
    columns: list[str]
    rows: int


def steps(
    df: DataFrame, node_name: str, metric: str = "numOutputRows"
) -> list[PlanStep]:
    """Execute the DataFrame and return the columns and metric of each matching plan node."""
    df.collect()
    return [
        PlanStep(list(node.schema().fieldNames()), node.metrics().apply(metric).value())
        for node in _iter_plan_nodes(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == node_name
    ]


def get_shuffle_steps(df: DataFrame) -> list[PlanStep]:
    return steps(df, "Exchange", "shuffleRecordsWritten")


@contextmanager
def whole_lines_shuffled() -> Iterator[list[int]]:
    """Record the row count of each shuffle of full order lines, for all writes in the block."""
    row_counts = []
    original_init = DataFrameWriter.__init__

    def measure(writer: DataFrameWriter, df: DataFrame) -> None:
        if "product_name" in df.columns:
            shuffles = get_shuffle_steps(df.select("*"))
            row_counts.extend(
                step.rows for step in shuffles if _contains_full_rows(step)
            )
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", measure)
        yield row_counts


@contextmanager
def scans_of(table: str) -> Iterator[list[PlanStep]]:
    """Record the scans of a table or input for all writes, collects and counts in the block."""
    scans = []
    original_init = DataFrameWriter.__init__
    original_collect = ClassicFrame.collect
    original_count = ClassicFrame.count
    path_pattern = re.compile(rf"/{table}(\.parquet|/)")

    def measure(df: DataFrame) -> list[Row]:
        rows = original_collect(df)
        for node in _iter_plan_nodes(df._jdf.queryExecution().executedPlan()):
            is_scan = node.nodeName().startswith("Scan parquet")
            if is_scan and any(map(path_pattern.search, node.relation().inputFiles())):
                rows_read = node.metrics().apply("numOutputRows").value()
                scans.append(PlanStep(list(node.schema().fieldNames()), rows_read))
        return rows

    def measure_count(df: DataFrame) -> int:
        measure(df.groupBy().count())
        return original_count(df)

    def measure_write(writer: DataFrameWriter, df: DataFrame) -> None:
        measure(df.select("*"))
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ClassicFrame, "collect", measure)
        patch.setattr(ClassicFrame, "count", measure_count)
        patch.setattr(DataFrameWriter, "__init__", measure_write)
        yield scans


@contextmanager
def lines_counted_by_task() -> Iterator[list[list[int]]]:
    """Record distinct line counts per task for each write in the block that counts duplicates."""
    row_counts = []
    original_init = DataFrameWriter.__init__

    def measure(writer: DataFrameWriter, df: DataFrame) -> None:
        if "copies" in df.columns and steps(df.select("*"), "HashAggregate"):
            task_counts = (
                df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
            )
            row_counts.append([count for _, count in task_counts.collect()])
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", measure)
        yield row_counts


@contextmanager
def rows_sorted_by_task(partition_by: str) -> Iterator[list[int]]:
    """Record rows sorted per task for writes of full order lines with this partition column."""
    row_counts = []
    original_init = DataFrameWriter.__init__

    def measure(writer: DataFrameWriter, df: DataFrame) -> None:
        has_line_columns = {partition_by, "product_name"} <= {*df.columns}
        if has_line_columns and steps(df.select("*"), "Sort", "peakMemory"):
            task_counts = (
                df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
            )
            row_counts.extend(count for _, count in task_counts.collect())
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", measure)
        yield row_counts


@contextmanager
def hashes_counted_per_task() -> Iterator[list[float]]:
    """Record the mean rows per task of each shuffle of hashes, for all writes in the block."""
    rows_per_task = []
    original_init = DataFrameWriter.__init__

    def measure(writer: DataFrameWriter, df: DataFrame) -> None:
        if "_word" in df.columns:
            words = df.select("*")
            words.collect()
            for node in _iter_plan_nodes(words._jdf.queryExecution().executedPlan()):
                if (
                    node.nodeName() == "Exchange"
                    and "_hash" in node.schema().fieldNames()
                ):
                    row_count = node.metrics().apply("shuffleRecordsWritten").value()
                    rows_per_task.append(row_count / node.numPartitions())
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", measure)
        yield rows_per_task


def _contains_full_rows(step: PlanStep) -> bool:
    """Return whether the step carries full rows, as columns or in a `max_by` aggregation buffer."""
    return bool({"product_name", "valueWithExtremumOrdering"} & {*step.columns})


def _iter_plan_nodes(node: Any) -> Iterator[Any]:
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_plan_nodes(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _iter_plan_nodes(node.plan())
    else:
        yield node
        children = node.children()
        for index in range(children.size()):
            yield from _iter_plan_nodes(children.apply(index))
