"""Connected components for graphs of any size, including high-degree nodes and long chains."""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.skew import join_lookup, row_bytes
from tillbook.sources.scratch import materialize


class _Mapping(NamedTuple):
    """A (`node`, `component`) mapping, with an upper size bound used to pick the join strategy."""

    rows: DataFrame
    max_bytes: int


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with a representative node of its `component`.

    Uses randomised contraction (based on Bögeholz, Brand and Todor, 2020). Each iteration merges
    every node into a nearby one, which collapses a star at once and shrinks a chain to about a
    quarter of its length. Fully contracted components drop out, so the number of iterations is
    logarithmic and each one processes less data.
    """
    edges = materialize(_normalize_edges(links))
    merges: list[_Mapping] = []
    for seed in count():
        max_bytes = 2 * edges.count() * row_bytes(2)
        if not max_bytes:
            break
        merge = _Mapping(materialize(_merge_targets(edges, seed, max_bytes)), max_bytes)
        merges.append(merge)
        contracted = _map_to_components(
            _map_to_components(edges, "a", merge), "b", merge, probe=edges
        )
        edges = materialize(_normalize_edges(contracted))
    labels = merges.pop() if merges else _Mapping(edges.toDF("node", "component"), 0)
    for merge in reversed(merges):
        labels = _Mapping(
            _map_to_components(merge.rows, "component", labels), merge.max_bytes
        )
    return labels.rows


def _merge_targets(edges: DataFrame, seed: int, max_bytes: int) -> DataFrame:
    """Assign each node its `component` for one contraction iteration.

    Each node points to its neighbour with the lowest seeded hash. Pointer chains quickly end in a
    two-node cycle, so the target is the smaller of the nodes reached after two and three hops.
    """
    pointers = _Mapping(
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(F.expr(f"min_by(neighbour, xxhash64({seed}, neighbour)) AS component"))
        # Spark adds this filter to a join's lookup side; having it on both lets them share a scan.
        .filter("node IS NOT NULL"),
        max_bytes,
    )
    second_hop = _map_to_components(pointers.rows, "component", pointers)
    with_third_hop = _map_to_components(
        second_hop.withColumn("third", F.col("component")), "third", pointers
    )
    return with_third_hop.selectExpr("node", "least(component, third) AS component")


def _map_to_components(
    df: DataFrame, column: str, mapping: _Mapping, probe: DataFrame | None = None
) -> DataFrame:
    """Replace each node in `column` with its component, leaving unmapped nodes unchanged."""
    lookup = mapping.rows.selectExpr(f"node AS {column}", "component AS _target")
    joined = join_lookup(
        df, lookup, [column], "left", lookup_bytes=mapping.max_bytes, probe=probe
    )
    return joined.withColumn(column, F.coalesce("_target", column)).select(*df.columns)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
