"""Shard rows along a Hilbert curve over multiple metadata columns.

Sorting by one column enables data skipping for that column only. A Hilbert curve preserves
locality: grid cells that are adjacent on the curve are close in every dimension, so each contiguous
section has a narrow min/max range in all columns. Implemented entirely with DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm import frames
from tillbook.operators.ordered import running_sum, scan_in_order

# `monotonically_increasing_id` uses this many low bits for the row number; the rest hold the
# partition ID.
_ROW_BITS = 33


def assign_shards(
    df: DataFrame, dimensions: Sequence[str], num_shards: int, bits: int = 8
) -> DataFrame:
    """Add each row's Hilbert index (`curve`), `shard` and position within the shard (`slot`).

    Each dimension is bucketed into 2**`bits` quantile cells. Shards are contiguous ranges of the
    curve whose row counts differ by at most one; `shard` and `slot` are zero-based. A cell with
    more rows than a shard is split across multiple shards and tasks.

    Nulls sort first. Rows within a cell are ordered by content hash, and duplicate rows get
    distinct slots. If there are fewer rows than shards, some shards are empty. Input columns are
    preserved unless an output column has the same name.
    """
    if not 1 <= len(dimensions) <= 6 or not 1 <= bits <= 10 or num_shards < 1:
        raise ValueError("Needs 1 to 6 dimensions, 1 to 10 bits and at least one shard")
    stashed_df = frames.stash_columns(df)
    dim_cols = [stashed_df.columns[df.columns.index(name)] for name in dimensions]
    counts_df = frames.store(stashed_df.groupBy(*dict.fromkeys(dim_cols)).count())
    cells = {
        f"cell{axis}": _quantile_cell(counts_df, name, bits)
        for axis, name in enumerate(dim_cols)
    }
    # Map columns cannot be hashed. The input partition ID salts heavily duplicated rows.
    content_hash = F.xxhash64(
        *(name for name, dtype in stashed_df.dtypes if "map<" not in dtype)
    )
    sort_cols = "curve", "content", "origin"
    # Range boundaries are resampled on every evaluation, so materialize to keep the order stable.
    sorted_df = frames.store(
        stashed_df.withColumns(
            {**cells, "content": content_hash, "origin": F.spark_partition_id()}
        )
        .withColumn("curve", hilbert_index(list(cells), bits))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(
            *stashed_df.columns, "curve", F.monotonically_increasing_id().alias("place")
        )
    )
    return frames.restore_columns(
        _split_by_global_rank(sorted_df, num_shards), df, "curve", "shard", "slot"
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 1_000_000
) -> None:
    """Write the output of `assign_shards` to a new directory, partitioned by shard.

    Each file holds a contiguous range of the curve, so filters can skip most files using Parquet
    statistics.
    """
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def compute_shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return `n_rows`, `min_<dimension>` and `max_<dimension>` per shard, for shard pruning."""
    agg_funcs = {"min": F.min, "max": F.max}
    return sharded_df.groupBy("shard").agg(
        F.count("*").alias("n_rows"),
        *(
            func(name).alias(f"{stat}_{name}")
            for name in dimensions
            for stat, func in agg_funcs.items()
        ),
    )


def hilbert_index(cell_cols: Sequence[str], bits: int) -> Column:
    """Return the Hilbert index of the grid point whose coordinates are in `cell_cols`."""
    n = len(cell_cols)
    transitions = F.lit(np.array(_build_hilbert_transitions(n), np.int32))

    def apply_transition(acc: Column, level: Column) -> Column:
        bit_values = (
            F.getbit(cell_cols[axis], level).cast("int") * 2**axis for axis in range(n)
        )
        transition = transitions[sum(bit_values, acc["state"] * 2**n)]
        index = acc["index"] * 2**n + transition % 2**n
        return F.struct(
            index.alias("index"), F.shiftright(transition, n).alias("state")
        )

    initial = F.struct(F.lit(0).cast("bigint").alias("index"), F.lit(0).alias("state"))
    return F.aggregate(
        F.sequence(F.lit(bits - 1), F.lit(0)), initial, apply_transition
    )["index"]


def _build_hilbert_transitions(n: int) -> list[int]:
    """Build the state transition table for an `n`-dimensional Hilbert curve.

    Each (orientation, subcube) pair maps to the subcube's orientation times 2**n, plus its rank.
    An orientation is the curve's entry corner in a cube and the axis along which its exit lies
    (Hamilton, 2006). Relative to that orientation, subcubes are visited in Gray code order.
    """
    gray_codes = [rank ^ (rank >> 1) for rank in range(2**n)]

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift % n | corner >> (n - shift % n)) % 2**n

    def encode_transition(entry: int, axis: int, corner: int) -> int:
        rank = gray_codes.index(rotate_left(corner ^ entry, -(axis + 1)))
        inner_entry = gray_codes[(rank - 1) // 2 * 2] if rank else 0
        odd_rank = (rank - 1) | 1
        inner_axis = (odd_rank ^ (odd_rank + 1)).bit_length() - 1 if rank else 0
        entry ^= rotate_left(inner_entry, axis + 1)
        return (entry * n + (axis + inner_axis + 1) % n) * 2**n + rank

    corners = range(2**n)
    return [
        encode_transition(entry, axis, c)
        for entry in corners
        for axis in range(n)
        for c in corners
    ]


def _quantile_cell(counts_df: DataFrame, col_name: str, bits: int) -> Column:
    """Return a column's quantile cell: the exact midrank of its value, scaled to the grid."""
    value_counts_df = (
        counts_df.filter(F.col(col_name).isNotNull())
        .groupBy(col_name)
        .agg(F.sum("count").alias("n"))
    )
    ranked_df = scan_in_order(
        value_counts_df,
        [],
        [col_name],
        upto=running_sum(F.col("n")),
        onward=running_sum(F.col("n"), True),
    )
    cell = F.expr(
        f"int((2 * upto - n) * {2**bits} div (2 * (upto + onward - n)))"
    ).alias("cell")
    # At most one value per cell is collected to the driver.
    cell_minima = sorted(ranked_df.groupBy(cell).agg(F.min(col_name)).collect())
    if not cell_minima:
        return F.lit(0)
    lower_bounds = F.array(
        *(
            F.lit(value).cast(counts_df.schema[col_name].dataType)
            for _, value in cell_minima
        )
    )
    bucket_index = F.size(
        F.filter(lower_bounds, lambda bound: bound <= F.col(col_name))
    )
    return frames.nested_literal(
        [0, *(cell_id for cell_id, _ in cell_minima)], "array<int>"
    )[bucket_index]


def _split_by_global_rank(sorted_df: DataFrame, num_shards: int) -> DataFrame:
    """Convert per-partition row numbers to global ranks and split them evenly into shards."""
    partition_id = F.shiftright("place", _ROW_BITS).cast("int")
    counts = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_sizes = (counts.get(i, 0) for i in range(max(counts, default=0) + 1))
    *offsets, total = accumulate(partition_sizes, initial=0)
    rank = (
        frames.nested_literal(offsets, "array<bigint>")[partition_id]
        + F.col("place") % 2**_ROW_BITS
    )
    return (
        sorted_df.withColumn("rank", rank)
        .withColumn("shard", F.expr(f"int(rank * {num_shards} div {max(total, 1)})"))
        .withColumn(
            "slot",
            F.expr(f"rank - (shard * {total}L + {num_shards - 1}) div {num_shards}"),
        )
    )
