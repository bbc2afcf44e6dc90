"""Tests for Hilbert curve indexing, shard assignment and data skipping."""

from __future__ import annotations

import random
from itertools import pairwise, product

import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import table
from tillbook.llm.sharding import (
    assign_shards,
    hilbert_index,
    compute_shard_bounds,
    write_shards,
)


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, dimensions, bits):
    columns = list("abcde"[:dimensions])
    cells = product(range(2**bits), repeat=dimensions)
    grid_df = table(spark, cells, ", ".join(f"{column} int" for column in columns))
    path = collect_sorted_rows(grid_df.select(hilbert_index(columns, bits), *columns))
    assert [point[0] for point in path] == list(range(2 ** (bits * dimensions)))
    assert {
        sum(abs(x - y) for x, y in zip(a[1:], b[1:])) for a, b in pairwise(path)
    } == {1}


@pytest.mark.parametrize("count", [0, 3, 1001])
def test_shards_are_balanced_hilbert_ranges_despite_skew_and_duplicates(spark, count):
    rng = random.Random(count)
    rows = [
        rng.choice(
            [
                ("hot", 1, 0),
                (None, None, 0),
                (str(rng.randrange(50)), rng.randrange(99), 0),
            ]
        )
        for _ in range(count)
    ]
    df = table(spark, rows, "source string, place bigint, shard int")
    actual = collect_sorted_rows(
        assign_shards(df, ["source", "place"], 8), "shard", "slot", "curve"
    )
    slots = [
        [slot for shard, slot, _ in actual if shard == shard_id]
        for shard_id in range(8)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == count
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )
    assert all(a[2] <= b[2] for a, b in pairwise(actual))


def test_filter_on_either_dimension_skips_most_shards(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (f"s{rng.randrange(1000):03d}", rng.lognormvariate(0, 3)) for _ in range(4000)
    ]
    df = table(spark, rows, "source string, size double")
    sharded_df = assign_shards(df, ["source", "size"], 16)
    write_shards(sharded_df, f"{tmp_path}/shards")
    bounds = compute_shard_bounds(
        spark.read.parquet(f"{tmp_path}/shards"), ["source", "size"]
    ).collect()
    assert sum(shard.n_rows for shard in bounds) == 4000
    assert sum(shard.min_source <= "s100" <= shard.max_source for shard in bounds) <= 6
    assert sum(shard.min_size <= 50 <= shard.max_size for shard in bounds) <= 6
