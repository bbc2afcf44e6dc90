"""Cluster similar sets with the Chosen Path similarity join (based on Christiani et al., 2018).

Each set is sketched with MinHash: two sets sample the same token with probability equal to their
Jaccard similarity. A bucket selects some of these samples and splits into one child per token that
its members have at those positions. It selects 1 / threshold samples on average, so a similar pair
is expected to share one child, while dissimilar pairs are pruned. Small buckets are compared by
brute force on the sketches, and runs are repeated until the target recall is reached.

Candidate pairs are never shuffled. Each task emits one edge per member, to the lowest member it is
connected to, and the connected components of these edges are the clusters (the `family` column).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm import arrays, frames
from tillbook.operators.components import connected_components
from tillbook.operators.frames import union_by_name
from tillbook.operators.skew import join_lookup, row_bytes

NUM_SAMPLES = 128

# Buckets up to this size are compared by brute force. Larger ones are probed in slices, then split.
SMALL_BUCKET = 1024
SLICE = 256

# Tree levels to descend per pass over the data, since a pass costs far more than a level.
_LEVELS_PER_PASS = 3

# Tree depth assumed when planning the initial runs. More runs are added if the trees are deeper.
_PLANNED_DEPTH = 9


def compute_sketches(tokens: np.ndarray, sizes: np.ndarray) -> pa.StructArray:
    """Compute MinHash `samples` and a byte-per-sample `sketch` for flattened 64-bit token sets."""
    multipliers = (
        arrays.mix64(np.arange(1, NUM_SAMPLES + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    tokens, starts = tokens.astype(np.uint32), (np.cumsum(sizes) - sizes)[sizes > 0]
    samples = np.zeros((len(sizes), NUM_SAMPLES), "<u4")
    min_hashes = [
        np.minimum.reduceat(tokens * multiplier, starts) for multiplier in multipliers
    ]
    samples[sizes > 0] = np.transpose(min_hashes)
    return arrays.as_structs(
        samples=pa.array([row.tobytes() for row in samples], pa.binary()),
        sketch=pa.array(
            [row.tobytes() for row in samples.astype(np.uint8)], pa.binary()
        ),
    )


def find_candidate_clusters(
    sets: DataFrame, threshold: float, recall: float
) -> DataFrame:
    """Return the cluster id (`family`) of each node that belongs to a candidate cluster.

    Expects a materialized DataFrame of `node`, `samples` and `sketch`. Two sets at the similarity
    threshold share a cluster with probability at least `recall`, and more similar sets with higher
    probability. A cluster may also contain sets below the threshold.
    """
    depths: list[int] = []
    edge_dfs = []
    while expected_recall(threshold, recall, depths) < recall:
        planned_depths = [max(depths, default=_PLANNED_DEPTH)]
        n_runs = 1
        while (
            expected_recall(threshold, recall, depths + n_runs * planned_depths)
            < recall
        ):
            n_runs += 1
        pass_edges = list(
            _iter_pass_edges(
                sets, range(len(depths), len(depths) + n_runs), threshold, recall
            )
        )
        depths += n_runs * [len(pass_edges) * _LEVELS_PER_PASS]
        edge_dfs += pass_edges
    return connected_components(union_by_name(*edge_dfs)).toDF("node", "family")


def expected_recall(threshold: float, recall: float, depths: Sequence[int]) -> float:
    """Return the probability that runs of the given depths find a pair exactly at the threshold."""
    match_counts = np.arange(NUM_SAMPLES + 1)
    n_picks, extra_pick_prob = divmod(1 / threshold, 1)
    miss_prob = np.ones(NUM_SAMPLES + 1)
    for depth in set(depths):
        survival_prob = np.ones(NUM_SAMPLES + 1)
        for _ in range(depth):
            child_prob = survival_prob * match_counts / NUM_SAMPLES
            survival_prob = 1 - (1 - child_prob) ** n_picks * (
                1 - extra_pick_prob * child_prob
            )
        miss_prob *= (1 - survival_prob) ** depths.count(depth)
    detection_prob = _agreement_probabilities(threshold) * (1 - miss_prob)
    return float(detection_prob[_min_agreement(threshold, recall) :].sum())


def _agreement_probabilities(similarity: float) -> np.ndarray:
    """Return the binomial distribution of the number of matching samples."""
    return np.array(
        [
            math.comb(NUM_SAMPLES, n)
            * similarity**n
            * (1 - similarity) ** (NUM_SAMPLES - n)
            for n in range(NUM_SAMPLES + 1)
        ]
    )


def _min_agreement(threshold: float, recall: float) -> int:
    """Return the required match count, using at most a quarter of the false-negative budget."""
    return int(
        np.searchsorted(
            np.cumsum(_agreement_probabilities(threshold)), (1 - recall) / 4
        )
    )


def _iter_pass_edges(
    sets: DataFrame, runs: range, threshold: float, recall: float
) -> Iterator[DataFrame]:
    """Traverse the trees of several runs together and yield the edges found in each pass.

    Large buckets are also compared by brute force, in random slices. If most members of each slice
    are connected, the bucket holds near-duplicates, which splitting would replicate rather than
    prune. All its members are then assigned to one cluster, so none of their pairs are lost.
    """
    compare = partial(
        _compare_slices, least_agreement=_min_agreement(threshold, recall)
    )
    samples = sets.select("node", "samples")
    to_split = samples.withColumn(
        "path", F.explode(F.lit(list(runs)).cast("array<bigint>"))
    )
    while True:
        bucketed = _assign_child_buckets(to_split, threshold)
        bucket_stats = bucketed.groupBy("path").agg(
            F.count("*").alias("size"), F.min("node").alias("head")
        )
        members = join_lookup(
            bucketed, frames.store(bucket_stats.filter("size > 1")), ["path"]
        )
        n_slices = F.when(
            F.col("size") > SMALL_BUCKET, F.ceil(F.col("size") / SLICE)
        ).otherwise(1)
        salt = F.pmod(F.xxhash64("node", "path"), n_slices)
        slices = (
            members.join(sets.select("node", "sketch"), "node")
            .withColumn("slice", F.xxhash64("path", salt))
            .repartition("slice")
            .sortWithinPartitions("slice", "node")
        )
        result = frames.store(
            frames.map_batches(slices, compare, "a bigint, b bigint, path bigint")
        )
        yield result.select("a", "b")
        split_paths = result.filter("path IS NOT NULL").select("path")
        if not (n_bytes := split_paths.count() * row_bytes(1)):
            return
        pending = join_lookup(
            bucketed,
            split_paths.distinct(),
            ["path"],
            "left_semi",
            lookup_bytes=n_bytes,
        )
        to_split = frames.store(pending.join(samples, "node"))


def _assign_child_buckets(members: DataFrame, threshold: float) -> DataFrame:
    """Assign each member to child buckets, using the parent's `path` to seed sample selection."""
    jitter = F.pmod(F.xxhash64("path"), F.lit(2**32)) / 2**32
    picks = F.sequence(F.lit(1), F.floor(jitter + 1 / threshold).cast("int"))
    sample_index = F.pmod(F.xxhash64("path", "pick"), F.lit(NUM_SAMPLES)).cast("int")
    child_path = F.xxhash64(
        "path", "pick", F.substring("samples", 4 * sample_index + 1, 4)
    )
    for _ in range(_LEVELS_PER_PASS):
        members = members.withColumn("pick", F.explode(picks)).withColumn(
            "path", child_path
        )
    return members.select("path", "node")


def _compare_slices(
    batches: Iterator[pa.RecordBatch], least_agreement: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges (`a`, `b`) between similar members and the `path` of large buckets to split."""
    for batch in arrays.rebatch_by_key(batches, "slice"):
        nodes = batch["node"].to_numpy()
        positions = arrays.position_in_run(batch["slice"].to_numpy())
        sketch = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint8).reshape(
            -1, NUM_SAMPLES
        )
        roots = _connect_similar(sketch, positions, least_agreement)

        slice_starts = np.flatnonzero(positions == 0)
        slice_ids = np.cumsum(positions == 0) - 1
        max_component_size = np.maximum.reduceat(
            np.bincount(roots, minlength=len(roots)), slice_starts
        )
        is_dense = (2 * max_component_size > np.bincount(slice_ids))[slice_ids]
        is_large = batch["size"].to_numpy() > SMALL_BUCKET
        targets = np.where(is_large & is_dense, batch["head"].to_numpy(), nodes[roots])
        emit_path = is_large & ~is_dense & (positions == 0)
        paths = pa.array(batch["path"].to_numpy(), mask=~emit_path)
        result = pa.record_batch({"a": nodes, "b": targets, "path": paths})
        yield result.filter((nodes != targets) | emit_path)


def _connect_similar(
    sketch: np.ndarray, positions: np.ndarray, least_agreement: int
) -> np.ndarray:
    """Connect similar sketches within each slice and return each row's component root (first row)."""
    rows = roots = np.arange(len(positions))
    for offset in range(1, positions.max() + 1):
        rows = rows[positions[rows] >= offset]
        candidates = rows[roots[rows] != roots[rows - offset]]
        n_matches = (sketch[candidates] == sketch[candidates - offset]).sum(
            axis=1, dtype=np.uint8
        )
        if len(similar := candidates[n_matches >= least_agreement]):
            roots = arrays.find_component_roots(
                len(roots), roots[similar], roots[similar - offset]
            )[roots]
    return roots
