"""Self-join documents on the Jaccard similarity of their word shingles.

Identical texts are deduplicated first. The chosen-path join then finds candidate clusters (the
`family` column), and only their texts are shuffled for exact comparison. Each task compares two
blocks of one cluster and emits a link count and one edge per text, instead of every matching pair.

A cluster with multiple blocks has a core whose internal comparisons can be skipped. When only
classes are needed, the core is every text connected to the most duplicated text by links within its
own block. When counting links, it is the texts within half the maximum distance of the cluster's
consensus, which are all linked by the triangle inequality. Each non-core text is compared with its
entire cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm import arrays, frames
from tillbook.llm.chosen_path import find_candidate_clusters, compute_sketches
from tillbook.operators.components import connected_components
from tillbook.operators.frames import union_by_name
from tillbook.operators.skew import join_lookup, row_bytes

# Approximate block size in texts or shingles, whichever limit is reached first.
BLOCK_TEXTS = 256
BLOCK_SHINGLES = 500_000

# Maximum number of texts sampled for a cluster's consensus. The choice never affects the results.
_CONSENSUS_SAMPLE_SIZE = 15

# Shared shingles are counted by multiplying binary matrices with this many columns.
_MATRIX_COLUMNS = 8192


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size and Jaccard threshold for linking texts, and the join's minimum recall."""

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0.2 <= self.threshold <= 1
            or not 0 < self.recall < 1
        ):
            raise ValueError(
                "Needs a shingle of a word, a threshold from 0.2 and a recall below 1"
            )


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Add each row's number of similar rows (`n_links`) and its connected component (`class_id`).

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle
    size forms a single shingle. Every link is verified on the full texts, so there are no false
    positives. `class_id` is the minimum `doc_id` in the class.

    All rows are returned. Null texts and texts without words have no links. Duplicate rows are
    linked to each other; ids may be duplicated or null, since they only label the classes. Other
    columns are preserved unless an output column has the same name. Empty input gives empty output.
    """
    hashed_df = _with_digest(docs)
    duplicates_df = _find_duplicate_texts(hashed_df, similarity, count_links=True)
    joined_df = join_lookup(hashed_df, duplicates_df, ["digest"], "left").withColumns(
        {
            "class_id": F.coalesce("class_id", "doc_id"),
            "n_links": F.coalesce("n_links", F.lit(0)),
        }
    )
    return frames.restore_columns(joined_df, docs, "class_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep exactly one unchanged row per `jaccard_join` class, one with the minimum `doc_id`."""
    hashed_df = _with_digest(docs)
    duplicates_df = _find_duplicate_texts(hashed_df, similarity, count_links=False)
    unmatched_df = join_lookup(
        hashed_df, duplicates_df.select("digest"), ["digest"], "left_anti"
    )
    representatives_df = (
        join_lookup(
            hashed_df,
            duplicates_df.filter("is_first").select("digest", "class_id"),
            ["digest"],
        )
        .filter("doc_id <=> class_id")
        .dropDuplicates(["digest"])
    )
    return frames.restore_columns(union_by_name(unmatched_df, representatives_df), docs)


def _with_digest(docs: DataFrame) -> DataFrame:
    return frames.stash_columns(docs, "doc_id", "text").withColumn(
        "digest", frames.digest("text")
    )


def _find_duplicate_texts(
    rows: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return `class_id`, `n_links` and `is_first` for each `digest` with exact or near duplicates.

    If `count_links` is false, `n_links` may be an overestimate.
    """
    texts_df = frames.store(_deduplicate_texts(rows, similarity))
    metadata_df = texts_df.drop("samples", "sketch")
    candidates_df = find_candidate_clusters(
        texts_df, similarity.threshold, similarity.recall
    )
    candidate_metadata_df = frames.store(candidates_df.join(metadata_df, "node"))
    candidate_texts_df = join_lookup(
        rows.select("digest", "text"), candidate_metadata_df, ["digest"]
    )
    members = frames.store(candidate_texts_df.dropDuplicates(["node"]))
    find_cores = (
        _find_nodes_near_consensus if count_links else _find_nodes_connected_to_centre
    )
    cores_df = frames.store(find_cores(members, similarity))
    edges_df = frames.store(_compute_exact_edges(members, cores_df, similarity))

    components_df = connected_components(
        edges_df.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    duplicates_df = frames.store(
        metadata_df.join(
            edges_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components_df, "node", "left")
        .selectExpr(
            "digest",
            "doc_id",
            "coalesce(component, node) AS component",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    representatives_df = duplicates_df.groupBy("component").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias("first")
    )
    labelled_df = join_lookup(
        duplicates_df,
        representatives_df,
        ["component"],
        lookup_bytes=duplicates_df.count() * row_bytes(8),
    )
    return frames.store(
        labelled_df.selectExpr(
            "digest",
            "first.doc_id AS class_id",
            "n_links",
            "digest = first.digest AS is_first",
        )
    )


def _deduplicate_texts(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return a `node` per distinct non-blank text, with minimum `doc_id`, `copies` and sketches."""

    def sketch_texts(texts: list[bytes]) -> pa.StructArray:
        shingles, sizes = _hash_shingles(texts, similarity.shingle_words)
        samples, sketches = compute_sketches(shingles, sizes).flatten()
        return arrays.as_structs(size=sizes, samples=samples, sketch=sketches)

    return (
        frames.apply_to_texts(
            rows, sketch_texts, "size: bigint, samples: binary, sketch: binary"
        )
        .filter("size > 0")
        .groupBy("digest", "size", "samples", "sketch")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .sortWithinPartitions("digest")
        .withColumn("node", F.monotonically_increasing_id())
    )


def _compute_exact_edges(
    members: DataFrame, cores_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `node`, a `root` in its class and a partial count of `links` to other texts' rows."""
    flagged_df = members.join(cores_df, "node", "left").withColumn(
        "in_core", F.expr("in_core IS TRUE")
    )
    in_core = F.col("in_core")
    layout_df = frames.store(
        flagged_df.groupBy("family").agg(
            _count_blocks(~in_core).alias("rim_blocks"),
            _count_blocks(in_core).alias("core_blocks"),
            F.sum(F.when(in_core, F.col("copies"))).alias("core_copies"),
            F.min(F.when(in_core, F.col("node"))).alias("core_root"),
        )
    )
    with_layout_df = join_lookup(flagged_df, layout_df, ["family"], probe=members)
    core_edges_df = with_layout_df.filter(in_core).selectExpr(
        "node", "core_root AS root", "core_copies - copies AS links"
    )

    node_hash = F.xxhash64("node")
    block = F.when(in_core, F.col("rim_blocks") + F.pmod(node_hash, "core_blocks"))
    n_partners = F.col("rim_blocks") + F.when(in_core, 0).otherwise(
        F.col("core_blocks")
    )
    block_pair = F.least("block", "partner"), F.greatest("block", "partner")
    tiles_df = (
        with_layout_df.filter("rim_blocks > 0")
        .withColumn("block", block.otherwise(F.pmod(node_hash, "rim_blocks")))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .withColumn("tile", F.xxhash64("family", *block_pair))
        .select("tile", "block", "partner", "node", "copies", "text")
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
    )
    compare = partial(_compare_tiles, similarity=similarity)
    tile_edges_df = frames.map_batches(
        tiles_df, compare, "node bigint, root bigint, links bigint"
    )
    return union_by_name(tile_edges_df, core_edges_df)


def _count_blocks(condition: Column) -> Column:
    n_shingles = F.sum(F.when(condition, F.col("size")))
    return F.ceil(
        F.greatest(F.count_if(condition) / BLOCK_TEXTS, n_shingles / BLOCK_SHINGLES)
    )


def _find_nodes_near_consensus(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the nodes in large clusters within half the maximum distance of their consensus.

    The consensus is the set of shingles found in most of the sampled texts. Unlike a real text, it
    has no edits of its own, so near duplicates are only half as far from it as from each other.
    """

    def is_near_consensus(texts: list[bytes], consensus: pa.Array) -> pa.StructArray:
        scores = []
        for shingles, serialized in zip(
            _shingle_sets(texts, similarity.shingle_words), consensus
        ):
            consensus_shingles = np.frombuffer(serialized.as_py(), np.uint64)
            n_shared = len(
                np.intersect1d(shingles, consensus_shingles, assume_unique=True)
            )
            scores.append(
                n_shared / (len(shingles) + len(consensus_shingles) - n_shared)
            )
        return arrays.as_structs(
            in_core=np.array(scores) >= (1 + similarity.threshold) / 2
        )

    bucket = F.pmod(F.xxhash64("digest"), F.lit(_CONSENSUS_SAMPLE_SIZE))
    sample_aggs = (
        F.min(F.when(bucket == i, F.col("node"))) for i in range(_CONSENSUS_SAMPLE_SIZE)
    )
    sample_df = (
        _select_representative_texts(members, *sample_aggs)
        .repartition("family")
        .sortWithinPartitions("family")
    )
    compute_consensus = partial(
        _compute_consensus_shingles, width=similarity.shingle_words
    )
    consensus_df = frames.store(
        frames.map_batches(
            sample_df, compute_consensus, "family bigint, consensus binary"
        )
    )
    joined_df = join_lookup(members, consensus_df, ["family"])
    flagged_df = frames.apply_to_texts(
        joined_df, is_near_consensus, "in_core: boolean", "consensus"
    )
    return flagged_df.filter("in_core").select("node", "in_core")


def _compute_consensus_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """For each `family`, yield the shingles that occur in more than half of its input texts."""
    for batch in arrays.rebatch_by_key(batches, "family"):
        starts = np.flatnonzero(arrays.is_run_start(batch["family"].to_numpy()))
        shingle_sets = _chunked_shingle_sets(batch["text"], width)
        consensus = []
        for start, end in pairwise([*starts, len(shingle_sets)]):
            shingles, counts = np.unique(
                np.concatenate(shingle_sets[start:end]), return_counts=True
            )
            consensus.append(shingles[2 * counts > end - start].tobytes())
        yield pa.record_batch(
            {"family": batch["family"].take(starts), "consensus": consensus}
        )


def _find_nodes_connected_to_centre(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the nodes in large clusters connected to the most duplicated text within their block."""

    def is_connected_to_centre(
        texts: list[bytes], family: pa.Array, centre: pa.Array
    ) -> pa.StructArray:
        starts = np.flatnonzero(
            arrays.position_in_run(family.to_numpy()) % BLOCK_TEXTS == 0
        )
        in_core = []
        for start, end in pairwise([*starts, len(texts)]):
            block = arrays.as_bytes(centre[start : start + 1]) + texts[start:end]
            scores = _jaccard_matrix(_shingle_sets(block, similarity.shingle_words))
            edges = np.nonzero(scores >= similarity.threshold)
            in_core.append(arrays.find_component_roots(len(block), *edges)[1:] == 0)
        return arrays.as_structs(in_core=np.concatenate(in_core))

    most_duplicated = F.min_by("node", F.struct(-F.col("copies"), "doc_id", "digest"))
    centres_df = frames.store(
        _select_representative_texts(members, most_duplicated).toDF("family", "centre")
    )
    joined_df = join_lookup(members, centres_df, ["family"]).sortWithinPartitions(
        "family"
    )
    flagged_df = frames.apply_to_texts(
        joined_df, is_connected_to_centre, "in_core: boolean", "family", "centre"
    )
    return flagged_df.filter("in_core").select("node", "in_core")


def _select_representative_texts(members: DataFrame, *node_aggs: Column) -> DataFrame:
    """Return the `family` and `text` of the nodes selected by `node_aggs` in each large cluster."""
    selected_df = frames.store(
        members.groupBy("family")
        .agg(
            _count_blocks(F.lit(True)).alias("blocks"),
            F.array(*node_aggs).alias("nodes"),
        )
        .filter("blocks > 1")
        .select(F.explode("nodes").alias("node"))
        .dropna()
    )
    return join_lookup(members, selected_df, ["node"]).select("family", "text")


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Compare the two blocks of each tile, or a single block with itself."""
    for batch in arrays.rebatch_by_key(batches, "tile"):
        tiles, blocks, partners, nodes, copies = (
            column.to_numpy() for column in batch.columns[:5]
        )
        shingle_sets = _chunked_shingle_sets(batch["text"], similarity.shingle_words)
        roots = nodes.copy()
        n_links = np.zeros(len(nodes), np.int64)
        starts = np.flatnonzero(arrays.is_run_start(tiles))
        for tile in map(slice, starts, np.append(starts[1:], len(tiles))):
            adjacency = _jaccard_matrix(shingle_sets[tile]) >= similarity.threshold
            adjacency &= partners[tile, None] == blocks[tile]
            np.fill_diagonal(adjacency, False)
            n_links[tile] = adjacency @ copies[tile]
            roots[tile] = nodes[tile][
                arrays.find_component_roots(len(adjacency), *np.nonzero(adjacency))
            ]
        yield pa.record_batch({"node": nodes, "root": roots, "links": n_links}).filter(
            n_links > 0
        )


def _jaccard_matrix(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute the pairwise Jaccard similarity matrix. Only off-diagonal entries are valid."""
    sizes = np.array([len(tokens) for tokens in shingle_sets])
    tokens = np.concatenate(shingle_sets)
    order = np.argsort(tokens)
    is_new = arrays.is_run_start(tokens[order])
    is_shared = ~(is_new & np.append(is_new[1:], True))
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)[order[is_shared]]
    columns = np.cumsum(is_new[is_shared]) - 1

    n_shared = np.zeros((len(shingle_sets), len(shingle_sets)))
    for start in range(0, columns.max(initial=-1) + 1, _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
        matrix = np.zeros(
            (len(shingle_sets), columns[chunk][-1] - start + 1), np.float32
        )
        matrix[rows[chunk], columns[chunk] - start] = 1
        n_shared += matrix @ matrix.T
    return n_shared / (sizes[:, None] + sizes - n_shared)


def _chunked_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    return [
        shingles
        for _, chunk in arrays.iter_text_chunks(texts)
        for shingles in _shingle_sets(chunk, width)
    ]


def _shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    shingles, sizes = _hash_shingles(texts, width)
    sorted_shingles = map(np.sort, np.split(shingles, np.cumsum(sizes)[:-1]))
    return [tokens[arrays.is_run_start(tokens)] for tokens in sorted_shingles]


def _hash_shingles(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit shingle hashes and the number of shingles per text."""
    words = arrays.TokenizedTexts([text.lower() for text in texts])
    padded_lengths = np.maximum(words.counts, width)
    offsets = np.cumsum(padded_lengths) - padded_lengths
    padded = np.zeros(padded_lengths.sum(), np.uint64)
    padded[offsets[words.owners] + words.positions] = words.hashes()
    sizes = np.where(words.counts > 0, padded_lengths - width + 1, 0)
    text_indices, positions = arrays.expand_groups(sizes)
    return arrays.ngram_hashes(padded, width)[offsets[text_indices] + positions], sizes
