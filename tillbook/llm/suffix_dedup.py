"""Deduplicate exact byte substrings by comparing adjacent entries in a suffix array.

Identical strings must be processed by the same task, but the corpus does not fit in one. The suffix
array is therefore partitioned by anchor: a window's minimum rolling hash (its minimizer), which
identical windows share.

1. Consecutive windows with the same anchor form a segment. If the anchor is unique in the corpus,
   none of its windows can be a duplicate, so its text is never shuffled or sorted.
2. Identical segments are deduplicated to the earliest one, combining copies before the shuffle.
3. Skewed anchors with too many distinct segments are split using longer anchors, up to full windows.
4. Segments that share an anchor are nearly identical. Each task uses prefix-free parsing to sort
   the suffixes of about a thousand segments at a time, and emits each window's first occurrence.

Any window not emitted in step 1 or 4 is a duplicate of an earlier one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm import arrays, frames
from tillbook.llm.prefix_free import argsort_suffixes
from tillbook.operators.frames import union_by_name
from tillbook.operators.skew import join_lookup, row_bytes

# Anchors with more distinct segments than this are treated as skewed and split.
MAX_ANCHOR_SEGMENTS = 2000

# Maximum windows per run. A run is packed into one integer: start * _RUN_WINDOWS + size - 1.
_RUN_WINDOWS = 256

# Hashing uses about 50 bytes of memory per input byte, so text is hashed in chunks of this size.
_PIECE_BYTES = 2**16

# Approximate number of segments per suffix array.
_SHARD_SEGMENTS = 1000

_SEGMENTS_SCHEMA = (
    "anchor bigint, doc bigint, start bigint, bytes binary, is_periodic boolean"
)


class _DocumentSlice(NamedTuple):
    """A slice of a document beginning at byte offset `start`."""

    doc: int
    start: int
    content: bytes


def remove_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """Find the bytes in each `text` covered by a `length`-byte substring that also occurs earlier.

    An earlier occurrence has a smaller `doc_id`, or a smaller offset in the same text. Substrings
    are matched exactly as UTF-8 against the original input; they may overlap but never span
    documents. Adds `n_bytes`, the maximal `removed` byte ranges, and the remaining bytes as `kept`.
    `kept` is binary because a range boundary can fall inside a multi-byte character.

    All rows are returned. Null text is treated as empty, and long texts are not truncated.
    Duplicate rows get the same result; see `assign_doc_keys` for the ordering of duplicate and null
    IDs. Input columns are preserved unless an output column has the same name.
    """
    if length < 1:
        raise ValueError("A repeat has at least one byte")
    keyed_df = frames.assign_doc_keys(docs)
    texts = keyed_df.select("doc", "text")
    # Shorter anchors produce fewer segments; longer anchors produce smaller groups.
    widths = [min(32, length // 3 + 1), length - length // 6, length]
    unique_runs_df = frames.store(_find_unique_runs(texts, length, widths[0]))
    candidates_df = frames.map_batches(
        texts.join(unique_runs_df, "doc", "left"),
        lambda batches: _iter_segment_batches(
            _iter_candidate_slices(batches, length), length, widths[0]
        ),
        _SEGMENTS_SCHEMA,
    )
    segments = _split_skewed_anchors(
        _deduplicate_segments(candidates_df), length, widths[1:]
    )
    first_runs_df = frames.store(_find_first_runs(segments, length))
    deduped_df = frames.apply_to_texts(
        keyed_df.join(unique_runs_df, "doc", "left").join(first_runs_df, "doc", "left"),
        partial(_remove_repeats, length=length),
        f"n_bytes: bigint, removed: {frames.SPANS_TYPE}, kept: binary",
        "lone_runs",
        "first_runs",
    )
    return frames.restore_columns(deduped_df, docs, "n_bytes", "removed", "kept")


def _find_unique_runs(texts: DataFrame, length: int, width: int) -> DataFrame:
    """Return, per document, the runs of windows whose anchor occurs only once in the corpus."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole_texts = (
            _DocumentSlice(doc, 0, text)
            for batch in batches
            for doc, text in _texts(batch)
        )
        for runs in _iter_anchor_runs(whole_texts, length, width):
            yield pa.record_batch(
                [
                    runs.anchors,
                    runs.docs,
                    _pack_runs(runs.starts, runs.sizes),
                    1 + runs.is_periodic,
                ],
                ["anchor", "doc", "run", "n"],
            )

    unique_df = (
        frames.map_batches(
            texts, extract_anchors, "anchor bigint, doc bigint, run bigint, n bigint"
        )
        .groupBy("anchor")
        .agg(
            F.sum("n").alias("n"), F.min("doc").alias("doc"), F.min("run").alias("run")
        )
        .filter("n = 1")
    )
    return frames.collect_per_document(unique_df, "run", "lone_runs")


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    earliest = F.min(F.struct("doc", "start")).alias("earliest")
    grouped_df = segments.groupBy("anchor", "bytes", "is_periodic").agg(earliest)
    return frames.store(
        grouped_df.select("anchor", "earliest.*", "bytes", "is_periodic")
    )


def _split_skewed_anchors(
    segments: DataFrame, length: int, widths: list[int]
) -> DataFrame:
    """Re-key the windows of skewed anchors using successively longer anchors from `widths`."""
    if not widths:
        return segments
    counts_df = segments.groupBy("anchor").count()
    skewed_df = frames.store(
        counts_df.filter(F.col("count") > MAX_ANCHOR_SEGMENTS).select("anchor")
    )
    lookup_bytes = skewed_df.count() * row_bytes(1)
    if not lookup_bytes:
        return segments
    join_skewed = partial(
        join_lookup, segments, skewed_df, ["anchor"], lookup_bytes=lookup_bytes
    )
    rekeyed_df = frames.map_batches(
        join_skewed("left_semi"),
        lambda batches: _iter_segment_batches(
            _iter_segment_slices(batches), length, widths[0]
        ),
        _SEGMENTS_SCHEMA,
    )
    return union_by_name(
        join_skewed("left_anti"),
        _split_skewed_anchors(_deduplicate_segments(rekeyed_df), length, widths[1:]),
    )


def _find_first_runs(segments: DataFrame, length: int) -> DataFrame:
    """Return, per document, the runs of windows that are first occurrences among `segments`."""

    def find_first_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_key(batches, "anchor"):
            # An anchor's only distinct segment needs no further comparison unless it is periodic.
            is_group_start = arrays.is_run_start(batch["anchor"].to_numpy())
            is_singleton = (
                is_group_start
                & np.append(is_group_start[1:], True)
                & ~np.asarray(batch["is_periodic"])
            )
            singletons = batch.filter(is_singleton)
            candidates = batch.filter(~is_singleton)
            sizes = pc.binary_length(singletons["bytes"]).to_numpy() - length + 1
            singleton_runs = _pack_runs(singletons["start"].to_numpy(), sizes)
            yield pa.record_batch({"doc": singletons["doc"], "run": singleton_runs})
            candidate_batches = pa.table(candidates).to_batches(_SHARD_SEGMENTS)
            for shard in arrays.rebatch_by_key(candidate_batches, "anchor"):
                yield _find_first_windows(shard, length)

    partitioned_df = segments.repartition("anchor").sortWithinPartitions("anchor")
    runs = frames.map_batches(
        partitioned_df, find_first_occurrences, "doc bigint, run bigint"
    )
    return frames.collect_per_document(runs, "run", "first_runs")


def _find_first_windows(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    segments = segments.sort_by([("doc", "ascending"), ("start", "ascending")])
    texts = arrays.TextBuffer(arrays.as_bytes(segments["bytes"]))
    sizes = texts.ends - texts.starts - length + 1
    segment_indices, positions = arrays.expand_groups(sizes)
    offsets = texts.starts[segment_indices] + positions

    suffix_array = offsets[argsort_suffixes(texts, offsets)]
    is_group_start = arrays.is_run_start(
        texts.at_every_byte(f"S{length}")[suffix_array]
    )
    is_first = np.zeros(len(texts.data), bool)
    is_first[np.minimum.reduceat(suffix_array, np.flatnonzero(is_group_start))] = True

    runs = arrays.split_into_runs(is_first, texts.starts, texts.starts + sizes)
    segment_indices, starts, ends = (values[is_first[runs[1]]] for values in runs)
    doc_offsets = (
        segments["start"].to_numpy()[segment_indices]
        + starts
        - texts.starts[segment_indices]
    )
    return pa.record_batch(
        {
            "doc": segments["doc"].take(segment_indices),
            "run": _pack_runs(doc_offsets, ends - starts),
        }
    )


def _remove_repeats(
    texts: list[bytes], lone_runs: pa.ListArray, first_runs: pa.ListArray, length: int
) -> pa.StructArray:
    removed_spans, deduped_texts = [], []
    for text, doc_unique_runs, doc_first_runs in zip(
        texts, _split_run_lists(lone_runs), _split_run_lists(first_runs)
    ):
        spans: list[tuple[int, int]] = []
        for start, end in _iter_uncovered_ranges(
            np.append(doc_unique_runs, doc_first_runs), len(text), length
        ):
            if spans and start <= spans[-1][1]:
                start = spans.pop()[0]
            spans.append((start, end))
        bounds = [0, *(bound for span in spans for bound in span), len(text)]
        deduped_texts.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
        removed_spans.append(spans)
    return arrays.as_structs(
        n_bytes=pa.array(map(len, texts), pa.int64()),
        removed=pa.array(
            removed_spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        ),
        kept=pa.array(deduped_texts, pa.binary()),
    )


class _AnchorRuns:
    """The windows of a list of document slices, grouped into runs that share an anchor.

    A run can contain duplicate windows only if its anchor recurs after its first window.
    `is_periodic` flags these runs.
    """

    def __init__(self, slices: list[_DocumentSlice], length: int, width: int) -> None:
        docs, slice_starts, contents = zip(*slices)
        self._texts = texts = arrays.TextBuffer(contents)
        self._length = length
        hashes = texts.rolling_hashes(width)
        hashes_per_window = length - width + 1
        minima = arrays.sliding_minima(hashes, hashes_per_window)
        slice_indices, starts, ends = arrays.split_into_runs(
            minima, texts.starts, texts.ends - length + 1
        )
        run_indices, part_indices = arrays.expand_groups(
            (ends - starts - 1) // _RUN_WINDOWS + 1
        )
        self._offsets = offsets = starts[run_indices] + part_indices * _RUN_WINDOWS
        self.sizes = np.minimum(ends[run_indices] - offsets, _RUN_WINDOWS)
        self.anchors = minima[offsets].view(np.int64)
        self.docs = np.array(docs)[slice_indices[run_indices]]
        self.starts = (
            offsets
            + (np.array(slice_starts) - texts.starts)[slice_indices[run_indices]]
        )
        recurrences = np.flatnonzero(hashes[hashes_per_window:] == minima[:-1])
        last_offsets = offsets + self.sizes - 1
        self.is_periodic = recurrences.searchsorted(offsets) < recurrences.searchsorted(
            last_offsets
        )

    def segments(self) -> pa.BinaryArray:
        """Return the bytes covered by each run's windows."""
        ends = self._offsets + self.sizes + self._length - 1
        return pa.array(self._texts.pieces(self._offsets, ends), pa.binary())


def _iter_anchor_runs(
    slices: Iterable[_DocumentSlice], length: int, width: int
) -> Iterator[_AnchorRuns]:
    """Yield anchor runs for all windows in `slices`, splitting long ones into overlapping parts."""
    chunk, chunk_bytes = [], 0
    for doc, start, content in slices:
        for offset in range(0, len(content) - length + 1, _PIECE_BYTES):
            chunk.append(
                _DocumentSlice(
                    doc,
                    start + offset,
                    content[offset : offset + _PIECE_BYTES + length - 1],
                )
            )
            chunk_bytes += len(chunk[-1].content)
            if chunk_bytes >= _PIECE_BYTES:
                yield _AnchorRuns(chunk, length, width)
                chunk, chunk_bytes = [], 0
    if chunk:
        yield _AnchorRuns(chunk, length, width)


def _iter_segment_batches(
    slices: Iterable[_DocumentSlice], length: int, width: int
) -> Iterator[pa.RecordBatch]:
    for runs in _iter_anchor_runs(slices, length, width):
        yield pa.record_batch(
            [runs.anchors, runs.docs, runs.starts, runs.segments(), runs.is_periodic],
            ["anchor", "doc", "start", "bytes", "is_periodic"],
        )


def _iter_candidate_slices(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[_DocumentSlice]:
    for batch in batches:
        for (doc, text), unique_runs in zip(
            _texts(batch), _split_run_lists(batch["lone_runs"])
        ):
            for start, end in _iter_uncovered_ranges(unique_runs, len(text), length):
                yield _DocumentSlice(doc, start, text[start:end])


def _iter_segment_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[_DocumentSlice]:
    for batch in batches:
        yield from map(
            _DocumentSlice,
            *(batch[name].to_pylist() for name in ("doc", "start", "bytes")),
        )


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
    return zip(batch["doc"].to_pylist(), arrays.as_bytes(batch["text"]))


def _pack_runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return starts * _RUN_WINDOWS + sizes - 1


def _split_run_lists(run_lists: pa.ListArray) -> list[np.ndarray]:
    runs, list_indices = arrays.flatten_lists(run_lists)
    return np.split(runs, np.searchsorted(list_indices, np.arange(1, len(run_lists))))


def _iter_uncovered_ranges(
    runs: np.ndarray, n_bytes: int, length: int
) -> Iterator[tuple[int, int]]:
    """Return the byte range of each sequence of consecutive windows not covered by `runs`."""
    starts, sizes = np.divmod(np.sort(runs), _RUN_WINDOWS)
    gap_starts = np.concatenate([[0], starts + sizes + 1])
    gap_ends = np.concatenate([starts, [n_bytes - length + 1]])
    is_gap = gap_starts < gap_ends
    return zip(gap_starts[is_gap].tolist(), (gap_ends[is_gap] + length - 1).tolist())
