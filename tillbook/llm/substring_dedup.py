"""Deduplicate passages across documents using difference-cover anchors.

A difference cover is a set of residues whose differences produce every value modulo a period.
If two documents share a window of words, some offset within its first period is therefore a cover
position in both. Only the anchors, shorter word n-grams starting at cover positions, need to be
compared across the corpus: one per five words with the defaults. Each duplicated anchor is then
extended to the full windows containing it, which are compared to confirm the match.

Occurrences are never compared pairwise or joined on content. Both comparisons are aggregations
with a map-side combine, and emit the one occurrence that is *not* a duplicate. A passage shared by
a third of the corpus thus costs one row per task, and positions are only collected per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm import arrays, frames

# Perfect difference sets, keyed by period. Each is a minimum-size cover.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}


@dataclass(frozen=True)
class _DifferenceCover:
    """Anchor placement for windows of `window` words."""

    window: int

    @property
    def period(self) -> int:
        """The longest period whose anchors span a third of the window, limiting chance matches."""
        return max(p for p in DIFFERENCE_COVERS if p == 1 or 3 * p <= 2 * self.window)

    @property
    def anchor_words(self) -> int:
        return self.window - self.period + 1

    def is_anchor(self, words: arrays.TokenizedTexts) -> np.ndarray:
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        return in_cover[words.positions % self.period] & words.has_room(
            self.anchor_words
        )

    def extend(
        self, words: arrays.TokenizedTexts, lone_anchors: pa.ListArray
    ) -> np.ndarray:
        """Return the start indices of all windows that contain a non-unique anchor."""
        is_shared = self.is_anchor(words)
        is_shared[_to_word_indices(words, lone_anchors)] = False
        shared_starts = np.flatnonzero(is_shared)
        lookback = np.minimum(words.positions[shared_starts], self.period - 1)
        near_anchor = arrays.range_coverage_mask(
            shared_starts - lookback, shared_starts + 1, len(is_shared)
        )
        return np.flatnonzero(near_anchor & words.has_room(self.window))


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from `text` every span of `window` words that also occurs under a smaller `doc_id`.

    Words are split on ASCII whitespace and matched exactly, using 128-bit hashes of full windows.
    Matching uses the original input, and repeats within a single document are kept. Whitespace
    between retained words is preserved. Adds `n_words` (the input word count), `n_removed` and the
    `removed` word ranges.

    All rows are returned. Null and empty texts are unchanged, and long texts are not truncated.
    Duplicate rows get the same result; see `assign_doc_keys` for the ordering of duplicate and null
    IDs. Input columns are preserved unless an output column has the same name. Empty input produces
    empty output.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    cover = _DifferenceCover(window)
    keyed_df = frames.assign_doc_keys(docs)
    texts = keyed_df.select("doc", "text")
    unique_anchors_df = frames.store(_find_unique_anchors(texts, cover))
    first_windows_df = frames.store(
        _find_first_windows(texts.join(unique_anchors_df, "doc", "left"), cover)
    )
    deduped_df = frames.apply_to_texts(
        keyed_df.join(unique_anchors_df, "doc", "left").join(
            first_windows_df, "doc", "left"
        ),
        partial(_remove_repeats, cover=cover),
        f"kept: string, n_words: bigint, n_removed: bigint, removed: {frames.SPANS_TYPE}",
        "lone_anchors",
        "first_windows",
    ).withColumn("text", F.when(F.col("text").isNotNull(), F.col("kept")))
    return frames.restore_columns(
        deduped_df, docs, "text", "n_words", "n_removed", "removed"
    )


def _find_unique_anchors(texts: DataFrame, cover: _DifferenceCover) -> DataFrame:
    """Return, per document, the positions of anchors that occur only once in the corpus."""

    def hash_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, words in _iter_word_chunks(batches):
            starts = np.flatnonzero(cover.is_anchor(words))
            hashes = arrays.ngram_hashes(words.hashes(), cover.anchor_words)
            yield _build_occurrence_batch(chunk, words, starts, anchor=hashes)

    unique_df = (
        frames.map_batches(
            texts, hash_anchors, "doc bigint, position int, anchor bigint"
        )
        .groupBy("anchor")
        .agg(
            F.count("*").alias("n"),
            *(F.min(name).alias(name) for name in ("doc", "position")),
        )
        .filter("n = 1")
    )
    return frames.collect_per_document(unique_df, "position", "lone_anchors")


def _find_first_windows(texts: DataFrame, cover: _DifferenceCover) -> DataFrame:
    """Return, per document, one position for each candidate window that first occurs there.

    Candidate windows are those that contain a non-unique anchor.
    """

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, words in _iter_word_chunks(batches):
            starts = cover.extend(words, chunk["lone_anchors"])
            high, low = (
                arrays.ngram_hashes(words.hashes(seed), cover.window) for seed in (0, 1)
            )
            yield _build_occurrence_batch(chunk, words, starts, high=high, low=low)

    first_occurrences_df = (
        frames.map_batches(
            texts, hash_windows, "doc bigint, position int, high bigint, low bigint"
        )
        .groupBy("high", "low")
        .agg(F.min("doc").alias("doc"), F.min_by("position", "doc").alias("position"))
    )
    return frames.collect_per_document(
        first_occurrences_df, "position", "first_windows"
    )


def _remove_repeats(
    texts: list[bytes],
    lone_anchors: pa.ListArray,
    first_windows: pa.ListArray,
    cover: _DifferenceCover,
) -> pa.StructArray:
    words = arrays.TokenizedTexts(texts)
    candidates = cover.extend(words, lone_anchors)
    # Compare by hash, not position: the first document with a window keeps all its occurrences.
    keys = arrays.ngram_hashes(words.hashes(), cover.window)
    keys += words.owners[: len(keys)].view(np.uint64)
    duplicate_starts = candidates[
        ~np.isin(keys[candidates], keys[_to_word_indices(words, first_windows)])
    ]
    is_removed = arrays.range_coverage_mask(
        duplicate_starts, duplicate_starts + cover.window, len(words.starts)
    )

    runs = arrays.split_into_runs(is_removed, words.firsts, words.firsts + words.counts)
    text_indices, starts, ends = (values[is_removed[runs[1]]] for values in runs)
    spans = arrays.as_structs(
        start=starts - words.firsts[text_indices], end=ends - words.firsts[text_indices]
    )
    return arrays.as_structs(
        kept=arrays.as_strings(_remove_word_ranges(words, text_indices, starts, ends)),
        n_words=words.counts,
        n_removed=words.per_text(is_removed),
        removed=arrays.as_lists(spans, text_indices, len(texts)),
    )


def _remove_word_ranges(
    words: arrays.TokenizedTexts,
    text_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> Iterator[bytes]:
    """Yield each text with the given word ranges and their trailing whitespace removed."""
    buffer = words.joined
    cut_starts = words.starts[starts]
    cut_ends = np.minimum(
        np.append(words.starts, len(buffer.data))[ends], buffer.ends[text_indices]
    )
    bounds = np.searchsorted(text_indices, np.arange(len(buffer.starts) + 1))
    for i, (start, end) in enumerate(zip(buffer.starts, buffer.ends)):
        text_cuts = slice(bounds[i], bounds[i + 1])
        retained_parts = buffer.pieces(
            np.append(start, cut_ends[text_cuts]), np.append(cut_starts[text_cuts], end)
        )
        yield b"".join(retained_parts)


def _iter_word_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, arrays.TokenizedTexts]]:
    for batch in batches:
        for row_slice, texts in arrays.iter_text_chunks(batch["text"]):
            yield batch[row_slice], arrays.TokenizedTexts(texts)


def _build_occurrence_batch(
    chunk: pa.RecordBatch,
    words: arrays.TokenizedTexts,
    starts: np.ndarray,
    **hashes: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc": chunk["doc"].take(words.owners[starts]),
            "position": words.positions[starts].astype(np.int32),
            **{name: values[starts].view(np.int64) for name, values in hashes.items()},
        }
    )


def _to_word_indices(
    words: arrays.TokenizedTexts, positions_per_text: pa.ListArray
) -> np.ndarray:
    positions, text_indices = arrays.flatten_lists(positions_per_text)
    return words.firsts[text_indices] + positions
