"""Detect benchmark passages in training text by winnowing (based on Schleimer et al., 2003).

A window's fingerprint is the minimum hash of its k-grams. It depends only on the window's words,
so a window shared by a document and a benchmark item has the same fingerprint in both, and
adjacent windows usually share a fingerprint. The two sides are joined on fingerprint, and each
match is expanded to the full windows that produced it, which are then compared word for word.

A single-hash Bloom filter of the benchmark fingerprints lets each task discard nearly all document
fingerprints early, so shuffle volume scales with the contamination rather than the corpus size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm import arrays, frames
from tillbook.operators.skew import join_lookup

# Caps the broadcast Bloom filter at 16 MiB. Saturation only sends more false positives to the join.
MAX_SIEVE_WORDS = 2**21

# Runs of consecutive `span`-word windows that share a fingerprint, with the passage each run covers.
_RUNS_TYPE = (
    "array<struct<fingerprint: bigint, span: int, start: bigint, passage: string>>"
)


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark items (`item_id`, `text`).

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. An item's
    windows are its sequences of `window` consecutive words, or all its words if it has fewer. A
    document word is a hit if it falls within an occurrence of such a window. Adds `n_words`,
    `n_hit`, `hits` (maximal word ranges), `item_ids` (sorted) and `contaminated`. The result does
    not depend on `gram`, the number of words in a hashed k-gram.

    All rows are returned, including duplicates and rows with a null id. On both sides, null and
    empty texts have no words and long texts are not truncated. An item with a null id produces hits
    but is omitted from `item_ids`, and an empty benchmark matches nothing. Other columns are
    preserved unless an output column has the same name. Empty input returns no rows.
    """
    keyed_docs = frames.assign_doc_keys(docs)
    word_counts, matches = _find_benchmark_matches(keyed_docs, benchmark, window, gram)
    marked = (
        keyed_docs.join(word_counts, "doc")
        .join(matches, "doc", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("hits", "item_ids")}
        )
        .withColumn(
            "n_hit",
            F.expr("aggregate(hits, 0L, (sum, hit) -> sum + hit.end - hit.start)"),
        )
        .withColumn("contaminated", F.col("n_hit") > 0)
    )
    return frames.restore_columns(
        marked, docs, "n_words", "n_hit", "hits", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Drop the rows that `mark_contamination` would flag and return the rest unchanged."""
    keyed_docs = frames.assign_doc_keys(docs)
    _, matches = _find_benchmark_matches(keyed_docs, benchmark, window, gram)
    contaminated = frames.store(matches.select("doc"))
    return frames.restore_columns(
        join_lookup(keyed_docs, contaminated, ["doc"], "left_anti"), docs
    )


def _find_benchmark_matches(
    rows: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return `n_words` for all documents, and `hits` and `item_ids` for those with matches."""
    if min(window, gram) < 1:
        raise ValueError("Windows and k-grams have at least one word")
    items = frames.apply_to_texts(
        benchmark.select("item_id", "text"),
        partial(_winnow_items, window=window, gram=gram),
        f"runs: {_RUNS_TYPE}",
    )
    item_windows = frames.store(
        _explode_windows(items.select("item_id", F.inline("runs")))
        .groupBy("fingerprint", "span", "words")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    fingerprints = item_windows.select("fingerprint").distinct()
    n_windows, spans = item_windows.agg(F.count("*"), F.collect_set("span")).first()
    bloom_filter = rows.sparkSession.sparkContext.broadcast(
        _sieve(fingerprints, n_windows)
    )

    winnowed = frames.apply_to_texts(
        rows.select("doc", "text"),
        lambda texts: _winnow_documents(
            texts, spans or [window], gram, bloom_filter.value
        ),
        f"n_words: bigint, runs: {_RUNS_TYPE}",
    )
    winnowed = frames.store(winnowed.drop("text"))
    runs = winnowed.select("doc", F.inline("runs"))
    candidates = _explode_windows(
        join_lookup(runs, fingerprints, ["fingerprint"], "left_semi")
    )
    matches = join_lookup(candidates, item_windows, ["fingerprint", "span", "words"])
    return winnowed.select("doc", "n_words").distinct(), _merge_hits(matches)


def _explode_windows(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per window, with that window's `start` and `words`."""
    return (
        runs.withColumn("passage", F.split("passage", " "))
        .withColumn("shift", F.expr("explode(sequence(0, size(passage) - span))"))
        .withColumn("start", F.col("start") + F.col("shift"))
        .withColumn("words", F.expr("array_join(slice(passage, shift + 1, span), ' ')"))
        .drop("passage", "shift")
    )


def _merge_hits(matches: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    item_ids = F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids"))))
    return (
        matches.withColumn("end", F.col("start") + F.col("span"))
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("stretch", F.count_if("after_gap").over(window_spec))
        .groupBy("doc", "stretch")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            item_ids.alias("item_ids"),
        )
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("hits"),
            item_ids.alias("item_ids"),
        )
    )


def _sieve(fingerprints: DataFrame, expected: int) -> np.ndarray:
    """Build a Bloom filter as an array of 64-bit words, setting one bit per fingerprint."""
    bitset = np.zeros(min(2 ** (4 * expected).bit_length(), MAX_SIEVE_WORDS), np.int64)
    word_index = (
        F.shiftrightunsigned("fingerprint", 6)
        .bitwiseAND(len(bitset) - 1)
        .alias("place")
    )
    bits = F.expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits")
    nonzero_words = fingerprints.groupBy(word_index).agg(bits).toArrow()
    bitset[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset


def _winnow_items(texts: list[bytes], window: int, gram: int) -> pa.StructArray:
    words = _words(texts)
    spans = np.clip(words.counts, 1, window)
    runs = _FingerprintRuns(words, np.unique(spans).tolist(), gram)
    return arrays.as_structs(runs=runs.listed(runs.spans == spans[runs.owners]))


def _winnow_documents(
    texts: list[bytes], spans: Sequence[int], gram: int, bitset: np.ndarray
) -> pa.StructArray:
    words = _words(texts)
    runs = _FingerprintRuns(words, spans, gram)
    bits = bitset[(runs.fingerprints >> 6) & (len(bitset) - 1)] >> (
        runs.fingerprints & 63
    )
    return arrays.as_structs(n_words=words.counts, runs=runs.listed((bits & 1) == 1))


def _words(texts: list[bytes]) -> arrays.TokenizedTexts:
    return arrays.TokenizedTexts([text.lower() for text in texts], arrays.ALPHANUMERIC)


class _FingerprintRuns:
    """Runs of consecutive windows that share a fingerprint, computed for each window length."""

    def __init__(
        self, words: arrays.TokenizedTexts, spans: Sequence[int], gram: int
    ) -> None:
        self._words, hashes = words, words.hashes()
        runs = []
        for span in spans:
            k = min(gram, span)
            minima = arrays.sliding_minima(arrays.ngram_hashes(hashes, k), span - k + 1)
            n_windows = np.maximum(words.counts - span + 1, 0)
            text_ids, starts, ends = arrays.split_into_runs(
                minima, words.firsts, words.firsts + n_windows
            )
            lengths = np.full(len(starts), span, np.int32)
            runs.append(
                (
                    minima[starts].view(np.int64),
                    lengths,
                    text_ids,
                    starts,
                    ends + span - 1,
                )
            )
        columns = map(np.concatenate, zip(*runs))
        self.fingerprints, self.spans, self.owners, self._starts, self._ends = columns

    def listed(self, mask: np.ndarray) -> pa.ListArray:
        """Return the runs selected by `mask`, as one list per text."""
        words, selected = self._words, np.flatnonzero(mask)
        selected = selected[np.argsort(self.owners[selected], kind="stable")]
        passages = (
            b" ".join(
                words.joined.pieces(words.starts[start:end], words.ends[start:end])
            )
            for start, end in zip(self._starts[selected], self._ends[selected])
        )
        runs = arrays.as_structs(
            fingerprint=self.fingerprints[selected],
            span=self.spans[selected],
            start=words.positions[self._starts[selected]],
            passage=arrays.as_strings(passages),
        )
        return arrays.as_lists(runs, self.owners[selected], len(words.counts))
