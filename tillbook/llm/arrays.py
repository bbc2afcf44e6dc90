"""Vectorized NumPy helpers for processing a batch of texts as one flat array."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables of token bytes: all except ASCII whitespace, or all except ASCII non-alphanumerics.
NON_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

# Approximate amount of text a task processes at a time, kept small for CPU cache locality.
CHUNK_BYTES = 2**19

# Mask n keeps the first n bytes of a little-endian 64-bit integer.
BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


class TextBuffer:
    """A contiguous buffer of texts, each surrounded by newlines. Text i is `data[starts[i]:ends[i]]`."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.data = b"\n".join([b"", *texts, b"\n" * 8])
        self.ends = np.cumsum(lengths + 1)
        self.starts = self.ends - lengths

    def at_every_byte(self, dtype: str) -> np.ndarray:
        """Return a strided view whose element i is the `dtype` value starting at byte offset i."""
        num_items = max(len(self.data) - np.dtype(dtype).itemsize + 1, 0)
        return np.ndarray(num_items, dtype, self.data, strides=(1,))

    def rolling_hashes(self, width: int) -> np.ndarray:
        """Hash the window of `width` bytes at each offset."""
        block_size = min(width, 8)
        return ngram_hashes(
            self.at_every_byte("<u8") & BYTE_MASKS[block_size], width, block_size
        )

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes in each [start, end) range."""
        return [
            self.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]


class TokenizedTexts:
    """Word tokens for a batch of texts, indexed consecutively across the batch.

    Per token: byte offsets (`starts`, `ends`), text index (`owners`) and position in it (`positions`).
    Per text: index of the first token (`firsts`) and token count (`counts`).
    """

    def __init__(self, texts: Sequence[bytes], alphabet: bytes = NON_SPACE) -> None:
        self.joined = TextBuffer(texts)
        is_token_byte = np.frombuffer(self.joined.data.translate(alphabet), bool)
        boundaries = np.flatnonzero(is_token_byte[1:] != is_token_byte[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.firsts = np.searchsorted(self.starts, self.joined.starts)
        self.counts = np.diff(self.firsts, append=len(self.starts))
        self.owners, self.positions = expand_groups(self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each token, reading it in 8-byte blocks."""
        blocks = self.joined.at_every_byte("<u8")
        lengths = self.ends - self.starts
        keys = mix64(lengths.astype(np.uint64) + np.uint64(seed << 32))
        hashes = mix64(blocks[self.starts] & BYTE_MASKS[np.minimum(lengths, 8)] ^ keys)
        token_idx, block_idx = expand_groups((lengths - 1) // 8)
        offsets = 8 * block_idx + 8
        masks = BYTE_MASKS[np.minimum(lengths[token_idx] - offsets, 8)]
        tail_blocks = blocks[self.starts[token_idx] + offsets] & masks
        np.add.at(
            hashes,
            token_idx,
            mix64(tail_blocks ^ mix64(keys[token_idx] + offsets.astype(np.uint64))),
        )
        return hashes

    def has_room(self, width: int) -> np.ndarray:
        """Return a mask of tokens that start an n-gram of `width` tokens within a single text."""
        return self.positions + width <= self.counts[self.owners]

    def per_text(self, selected_tokens: np.ndarray) -> np.ndarray:
        """Count the selected tokens in each text, given a boolean mask or an index array."""
        return np.bincount(self.owners[selected_tokens], minlength=len(self.counts))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def ngram_hashes(values: np.ndarray, width: int, span: int = 1) -> np.ndarray:
    """Hash each sliding window of `width` items, where each input value already covers `span` items."""
    while span < width:
        step = min(span, width - span)
        values = mix64(values[:-step]) + values[step:]
        span = span + step
    return mix64(values)


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def expand_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive group sizes into each element's group index and position within the group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def position_in_run(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(indices * is_run_start(values))


def split_into_runs(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split sorted, disjoint ranges into runs of equal values. Return range indices, starts and ends."""
    is_boundary = np.zeros(max(len(values), ends.max(initial=0)) + 1, bool)
    is_boundary[: len(values)] = is_run_start(values)
    is_boundary[starts] = is_boundary[ends] = True
    boundaries = np.flatnonzero(is_boundary)
    range_ids = np.searchsorted(starts, boundaries[:-1], "right") - 1
    in_range = (range_ids >= 0) & (boundaries[:-1] < ends[range_ids])
    return range_ids[in_range], boundaries[:-1][in_range], boundaries[1:][in_range]


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking positions covered by any range. Ranges may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node ID in each node's connected component, given undirected edges."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into slices whose total size exceeds `target_size` by at most one item."""
    boundaries = np.flatnonzero(is_run_start((np.cumsum(sizes) - sizes) // target_size))
    return [
        slice(start, end) for start, end in pairwise([*boundaries.tolist(), len(sizes)])
    ]


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, texts) chunks of approximately `chunk_bytes` bytes."""
    for row_slice in slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes
    ):
        yield row_slice, as_bytes(texts[row_slice])


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert an Arrow string array to a list of UTF-8 byte strings, treating nulls as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def as_strings(texts: Iterable[bytes]) -> pa.Array:
    """Convert UTF-8 byte strings to an Arrow string array."""
    return pa.array(texts, pa.binary()).view(pa.string())


def as_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def as_lists(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group values into `num_lists` Arrow lists. Values must be sorted by parent list index."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into values and parent list indices, treating null lists as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lengths)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans two batches. Input must be sorted by the numeric `key_col`."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key_col].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[0][key_col][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
