"""Sort the suffixes of repetitive text using prefix-free parsing (based on Boucher et al., 2019).

A trigger is a short byte window whose rolling hash is a multiple of a modulus. A phrase runs from
one trigger through the next, so repeated text yields identical phrases. Because a phrase has no
interior trigger, no phrase suffix is a proper prefix of another. Text suffixes can therefore be
ordered by the suffix of their current phrase, with ties broken by the following phrases. Only the
dictionary of distinct phrases and the much shorter parse need their own suffix arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillbook.llm import arrays

TRIGGER_BYTES = 4
TRIGGER_MODULUS = 16

# The initial sort key holds up to seven bytes of text, with their length in the eighth byte.
_KEY_BYTES = 7


class PrefixFreeParse:
    """Texts parsed into phrases, with each occurrence's start offset and `dictionary` entry."""

    def __init__(self, texts: arrays.TextBuffer) -> None:
        hashes = texts.rolling_hashes(TRIGGER_BYTES)
        triggers = np.flatnonzero(hashes % np.uint64(TRIGGER_MODULUS) == 0)
        text_indices = np.searchsorted(texts.starts, triggers, "right") - 1
        max_starts = texts.ends[text_indices] - TRIGGER_BYTES
        in_bounds = (triggers > texts.starts[text_indices]) & (triggers <= max_starts)
        self.starts = np.sort(np.append(triggers[in_bounds], texts.starts))

        phrase_counts = (
            np.bincount(text_indices[in_bounds], minlength=len(texts.starts)) + 1
        )
        text_indices, positions = arrays.expand_groups(phrase_counts)
        self.phrases_left = phrase_counts[text_indices] - positions
        next_trigger_ends = np.roll(self.starts, -1) + TRIGGER_BYTES
        ends = np.where(
            self.phrases_left > 1, next_trigger_ends, texts.ends[text_indices]
        )
        phrases = pa.array(
            texts.pieces(self.starts, ends), pa.binary()
        ).dictionary_encode()
        self.entries = phrases.indices.to_numpy()
        self.dictionary = arrays.TextBuffer(arrays.as_bytes(phrases.dictionary))


def argsort_suffixes(texts: arrays.TextBuffer, offsets: np.ndarray) -> np.ndarray:
    """Return the indices that sort the suffixes at `offsets`. Suffixes stop at text boundaries."""
    parse = PrefixFreeParse(texts)
    dictionary_ranks = _byte_suffix_ranks(parse.dictionary)
    entry_starts = parse.dictionary.starts[parse.entries]
    parse_ranks = _suffix_ranks(dictionary_ranks[entry_starts], parse.phrases_left, 1)
    next_parse_ranks = np.where(parse.phrases_left > 1, np.roll(parse_ranks, -1) + 1, 0)

    phrase_indices = np.searchsorted(parse.starts, offsets, "right") - 1
    phrase_suffix_ranks = dictionary_ranks[
        entry_starts[phrase_indices] + offsets - parse.starts[phrase_indices]
    ]
    return np.argsort(
        phrase_suffix_ranks * (len(parse_ranks) + 1) + next_parse_ranks[phrase_indices]
    )


def _byte_suffix_ranks(texts: arrays.TextBuffer) -> np.ndarray:
    """Return the rank of the suffix at each buffer offset, up to the end of the last text."""
    ends = np.repeat(texts.ends, np.diff(texts.ends, prepend=-1))
    lengths = ends - np.arange(len(ends))
    prefix_lengths = np.minimum(lengths, _KEY_BYTES)
    prefixes = (
        texts.at_every_byte("<u8")[: len(ends)] & arrays.BYTE_MASKS[prefix_lengths]
    )
    return _suffix_ranks(
        prefixes.byteswap() | prefix_lengths.view(np.uint64), lengths, _KEY_BYTES
    )


def _suffix_ranks(keys: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """Compute the inverse suffix array by prefix doubling. Equal suffixes share a rank.

    `keys` order the suffixes by their first `width` symbols, and `lengths` are the suffix lengths.
    """
    size = len(keys)
    ranks = np.zeros(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        run_positions = arrays.position_in_run(keys[order])
        ranks[tied] += arrays.position_in_run(ranks[tied]) - run_positions
        is_tied = (run_positions > 0) | (np.roll(run_positions, -1) > 0)
        tied = tied[is_tied & (lengths[tied] >= width)]
        next_ranks = ranks[np.minimum(tied + width, size - 1)] + 1
        keys = ranks[tied] * (size + 1) + np.where(lengths[tied] > width, next_ranks, 0)
        width *= 2
    return ranks
