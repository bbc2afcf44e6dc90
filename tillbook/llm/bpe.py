"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

Each task splits a few megabytes of text into words and flattens the symbols of all distinct words
into one array. Each pass over that array looks up the ranks of new pairs by binary search over the
sorted pair keys, and merges the lowest-ranked pair of every word at once. Very long words are
merged in parallel blocks, so the number of passes does not grow with word length. No shuffle is
required.
"""

from __future__ import annotations

import json
import re
import sys
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tillbook.llm import arrays
from tillbook.llm.frames import (
    apply_to_texts,
    limit_batch_size,
    restore_columns,
    stash_columns,
)

# Pre-tokenization pattern that byte-level tokenizers use to split text into words before merging.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Larger chunks contain more duplicate words, and each distinct word is merged only once per chunk.
_CHUNK_BYTES = 2**21
_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """Array-backed tokenizer data, serialized to every task at about 40 bytes per token."""

    tokens: pa.BinaryArray
    longest_token: int
    byte_ids: np.ndarray
    special_ids: dict[str, int]
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    stand_ins: dict[int, str]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a byte-level BPE vocabulary from a `tokenizers` JSON file."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config, path)
        ids = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        to_bytes = str.maketrans(alphabet, bytes(range(256)).decode("latin-1"))
        tokens = {token_id: text.encode() for text, token_id in special_ids.items()}
        for text, token_id in ids.items():
            if token_id not in tokens:
                tokens[token_id] = text.translate(to_bytes).encode("latin-1")
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        keys = np.array(
            [ids[left] << 32 | ids[right] for left, right in merges], np.int64
        )
        ranks = np.argsort(keys)
        return cls(
            tokens=pa.array(
                [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
            ),
            longest_token=max(map(len, tokens.values())),
            byte_ids=np.array([ids[character] for character in alphabet], np.int32),
            special_ids=special_ids,
            pair_keys=keys[ranks],
            pair_ranks=ranks.astype(np.int32),
            merged_ids=np.array(
                [ids[left + right] for left, right in merges], np.int32
            ),
            stand_ins=_build_unicode_substitutes(),
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each symbol pair, or `_NO_MERGE` if it has no merge rule."""
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pair_keys[:-1], keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], _NO_MERGE
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize `text` into a `token_ids` column, matching the output of the `tokenizers` library.

    No special tokens are inserted, and there is no truncation or padding. A special token's string
    in the text is encoded as that token. Null and empty texts produce an empty list. Each row is
    encoded independently, regardless of duplicates or the values in other columns. Other columns
    are preserved, except that an existing `token_ids` is replaced. Empty input returns no rows.
    """
    encoded_df = apply_to_texts(
        stash_columns(docs, "text"),
        partial(_encode, vocabulary=vocabulary),
        "token_ids: array<int>",
        chunk_bytes=_CHUNK_BYTES,
    )
    return restore_columns(encoded_df, docs, "token_ids")


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a `text` column, replacing any existing column of that name.

    Special tokens are included in the output. Null and unknown ids are skipped, a null list decodes
    to an empty string, and invalid UTF-8 bytes become the replacement character.
    """
    limit_batch_size(encoded_df.sparkSession)
    decode_udf = F.arrow_udf(lambda ids: _decode(ids, vocabulary.tokens), "string")
    decoded_df = stash_columns(encoded_df, "token_ids").withColumn(
        "text", decode_udf("token_ids")
    )
    return restore_columns(decoded_df, encoded_df, "text")


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode in a single UDF, using one Python worker per task instead of two."""

    def encode_decode(texts: list[bytes]) -> pa.StructArray:
        ids = _encode(texts, vocabulary).field("token_ids")
        return arrays.as_structs(token_ids=ids, text=_decode(ids, vocabulary.tokens))

    fields = "token_ids: array<int>, text: string"
    df = apply_to_texts(
        stash_columns(docs, "text"), encode_decode, fields, chunk_bytes=_CHUNK_BYTES
    )
    return restore_columns(df, docs, "token_ids", "text")


def _encode(texts: list[bytes], vocabulary: Vocabulary) -> pa.StructArray:
    words = _split_words(texts, vocabulary)
    indexed = words.flatten().dictionary_encode()
    tokens = _merge(*_initial_symbols(indexed.dictionary, vocabulary), vocabulary).take(
        indexed.indices
    )
    ids_per_text = pa.ListArray.from_arrays(
        tokens.offsets.take(words.offsets), tokens.values
    )
    return arrays.as_structs(token_ids=ids_per_text)


def _split_words(texts: list[bytes], vocabulary: Vocabulary) -> pa.ListArray:
    """Split each text into words, first extracting each special token as a separate word."""
    word_re = regex.compile(WORD_PATTERN)
    longest_first = sorted(vocabulary.special_ids, key=len, reverse=True)
    special_re = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")
    min_substituted = min(vocabulary.stand_ins, default=sys.maxunicode)
    substitution_range_re = re.compile(
        f"[{chr(min_substituted)}-{chr(sys.maxunicode)}]"
    )

    def split_plain(text: str) -> list[str]:
        if not substitution_range_re.search(text):
            return word_re.findall(text, concurrent=False)
        lengths = map(len, word_re.findall(text.translate(vocabulary.stand_ins)))
        return [
            text[start:end] for start, end in pairwise(accumulate(lengths, initial=0))
        ]

    def split(text: bytes) -> list[str]:
        words = []
        for index, part in enumerate(special_re.split(text.decode(errors="replace"))):
            words += [part] if index % 2 else split_plain(part)
        return words

    return pa.array(map(split, texts), pa.list_(pa.string()))


def _initial_symbols(
    words: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial symbols (one per byte or special token) and the word index of each."""
    symbols = vocabulary.byte_ids[
        np.frombuffer(b"".join(arrays.as_bytes(words)), np.uint8)
    ]
    word_ids, positions = arrays.expand_groups(pc.binary_length(words).to_numpy())
    special_indices = pc.index_in(
        words, pa.array(vocabulary.special_ids.keys(), pa.string())
    )
    special_id_lookup = np.array([*vocabulary.special_ids.values(), -1], np.int32)
    special_ids = special_id_lookup[special_indices.fill_null(-1).to_numpy()][word_ids]
    keep = (special_ids < 0) | (positions == 0)
    return np.where(special_ids < 0, symbols, special_ids)[keep], word_ids[keep]


def _merge(
    symbols: np.ndarray, word_ids: np.ndarray, vocabulary: Vocabulary
) -> pa.ListArray:
    """Apply BPE merges and return each word's token ids. Fully merged words skip later passes."""
    n_words = word_ids.max(initial=-1) + 1
    finished = [(symbols[:0], word_ids[:0])]
    ranks = np.full(len(symbols), _NO_MERGE, np.int32)
    is_new = np.ones(len(symbols), bool)
    while len(symbols):
        is_word_start = arrays.is_run_start(word_ids)
        stale = np.flatnonzero((is_new[:-1] | is_new[1:]) & ~is_word_start[1:])
        ranks[stale] = vocabulary.ranks(symbols[stale], symbols[stale + 1])
        word_starts = np.flatnonzero(is_word_start)
        word_lengths = np.diff(word_starts, append=len(symbols))
        keep = np.repeat(
            np.minimum.reduceat(ranks, word_starts) != _NO_MERGE, word_lengths
        )
        finished.append((symbols[~keep], word_ids[~keep]))

        pairs = _select_merge_pairs(
            ranks, word_starts, word_lengths, vocabulary.longest_token
        )
        symbols[pairs] = vocabulary.merged_ids[ranks[pairs]]
        is_new = np.zeros(len(symbols), bool)
        is_new[pairs], ranks[pairs], keep[pairs + 1] = True, _NO_MERGE, False
        symbols = symbols[keep]
        word_ids = word_ids[keep]
        ranks = ranks[keep]
        is_new = is_new[keep]
    symbols, word_ids = map(np.concatenate, zip(*finished))
    order = np.argsort(word_ids, kind="stable")
    return arrays.as_lists(symbols[order], word_ids[order], n_words)


def _select_merge_pairs(
    ranks: np.ndarray,
    word_starts: np.ndarray,
    word_lengths: np.ndarray,
    block_size: int,
) -> np.ndarray:
    """Select the pairs with the lowest rank in their block of a word and its two adjacent blocks.

    A block has `block_size` symbols. No token is longer than that, so a merge that starts further
    away cannot consume one of the pair's symbols first.
    """
    word_ids, block_indices = arrays.expand_groups(-(-word_lengths // block_size))
    block_starts = word_starts[word_ids] + block_indices * block_size
    block_min = np.minimum.reduceat(ranks, block_starts)
    local_min = block_min.copy()
    non_first = np.flatnonzero(block_indices)
    local_min[non_first] = np.minimum(block_min[non_first], block_min[non_first - 1])
    local_min[non_first - 1] = np.minimum(
        local_min[non_first - 1], block_min[non_first]
    )
    is_local_min = ranks == np.repeat(
        local_min, np.diff(block_starts, append=len(ranks))
    )
    pairs = np.flatnonzero(is_local_min & (ranks != _NO_MERGE))
    # When pairs overlap, as in "aaaa", every other pair merges, starting from the left. The rest
    # of such a run is therefore deferred until its first pair is selected.
    run_positions = arrays.position_in_run(pairs - np.arange(len(pairs)))
    run_start_selected = arrays.is_run_start(ranks)[pairs - run_positions]
    return pairs[run_start_selected & (run_positions % 2 == 0)]


def _decode(id_lists: pa.ListArray, tokens: pa.BinaryArray) -> pa.StringArray:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_bytes = tokens.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(tokens)))
    ).fill_null(b"")
    offsets = np.cumsum(
        np.append(0, id_lists.value_lengths().fill_null(0)), dtype=np.int32
    )
    texts = pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )


def _build_unicode_substitutes() -> dict[int, str]:
    """Map characters that `regex` and `tokenizers` classify differently to substitutes.

    Each substitute belongs to the class that `tokenizers` assigns. The two libraries use different
    Unicode versions, so they disagree on which characters are letters and digits.
    """
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    code_points = np.arange(0x100, sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", errors="ignore")
    class_patterns = {"ä": r"\p{L}+", "1": r"\p{N}+", "#": r"[\p{M}\p{P}\p{S}]+"}
    substitutes = {}
    for expected, pattern in class_patterns.items():
        class_chars = "".join(regex.findall(pattern, characters))
        for _, (start, end) in pre_tokenizer.pre_tokenize_str(class_chars):
            for candidate in class_patterns.keys() - {expected}:
                if (
                    len(pre_tokenizer.pre_tokenize_str(candidate + class_chars[start]))
                    == 1
                ):
                    substitutes |= dict.fromkeys(
                        map(ord, class_chars[start:end]), candidate
                    )
    return substitutes


def _byte_alphabet() -> str:
    """Return the vocabulary file's character for each byte. Visible ones map to themselves."""
    unused = map(chr, count(256))
    return "".join(
        c if c.isprintable() and c != " " else next(unused)
        for c in map(chr, range(256))
    )


def _validate_byte_level_bpe(config: dict, path: str) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE without normalisation")
