"""Property-based tests comparing the NumPy helpers with plain Python."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillbook.llm import arrays

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
BYTE_FRAGMENTS = st.sampled_from(
    [b" ", b"\n", b"a", b"b", b"\x00", b"aaaaaaaa", b"bbbbbbbb"]
)


@hypothesis_settings
@given(st.lists(st.lists(BYTE_FRAGMENTS).map(b"".join), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = arrays.TokenizedTexts(texts)
    expected = [word for text in texts for word in text.split()]
    assert words.joined.pieces(words.starts, words.ends) == expected
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@hypothesis_settings
@given(st.lists(st.integers(0, 2)), st.integers(1, 9))
def test_ngram_hashes_and_sliding_minima_cover_full_window(numbers, width):
    values = np.array(numbers, np.uint64)
    windows = [tuple(numbers[i : i + width]) for i in range(len(numbers) - width + 1)]
    assert arrays.sliding_minima(values, width).tolist() == list(map(min, windows))
    hashes = arrays.ngram_hashes(arrays.mix64(values + 1), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_component_root_is_smallest_connected_node(edges):
    expected = list(range(20))
    for edge in edges:
        low, high = sorted(expected[node] for node in edge)
        expected = [low if root == high else root for root in expected]
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert arrays.find_component_roots(20, left, right).tolist() == expected


@hypothesis_settings
@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 7))
def test_rebatch_by_key_never_splits_a_group(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    rebatched = [
        batch["key"].to_pylist() for batch in arrays.rebatch_by_key(batches, "key")
    ]
    assert all(rebatched) and sum(rebatched, []) == keys
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))
