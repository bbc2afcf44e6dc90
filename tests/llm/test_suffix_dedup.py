"""Tests for the prefix-free suffix array and byte deduplication against brute-force references."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, collect_in_doc_order
from tillbook.llm import arrays, suffix_dedup
from tillbook.llm.prefix_free import PrefixFreeParse, argsort_suffixes


def brute_force(texts: list[str | None], length: int) -> list[tuple]:
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removed = set()
        for pos in range(len(data) - length + 1):
            if data[pos : pos + length] in seen:
                removed.update(range(pos, pos + length))
            seen.add(data[pos : pos + length])
        kept_bytes = bytes(byte for pos, byte in enumerate(data) if pos not in removed)
        results.append((len(data), corpus.positions_to_spans(removed), kept_bytes))
    return results


def assert_matches_brute_force(spark, texts, length):
    deduped_df = suffix_dedup.remove_repeated_bytes(
        make_documents_df(spark, texts), length
    )
    assert collect_in_doc_order(
        deduped_df, "n_bytes", "removed", "kept"
    ) == brute_force(texts, length)


@pytest.mark.parametrize("alphabet", [b"a", b"\x00\n", b"acgt", bytes(range(256))])
def test_suffixes_are_sorted_lexicographically(alphabet):
    rng = random.Random(len(alphabet))
    base = bytes(rng.choices(alphabet, k=400))
    texts = [
        b"",
        base,
        base,
        *(base[rng.randrange(99) :] + base[:i] for i in range(0, 60, 7)),
    ]
    buffer = arrays.TextBuffer(texts)
    text_ids, offsets = arrays.expand_groups(buffer.ends - buffer.starts)
    order = argsort_suffixes(buffer, buffer.starts[text_ids] + offsets)
    suffixes = [texts[text_ids[i]][offsets[i] :] for i in order]
    assert suffixes == sorted(suffixes) and len(np.unique(order)) == len(text_ids)


def test_dictionary_does_not_grow_with_duplicate_texts():
    text = " ".join(corpus.generate_words(random.Random(1), 300)).encode()
    single, repeated = (
        PrefixFreeParse(arrays.TextBuffer(n_copies * [text])) for n_copies in (1, 50)
    )
    assert repeated.dictionary.data == single.dictionary.data


@pytest.mark.parametrize("length", [3, 100])
def test_dedup_matches_brute_force(spark, length):
    periodic = ["start " + "xyz" * 34 + "x end", "q" * 100, "r" * 101, "é" * 51]
    assert_matches_brute_force(
        spark,
        [*EDGE_CASE_TEXTS, *periodic, *corpus.generate_overlapping_texts(6, 150, 40)],
        length,
    )


def test_deduplicates_text_spanning_multiple_chunks(spark):
    long_text = " ".join(corpus.generate_words(random.Random(7), 20_000))
    assert_matches_brute_force(
        spark,
        [long_text[100_000:100_150], long_text + long_text[65_400:65_700], long_text],
        100,
    )


def test_splitting_skewed_anchors_does_not_change_result(
    spark, monkeypatch, as_if_huge
):
    monkeypatch.setattr(suffix_dedup, "MAX_ANCHOR_SEGMENTS", 2)
    rng = random.Random(8)
    shared_text = " ".join(corpus.generate_words(rng, 30))[:97]
    texts = [shared_text.join(corpus.generate_words(rng, 2)) for _ in range(60)]
    assert_matches_brute_force(
        spark, [*texts, *corpus.generate_overlapping_texts(9, 40, 40)], 100
    )
