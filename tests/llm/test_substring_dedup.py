"""Tests for passage deduplication against a brute-force reference."""

from __future__ import annotations

import random

import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_in_doc_order,
    plain_words,
)
from tillbook.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages


def brute_force(texts: list[str | None], window: int) -> list[tuple]:
    seen, results = set(), []
    for words in map(plain_words, texts):
        ngrams = [
            tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        ]
        removed = {
            pos + i
            for pos, ngram in enumerate(ngrams)
            if ngram in seen
            for i in range(window)
        }
        seen.update(ngrams)
        kept_words = [word for pos, word in enumerate(words) if pos not in removed]
        results.append(
            (kept_words, len(words), len(removed), corpus.positions_to_spans(removed))
        )
    return results


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [1, 12, 50])
def test_dedup_matches_brute_force(spark, window):
    texts = [
        *EDGE_CASE_TEXTS,
        *corpus.generate_overlapping_texts(window, 150, 2 * window + 20),
        *EDGE_CASE_TEXTS,
    ]
    deduped_df = remove_repeated_passages(make_documents_df(spark, texts), window)
    actual = collect_in_doc_order(deduped_df, "text", "n_words", "n_removed", "removed")
    assert [(plain_words(text), *rest) for text, *rest in actual] == brute_force(
        texts, window
    )


def test_detects_only_full_length_passages_at_every_alignment(spark):
    rng = random.Random(5)
    passage = corpus.generate_words(rng, 50)
    texts = [
        " ".join(
            corpus.generate_words(rng, offset)
            + [f"x{offset}{length}"]
            + passage[:length]
        )
        for length in (50, 49)
        for offset in range(35)
    ]
    removed_counts = collect_in_doc_order(
        remove_repeated_passages(make_documents_df(spark, texts)), "n_removed"
    )
    assert removed_counts == [(0,)] + 34 * [(50,)] + 35 * [(0,)]


def test_preserves_whitespace_around_remaining_words(spark):
    texts = ["a b c", " keep\tthis\na  b\nc and\n\nthat ", None]
    deduped_df = remove_repeated_passages(make_documents_df(spark, texts), window=3)
    assert collect_in_doc_order(deduped_df, "text") == [
        ("a b c",),
        (" keep\tthis\nand\n\nthat ",),
        (None,),
    ]


def test_duplicate_rows_count_as_one_document_and_null_ids_rank_last(spark):
    rows = [(None, "a b c"), (7, "a b c"), (7, "a b c"), (9, "a b c")]
    deduped_df = remove_repeated_passages(
        corpus.table(spark, rows, "doc_id int, text string"), window=3
    )
    assert collect_in_doc_order(deduped_df, "doc_id", "n_removed") == [
        (None, 3),
        (7, 0),
        (7, 0),
        (9, 3),
    ]
