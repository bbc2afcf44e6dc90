"""Tests comparing benchmark contamination detection with a brute-force reference."""

from __future__ import annotations

import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    tokenize_lowercase,
    collect_in_doc_order,
)
from tillbook.llm import decontamination
from tillbook.llm.decontamination import drop_contaminated, mark_contamination

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force(text: str | None, items: list[tuple]) -> tuple:
    words = tokenize_lowercase(text)
    hits = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_lowercase(item)
        width = min(len(item), 10)
        ngrams = {tuple(item[i : i + width]) for i in range(len(item) - width + 1)}
        for i in range(len(words) if width else 0):
            if tuple(words[i : i + width]) in ngrams:
                hits.update(range(i, i + width))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hits),
        corpus.positions_to_spans(hits),
        sorted(matched_ids - {None}),
        bool(hits),
    )


def assert_matches_brute_force(spark, gram):
    texts = corpus.generate_overlapping_texts(gram, 120, 16)
    short_texts = [
        " ".join(texts[30 + count].split()[:count]) for count in range(1, 10)
    ]
    items = [
        *enumerate([*texts[:12], *short_texts, *EDGE_CASE_TEXTS, "AB, ab"]),
        (None, texts[50]),
        (0, "one"),
    ]
    texts = [*texts[8:], *EDGE_CASE_TEXTS, texts[0].upper().replace(" ", ",\n")]
    benchmark = corpus.table(spark, items, ITEMS_SCHEMA)
    marked = mark_contamination(make_documents_df(spark, texts), benchmark, gram=gram)
    actual = collect_in_doc_order(
        marked, "n_words", "n_hit", "hits", "item_ids", "contaminated"
    )
    assert actual == [brute_force(text, items) for text in texts]


@pytest.mark.parametrize("gram", [1, 5])
def test_hits_match_brute_force(spark, gram):
    assert_matches_brute_force(spark, gram)


def test_benchmark_over_prefilter_and_broadcast_limits_matches_brute_force(
    spark, monkeypatch, as_if_huge
):
    monkeypatch.setattr(decontamination, "MAX_SIEVE_WORDS", 1)
    assert_matches_brute_force(spark, 3)


def test_drops_document_with_ten_word_overlap_but_not_nine(spark):
    benchmark = corpus.table(spark, [(1, "a b c d e f g h i j k l")], ITEMS_SCHEMA)
    docs = make_documents_df(
        spark, ["x B c d e f g h i j K y", "x b c d e f g h i j y"]
    )
    assert collect_in_doc_order(drop_contaminated(docs, benchmark), "text") == [
        ("x b c d e f g h i j y",)
    ]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 2
