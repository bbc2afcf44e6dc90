"""Tests comparing the Jaccard similarity join with a brute-force reference."""

from __future__ import annotations

import random

import pytest

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, collect_in_doc_order
from tillbook.llm import chosen_path, jaccard_join
from tillbook.llm.jaccard_join import SimilarityConfig, drop_near_duplicates


def shingles(text: str | None) -> set[tuple]:
    words = corpus.plain_words(corpus.lower_ascii(text))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force(texts: list[str | None]) -> list[tuple[int, int]]:
    shingle_sets = list(map(shingles, texts))
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and 5 * len(a & b) >= 4 * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    roots: dict[int, int] = {}
    for start in range(len(shingle_sets)):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += adjacency[node]
    return [
        (corpus.doc_id(roots[node]), len(neighbors))
        for node, neighbors in enumerate(adjacency)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.random()}"
    return words


def generate_near_duplicates(seed: int, num_groups: int, group_size: int) -> list[str]:
    """Generate groups with similarities above and below the threshold, plus one chain of edits."""
    rng, texts = random.Random(seed), []
    for _ in range(num_groups):
        base = corpus.generate_words(rng, rng.randint(100, 200))
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(group_size)
        ]
    for _ in range(15):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def assert_matches_brute_force(spark, texts):
    joined = jaccard_join.jaccard_join(make_documents_df(spark, texts))
    assert collect_in_doc_order(joined, "class_id", "n_links") == brute_force(texts)


def test_clusters_and_link_counts_match_brute_force(spark):
    boundary_texts = [
        " ".join(f"w{number}" for number in range(count)) for count in (14, 12, 19)
    ]
    assert_matches_brute_force(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *generate_near_duplicates(1, 60, 4),
            *boundary_texts,
            *EDGE_CASE_TEXTS,
        ],
    )


def test_splitting_large_buckets_and_groups_preserves_links(
    spark, monkeypatch, as_if_huge
):
    monkeypatch.setattr(chosen_path, "SMALL_BUCKET", 30)
    monkeypatch.setattr(chosen_path, "SLICE", 20)
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 16)
    rng = random.Random(2)
    passage = corpus.generate_words(rng, 60)
    overlapping = [
        " ".join(passage + corpus.generate_words(rng, 40)) for _ in range(100)
    ]
    assert_matches_brute_force(
        spark, [*generate_near_duplicates(3, 1, 150), *overlapping]
    )


def test_counts_duplicates_with_unique_edits_without_tile_comparison(
    spark, monkeypatch
):
    def assert_no_tiles(batches, similarity):
        assert not sum(map(len, batches))
        return iter(())

    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 16)
    monkeypatch.setattr(jaccard_join, "_compare_tiles", assert_no_tiles)
    rng = random.Random(6)
    original = corpus.generate_words(rng, 250)
    assert_matches_brute_force(
        spark, [" ".join(apply_random_edits(rng, original, 2)) for _ in range(120)]
    )


def test_dedup_keeps_first_document_per_cluster_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 16)
    texts = generate_near_duplicates(5, 2, 100)
    expected = sorted({(class_id,) for class_id, _ in brute_force(texts)})
    assert (
        collect_in_doc_order(
            drop_near_duplicates(make_documents_df(spark, texts)), "doc_id"
        )
        == expected
    )


def test_dedup_keeps_exactly_one_row_per_cluster(spark):
    text = " ".join(corpus.generate_words(random.Random(4), 80))
    rows = [
        (5, text + " x"),
        (3, text),
        (3, text),
        (None, text),
        *2 * [(None, "b")],
        (8, None),
    ]
    deduped = drop_near_duplicates(
        corpus.table(spark, rows, "doc_id bigint, text string")
    )
    assert collect_in_doc_order(deduped, "doc_id", "text") == [
        (None, "b"),
        (3, text),
        (8, None),
    ]


def test_deeper_trees_need_more_runs_for_the_same_recall():
    shallow, deep = (
        chosen_path.expected_recall(0.8, 0.999, 10 * [depth]) for depth in (3, 30)
    )
    assert deep < 0.99 < shallow
    assert chosen_path.expected_recall(0.8, 0.999, 400 * [30]) > 0.99


def test_rejects_unattainable_recall():
    with pytest.raises(ValueError):
        SimilarityConfig(recall=1)
