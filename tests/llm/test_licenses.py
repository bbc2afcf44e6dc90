"""Tests for detecting license names (checked against brute force) and reworded notices."""

from __future__ import annotations

import random

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    tokenize_lowercase,
    collect_in_doc_order,
    generate_overlapping_texts,
)
from tillbook.llm.license_notices import LICENSE_NAMES, NOTICES
from tillbook.llm.licenses import scan_licenses

# Ordinary text, so that stop words are frequent and get a low weight.
BACKGROUND_TEXTS = [
    f"{text} of the a and to in is this by or that with"
    for text in generate_overlapping_texts(1, 40, 5)
]


def find_license_mentions(text: str | None) -> list[tuple[int, str]]:
    words = tokenize_lowercase(text)
    return [
        (start, label)
        for start in range(len(words))
        for name, label in LICENSE_NAMES.items()
        if words[start : start + len(name.split())] == name.split()
    ]


def test_mentions_match_brute_force(spark):
    rng = random.Random(2)
    parts = (
        "MIT mit License license, Apache general-public PUBLIC\n licenses mıt x".split(
            " "
        )
    )
    random_texts = [
        " ".join(rng.choices(parts, k=rng.choice([2, 3, 40, 5000]))) for _ in range(80)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "license",
        "public license",
        "mit license",
        "mit",
    ]
    actual = collect_in_doc_order(
        scan_licenses(make_documents_df(spark, texts)), "n_words", "mentions"
    )
    assert [
        (count, [mention[:2] for mention in mentions]) for count, mentions in actual
    ] == [
        (len(tokenize_lowercase(text)), find_license_mentions(text)) for text in texts
    ]


def test_each_notice_matches_only_its_own_label(spark):
    texts = [f"Some words first. {notice.text}. And more." for notice in NOTICES]
    scanned = scan_licenses(make_documents_df(spark, texts + BACKGROUND_TEXTS))
    actual = collect_in_doc_order(scanned, "notices.label", "score")
    assert [(set(labels), score) for labels, score in actual] == [
        *(({notice.label}, 1.0) for notice in NOTICES),
        *((set(), 0.0) for _ in BACKGROUND_TEXTS),
    ]


def test_tolerates_small_edits_except_to_key_phrases_or_word_order(spark):
    bsd = next(notice.text for notice in NOTICES if notice.label == "bsd")
    # These notices are deliberately altered for the test.
    cases = {
        bsd.replace("Redistribution", "Sharing").replace(
            "that the", "that all of the"
        ): ["bsd"],
        bsd.replace("are permitted", "are not permitted"): [],
        " ".join(reversed(bsd.split())): [],
        "Maps in source and binary forms are permitted here.": [],
        "Licensed under CC BY-NC 4.0. Parts are under the MIT license.": [
            "cc-by-nc",
            "mit",
        ],
    }
    actual = collect_in_doc_order(
        scan_licenses(make_documents_df(spark, [*cases, *BACKGROUND_TEXTS])),
        "labels",
        "score",
    )
    assert [labels for labels, _ in actual[: len(cases)]] == list(cases.values())
    assert 0.7 <= actual[0][1] < 1
