"""Tests for line filters, document quality metrics and keep/reject decisions."""

from __future__ import annotations

from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_in_doc_order,
    generate_overlapping_texts,
    plain_words,
)
from tillbook.llm import queries
from tillbook.llm.quality import QualityRules, judge_quality, filter_by_quality

# All page content in this module is synthetic test data.
PROSE = "The ferry leaves at dawn, and it calls at three islands before it turns back at noon."
MORE_PROSE = (
    "Tickets are sold on board, but those who bring a bicycle should book a day ahead."
)


def figures(text: str | None) -> tuple:
    words = plain_words(text)
    lines = [line for line in (text or "").split("\n") if plain_words(line)]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_metrics_match_brute_force(spark):
    lines = ["x\n\nx\n \n \nx\r\nx", "<b>&é|#</b> 5% *$\n", "\n", f"{PROSE}\n{PROSE}"]
    texts = [
        *EDGE_CASE_TEXTS,
        *lines,
        *generate_overlapping_texts(1, 60, 12),
        " ".join(generate_overlapping_texts(2, 3000, 12)),
    ]
    columns = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    assert collect_in_doc_order(
        judge_quality(make_documents_df(spark, texts)), *columns
    ) == list(map(figures, texts))


def test_rules_remove_matching_lines_and_keep_prose(spark):
    page = [
        "Home | Routes | Fares | Contact",
        PROSE,
        "",
        "Read more",
        "WIN!! BIG!! NOW!!",
        MORE_PROSE,
        "Ask us. 555-0100",
        "Ask us. 555-0100",
        "This site uses cookies.",
    ]
    result = judge_quality(make_documents_df(spark, ["\n".join(page)]))
    count_columns = "n_navigation_lines", "n_punctuation_lines", "n_boilerplate_lines"
    assert collect_in_doc_order(result, "clean_text", *count_columns, "kept") == [
        (f"{PROSE}\n\n{MORE_PROSE}\nAsk us. 555-0100", 1, 2, 2, True)
    ]


def test_reject_reason_is_first_failed_check(spark):
    menu = " | ".join(f"item{number}" for number in range(30))
    texts = [
        None,
        "Only six words stand here today.",
        "Buy it. " * 20,
        f"{menu}\n{PROSE}",
        PROSE,
    ]
    assert collect_in_doc_order(
        judge_quality(make_documents_df(spark, texts)), "reject_reason", "kept"
    ) == [
        ("too short", False),
        ("too short", False),
        ("repetitive", False),
        ("lost too much", False),
        (None, True),
    ]


def test_filter_by_quality_returns_cleaned_text(spark):
    docs = make_documents_df(spark, [f"Menu\n{PROSE}", "Menu"])
    assert collect_in_doc_order(filter_by_quality(docs), "text") == [(PROSE,)]
    assert filter_by_quality(docs, QualityRules(max_lost_share=0.01)).count() == 0


def test_predictions_agree_with_labels(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    labeled = queries.document_quality(spark, sample_dir).join(labels, "doc_id")
    predictions = labeled.filter("NOT base_failed").select("quality", "kept")
    confusion_matrix = Counter(map(tuple, predictions.collect()))
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
