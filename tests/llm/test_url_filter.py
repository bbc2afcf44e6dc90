"""Tests for allow/block list rules and mined URL rules. All URLs and labels are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import table
from tillbook.llm.queries import LISTED_RULES
from tillbook.llm.url_filter import MiningConfig, classify_urls, mine_rules

LABELLED_SCHEMA = "url string, unwanted boolean"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[list[str], str, bool]]:
    """Generate (tokens, url, unwanted) rows with 3% label noise.

    A URL is unwanted if its host is `casino.org` or its path contains both `free` and `pills`.
    """
    rng, rows = random.Random(seed), []
    for i in range(count):
        host = rng.choice(["casino", "news", "shop", "wiki", "blog"])
        words = rng.sample(["free", "pills", "garden", "books", "maps", "music"], 2)
        unwanted = (host == "casino" or {"free", "pills"} <= set(words)) != (
            rng.random() < 0.03
        )
        tokens = sorted(
            [f"host:{host}", "host:org", *(f"path:{word}" for word in words)]
        )
        rows.append((tokens, f"https://{host}.org/{'-'.join(words)}/{i}", unwanted))
    return rows


def paths_to_urls(paths: list[tuple[list[str], bool]]) -> list[tuple[str, bool]]:
    """Convert labelled lists of path segments to distinct labelled URLs on spam.org."""
    return [
        (f"http://spam.org/{'/'.join(words)}/{i}", unwanted)
        for i, (words, unwanted) in enumerate(paths)
    ]


def assert_matches_brute_force(spark, rows, config: MiningConfig) -> list[tuple]:
    """Check rules mined from spam.org URLs against brute-force itemset counts; return the rules."""
    match_counts, support = Counter(), Counter()
    for (url, unwanted), n_copies in Counter(rows).items():
        path_tokens = {
            f"path:{word}" for word in url.split("/")[3:] if not word.isdigit()
        }
        for itemset in subsets(
            sorted({"host:spam", "host:org", *path_tokens}), config.max_length
        ):
            match_counts[itemset] += n_copies
            support[itemset] += n_copies * unwanted
    min_count = max(
        config.min_count, config.min_support * sum(unwanted for _, unwanted in rows)
    )
    candidates = {
        s
        for s, n in support.items()
        if n >= min_count and n / match_counts[s] >= config.min_confidence
    }
    minimal_itemsets = sorted(
        s for s in candidates if candidates.isdisjoint(subsets(s, len(s) - 1))
    )
    rules_df = mine_rules(table(spark, rows, LABELLED_SCHEMA), config)
    actual = sorted(collect_sorted_rows(rules_df, "tokens", "support", "confidence"))
    assert actual == [
        (list(s), support[s], support[s] / match_counts[s]) for s in minimal_itemsets
    ]
    return actual


def subsets(tokens, max_size: int):
    return (s for size in range(1, max_size + 1) for s in combinations(tokens, size))


@pytest.fixture(scope="module")
def mined(spark):
    rows = [row[1:] for row in generate_labelled_urls(1, 1500)] + [
        (None, True),
        ("http://a.org", None),
    ]
    return mine_rules(table(spark, rows, LABELLED_SCHEMA))


def test_mined_rules_match_brute_force(mined):
    match_counts, support = Counter(), Counter()
    for tokens, _, unwanted in generate_labelled_urls(1, 1500):
        for itemset in (s for size in (1, 2, 3) for s in combinations(tokens, size)):
            match_counts[itemset] += 1
            support[itemset] += unwanted
    candidates = [
        s
        for s in match_counts
        if support[s] >= 10 and support[s] / match_counts[s] >= 0.8
    ]
    minimal_itemsets = sorted(
        s for s in candidates if not any(set(other) < set(s) for other in candidates)
    )
    assert minimal_itemsets == [("host:casino",), ("path:free", "path:pills")]
    assert collect_sorted_rows(mined, "tokens", "support", "confidence") == [
        (list(s), support[s], support[s] / match_counts[s]) for s in minimal_itemsets
    ]


def test_classifies_held_out_urls_accurately(spark, mined):
    classified_df = classify_urls(
        table(
            spark, [row[1:] for row in generate_labelled_urls(2, 500)], LABELLED_SCHEMA
        ),
        mined,
    )
    assert classified_df.filter("unwanted = (verdict = 'block')").count() >= 475


def test_longest_listed_rule_takes_precedence_over_mined_rules(spark, mined):
    cases = {
        None: ("", "", None, "allow"),
        "casino.org/x": ("", "", None, "allow"),
        "http://casino.com": ("casino.com", "", None, "block"),
        "http://casino.com/?a#b": ("casino.com", "/", "com/", "allow"),
        "http://A.Example.COM/en/X\n": (
            "a.example.com",
            "/en/X\n",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://net/fr/a://b": ("net", "/fr/a://b", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "http://a.net?/es/": ("a.net", "", None, "allow"),
    }
    pages_df = table(
        spark, [(url, 0) for url in 2 * list(cases)], "url string, verdict int"
    )
    classified_df = classify_urls(pages_df, mined, LISTED_RULES).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert Counter(map(tuple, classified_df.collect())) == {
        (url, *expected): 2 for url, expected in cases.items()
    }


def test_mining_handles_heavily_duplicated_url_with_many_tokens(spark):
    long_url = "http://spam.org/" + "/".join(f"word{i}" for i in range(200))
    rules = assert_matches_brute_force(
        spark, 2500 * [(long_url, True)], MiningConfig(basket_tokens=8)
    )
    assert [(len(tokens), support) for tokens, support, _ in rules] == 202 * [(1, 2500)]


@pytest.mark.parametrize("weak", [["free", "pills"], ["buy", "free", "pills"]])
def test_low_confidence_tokens_in_long_url_combine_into_rule(spark, weak):
    filler = [f"word{i}" for i in range(20)]
    paths = 20 * [(filler + weak, True)] + 60 * [(filler, True)]
    paths += 20 * [
        ([*filler, *subset], False) for subset in combinations(weak, len(weak) - 1)
    ]
    rules = assert_matches_brute_force(spark, paths_to_urls(paths), MiningConfig())
    assert rules == [([f"path:{word}" for word in weak], 20, 1.0)]


def test_rule_support_includes_short_and_long_urls(spark, as_if_huge):
    filler = [f"word{i}" for i in range(20)]
    paths = 9 * [(["free", "pills"], True)] + [([*filler, "free", "pills"], True)]
    paths += 20 * [
        (filler, True),
        (filler, False),
        (["free"], False),
        (["pills"], False),
    ]
    rules = assert_matches_brute_force(spark, paths_to_urls(paths), MiningConfig())
    assert rules == [(["path:free", "path:pills"], 10, 1.0)]


@pytest.mark.parametrize("basket_tokens", [1, 6, 20])
def test_rules_are_independent_of_basket_size_threshold(spark, basket_tokens):
    rng = random.Random(3)
    words = [f"word{i}" for i in range(16)]
    baskets = [rng.sample(words, rng.randint(1, 12)) for _ in range(200)]
    paths = [
        (basket, {"word0", "word1"} <= set(basket) or rng.random() < 0.5)
        for basket in baskets
    ]
    config = MiningConfig(max_length=4, basket_tokens=basket_tokens)
    rules = assert_matches_brute_force(spark, paths_to_urls(paths), config)
    assert {len(tokens) for tokens, _, _ in rules} >= {2, 3, 4}


def test_empty_input_produces_no_rules(spark):
    empty_df = table(spark, [], LABELLED_SCHEMA)
    assert (
        classify_urls(empty_df, rules_df := mine_rules(empty_df)).count()
        == rules_df.count()
        == 0
    )
