"""Filter URLs using allow/block list rules and association rules mined from labelled URLs.

FP-growth finds the token itemsets that are frequent among unwanted URLs; itemsets from long URLs
are counted level-wise, as in Apriori. Itemsets that meet the support and confidence thresholds
become rules. An inverted index ensures that a URL is only checked against rules indexed under one
of its tokens. Implemented entirely with DataFrame operations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm import frames
from tillbook.operators.frames import union_by_name
from tillbook.operators.skew import join_lookup
from tillbook.session import get_shuffle_partitions

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = r"[\p{L}\p{N}]+"


class ListedRule(NamedTuple):
    """An `allow` or `block` rule for a host and its subdomains, with `path` as a path prefix."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for association rule mining.

    A rule has at most `max_length` tokens. It must match at least a `min_support` fraction of the
    unwanted URLs and at least `min_count` of them. At least `min_confidence` of the labelled URLs
    it matches must be unwanted. FP-growth enumerates every subset of a frequent basket, so baskets
    with more than `basket_tokens` tokens are counted level-wise instead. That threshold affects
    only performance, not the resulting rules.
    """

    min_support: float = 0.005
    min_count: int = 10
    min_confidence: float = 0.8
    max_length: int = 3
    basket_tokens: int = 12


DEFAULT_MINING_CONFIG = MiningConfig()


def url_host(url_col: str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if none."""
    return frames.lower_ascii(_url_part(url_col, 1))


def url_path(url_col: str) -> Column:
    """Extract the path, from the end of the host to `?` or `#`; empty if there is no `://`."""
    return _url_part(url_col, 2)


def url_tokens(url_col: str) -> Column:
    """Extract a URL's distinct lowercase tokens, excluding purely numeric ones.

    Each token is prefixed with `host:`, `path:` or `query:`.
    """

    def tokenize_part(group_index: int, prefix: str) -> Column:
        words = F.regexp_extract_all(
            frames.lower_ascii(_url_part(url_col, group_index)),
            F.lit(_TOKEN_PATTERN),
            0,
        )
        non_numeric_words = F.filter(words, lambda word: word.rlike(r"\p{L}"))
        return F.transform(
            non_numeric_words, lambda word: F.concat(F.lit(f"{prefix}:"), word)
        )

    return F.array_distinct(
        F.concat(
            tokenize_part(1, "host"),
            tokenize_part(2, "path"),
            tokenize_part(3, "query"),
        )
    )


def mine_rules(
    labelled_df: DataFrame, config: MiningConfig = DEFAULT_MINING_CONFIG
) -> DataFrame:
    """Mine rules that identify unwanted URLs from rows with a `url` and a boolean `unwanted` label.

    Each rule has sorted `tokens`, `support` (a count of unwanted rows), `confidence` and
    `index_token` (its rarest token). Redundant rules that are supersets of another are dropped.
    Rows with a null URL or label are ignored, and duplicates are counted individually. The result
    is empty if there are too few labels.
    """
    urls_df = frames.store(
        labelled_df.filter("url IS NOT NULL AND unwanted IS NOT NULL")
        .groupBy("url")
        .agg(F.count("*").alias("n_all"), F.count_if("unwanted").alias("n_unwanted"))
        .withColumn("url_tokens", url_tokens("url"))
    )
    n_unwanted = urls_df.agg(F.sum("n_unwanted")).first()[0] or 0
    min_count = max(
        config.min_count, math.ceil(config.min_support * n_unwanted - 1e-6), 1
    )
    tokens_df = frames.store(
        _compute_support_and_confidence(
            urls_df.withColumn("token", F.explode("url_tokens")), "token"
        ).filter(F.col("support") >= min_count)
    )
    is_confident = F.col("confidence") >= config.min_confidence
    # A high-confidence token is already a rule, so any larger itemset containing it is redundant.
    baskets_df = _build_baskets(urls_df, tokens_df.filter(~is_confident))
    rules = union_by_name(
        tokens_df.filter(is_confident).withColumn("tokens", F.array("token")),
        _mine_short_basket_rules(baskets_df, tokens_df, min_count, config),
        *_mine_long_basket_rules(baskets_df, tokens_df, min_count, config),
    ).filter(F.size("tokens") <= config.max_length)
    indexed_df = _with_index_token(
        rules.select("tokens", "support", "confidence"), tokens_df
    )
    return frames.store(
        indexed_df.select("tokens", "index_token", "support", "confidence")
    )


def classify_urls(
    pages_df: DataFrame,
    mined_rules_df: DataFrame,
    listed_rules: Sequence[ListedRule] = (),
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, and a `verdict` of `allow` or `block`.

    The longest matching listed rule takes precedence, with ties broken by list order; `rule` holds
    its host and path. Otherwise the URL is blocked if any rule from `mine_rules` matches. The
    highest-confidence match is returned as `mined_rule`, with its `confidence`.

    A URL that is null or has no `://` gets an empty host and path and matches no mined rule. All
    rows are returned, including duplicates. Input columns are preserved unless an output column has
    the same name. Long URLs are not truncated, and empty input produces empty output.
    """
    stashed_df = frames.stash_columns(pages_df, "url")
    rule = F.struct(
        "confidence", "support", F.array_join("tokens", " ").alias("mined_rule")
    )
    blocked_df = frames.store(
        _join_matching_rules(
            stashed_df.select("url", url_tokens("url").alias("url_tokens")),
            mined_rules_df,
        )
        .groupBy("url")
        .agg(F.max(rule).alias("best"))
        .select("url", "best.mined_rule", "best.confidence")
    )
    mined_verdict = F.when(F.col("mined_rule").isNull(), "allow").otherwise("block")
    classified_df = (
        join_lookup(stashed_df, blocked_df, ["url"], "left")
        .withColumns({"host": url_host("url"), "path": url_path("url")})
        .withColumn("listed", _match_longest_listed_rule(listed_rules))
        .withColumn("rule", F.concat("listed.host", "listed.path"))
        .withColumn("verdict", F.coalesce("listed.verdict", mined_verdict))
    )
    output_cols = "host", "path", "rule", "verdict", "mined_rule", "confidence"
    return frames.restore_columns(classified_df, pages_df, *output_cols)


def _url_part(url_col: str, group_index: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url_col, F.lit("")), _URL_PARTS_PATTERN, group_index
    )


def _match_longest_listed_rule(listed_rules: Sequence[ListedRule]) -> Column:
    def matches_url(rule: Column) -> Column:
        in_domain = F.concat(F.lit("."), "host").endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return in_domain & F.col("path").startswith(rule["path"])

    rules = frames.nested_literal(
        [
            rule._asdict()
            for rule in sorted(
                listed_rules, key=lambda rule: -len(rule.host + rule.path)
            )
        ],
        "array<struct<verdict: string, host: string, path: string>>",
    )
    return F.get(F.filter(rules, matches_url), 0)


def _compute_support_and_confidence(urls_df: DataFrame, *keys: str) -> DataFrame:
    return (
        urls_df.groupBy(*keys)
        .agg(F.sum("n_unwanted").alias("support"), F.sum("n_all").alias("n_all"))
        .withColumn("confidence", F.col("support") / F.col("n_all"))
    )


def _build_baskets(urls_df: DataFrame, tokens_df: DataFrame) -> DataFrame:
    """Reduce each URL to a sorted basket of its tokens that appear in `tokens_df`.

    Baskets with fewer than two tokens are dropped, and the counts of identical baskets are summed.
    """
    items_df = urls_df.select(
        "url", "n_all", "n_unwanted", F.explode("url_tokens").alias("token")
    )
    return frames.store(
        join_lookup(items_df, tokens_df.select("token"), ["token"])
        .groupBy("url", "n_all", "n_unwanted")
        .agg(F.sort_array(F.collect_list("token")).alias("url_tokens"))
        .filter(F.size("url_tokens") > 1)
        .groupBy("url_tokens")
        .agg(F.sum("n_all").alias("n_all"), F.sum("n_unwanted").alias("n_unwanted"))
    )


def _mine_short_basket_rules(
    baskets_df: DataFrame, tokens_df: DataFrame, min_count: int, config: MiningConfig
) -> DataFrame:
    """Mine rules that are frequent in the short baskets alone, scoring them on all baskets."""
    short_baskets_df = baskets_df.filter("n_unwanted > 0").filter(
        F.size("url_tokens") <= config.basket_tokens
    )
    candidates_df = frames.store(
        _with_index_token(
            _mine_frequent_itemsets(short_baskets_df, min_count, config), tokens_df
        )
    )
    confident_df = frames.store(
        _compute_support_and_confidence(
            _join_matching_rules(_repartition_baskets(baskets_df), candidates_df),
            "tokens",
            "index_token",
        )
        .filter(F.col("confidence") >= config.min_confidence)
        .drop("n_all")
    )
    supersets_df = _join_matching_rules(
        confident_df.select(F.col("tokens").alias("url_tokens")), confident_df
    )
    redundant_df = supersets_df.filter("tokens != url_tokens").selectExpr(
        "url_tokens AS tokens"
    )
    return confident_df.join(redundant_df, "tokens", "left_anti")


def _mine_long_basket_rules(
    baskets_df: DataFrame, tokens_df: DataFrame, min_count: int, config: MiningConfig
) -> Iterator[DataFrame]:
    """Yield rules over long-basket tokens for each length from 2 up, scoring them on all baskets.

    Each level extends the seed itemsets: those that are frequent but below `min_confidence`.
    """
    long_baskets_df = baskets_df.filter("n_unwanted > 0").filter(
        F.size("url_tokens") > config.basket_tokens
    )
    if long_baskets_df.isEmpty():
        return
    long_basket_tokens_df = long_baskets_df.select(
        F.explode("url_tokens").alias("token")
    ).distinct()
    seeds_df = frames.store(
        tokens_df.join(long_basket_tokens_df, "token").withColumn(
            "tokens", F.array("token")
        )
    )
    candidates_df = (
        _repartition_baskets(baskets_df)
        .select("*", F.posexplode("url_tokens").alias("place", "token"))
        .select(*baskets_df.columns, "place", F.array("token").alias("tokens"))
    )
    for _ in range(1, config.max_length):
        candidates_df = _extend_itemsets(
            join_lookup(candidates_df, seeds_df.select("tokens"), ["tokens"])
        )
        frequent_df = frames.store(
            _compute_support_and_confidence(candidates_df, "tokens").filter(
                F.col("support") >= min_count
            )
        )
        itemsets_df = frames.store(_prune_itemsets(frequent_df, seeds_df))
        yield itemsets_df.filter(F.col("confidence") >= config.min_confidence)
        seeds_df = itemsets_df.filter(F.col("confidence") < config.min_confidence)
        if seeds_df.isEmpty():
            return


def _repartition_baskets(baskets_df: DataFrame) -> DataFrame:
    """Repartition baskets across all tasks, since even a small file expands into many itemsets."""
    return baskets_df.repartition(
        get_shuffle_partitions(baskets_df.sparkSession), "url_tokens"
    )


def _extend_itemsets(itemsets_df: DataFrame) -> DataFrame:
    """Extend each row's `tokens`, which end at basket index `place`, with each later token."""
    next_tokens_expr = (
        "posexplode(slice(url_tokens, place + 2, size(url_tokens))) AS (skipped, token)"
    )
    return (
        itemsets_df.selectExpr("*", next_tokens_expr)
        .withColumn("tokens", F.concat("tokens", F.array("token")))
        .withColumn("place", F.expr("place + skipped + 1"))
        .drop("skipped", "token")
    )


def _prune_itemsets(itemsets_df: DataFrame, seeds_df: DataFrame) -> DataFrame:
    """Keep the k-itemsets whose (k-1)-subsets are all seeds that match strictly more rows.

    Other itemsets cannot be part of a rule: they contain a shorter rule or a redundant token.
    """
    subsets_df = itemsets_df.withColumn(
        "part",
        F.expr("explode(transform(tokens, token -> array_remove(tokens, token)))"),
    )
    return (
        join_lookup(
            subsets_df,
            seeds_df.selectExpr("tokens AS part", "n_all AS n_part"),
            ["part"],
        )
        .filter("n_all < n_part")
        .groupBy(*itemsets_df.columns)
        .count()
        .filter("count = size(tokens)")
        .drop("count")
    )


def _mine_frequent_itemsets(
    baskets_df: DataFrame, min_count: int, config: MiningConfig
) -> DataFrame:
    """Run FP-growth to find multi-token itemsets present in at least `min_count` unwanted rows."""
    # FP-growth does not support weights, so replicate each basket, up to 1000 copies per row.
    replicated_df = frames.store(
        baskets_df.withColumn(
            "done", F.expr("explode(sequence(0, n_unwanted - 1, 1000))")
        )
        .withColumnRenamed("url_tokens", "items")
        .repartition("items", "done")
        .selectExpr(
            "explode(array_repeat(items, int(least(n_unwanted - done, 1000)))) AS items"
        )
    )
    n_baskets = replicated_df.count()
    if n_baskets < min_count:
        return replicated_df.limit(0).toDF("tokens")
    model = FPGrowth(
        minSupport=(min_count - 1e-6) / n_baskets,
        numPartitions=get_shuffle_partitions(baskets_df.sparkSession),
    ).fit(replicated_df)
    itemsets_df = model.freqItemsets.filter(
        F.size("items").between(2, config.max_length)
    )
    return itemsets_df.select(F.sort_array("items").alias("tokens"))


def _with_index_token(itemsets_df: DataFrame, tokens_df: DataFrame) -> DataFrame:
    """Deduplicate rows and add the rarest of each row's `tokens` as `index_token`."""
    exploded_df = frames.store(itemsets_df.withColumn("token", F.explode("tokens")))
    return (
        join_lookup(exploded_df, tokens_df.select("token", "n_all"), ["token"])
        .groupBy(*itemsets_df.columns)
        .agg(F.min_by("token", F.struct("n_all", "token")).alias("index_token"))
    )


def _join_matching_rules(urls_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose tokens are a subset of its `url_tokens`."""
    postings_df = rules.groupBy(F.col("index_token").alias("token")).agg(
        F.collect_list(F.struct(*rules.columns)).alias("posting")
    )
    # Size estimate: each token is stored at most twice (in the rule and as the key), plus overhead.
    rule_bytes = 100 + 3 * F.octet_length(F.array_join("tokens", " " * 16))
    lookup_bytes = rules.agg(F.sum(rule_bytes)).first()[0] or 0
    probe_df = urls_df.withColumn("token", F.explode("url_tokens"))
    matching_rules_expr = (
        "filter(posting, rule -> size(array_except(rule.tokens, url_tokens)) = 0)"
    )
    joined_df = join_lookup(probe_df, postings_df, ["token"], lookup_bytes=lookup_bytes)
    return joined_df.select(*urls_df.columns, F.inline(F.expr(matching_rules_expr)))
