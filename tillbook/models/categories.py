"""Predict a product's category from the words in its name.

Each word votes for the most frequent category among the names containing it, weighted by the
word's purity and support. A name's own label is excluded from the counts before voting, so every
prediction is a leave-one-out prediction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import fingerprint_struct, normalize_text
from tillbook.operators import cleaning
from tillbook.operators.skew import join_salted, top_per_group
from tillbook.policy import MISSING_CATEGORY, RULES, Rule
from tillbook.sources.scratch import materialize

# Smoothing pseudocount added to the purity denominator to down-weight rare words.
_UNCERTAINTY = 2

# Exponent applied to purity, so one discriminative word outweighs several ambiguous ones.
_SHARPNESS = 4


def product_names(raw_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each distinct normalized product name with its `known_category`.

    `missing_lines` counts the name's lines that are quarantined for a missing category.
    """
    return (
        cleaning.validate_and_select(raw_df, ["product_name", "category"], rules)
        .groupBy(
            normalize_text("product_name").alias("name_key"),
            F.expr("if(reject_reason IS NULL, category, NULL) AS label"),
        )
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("reject_reason") == MISSING_CATEGORY).alias(
                "missing_lines"
            ),
        )
        .groupBy("name_key")
        .agg(
            F.expr(
                "min_by(label, struct(label IS NULL, -lines, label)) AS known_category"
            ),
            F.sum("missing_lines").alias("missing_lines"),
        )
        .filter("name_key IS NOT NULL")
    )


def predict_categories(names_df: DataFrame) -> DataFrame:
    """Add `predicted_category` and `confidence`, that category's share of the total vote weight."""
    # Key exploded rows by ID to avoid copying a very long name once per word.
    names_df = materialize(
        names_df.withColumn("name_id", fingerprint_struct(["name_key"]))
    )
    # Add an empty token to every name as a prior: it votes for the most frequent category overall.
    tokens = F.array_union(F.split("name_key", r"[^\p{L}\p{M}\p{N}]+"), F.lit([""]))
    words_df = names_df.select(
        "name_id", "known_category", F.explode(tokens).alias("word")
    )
    predictions_df = (
        _with_votes(
            join_salted(words_df, _word_category_counts(words_df), ["word"], "left")
        )
        .groupBy("name_id", "vote")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("name_id")
        .agg(
            F.expr("min_by(vote, struct(-weight, vote)) AS predicted_category"),
            F.expr("try_divide(max(weight), sum(weight)) AS confidence"),
        )
    )
    return names_df.join(predictions_df, "name_id").drop("name_id")


def held_out_accuracy(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the number of labelled names and their leave-one-out accuracy."""
    return predictions_df.filter("known_category IS NOT NULL").selectExpr(
        "count(*) AS labelled_names",
        "avg(int(predicted_category <=> known_category)) AS accuracy",
    )


def _word_category_counts(words_df: DataFrame) -> DataFrame:
    """Count `labelled` names per word, overall and in its top two categories (`leader`, `second`)."""
    counts_df = (
        words_df.filter("known_category IS NOT NULL")
        .groupBy("word", F.col("known_category").alias("category"))
        .agg(F.count("*").alias("names"))
    )
    top_two_df = (
        top_per_group(counts_df, ["word"], [F.desc("names"), "category"], 2, "place")
        .groupBy("word")
        .agg(
            F.expr("max(if(place = 1, struct(names, category), NULL)) AS leader"),
            F.expr("max(if(place = 2, struct(names, category), NULL)) AS second"),
        )
    )
    return top_two_df.join(
        counts_df.groupBy("word").agg(F.sum("names").alias("labelled")), "word"
    )


def _with_votes(words_df: DataFrame) -> DataFrame:
    """Add each word's `vote` and `weight`, excluding the current name's label from the counts."""

    def exclude_own_label(candidate_col: str) -> Column:
        category = F.col(f"{candidate_col}.category")
        name_count = F.col(f"{candidate_col}.names") - category.eqNullSafe(
            F.col("known_category")
        ).cast("int")
        return F.when(
            name_count > 0, F.struct((-name_count).alias("minus_names"), category)
        )

    # After excluding one label, a word's best category is still one of its original top two.
    best_candidate = F.least(exclude_own_label("leader"), exclude_own_label("second"))
    other_name_count = F.col("labelled") - F.isnotnull("known_category").cast("int")
    purity = -best_candidate["minus_names"] / (other_name_count + _UNCERTAINTY)
    # Integer sums are order-independent, which keeps near-ties deterministic.
    weight = F.coalesce(F.ceil(1e9 * purity**_SHARPNESS), F.lit(0))
    return words_df.withColumns({"vote": best_candidate["category"], "weight": weight})
