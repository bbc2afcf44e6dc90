"""Proposed fixes for quarantined lines, with evidence for manual review. No lines are released."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import normalize_text, is_present
from tillbook.operators import cleaning
from tillbook.operators.skew import join_salted
from tillbook.policy import MISSING_CATEGORY, MISSING_CUSTOMER, RULES, Rule
from tillbook.sources.scratch import materialize


def propose_categories(
    raw_lines: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """For each line missing a category, propose the most frequent one in its SKU's clean lines."""
    category_stats = (
        cleaning.clean_columns(
            raw_lines.filter(is_present("sku")), ["sku", "category"], rules
        )
        .groupBy("sku", "category")
        .agg(F.count("*").alias("lines"))
        .groupBy("sku")
        .agg(
            F.expr("min_by(category, struct(-lines, category)) AS proposed_category"),
            F.sum("lines").alias("evidence_lines"),
            F.max("lines").alias("agreeing_lines"),
        )
    )
    other_rules = [rule for rule in rules if rule.reason != MISSING_CATEGORY]
    quarantined = materialize(
        cleaning.lines_rejected_for(raw_lines, MISSING_CATEGORY, rules).select(
            "order_id", "sku", cleaning.passes(other_rules).alias("otherwise_fine")
        )
    )
    return join_salted(quarantined, category_stats, ["sku"], "left").selectExpr(
        "order_id",
        "sku",
        "proposed_category",
        "coalesce(evidence_lines, 0) AS evidence_lines",
        "coalesce(agreeing_lines, 0) AS agreeing_lines",
        "proposed_category IS NOT NULL AND otherwise_fine AS would_pass",
    )


def propose_customers(raw_lines: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """For each line missing a customer, propose a unique match by order ID, or else by email."""
    valid_lines = cleaning.passing_lines(raw_lines, rules).withColumn(
        "address", normalize_text("customer_email")
    )

    def find_candidates(key: str, prefix: str) -> DataFrame:
        return (
            valid_lines.filter(is_present(key))
            .groupBy(key)
            .agg(
                F.count_distinct("customer_id").alias(f"{prefix}_candidates"),
                F.min("customer_id").alias(f"{prefix}_customer"),
            )
        )

    quarantined = materialize(
        cleaning.lines_rejected_for(raw_lines, MISSING_CUSTOMER, rules).select(
            "order_id",
            "sku",
            "customer_email",
            normalize_text("customer_email").alias("address"),
        )
    )
    by_order = find_candidates("order_id", "order")
    by_email = find_candidates("address", "email")
    joined = join_salted(quarantined, by_order, ["order_id"], "left")
    return join_salted(
        joined, by_email, ["address"], "left", probe=quarantined
    ).selectExpr(
        "order_id",
        "sku",
        "customer_email",
        "coalesce(order_candidates, 0) AS order_candidates",
        "coalesce(email_candidates, 0) AS email_candidates",
        """CASE WHEN order_candidates = 1 THEN order_customer
                WHEN email_candidates = 1 THEN email_customer END AS proposed_customer_id""",
        """CASE WHEN order_candidates = 1 THEN 'order'
                WHEN email_candidates = 1 THEN 'email' END AS evidence""",
    )
