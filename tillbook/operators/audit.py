"""Data quality audits of cleaning: rejections per rule, undetected issues and reconciliation."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import to_cents, cents_to_amount, sum_money
from tillbook.functions.parsing import parse_timestamp
from tillbook.functions.text import (
    FINGERPRINT_COLUMNS,
    fingerprint,
    fingerprint_struct,
    is_present,
    row_hash,
)
from tillbook.functions.times import start_of_minute
from tillbook.operators import cleaning
from tillbook.operators.frames import count_copies
from tillbook.operators.medians import exact_medians
from tillbook.operators.rates import build_quote_calendar
from tillbook.operators.skew import join_salted, top_per_group
from tillbook.policy import COMPLETED, REFUNDED, RULES, DEFAULT_POLICY, Policy, Rule
from tillbook.schemas import ORDER_COLUMNS
from tillbook.sources.scratch import materialize

# Oversampling factor: roughly this many rows are sorted per sampled row. Affects only performance.
PLACES_PER_DRAW = 4


def step_counts(raw: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Count the rows quarantined by each cleaning step and the rows remaining after it."""
    return (
        cleaning.validate_and_select(raw, [], rules)
        .agg(
            F.expr("coalesce(sum(copies), 0) AS raw_rows"),
            _rows_per_reason(rules).alias("taken"),
        )
        .select(
            "*",
            F.posexplode(F.lit(["start", *cleaning.reasons(rules)])).alias(
                "step_no", "step_name"
            ),
        )
        .withColumn(
            "so_far", F.expr("aggregate(slice(taken, 1, step_no), 0L, (a, b) -> a + b)")
        )
        .selectExpr(
            "step_no",
            "step_name",
            "coalesce(get(taken, step_no - 1), 0) AS quarantined",
            "raw_rows - so_far AS remaining",
            "so_far AS quarantined_so_far",
        )
    )


def rule_overlap(raw: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Count rows per combination of failed rules, evaluating each rule independently."""
    flags = {re.sub(r"\W+", "_", rule.reason): rule for rule in rules}
    first_reason = F.coalesce(
        *(F.when(F.col(flag), rule.reason) for flag, rule in flags.items())
    )
    violations = (
        rule.broken().eqNullSafe(True).alias(flag) for flag, rule in flags.items()
    )
    return (
        count_copies(raw.selectExpr(*ORDER_COLUMNS), *violations)
        .groupBy(*flags)
        .agg(F.count("*").alias("distinct_rows"), F.sum("copies").alias("raw_rows"))
        .withColumn("first_reason", first_reason)
    )


def cast_failures(raw: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the raw values on clean lines that cast to null, with affected line counts."""
    casts = cleaning.cast_expressions()
    stack_args = [
        arg
        for name, value in casts.items()
        for arg in (F.lit(name), F.when(F.isnull(value), F.col(name)))
    ]
    failures = F.stack(F.lit(len(casts)), *stack_args).alias("column_name", "raw_text")
    # Duplicates fail the same casts, so only the few failing rows need deduplicating.
    return (
        raw.filter(cleaning.passes(rules))
        .select(*ORDER_COLUMNS, failures)
        .filter("raw_text IS NOT NULL")
        .distinct()
        .groupBy("column_name", "raw_text")
        .agg(
            F.count("*").alias("line_count"),
            F.expr(f"count_if(status = '{COMPLETED}') AS completed_lines"),
        )
    )


def daily_reject_rates(raw: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the reject rate and most common reject reason per order date and channel."""
    order_date = parse_timestamp("order_ts").cast("date").alias("order_date")
    return (
        cleaning.validate_and_select(raw, [order_date, "channel"], rules)
        .groupBy("order_date", "channel")
        .agg(F.sum("copies").alias("raw_rows"), _rows_per_reason(rules).alias("taken"))
        .withColumn("rejected_rows", F.expr("aggregate(taken, 0L, (a, b) -> a + b)"))
        .withColumn("reasons", F.lit(cleaning.reasons(rules)))
        .selectExpr(
            "order_date",
            "channel",
            "raw_rows",
            "rejected_rows",
            "rejected_rows / raw_rows AS reject_share",
            """if(rejected_rows > 0,
                  element_at(reasons, int(array_position(taken, array_max(taken)))),
                  NULL) AS top_reason""",
        )
    )


def duplicates_after_typing(raw: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return groups of clean lines that are duplicates after casting, with the overcounted amount.

    Timestamps are truncated to the minute because one source format has no seconds. Only the output
    columns and two fingerprints are shuffled: one of the raw values and one of the typed values.
    """
    fingerprinted = raw.withColumn("spelling", fingerprint_struct(ORDER_COLUMNS))
    lines = cleaning.passing_lines(fingerprinted, rules)
    output_cols = (
        "order_id",
        "sku",
        "customer_id",
        "status",
        "currency",
        "line_total",
        "order_ts",
    )
    return (
        lines.withColumn("order_ts", start_of_minute("order_ts"))
        .withColumns(fingerprint(ORDER_COLUMNS))
        .groupBy(*FINGERPRINT_COLUMNS, *output_cols)
        .agg(F.count_distinct("spelling").alias("copies"))
        .filter("copies > 1")
        .drop(*FINGERPRINT_COLUMNS)
        .withColumnRenamed("order_ts", "order_minute")
        .withColumn(
            "surplus_total",
            cents_to_amount(to_cents("line_total") * F.expr("copies - 1")),
        )
    )


def price_outliers(
    clean: DataFrame, factor: float = 8, min_lines: int = 5
) -> DataFrame:
    """Return lines priced more than `factor` times above or below their product's median price."""
    product_key = ["sku", "currency"]
    lines = materialize(
        clean.filter(is_present(*product_key))
        .select("order_id", *product_key, "unit_price")
        .filter("unit_price > 0")
    )
    median_prices = (
        exact_medians(lines, product_key, "unit_price")
        .filter(f"size >= {min_lines}")
        .withColumnsRenamed({"median": "median_price", "size": "group_lines"})
    )
    return (
        join_salted(lines, median_prices, product_key)
        .filter(
            f"unit_price > median_price * {factor} OR unit_price < median_price / {factor}"
        )
        .select(*lines.columns, "median_price", "group_lines")
    )


def reconcile_money(
    raw: DataFrame, quotes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return line counts and amounts per currency and disposition, covering every raw row."""
    lines = cleaning.cast_lines(
        cleaning.validate_and_select(raw, cleaning.PRICING_COLUMNS, policy.rules)
    )
    priced = build_quote_calendar(quotes, policy.currencies).with_rate(lines)
    has_revenue_status = F.col("status").isin(*policy.statuses)
    disposition = (
        F.when(F.isnotnull("reject_reason"), F.col("reject_reason"))
        .when(has_revenue_status & F.isnull("rate_to_eur"), "no rate")
        .when(has_revenue_status & F.isnull("line_total"), "no amount")
        .when(has_revenue_status, "counted")
        .when(F.col("status") == REFUNDED, "refunded")
        .otherwise("other status")
    )
    return (
        cleaning.validation_counts(priced)
        .groupBy("currency", disposition.alias("disposition"))
        .agg(
            F.sum("rows").alias("line_count"),
            sum_money(to_cents("line_total") * F.col("rows")).alias("amount"),
        )
    )


def review_sample(
    raw: DataFrame, per_reason: int = 100, seed: int = 0, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return a uniform sample of quarantined rows per reject reason, independent of row order.

    Rows are ranked by a hash of their content and copy number, so duplicates are sampled
    independently.
    """
    rejected = materialize(
        cleaning.validate_lines(raw, rules).filter(
            "copies > 1 OR reject_reason IS NOT NULL"
        )
    )
    counts = cleaning.validated_reason_breakdown(rejected).withColumnRenamed(
        "how_many", "reason_rows"
    )
    row_key = [*ORDER_COLUMNS, "copy_number"]
    hashed = cleaning.rejected_copies(rejected).withColumn(
        "lot", row_hash(row_key, seed)
    )
    candidates = _prefilter_sample_candidates(hashed, materialize(counts), per_reason)
    sampled = top_per_group(
        candidates, ["reject_reason"], ["lot", *row_key], per_reason, "draw"
    )
    return sampled.select(*ORDER_COLUMNS, "reject_reason", "reason_rows")


def _prefilter_sample_candidates(
    hashed: DataFrame, counts: DataFrame, min_rows: int
) -> DataFrame:
    """Keep at least the `min_rows` lowest-hash rows per reject reason and add `reason_rows`.

    The `lot` hash is uniformly distributed, so it estimates a row's rank without a sort. The rank
    cutoff is raised until every reason has `min_rows` candidates, or all its rows if it has fewer.
    """
    # Safe to collect: `counts` has one row per rule.
    required = {reason: min(rows, min_rows) for reason, rows in counts.collect()}
    with_counts = hashed.join(F.broadcast(counts), "reject_reason")
    estimated_rank = F.expr("(lot / pow(2, 64) + 0.5) * reason_rows")
    rank_cutoff = PLACES_PER_DRAW * min_rows
    while True:
        candidates = materialize(with_counts.filter(estimated_rank <= rank_cutoff))
        candidate_counts = dict(candidates.groupBy("reject_reason").count().collect())
        if all(
            candidate_counts.get(reason, 0) >= rows for reason, rows in required.items()
        ):
            return candidates
        rank_cutoff *= 4


def _rows_per_reason(rules: Sequence[Rule]) -> Column:
    """Aggregate validated lines into an array of reject counts per reason, in precedence order."""
    return F.array(
        F.expr("coalesce(sum(copies - 1), 0)"),
        *(F.count_if(F.col("reject_reason") == rule.reason) for rule in rules),
    )
