"""Customer spend aggregations. Only completed lines count as spend; refunds are ignored.

Unless stated otherwise, operators take priced lines (see `tillbook.operators.rates`). Lines with
an unparseable customer id are grouped under a single null id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import to_cents, to_euro_cents, cents_to_amount, sum_money
from tillbook.functions.text import is_present
from tillbook.functions.times import start_of_month
from tillbook.operators.cleaning import (
    PRICING_COLUMNS,
    validate_and_select,
    cast_lines,
    with_status,
)
from tillbook.operators.ordered import running_sum, scan_in_order
from tillbook.operators.rates import QuoteCalendar, build_quote_calendar, join_rates
from tillbook.operators.skew import join_salted
from tillbook.policy import COMPLETED, REFUNDED, DEFAULT_POLICY, Policy
from tillbook.sources.scratch import materialize


def customer_spend(
    priced: DataFrame, statuses: Sequence[str] = (COMPLETED,)
) -> DataFrame:
    """Return each customer's `total_spend_eur`, or null if none of their lines has an amount."""
    return (
        with_status(priced, statuses)
        .groupBy("customer_id")
        .agg(sum_money(to_euro_cents()).alias("total_spend_eur"))
    )


def sort_by_spend_desc(spend: DataFrame) -> DataFrame:
    """Sort by total spend descending, breaking ties by customer id."""
    return spend.orderBy(F.desc("total_spend_eur"), "customer_id")


def spend_summary(spend: DataFrame) -> DataFrame:
    """Return one row with the customer count and the sum of their already rounded totals."""
    return spend.agg(
        F.count("*").alias("customers"),
        sum_money(to_cents("total_spend_eur")).alias("grand_total_eur"),
    )


def top_customers(spend: DataFrame, limit: int = 1000) -> DataFrame:
    """Return the top customers by spend with unique ranks, excluding null ids and totals."""
    row_number = F.row_number().over(
        Window.orderBy(F.desc("total_spend_eur"), "customer_id")
    )
    return (
        sort_by_spend_desc(spend.dropna())
        .limit(limit)
        .select(row_number.alias("spend_rank"), "*")
    )


def spend_ranking(spend: DataFrame) -> DataFrame:
    """Rank customers by spend, with cumulative spend and share that include tied customers.

    Null ids and totals are excluded. Ranks are computed over ranges of the distinct totals, so no
    single task processes all customers.
    """
    non_null_spend = materialize(spend.dropna())
    distinct_totals = (
        non_null_spend.groupBy("total_spend_eur")
        .agg(F.count("*").alias("tied"))
        .withColumn("level_cents", to_cents("total_spend_eur") * F.col("tied"))
    )
    ranked = scan_in_order(
        distinct_totals,
        [],
        ["total_spend_eur"],
        customers_from=running_sum(F.col("tied"), backwards=True),
        cents_from=running_sum(F.col("level_cents"), backwards=True),
        cents_up_to=running_sum(F.col("level_cents")),
    ).select(
        "total_spend_eur",
        F.expr("customers_from - tied + 1 AS spend_rank"),
        cents_to_amount(F.col("cents_from")).alias("cumulative_spend_eur"),
        F.expr(
            "try_divide(cents_from, cents_from + (cents_up_to - level_cents))"
        ).alias("cumulative_share"),
    )
    return join_salted(non_null_spend, ranked, ["total_spend_eur"]).select(
        "customer_id", *ranked.columns
    )


def spend_with_refunds(priced: DataFrame) -> DataFrame:
    """Return each customer's completed spend, refunded amount, and the sum of both."""
    is_refunded = F.col("status") == REFUNDED
    return (
        with_status(priced, (COMPLETED, REFUNDED))
        .groupBy("customer_id")
        .agg(
            sum_money(to_euro_cents(), where=~is_refunded).alias("total_spend_eur"),
            sum_money(to_euro_cents(), where=is_refunded).alias("refunded_eur"),
            sum_money(to_euro_cents()).alias("spend_with_refunds_eur"),
            F.count_if(is_refunded).alias("refunded_lines"),
        )
    )


def nonpositive_spend(
    priced: DataFrame, statuses: Sequence[str] = (COMPLETED,)
) -> DataFrame:
    """Return customers with a zero, negative or null total, with line counts and the cause."""
    return (
        with_status(priced, statuses)
        .groupBy("customer_id")
        .agg(
            sum_money(to_euro_cents()).alias("total_spend_eur"),
            F.expr("count_if(line_total = 0) AS free_lines"),
            F.expr("count_if(line_total < 0) AS negative_lines"),
            F.expr("count_if(line_total > 0) AS paid_lines"),
            F.expr("count_if(line_total IS NULL) AS unpriced_lines"),
        )
        .filter("total_spend_eur IS NULL OR total_spend_eur <= 0")
        .selectExpr(
            "*",
            """CASE WHEN total_spend_eur < 0 THEN 'negative'
                    WHEN total_spend_eur IS NULL THEN 'unpriced'
                    WHEN negative_lines + paid_lines + unpriced_lines = 0 THEN 'free items'
                    ELSE 'nets to zero' END AS verdict""",
        )
    )


def spend_in_currency(
    clean: DataFrame,
    quotes: DataFrame,
    reporting_currency: str,
    statuses: Sequence[str] = (COMPLETED,),
) -> DataFrame:
    """Return each customer's unrounded spend in any quoted currency, using EUR cross rates."""
    calendar = QuoteCalendar(quotes)
    lines = calendar.with_rate(
        with_status(clean, statuses), name="own_rate"
    ).withColumns(
        {"own_currency": F.col("currency"), "currency": F.lit(reporting_currency)}
    )
    conversion_expr = "if(own_currency = currency, line_total, line_total / own_rate * reporting_rate)"
    return (
        calendar.with_rate(lines, name="reporting_rate")
        .selectExpr("customer_id", f"{conversion_expr} AS worth")
        .groupBy("customer_id")
        .agg(
            F.sum("worth").alias("total_spend"),
            F.count("worth").alias("converted_lines"),
            F.count_if(F.isnull("worth")).alias("unconverted_lines"),
        )
    )


def cohort_spend(
    priced: DataFrame, statuses: Sequence[str] = (COMPLETED,)
) -> DataFrame:
    """Return monthly active customers and spend per cohort (month of first purchase)."""
    # Both windows run over one row per month, regardless of how many lines a customer has.
    customer_months = (
        with_status(priced, statuses)
        .groupBy("customer_id", start_of_month("order_ts").alias("order_month"))
        .agg(F.sum(to_euro_cents()).alias("cents"))
        .dropna(subset=["customer_id", "order_month"])
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
        )
    )
    # All of a cohort's customers are active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        customer_months.groupBy("cohort_month", "order_month")
        .agg(
            F.count("*").alias("active_customers"),
            sum_money(F.col("cents"), default=0.0).alias("spend_eur"),
        )
        .withColumn("cohort_customers", cohort_size)
        .select(
            "cohort_month",
            "order_month",
            "cohort_customers",
            "active_customers",
            "spend_eur",
        )
    )


def restated_spend(
    clean: DataFrame, compared_rates: DataFrame, statuses: Sequence[str] = (COMPLETED,)
) -> DataFrame:
    """Return new totals only for customers affected by a rate change (see `compare_rates`)."""
    return (
        join_rates(with_status(clean, statuses), compared_rates)
        .groupBy("customer_id")
        .agg(
            F.expr("count_if(merge_action != 'kept') AS restated_lines"),
            sum_money(to_euro_cents()).alias("total_spend_eur"),
        )
        .filter("restated_lines > 0")
    )


def order_totals(
    raw: DataFrame, quotes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return EUR totals per order, marking orders with rejected or unpriced lines as incomplete."""
    with_order_id = raw.filter(is_present("order_id"))
    columns = ["order_id", "order_ts", *PRICING_COLUMNS]
    lines = cast_lines(validate_and_select(with_order_id, columns, policy.rules))
    is_valid = "reject_reason IS NULL"
    is_unpriced = "(rate_to_eur IS NULL OR line_total IS NULL)"
    return (
        build_quote_calendar(quotes, policy.currencies)
        .with_rate(lines)
        .groupBy("order_id")
        .agg(
            F.expr(f"min(order_ts) FILTER (WHERE {is_valid}) AS placed_at"),
            F.expr(f"count_if({is_valid}) AS clean_lines"),
            F.count("reject_reason").alias("rejected_lines"),
            F.expr(f"count_if({is_valid} AND {is_unpriced}) AS unpriced_lines"),
            *(
                sum_money(
                    to_euro_cents(), F.expr(f"{is_valid} AND status = '{status}'"), 0.0
                ).alias(f"{status}_eur")
                for status in (COMPLETED, REFUNDED)
            ),
        )
        .selectExpr("*", "rejected_lines = 0 AND unpriced_lines = 0 AS is_complete")
    )
