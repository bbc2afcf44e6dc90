"""Exchange rate audits: required rates, applied rates and their impact on revenue.

`sales` arguments are clean order lines filtered to the statuses that count as revenue.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import to_cents, to_euro_cents, cents_to_amount, sum_money
from tillbook.functions.times import start_of_month
from tillbook.operators.rates import (
    PUBLICATION_ORDER,
    QuoteCalendar,
    build_quote_calendar,
    latest_fetched_rate,
    parse_rate_responses,
    usable_quotes,
)
from tillbook.policy import BASE_CURRENCY, FOREIGN_CURRENCIES, DEFAULT_POLICY, Policy
from tillbook.schemas import RATE_KEY


def lines_per_date_and_currency(lines: DataFrame) -> DataFrame:
    """Return the `line_count` per reference date and currency, including null keys."""
    return lines.groupBy("fx_reference_date", "currency").agg(
        F.count("*").alias("line_count")
    )


def rate_requirements(lines: DataFrame) -> DataFrame:
    """Summarize the line counts and date ranges that need a rate, per currency and overall."""
    line_counts = lines_per_date_and_currency(lines).selectExpr(
        "stack(2, false, currency, true, NULL) AS (all_currencies, currency)",
        "fx_reference_date",
        "line_count",
    )
    overall = lines.sparkSession.range(1).selectExpr(
        "true AS all_currencies", "0L AS line_count"
    )
    return (
        line_counts.unionByName(overall, allowMissingColumns=True)
        .groupBy("all_currencies", "currency")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.expr(
                "sum(if(fx_reference_date IS NULL, line_count, 0)) AS undated_lines"
            ),
            F.min("fx_reference_date").alias("first_date"),
            F.max("fx_reference_date").alias("last_date"),
            F.count_distinct("fx_reference_date").alias("distinct_dates"),
        )
    )


def rates_in_use(lines: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the rate, its staleness and its kind for each date and currency in `lines`."""
    line_counts = lines_per_date_and_currency(lines).withColumnRenamed(
        "fx_reference_date", "fx_date"
    )
    is_base = f"currency = '{BASE_CURRENCY}'"
    return (
        QuoteCalendar(quotes)
        .attach(line_counts.dropna(subset=list(RATE_KEY)), "fx_date")
        .withColumn("quote_date", F.expr(f"if({is_base}, fx_date, quote_date)"))
        .selectExpr(
            *RATE_KEY,
            "line_count",
            f"if({is_base}, 1D, rate) AS rate_to_eur",
            "quote_date",
            "datediff(fx_date, quote_date) AS stale_days",
            f"""CASE WHEN {is_base} THEN 'base'
                     WHEN quote_date IS NULL THEN 'none'
                     WHEN quote_date = fx_date THEN 'same day'
                     WHEN provisional THEN 'provisional'
                     ELSE 'carried' END AS rate_kind""",
        )
    )


def coverage_gaps(
    clean_lines: DataFrame, quotes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report each date and currency with no rate, the cause, and the completed sales dropped."""
    is_completed = F.col("status").isin(*policy.statuses)
    totals = clean_lines.groupBy("fx_reference_date", "currency").agg(
        F.count("*").alias("line_count"),
        F.count_if(is_completed).alias("completed_lines"),
        sum_money(to_cents("line_total"), where=is_completed).alias("dropped_amount"),
    )
    cause = (
        F.when(F.isnull("fx_reference_date"), "no date")
        .when(F.col("currency").isin(*policy.currencies), "no quote")
        .otherwise("unsupported currency")
    )
    return (
        build_quote_calendar(quotes, policy.currencies)
        .with_rate(totals)
        .filter("rate_to_eur IS NULL")
        .select(*totals.columns, cause.alias("cause"))
    )


def rate_date_effect(sales: DataFrame, quotes: DataFrame, currency: str) -> DataFrame:
    """Compare one currency's monthly sales converted at reference-date and order-date rates."""
    calendar = build_quote_calendar(quotes, [currency])
    lines = sales.filter(F.col("currency") == currency)
    lines = lines.withColumn("order_date", F.expr("date(order_ts)"))
    return (
        calendar.with_rate(calendar.with_rate(lines), "order_date", "order_rate")
        .dropna(subset=["line_total", "rate_to_eur", "order_rate"])
        .groupBy(start_of_month("order_date").alias("order_month"), "country")
        .agg(
            F.count("*").alias("line_count"),
            F.expr("count_if(rate_to_eur != order_rate) AS differing_lines"),
            sum_money(to_cents("line_total")).alias(f"amount_{currency.lower()}"),
            sum_money(to_euro_cents()).alias("eur_at_reference"),
            sum_money(to_euro_cents("order_rate")).alias("eur_at_order"),
        )
    )


def correction_impact(
    sales: DataFrame, quotes: DataFrame, currencies: Sequence[str] = FOREIGN_CURRENCIES
) -> DataFrame:
    """Return each corrected quote with its sales in euros before and after the correction."""
    sales_by_date = sales.groupBy("currency", "fx_reference_date").agg(
        F.count("*").alias("line_count"), F.sum(to_cents("line_total")).alias("cents")
    )
    sales_by_quote = (
        build_quote_calendar(quotes, currencies)
        .attach(sales_by_date, "fx_reference_date")
        .groupBy("currency", "quote_date", F.col("rate").alias("final_rate"))
        .agg(F.sum("line_count").alias("line_count"), F.sum("cents").alias("cents"))
    )
    publications = (
        usable_quotes(quotes)
        .groupBy("currency", "quote_date")
        .agg(
            F.min_by("rate", F.struct(*PUBLICATION_ORDER)).alias("first_rate"),
            F.max("published_at").alias("corrected_at"),
        )
    )
    return (
        sales_by_quote.join(publications, ["currency", "quote_date"])
        .filter("first_rate != final_rate")
        .select(
            "currency",
            "quote_date",
            "first_rate",
            "final_rate",
            "corrected_at",
            "line_count",
            cents_to_amount(F.expr("cents / first_rate")).alias("eur_at_first"),
            cents_to_amount(F.expr("cents / final_rate")).alias("eur_at_final"),
        )
    )


def audit_rate_responses(
    clean_lines: DataFrame,
    responses: DataFrame,
    currencies: Sequence[str] = FOREIGN_CURRENCIES,
) -> DataFrame:
    """Summarize the rate API responses for each date and foreign currency in the clean lines.

    `distinct_rates` above 1 means the rate changed between requests, which happens while the date
    is still in the future. Lines without a `rate_to_eur` are excluded from the monetary tables.
    """
    line_counts = (
        lines_per_date_and_currency(
            clean_lines.filter(F.col("currency").isin(*currencies))
        )
        .withColumnRenamed("fx_reference_date", "fx_date")
        .filter("fx_date IS NOT NULL")
    )
    response_stats = (
        parse_rate_responses(responses, currencies)
        .groupBy(*RATE_KEY)
        .agg(
            F.count("*").alias("requests"),
            F.count("rate").alias("usable_answers"),
            F.count_distinct("rate").alias("distinct_rates"),
            latest_fetched_rate().alias("rate_to_eur"),
        )
    )
    count_cols = ["requests", "usable_answers", "distinct_rates"]
    return line_counts.join(response_stats, list(RATE_KEY), "left").fillna(
        0, count_cols
    )
