"""Revenue by country. Operators take priced lines unless stated otherwise.

The threshold applies to unrounded sums. Countries are grouped by exact value, including null.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import to_cents, to_euro_cents, cents_to_amount, sum_money
from tillbook.functions.text import is_present
from tillbook.operators.cleaning import with_status
from tillbook.operators.rates import QuoteCalendar, price_at_quotes
from tillbook.operators.skew import top_per_group
from tillbook.policy import BASE_CURRENCY, COMPLETED, REFUNDED, DEFAULT_POLICY, Policy

DIMENSIONS = ("country", "category", "channel")


def revenue_lines(lines: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Filter to the lines whose status and category count towards revenue."""
    return with_status(lines, policy.statuses).filter(
        F.col("category").isin(*policy.categories)
    )


def country_sums(priced_lines: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return each country's unrounded revenue in `cents` and `line_count` of non-null amounts."""
    return (
        revenue_lines(priced_lines, policy)
        .groupBy("country")
        .agg(
            F.sum(to_euro_cents()).alias("cents"),
            F.count("line_total").alias("line_count"),
        )
    )


def qualifies(total_cents: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Check whether an unrounded sum is strictly above the threshold. The result is never null."""
    return (total_cents > policy.threshold_cents).eqNullSafe(True)


def above_threshold(totals: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Keep rows whose unrounded `cents` exceed the threshold, replacing it with `revenue_eur`."""
    return (
        totals.filter(F.col("cents") > policy.threshold_cents)
        .withColumn("revenue_eur", cents_to_amount(F.col("cents")))
        .drop("cents")
    )


def country_revenue(
    priced_lines: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return `revenue_eur` for each country strictly above the threshold."""
    return above_threshold(
        country_sums(priced_lines, policy).drop("line_count"), policy
    )


def sort_by_revenue_desc(revenue: DataFrame) -> DataFrame:
    """Sort by revenue in descending order, breaking ties by country."""
    return revenue.orderBy(F.desc("revenue_eur"), "country")


def below_threshold(
    priced_lines: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the countries at or below the threshold, with their shortfall."""
    return (
        country_sums(priced_lines, policy)
        .filter(F.col("cents") <= policy.threshold_cents)
        .withColumn("revenue_eur", cents_to_amount(F.col("cents")))
        .withColumn(
            "shortfall_eur",
            cents_to_amount(policy.threshold_cents - to_cents("revenue_eur")),
        )
        .select("country", "revenue_eur", "shortfall_eur", "line_count")
    )


def subtotals(
    priced_lines: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Aggregate revenue, refunds and distinct buyers for every subset of the dimensions."""
    is_completed = F.col("status") == COMPLETED
    # The cube multiplies its input, so pre-aggregate to one row per cell and buyer.
    pre_aggregated = (
        with_status(priced_lines, (COMPLETED, REFUNDED))
        .groupBy(*dimensions, F.when(is_completed, F.col("customer_id")).alias("buyer"))
        .agg(
            F.count_if(is_completed).alias("completed_lines"),
            F.count_if(~is_completed).alias("refunded_lines"),
            F.sum(F.when(is_completed, to_euro_cents())).alias("revenue"),
            F.sum(F.when(~is_completed, to_euro_cents())).alias("refunds"),
        )
    )
    grouping_labels = ", ".join(
        f"if(grouping(`{name}`) = 0, '{name}', NULL)" for name in dimensions
    )
    metrics = {
        "completed_lines": F.sum("completed_lines"),
        "refunded_lines": F.sum("refunded_lines"),
        "revenue_eur": sum_money(F.col("revenue"), default=0.0),
        "refunded_eur": sum_money(F.col("refunds"), default=0.0),
        "buyers": F.count_distinct("buyer"),
    }
    return (
        pre_aggregated.cube(*dimensions)
        .agg(
            F.expr(f"concat_ws('+', {grouping_labels}) AS subset"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select(
            F.expr("if(subset = '', 'total', subset) AS grouped_by"),
            *dimensions,
            *metrics,
        )
    )


def daily_trend(
    priced_lines: DataFrame,
    start_date: date,
    end_date: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return daily, trailing 7-day and cumulative revenue per country for each date in a range."""
    daily_sales = (
        revenue_lines(priced_lines, policy)
        .groupBy("country", F.expr("unix_date(date(order_ts)) AS sold_on"))
        .agg(F.sum(to_euro_cents()).alias("cents"))
        .dropna(subset=["sold_on", "cents"])
    )
    start_expr, end_expr = (
        f"unix_date(date '{day}')" for day in (start_date, end_date)
    )
    # Fill date gaps by exploding a zero-revenue date spine from each country's first sales row.
    is_first = (
        F.row_number().over(Window.partitionBy("country").orderBy("sold_on")) == 1
    )
    date_spine = f"transform(sequence({start_expr}, {end_expr}, 1), day -> struct(day AS day, 0D AS cents))"
    gap_filled = (
        daily_sales.withColumn("is_first", is_first)
        .selectExpr(
            "country",
            f"inline(array_append(if(is_first, {date_spine}, array()), struct(sold_on AS day, cents)))",
        )
        .groupBy("country", "day")
        .agg(F.sum("cents").alias("cents"))
    )
    window = Window.partitionBy("country").orderBy("day")
    return (
        gap_filled.withColumns(
            {
                "week": F.sum("cents").over(window.rangeBetween(-6, 0)),
                "to_date": F.sum("cents").over(
                    window.rangeBetween(Window.unboundedPreceding, 0)
                ),
            }
        )
        .filter(f"day BETWEEN {start_expr} AND {end_expr}")
        .select(
            "country",
            F.date_from_unix_date("day").alias("order_date"),
            cents_to_amount(F.col("cents")).alias("revenue_eur"),
            cents_to_amount(F.col("week")).alias("trailing_7d_eur"),
            cents_to_amount(F.col("to_date")).alias("cumulative_eur"),
            (F.col("to_date") > policy.threshold_cents).alias("over_threshold"),
        )
    )


def top_products(
    priced_lines: DataFrame, limit: int = 10, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the top products by revenue for each country above the threshold."""
    totals = (
        revenue_lines(priced_lines, policy)
        .groupBy("country", "sku")
        .agg(
            F.sum(to_euro_cents()).alias("cents"),
            F.expr("sum(qty) FILTER (WHERE line_total IS NOT NULL) AS units"),
        )
        .filter("cents IS NOT NULL")
        .groupingSets([("country", "sku"), ("country",)], "country", "sku")
        .agg(
            F.expr("grouping(sku) = 1 AS is_total"),
            F.sum("cents").alias("cents"),
            F.sum("units").alias("units"),
        )
        .filter(F.col("is_total") | is_present("sku"))
        .withColumn("revenue_eur", cents_to_amount(F.col("cents")))
    )
    # Include the country total as an extra row that sorts first, to avoid a second pass and a join.
    order_by = [F.desc("is_total"), F.desc("revenue_eur"), "sku"]
    country_cents = F.first("cents").over(
        Window.partitionBy("country").orderBy(*order_by)
    )
    return (
        top_per_group(totals, ["country"], order_by, limit + 1, "position")
        .withColumn("country_cents", country_cents)
        .filter(~F.col("is_total") & (F.col("country_cents") > policy.threshold_cents))
        .select(
            "country",
            "sku",
            F.expr("position - 1 AS product_rank"),
            "revenue_eur",
            "units",
            F.try_divide("revenue_eur", cents_to_amount(F.col("country_cents"))).alias(
                "revenue_share"
            ),
        )
    )


def revenue_by_run_day(
    clean_lines: DataFrame,
    quotes: DataFrame,
    first_run_date: date,
    last_run_date: date,
    run_at: time = time(6),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute point-in-time country revenue for each daily run from the quotes published by then.

    Lines are scanned once and aggregated by country, currency and date; only those totals are
    converted again for each run.
    """
    num_runs = (last_run_date - first_run_date).days + 1
    run_dates_expr = f"""explode(transform(
        sequence(0, {num_runs - 1}, 1), n -> date '{first_run_date}' + n)) AS run_date"""
    quotes_by_run = (
        quotes.filter(F.col("currency").isin(*policy.currencies))
        .selectExpr("*", run_dates_expr)
        .filter(f"published_at <= cast(concat(run_date, ' {run_at}') AS timestamp_ntz)")
    )
    totals = (
        revenue_lines(clean_lines, policy)
        .groupBy("country", "currency", "fx_reference_date")
        .agg(
            F.sum(to_cents("line_total")).alias("cents"),
            F.count("line_total").alias("lines"),
        )
        .dropna(subset=["fx_reference_date", "cents"])
        .selectExpr("*", run_dates_expr)
    )
    return (
        QuoteCalendar(
            quotes_by_run, ("run_date", "currency"), num_runs * len(policy.currencies)
        )
        .attach(totals, "fx_reference_date")
        .groupBy("run_date", "country")
        .agg(
            F.expr(
                f"sum(if(currency = '{BASE_CURRENCY}', cents, cents / rate)) AS cents"
            ),
            F.expr("sum(if(provisional, lines, 0)) AS provisional_lines"),
        )
        .filter("cents IS NOT NULL")
        .select(
            "run_date",
            "country",
            cents_to_amount(F.col("cents")).alias("revenue_eur"),
            (F.col("cents") > policy.threshold_cents).alias("qualifies"),
            "provisional_lines",
        )
    )


def revenue_lost_to_label_variants(
    clean_lines: DataFrame, quotes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the revenue each country loses solely to exact label matching.

    A line is lost if it would only count after trimming and uppercasing its status, category,
    currency and country. `would_qualify` indicates whether the country would be above the
    threshold after that normalization.
    """
    normalized_cols = {
        name: F.upper(F.trim(name))
        for name in ("status", "category", "currency", "country")
    }
    is_exact_match = (
        F.col("status").isin(*policy.statuses)
        & F.col("category").isin(*policy.categories)
        & F.col("currency").eqNullSafe(normalized_cols["currency"])
        & F.col("country").eqNullSafe(normalized_cols["country"])
    )
    normalized_lines = clean_lines.withColumn("is_lost", ~is_exact_match).withColumns(
        normalized_cols
    )
    normalized_policy = replace(
        policy,
        statuses=tuple(map(str.upper, policy.statuses)),
        categories=tuple(map(str.upper, policy.categories)),
    )
    is_lost = F.col("is_lost")
    return (
        price_at_quotes(
            revenue_lines(normalized_lines, normalized_policy),
            quotes,
            policy.currencies,
        )
        .filter("amount_eur IS NOT NULL")
        .groupBy("country")
        .agg(
            sum_money(to_euro_cents(), where=~is_lost, default=0.0).alias(
                "revenue_eur"
            ),
            sum_money(to_euro_cents(), where=is_lost, default=0.0).alias("lost_eur"),
            F.count_if(is_lost).alias("lost_lines"),
            (F.sum(to_euro_cents()) > policy.threshold_cents).alias("would_qualify"),
        )
    )
