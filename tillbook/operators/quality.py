"""Post-run data quality checks. A job can succeed and still have dropped orders."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import to_cents, sum_money
from tillbook.operators.frames import combine_single_rows
from tillbook.operators.rate_audit import lines_per_date_and_currency
from tillbook.operators.spend import spend_summary
from tillbook.policy import FOREIGN_CURRENCIES, Expected

# The metrics in the one-line report, in order, and its format string.
REPORT_METRICS = ("missing_rates", "negatives", "customers", "countries")
REPORT_FORMAT = (
    "Data quality — missing_rates=%s, negatives=%s, customers=%s, countries=%s"
)


class Expectation(NamedTuple):
    """Inclusive bounds for a metric: numbers, SQL over other metrics, or None for unbounded."""

    figure: str
    at_least: int | str | None
    at_most: int | str | None


EXPECTATIONS = (
    Expectation("missing_rates", 0, 0),
    Expectation("missing_pairs", 0, 0),
    Expectation("negatives", 0, 0),
    Expectation("null_customers", 0, 0),
    Expectation("customers", 1, None),
    Expectation("countries", 1, None),
    Expectation("fx_rows", "needed_rates", "needed_rates"),
    Expectation("rows_accounted", "raw_rows", "raw_rows"),
)


def quality_metrics(
    clean: DataFrame, rates: DataFrame, spend: DataFrame, revenue: DataFrame
) -> DataFrame:
    """Return one row of quality metrics for the four tables, plus the one-line `report`.

    `missing_rates` matters most: a line without a rate silently drops out of every total. A total
    of zero is valid, since a customer may have had only free items.
    """
    missing_rates = lines_per_date_and_currency(clean).join(
        rates.withColumnRenamed("fx_date", "fx_reference_date"),
        ["fx_reference_date", "currency"],
        "left_anti",
    )
    return combine_single_rows(
        rates.selectExpr(
            "count(*) AS fx_rows",
            "min(fx_date) AS first_date",
            "max(fx_date) AS last_date",
        ),
        spend.agg(
            F.count("*").alias("customers"),
            sum_money(to_cents("total_spend_eur")).alias("grand_total_eur"),
            F.expr("count_if(customer_id IS NULL) AS null_customers"),
            F.expr("count_if(total_spend_eur < 0) AS negatives"),
        ),
        revenue.agg(
            F.count("*").alias("countries"),
            sum_money(to_cents("revenue_eur")).alias("revenue_total_eur"),
        ),
        missing_rates.selectExpr(
            "coalesce(sum(line_count), 0) AS missing_rates", "count(*) AS missing_pairs"
        ),
    ).withColumn("report", F.format_string(REPORT_FORMAT, *REPORT_METRICS))


def reconciliation_metrics(
    raw: DataFrame,
    clean: DataFrame,
    quarantine_counts: DataFrame,
    currencies: Sequence[str] = FOREIGN_CURRENCIES,
) -> DataFrame:
    """Return one row counting raw rows, clean plus quarantined rows, and required FX rates.

    `quarantine_counts` holds the quarantined row count (`how_many`) for each reject reason.
    """
    return combine_single_rows(
        raw.selectExpr("count(*) AS raw_rows"),
        clean.selectExpr(
            "count(*) AS clean_rows", "count(DISTINCT fx_reference_date) AS dates"
        ),
        quarantine_counts.selectExpr("coalesce(sum(how_many), 0) AS quarantine_rows"),
    ).selectExpr(
        "raw_rows",
        "clean_rows + quarantine_rows AS rows_accounted",
        f"dates * {len(currencies) + 1} AS needed_rates",
    )


def expectation_metrics(
    spend: DataFrame, revenue: DataFrame, expected: Expected
) -> DataFrame:
    """Return the `spend_summary` row with its total in cents and any missing expected countries."""
    required = F.lit(list(expected.countries or ())).cast("array<string>")
    present = revenue.filter(
        F.exists(required, lambda country: country.eqNullSafe(F.col("country")))
    )
    missing = F.array_except(required, F.collect_set(F.struct("country"))["country"])
    return combine_single_rows(
        spend_summary(spend), present.agg(missing.alias("absent"))
    ).selectExpr(
        "*",
        "try_cast(rint(coalesce(grand_total_eur, 0) * 100) AS bigint) AS grand_total_cents",
        "bigint(size(absent)) AS missing_countries",
    )


def configured_expectations(expected: Expected) -> list[Expectation]:
    """Build expectations on `expectation_metrics` for the values set in `expected`."""
    expectations = []
    if expected.customers is not None:
        expectations.append(
            Expectation("customers", *expected.limits(expected.customers))
        )
    if expected.grand_total_eur is not None:
        bounds = expected.limits(round(100 * expected.grand_total_eur))
        expectations.append(Expectation("grand_total_cents", *bounds))
    if expected.countries is not None:
        expectations.append(Expectation("missing_countries", 0, 0))
    return expectations


def all_expectations(expected: Expected) -> list[Expectation]:
    """Merge the default and configured expectations, with configured ones taking precedence."""
    return list(
        {
            e.figure: e for e in (*EXPECTATIONS, *configured_expectations(expected))
        }.values()
    )


def evaluate_quality_gate(
    spend: DataFrame, revenue: DataFrame, expected: Expected
) -> DataFrame:
    """Return one row stating whether a run's tables may be `published`, with failure messages."""
    bounds = {e.figure: e[1:] for e in configured_expectations(expected)}

    def is_within_bounds(metric: str) -> Column:
        in_range = (
            F.col(metric).between(*bounds[metric]) if metric in bounds else F.lit(True)
        )
        return in_range.eqNullSafe(True)

    def format_failure(check_sql: str, message: str, actual_col: str) -> Column:
        return F.when(
            ~F.expr(check_sql),
            F.concat_ws(" ", F.lit(message), F.col(actual_col).cast("string")),
        )

    failures = F.array(
        format_failure(
            "customers_ok",
            f"expected some {expected.customers} customers, found",
            "customers",
        ),
        format_failure(
            "total_ok",
            f"expected a grand total of about {expected.grand_total_eur}, found",
            "grand_total_eur",
        ),
        format_failure(
            "missing_countries = 0", "expected countries do not qualify:", "absent"
        ),
    )
    return (
        expectation_metrics(spend, revenue, expected)
        .withColumns(
            {
                "customers_ok": is_within_bounds("customers"),
                "total_ok": is_within_bounds("grand_total_cents"),
            }
        )
        .withColumn("failures", F.array_compact(failures))
        .selectExpr(
            "customers",
            "grand_total_eur",
            "customers_ok",
            "total_ok",
            "missing_countries",
            "size(failures) = 0 AS published",
            "failures",
        )
    )


def evaluate_expectations(
    metrics: DataFrame, expectations: Sequence[Expectation] = EXPECTATIONS
) -> DataFrame:
    """Return a pass/fail row per expectation for one row of `metrics`. Failures do not raise."""

    def bound_to_sql(value: int | str | None) -> str:
        return f"bigint({'NULL' if value is None else value})"

    checks = ", ".join(
        f"'{e.figure}', `{e.figure}`, {bound_to_sql(e.at_least)}, {bound_to_sql(e.at_most)}"
        for e in expectations
    )
    return metrics.selectExpr(
        f"stack({len(expectations)}, {checks}) AS (check_name, observed, min_allowed, max_allowed)"
    ).selectExpr(
        "*",
        """coalesce(observed >= coalesce(min_allowed, observed)
                    AND observed <= coalesce(max_allowed, observed), false) AS passed""",
    )
