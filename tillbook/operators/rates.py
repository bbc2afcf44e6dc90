"""Exchange rates: as-of quote lookups, rate tables and conversion of order lines to euros.

Rates are units of a currency per euro, so an amount is divided by its rate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.payloads import extract_rate
from tillbook.functions.times import timestamp_literal
from tillbook.operators.skew import join_lookup, row_bytes
from tillbook.policy import BASE_CURRENCY, FOREIGN_CURRENCIES
from tillbook.schemas import RATE_KEY

# Sort keys for the versions of one day's quote and for the API responses for one date.
PUBLICATION_ORDER = ("published_at", "quote_id")
RESPONSE_ORDER = ("fetched_at", "response_id")

# Builds a rate table from the required dates, an as-of timestamp and a list of currencies.
RateSource = Callable[[DataFrame, datetime, Sequence[str]], DataFrame]


def quotes_as_of(quotes: DataFrame, as_of: datetime) -> DataFrame:
    """Return the quotes published at or before `as_of`."""
    return quotes.filter(F.col("published_at") <= timestamp_literal(as_of))


def usable_quotes(quotes: DataFrame) -> DataFrame:
    """Return the quotes with a finite, positive rate."""
    return quotes.filter("rate > 0 AND rate < double('inf')")


class QuoteCalendar:
    """A backward as-of join to the effective quote for each date.

    The effective quote is the latest usable one on or before the date, with corrections superseding
    earlier versions. Weekends and holidays therefore use the previous business day, and future
    dates use the latest known quote. Quotes are forward-filled up to the last quote date, which
    turns the as-of join into an equi-join that, when broadcast, neither sorts nor shuffles the
    rows being converted.
    """

    def __init__(
        self,
        quotes: DataFrame,
        series_cols: Sequence[str] = ("currency",),
        max_series: int | None = None,
    ) -> None:
        """Build the calendar, with `series_cols` identifying each time series of quotes.

        The calendar's size determines whether it is broadcast. Passing `max_series`, an upper
        bound on the number of series, saves one shuffle when estimating that size.
        """
        self._series = list(series_cols)
        valid_quotes = usable_quotes(quotes)
        series_count = (
            F.count_distinct(*series_cols) if max_series is None else F.lit(max_series)
        )
        stats = valid_quotes.agg(
            F.max("quote_date").alias("last_day"),
            F.expr(
                "coalesce(datediff(max(quote_date), min(quote_date)) + 1, 0) AS days"
            ),
            F.max(F.octet_length(F.concat_ws("", *series_cols))).alias("name_bytes"),
            series_count.alias("series"),
        ).first()
        bytes_per_row = row_bytes(len(series_cols) + 4) + (stats.name_bytes or 0)
        self._bytes = stats.series * stats.days * bytes_per_row
        self._last_day = f"date '{stats.last_day or date.max}'"
        # Deduplicate to the latest published rate per series and date.
        daily_quotes = valid_quotes.groupBy(*series_cols, "quote_date").agg(
            F.max_by("rate", F.struct(*PUBLICATION_ORDER)).alias("rate")
        )
        next_date = F.lead("quote_date").over(
            Window.partitionBy(*series_cols).orderBy("quote_date")
        )
        valid_to = f"coalesce(following - 1, {self._last_day})"
        self._days = daily_quotes.withColumn("following", next_date).selectExpr(
            *series_cols,
            f"explode(sequence(unix_date(quote_date), unix_date({valid_to}))) AS _day",
            "rate",
            "quote_date",
            "following IS NULL AS _is_last",
        )

    def attach(self, df: DataFrame, date_col: str) -> DataFrame:
        """Add the `rate` and `quote_date` effective on `date_col`, or nulls if there is no quote.

        `provisional` is true when the date is after the last quote in its series.
        """
        capped_day = F.expr(
            f"unix_date(if(`{date_col}` > {self._last_day}, {self._last_day}, `{date_col}`))"
        )
        joined = join_lookup(
            df.withColumn("_day", capped_day),
            self._days,
            [*self._series, "_day"],
            "left",
            lookup_bytes=self._bytes,
        )
        return joined.selectExpr(
            *(f"`{name}`" for name in df.columns),
            "rate",
            "quote_date",
            f"coalesce(_is_last AND `{date_col}` > quote_date, false) AS provisional",
        )

    def with_rate(
        self,
        df: DataFrame,
        date_col: str = "fx_reference_date",
        name: str = "rate_to_eur",
    ) -> DataFrame:
        """Add only the rate for `currency` on `date_col`: 1.0 for euros, null for a null date."""
        rate_expr = f"if(currency = '{BASE_CURRENCY}' AND `{date_col}` IS NOT NULL, 1D, rate) AS `{name}`"
        return self.attach(df, date_col).selectExpr(
            *(f"`{column}`" for column in df.columns), rate_expr
        )


def build_quote_calendar(
    quotes: DataFrame, currencies: Sequence[str] = FOREIGN_CURRENCIES
) -> QuoteCalendar:
    """Build a quote calendar restricted to the given currencies."""
    filtered_quotes = quotes.filter(F.col("currency").isin(*currencies))
    return QuoteCalendar(filtered_quotes, max_series=len(currencies))


def required_rate_dates(lines: DataFrame) -> DataFrame:
    """Return the distinct non-null reference dates of typed lines as `fx_date`."""
    return (
        lines.selectExpr("fx_reference_date AS fx_date")
        .distinct()
        .filter("fx_date IS NOT NULL")
    )


def rate_table(
    dates: DataFrame, quotes: DataFrame, currencies: Sequence[str] = FOREIGN_CURRENCIES
) -> DataFrame:
    """Return one rate per date for the euro and for each currency with an effective quote."""
    rate_keys = dates.withColumn(
        "currency", F.explode(F.lit([BASE_CURRENCY, *currencies]))
    )
    rates = build_quote_calendar(quotes, currencies).with_rate(rate_keys, "fx_date")
    return rates.filter("rate_to_eur IS NOT NULL")


def parse_rate_responses(
    responses: DataFrame, currencies: Sequence[str] = FOREIGN_CURRENCIES
) -> DataFrame:
    """Parse each rate API response into one row per currency, with a null `rate` if unusable."""
    is_success = F.col("http_status") == 200
    parsed = responses.select(
        F.col("requested_date").alias("fx_date"),
        *RESPONSE_ORDER,
        *(
            F.when(is_success, extract_rate("payload", currency)).alias(currency)
            for currency in currencies
        ),
    )
    return parsed.unpivot(
        ["fx_date", *RESPONSE_ORDER], list(currencies), "currency", "rate"
    )


def latest_fetched_rate() -> Column:
    """Aggregate `parse_rate_responses` output to the most recently fetched usable rate."""
    return F.max_by("rate", F.when(F.isnotnull("rate"), F.struct(*RESPONSE_ORDER)))


def rate_table_from_responses(
    dates: DataFrame,
    responses: DataFrame,
    currencies: Sequence[str] = FOREIGN_CURRENCIES,
) -> DataFrame:
    """Build the rate table from the latest usable API response for each required date.

    The API already falls back to a business day, so rates are not forward-filled.
    """
    parsed = parse_rate_responses(responses, currencies)
    latest_rates = parsed.groupBy(*RATE_KEY).agg(latest_fetched_rate().alias("rate"))
    return (
        dates.withColumn("currency", F.explode(F.lit([BASE_CURRENCY, *currencies])))
        .join(latest_rates, list(RATE_KEY), "left")
        .selectExpr(
            *RATE_KEY, f"if(currency = '{BASE_CURRENCY}', 1D, rate) AS rate_to_eur"
        )
        .filter("rate_to_eur IS NOT NULL")
    )


def from_quotes(quotes: DataFrame) -> RateSource:
    """Create a rate source that uses the quotes published by the as-of timestamp."""

    def build_table(
        dates: DataFrame, as_of: datetime, currencies: Sequence[str]
    ) -> DataFrame:
        return rate_table(dates, quotes_as_of(quotes, as_of), currencies)

    return build_table


def from_answers(responses: DataFrame) -> RateSource:
    """Create a rate source that uses the API responses fetched by the as-of timestamp."""

    def build_table(
        dates: DataFrame, as_of: datetime, currencies: Sequence[str]
    ) -> DataFrame:
        fetched = responses.filter(F.col("fetched_at") <= timestamp_literal(as_of))
        return rate_table_from_responses(dates, fetched, currencies)

    return build_table


def unpriced_dates(
    rates: DataFrame, currencies: Sequence[str] = FOREIGN_CURRENCIES
) -> DataFrame:
    """Return the required date and currency pairs that are missing from a rate table."""
    return (
        rates.filter(F.col("currency") == BASE_CURRENCY)
        .select("fx_date", F.explode(F.lit(list(currencies))).alias("currency"))
        .join(rates, list(RATE_KEY), "left_anti")
    )


def compare_rates(old_rates: DataFrame, new_rates: DataFrame) -> DataFrame:
    """Add the `previous_rate` and the resulting `merge_action` to each row of `new_rates`."""
    return new_rates.join(
        old_rates.withColumnRenamed("rate_to_eur", "previous_rate"),
        list(RATE_KEY),
        "left",
    ).selectExpr(
        "*",
        """CASE WHEN previous_rate IS NULL THEN 'inserted'
                WHEN previous_rate != rate_to_eur THEN 'updated'
                ELSE 'kept' END AS merge_action""",
    )


def join_rates(lines: DataFrame, rates: DataFrame, how: str = "inner") -> DataFrame:
    """Join typed lines to a rate table on reference date and exact currency code."""
    lookup = rates.withColumnRenamed("fx_date", "fx_reference_date")
    joined = join_lookup(lines, lookup, ["fx_reference_date", "currency"], how)
    return joined.select(*dict.fromkeys(lines.columns + joined.columns))


def price_at_rates(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Add `rate_to_eur` and the unrounded `amount_eur`, dropping lines with no matching rate."""
    return _with_amount(join_rates(lines, rates))


def price_at_quotes(
    lines: DataFrame, quotes: DataFrame, currencies: Sequence[str] = FOREIGN_CURRENCIES
) -> DataFrame:
    """Convert lines like `price_at_rates`, but from quotes, skipping the rate table pass."""
    priced_lines = build_quote_calendar(quotes, currencies).with_rate(lines)
    return _with_amount(priced_lines.filter("rate_to_eur IS NOT NULL"))


def _with_amount(priced_lines: DataFrame) -> DataFrame:
    return priced_lines.withColumn(
        "amount_eur", F.try_divide("line_total", "rate_to_eur")
    )
