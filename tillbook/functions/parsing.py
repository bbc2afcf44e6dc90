"""Parse raw strings into typed values. Invalid values become null instead of failing the job.

Each parser validates its input against a regex before casting, because Spark's casts accept values
the source must not send ('1d', 'NaN', control characters, seven-digit years). Results are
independent of ANSI mode and the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.text import is_missing, matches

_INTEGER_PATTERN = r"\s*[+-]?\d+\s*"
_NUMBER_PATTERN = r"\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*"
_NOT_YEAR_ZERO_PATTERN = r"(?!0000-|../../0000)"
_DATE_PATTERN = r"\s*(?!0000)\d{4}(?:-\d\d?(?:-\d\d?(?:[T ].*)?)?)?\s*"


class TimeFormat(NamedTuple):
    """A timestamp format: a regex (`shape`) and a SQL template (`reader`) that parses `{text}` as UTC."""

    name: str
    shape: str
    reader: str


# Supported order timestamp formats: yyyy-MM-ddTHH:mm:ss, epoch seconds and dd/MM/yyyy HH:mm.
ORDER_TIME_FORMATS = (
    TimeFormat(
        "iso",
        r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}",
        "try_cast({text} AS timestamp_ntz)",
    ),
    TimeFormat(
        "epoch",
        r"\d{9,10}",
        "timestampadd(SECOND, try_cast({text} AS bigint), timestamp_ntz '1970-01-01 00:00:00')",
    ),
    TimeFormat(
        "day_first",
        r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}",
        "try_cast(concat(substr({text}, 7, 4), '-', substr({text}, 4, 2), '-', "
        "substr({text}, 1, 2), substr({text}, 11)) AS timestamp_ntz)",
    ),
)


def parse_integer(col_name: str, sql_type: str = "int") -> Column:
    """Parse an optionally signed integer within the range of `sql_type`. '2.0' is invalid."""
    return F.when(
        matches(col_name, _INTEGER_PATTERN),
        F.expr(f"try_cast(`{col_name}` AS {sql_type})"),
    )


def parse_number(col_name: str) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent as a double."""
    # Modulo infinity preserves finite values and turns an overflow into NaN, using only one cast.
    finite_expr = f"nanvl(try_cast(`{col_name}` AS double) % double('inf'), NULL)"
    return F.when(matches(col_name, _NUMBER_PATTERN), F.expr(finite_expr))


def equals_number(col_name: str, number: float) -> Column:
    """Check whether `parse_number` returns `number`, without parsing strings too short to match."""
    num_digits = len(Decimal(str(number)).normalize().as_tuple().digits)
    return F.expr(f"octet_length(`{col_name}`) >= {num_digits}") & (
        parse_number(col_name) == number
    )


def parse_date(col_name: str) -> Column:
    """Parse yyyy-M-d, ignoring anything after a T or space. A missing month or day defaults to 1."""
    return F.when(
        matches(col_name, _DATE_PATTERN), F.expr(f"try_cast(`{col_name}` AS date)")
    )


def parse_timestamp(
    col_name: str, formats: Sequence[TimeFormat] = ORDER_TIME_FORMATS
) -> Column:
    """Parse a UTC `timestamp_ntz`. The untrimmed string must fully match one of `formats`."""

    def parse_with_format(fmt: TimeFormat) -> Column:
        matches_format = matches(col_name, f"{_NOT_YEAR_ZERO_PATTERN}(?:{fmt.shape})")
        return F.when(matches_format, F.expr(fmt.reader.format(text=f"`{col_name}`")))

    return F.coalesce(*map(parse_with_format, formats))


def detect_time_format(
    col_name: str, formats: Sequence[TimeFormat] = ORDER_TIME_FORMATS
) -> Column:
    """Return the name of the first format whose regex matches, otherwise 'missing' or 'other'."""
    label = F.when(is_missing(col_name), "missing")
    for fmt in formats:
        label = label.when(matches(col_name, fmt.shape), fmt.name)
    return label.otherwise("other")
