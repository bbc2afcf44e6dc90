"""Tests for string parsing and monetary rounding. The edge-case inputs are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql import Column, SparkSession

from tests.compare import collect_sorted_rows
from tests.rows import make_df, make_line
from tillbook.functions import money, parsing, text
from tillbook.operators import cleaning


def evaluate(spark: SparkSession, expression: Column, inputs) -> dict:
    df = make_df(spark, [(value,) for value in inputs], "text string")
    return dict(df.repartition(1).select("text", expression).collect())


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.unset("spark.sql.ansi.enabled")


def test_parse_integer(either_mode):
    valid = {"2": 2, "+2": 2, "-0": 0, "007": 7, " \t3\n": 3, "-2147483648": -(2**31)}
    invalid = [
        None,
        "",
        "2.0",
        "2.",
        "1e2",
        "two",
        "2147483648",
        "- 1",
        "٣",
        "\x013",
        "\xa03",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(either_mode, parsing.parse_integer("text"), expected) == expected


def test_parse_number(either_mode):
    valid = {
        "12": 12.0,
        " -1.50 ": -1.5,
        ".5": 0.5,
        "5.": 5.0,
        "+1.2E2": 120.0,
        "1e308": 1e308,
    }
    invalid = [
        None,
        "",
        ".",
        "5,50",
        "1d",
        "1f",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "1e",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(either_mode, parsing.parse_number("text"), expected) == expected


def test_parse_date(either_mode):
    same_date = [
        "2025-03-04",
        "2025-3-4",
        " 2025-03-04\t",
        "2025-03-04T99",
        "2025-03-04 at\nnoon",
    ]
    invalid = [
        None,
        "",
        "2025-02-29",
        "04/03/2025",
        "20250304",
        "12025-03-04",
        "2025-03-04x",
    ]
    expected = {
        **dict.fromkeys(same_date, date(2025, 3, 4)),
        "2025-03": date(2025, 3, 1),
        "2025": date(2025, 1, 1),
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys([*invalid, "0000-01-01", "+2025-03-04"]),
    }
    assert evaluate(either_mode, parsing.parse_date("text"), expected) == expected


def test_parse_timestamp_returns_utc_during_local_dst_gap(either_mode):
    same_instant = ["2025-03-30T03:30:00", "1743305400", "30/03/2025 03:30"]
    invalid = [
        *(
            None,
            "",
            "31/04/2025 10:11",
            "2025-03-04T24:00:00",
            "2025-03-04T10:11:60",
            "12345678",
        ),
        *("2025-03-04 10:11:12", "2025-03-04T10:11:12Z", " 1743305400", "1743305400\n"),
        *("1743305400000", "0000-01-01T00:00:00", "01/01/0000 00:00"),
    ]
    expected = {
        **dict.fromkeys(same_instant, datetime(2025, 3, 30, 3, 30)),
        "978307200": datetime(2001, 1, 1),
        "0000000001": datetime(1970, 1, 1, 0, 0, 1),
        "9999999999": datetime(2286, 11, 20, 17, 46, 39),
        **dict.fromkeys(invalid),
    }
    assert evaluate(either_mode, parsing.parse_timestamp("text"), expected) == expected


def test_is_missing_matches_only_null_empty_or_spaces(spark):
    expected = {
        None: True,
        "": True,
        "   ": True,
        "\t": False,
        "\xa0": False,
        " x ": False,
    }
    assert evaluate(spark, text.is_missing("text"), expected) == expected


def test_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [
        ("ab", ""),
        ("a", "b"),
        ("", "ab"),
        ("ab", None),
        (None, "ab"),
        (None, None),
        ("", ""),
    ]
    fingerprints_df = make_df(spark, pairs * 2, "x string, y string").select(
        *text.fingerprint("xy").values()
    )
    assert fingerprints_df.distinct().count() == len(pairs)


def test_line_totals_match_decimal_half_up_rounding(spark):
    rng = Random(1)
    cases = [
        ("3", "1.115"),
        ("1", "1.005"),
        ("1", "-1.005"),
        ("1", "0.125"),
        ("1", "-0.001"),
    ]
    for _ in range(5000):
        cases.append(
            (str(rng.randint(1, 9)), f"{rng.randint(-10**7, 10**9) / 1000:.3f}")
        )
    rows = [
        make_line(sku=f"{n:05d}", qty=qty, unit_price=price)
        for n, (qty, price) in enumerate(cases)
    ]
    actual = collect_sorted_rows(
        cleaning.cast_lines(make_df(spark, rows, "orders_raw")), "sku", "line_total"
    )
    exact_totals = (int(qty) * Decimal(price) for qty, price in cases)
    assert [total for _, total in actual] == [
        float(total.quantize(Decimal("0.01"), ROUND_HALF_UP)) for total in exact_totals
    ]


def test_rounding_adds_no_cents_to_very_large_totals(spark):
    expected = {2e15: 2e15, -2e15: -2e15, 1e15 + 0.25: 1e15, 1e15 + 0.5: 1e15 + 1}
    totals_df = make_df(spark, [(cents,) for cents in expected], "cents double")
    rounded_df = totals_df.select("cents", money.cents_to_amount(totals_df["cents"]))
    assert dict(rounded_df.collect()) == {
        cents: rounded / 100 for cents, rounded in expected.items()
    }
