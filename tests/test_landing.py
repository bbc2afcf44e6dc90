"""Tests for landing order API responses. The malformed payloads are synthetic."""

from __future__ import annotations

import json
from datetime import datetime
from random import Random

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.rows import make_df, make_line, make_page
from tillbook.operators import landing
from tillbook.plans import orders
from tillbook.schemas import ORDER_COLUMNS
from tillbook.sources.inputs import read_page_files


def land_pages(spark, *pages):
    return landing.landed_lines(make_df(spark, pages, "order_pages"))


def test_landing_matches_json_parser_that_preserves_numeric_literals(spark):
    rng = Random(2)
    numeric_literals = [
        "7",
        "7.0",
        "7.50",
        "-0",
        "1e2",
        "1E+2",
        "10000000311.0",
        "9" * 25,
        "1e999",
    ]
    fragments = [
        '"',
        "\\",
        '"qty":1.50,',
        ":2.50}",
        "a",
        "5",
        ",",
        "\n",
        "é",
        "😀",
        "$1",
        " ",
    ]

    def generate_value() -> str:
        random_text = "".join(rng.choices(fragments, k=rng.randrange(6)))
        json_string = json.dumps(random_text, ensure_ascii=rng.random() < 0.5)
        return rng.choice(
            [json_string, json_string, rng.choice(numeric_literals), "null"]
        )

    def generate_record() -> str:
        names = rng.choices([*ORDER_COLUMNS, "QTY", "note\\\\"], k=rng.randrange(16))
        fields = [
            f'"{name}"{rng.choice([":", " : "])}{generate_value()} ' for name in names
        ]
        return "{" + ",".join([*fields, '"extra":{"qty":[1.0,{"sku":2}]}']) + "}"

    payloads = [
        "[" + ",".join(generate_record() for _ in range(40)) + "]" for _ in range(10)
    ]
    expected = [
        tuple(record.get(name) for name in ORDER_COLUMNS)
        for payload in payloads
        for record in json.loads(payload, parse_int=str, parse_float=str)
    ]
    landed_df = land_pages(
        spark, *(make_page(n, payload, pull_id=n) for n, payload in enumerate(payloads))
    )
    assert_same_rows(collect_sorted_rows(landed_df), expected)


def test_only_complete_json_array_of_objects_is_valid(spark):
    valid_payloads = ["[]", " [ {} ] \n", '[{"sku":"a"},{"sku":"a"}]']
    invalid_payloads = [
        *(
            None,
            "",
            "null",
            "{}",
            '{"sku":"a"}',
            "<html>",
            '[{"sku":"a"},{"sk',
            '[{"sku":"a"}',
        ),
        *(
            "[{}] x",
            "[{}][{}]",
            "[{}],[{}]",
            "[{},]",
            "[{},null]",
            "[{},1]",
            '[""]',
            "[[{}]]",
        ),
        *(
            "[{'sku':'a'}]",
            '[{"qty":01}]',
            '[{"qty":NaN}]',
            '[{"qty":1.}]',
            '[{"sku":"a\nb"}]',
        ),
    ]
    pages_df = make_df(
        spark,
        [
            make_page(n, payload)
            for n, payload in enumerate(valid_payloads + invalid_payloads)
        ],
        "order_pages",
    )
    parsed_df = landing.read_responses(pages_df).filter("records IS NOT NULL")
    assert [
        payload for _, payload in collect_sorted_rows(parsed_df, "page_id", "payload")
    ] == valid_payloads


def test_landing_uses_latest_valid_response(spark):
    later = datetime(2025, 9, 9)
    latest = datetime(2025, 9, 10)
    landed_df = land_pages(
        spark,
        make_page(9, [make_line(sku="stale")]),
        make_page(2, [make_line(sku="loses the tie")], fetched_at=later),
        make_page(3, [make_line(sku="counts")] * 2, fetched_at=later),
        make_page(4, [make_line(sku="bad status")], fetched_at=latest, http_status=503),
        make_page(5, '[{"sku":"cut off"},', fetched_at=latest),
    )
    assert collect_sorted_rows(landed_df, "sku") == [("counts",), ("counts",)]


def test_long_strings_are_not_truncated(spark):
    long_name = 'a "b" \\ ' * 50_000
    assert collect_sorted_rows(
        land_pages(spark, make_page(1, [make_line(product_name=long_name)])),
        "product_name",
    ) == [(long_name,)]


def test_page_gaps_stop_at_short_page_and_report_huge_total_as_one_open_gap(spark):
    full_page_records = [{}] * 1000
    pages = [
        make_page(1, [], range_start=1000, source_total=10**15),
        make_page(2, None, range_start=2000),
        make_page(3, full_page_records, pull_id=2, source_total=10**15),
        make_page(4, full_page_records, pull_id=3),
        make_page(5, [make_line()], pull_id=4, source_total=5000),
    ]
    assert collect_sorted_rows(
        landing.page_gaps(make_df(spark, pages, "order_pages"))
    ) == [
        (1, 0, 0, 1, False),
        (2, 1000, 10**15, 10**12, True),
        (3, 1000, 1000, 1, True),
    ]


def test_payload_cannot_break_out_of_json_wrapper(spark):
    # These payloads are deliberately malformed.
    payloads = [
        '[{"sku":"a"}]],"x":[[1]',
        '[{}],[{}]],"x":[[1]',
        "[{}]]}",
        '[]],"body":[[]',
        "[],[]",
    ]
    pages = (make_page(n, payload, pull_id=n) for n, payload in enumerate(payloads))
    assert land_pages(spark, *pages).isEmpty()


def test_landing_rerun_overwrites_table_and_warns_of_missing_rows(
    spark, warehouse, caplog
):
    pages_df = make_df(
        spark, [make_page(1, [make_line(), make_line()], source_total=3)], "order_pages"
    )
    for _ in range(2):
        assert tuple(orders.land_pages(warehouse, pages_df)) == (2, 3)
    assert (
        collect_sorted_rows(warehouse.raw.read()) == [tuple(make_line().values())] * 2
    )
    assert "Landed 2 rows, but the source claims 3" in caplog.text


def test_reads_pages_from_json_files(spark, tmp_path):
    (tmp_path / "7").mkdir()
    (tmp_path / "7" / "0.json").write_text(json.dumps([make_line(sku="a")], indent=2))
    (tmp_path / "7" / "1000.json").write_text(json.dumps([make_line(sku="b")]))
    pages_df = read_page_files(spark, str(tmp_path))
    assert collect_sorted_rows(pages_df, "pull_id", "range_start") == [
        (7, 0),
        (7, 1000),
    ]
    assert collect_sorted_rows(landing.landed_lines(pages_df), "sku") == [
        ("a",),
        ("b",),
    ]


def test_typed_records_are_cast_to_strings(spark):
    typed_df = make_df(spark, [(2, 7.5), (None, None)], "qty int, unit_price double")
    landed_df = landing.cast_to_strings(typed_df)
    assert landed_df.dtypes == [(name, "string") for name in ORDER_COLUMNS]
    assert collect_sorted_rows(landed_df, "qty", "unit_price", "sku") == [
        (None, None, None),
        ("2", "7.5", None),
    ]
