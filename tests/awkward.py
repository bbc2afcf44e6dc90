"""Edge-case inputs for a small shop. The corrupted text is synthetic test data.

Values are sampled from short lists, so duplicate keys, timestamp ties and rule overlaps are common.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from tests.rows import Record, make_page, make_rule_proposal, make_quote
from tillbook.operators.monitoring import REFRESH_STEPS
from tillbook.operators.quality import REPORT_FORMAT

# (typical values, edge cases) per raw column. Null, empty and blank are edge cases for all columns.
COLUMN_VALUES = {
    "order_id": ([f"A{n}" for n in range(40)], ["a1", "A1 ", "\t"]),
    "customer_id": (
        [str(10**10 + n) for n in range(60)],
        [" 10000000001 ", "010000000002", "7.0", "guest", "\t", "-5", "9" * 20],
    ),
    "customer_email": (
        [f"c{n}@shop.example" for n in range(900)],
        [" C1@Shop.Example ", "É@x"],
    ),
    "order_ts": (
        [
            "2025-01-31T23:59:59",
            "1741083072",
            "30/03/2025 03:30",
            "2025-06-30T10:00:00",
        ],
        [
            "31/04/2025 10:00",
            "2025-03-04 10:11:12",
            "978307200",
            "2025-03-30T03:30:59",
            "soon",
        ],
    ),
    "status": (
        ["completed"] * 4 + ["refunded"],
        ["test", "Completed", "test ", "pending"],
    ),
    "channel": (["web", "marketplace"], ["Web"]),
    "sku": (["P-1", "P-2", "P-3"], ["p-1", "P-ä", "P-😀"]),
    "product_name": (
        ["Plain almanac", "Loud radio"],
        ['12" disc, "new":5,\nline', "ŐSZI ALMANAC"],
    ),
    "category": (["Books", "Electronics", "Toys"], ["books", " Books", "\t", "\u00a0"]),
    "qty": (
        ["1", "2", "3"],
        ["0", "-1", " -2", "-1.0", "2.0", "+2", "two", "3000000000"],
    ),
    "unit_price": (
        ["1500", "1500.0", "2499.99", "1999.333"],
        [
            "0",
            "-0",
            "-9000",
            "999999",
            "9.99999e5",
            "0.01",
            "1.2e5",
            "5,50",
            " 7 ",
            "NaN",
            "1e999",
        ],
    ),
    "currency": (["EUR", "RON"], ["HUF", "MDL", "ron", "EUR "]),
    "country": (["RO", "RO", "DE", None], ["ro", "HU", 'a,"b"']),
    "fx_reference_date": (
        ["2025-03-01", "2025-03-04", "2025-06-30", "2025-07-02", "2025-07-09"],
        [
            "2025-3-4",
            "2025-03",
            "2025-03-04T08",
            "2025-02-30",
            "04/03/2025",
            "1999-01-01",
            "2085",
        ],
    ),
}


def generate_edge_case_inputs(seed: int = 0) -> dict[str, list[Record]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    raw_lines = _generate_raw_lines(rng)
    return {
        "orders_raw": raw_lines,
        "order_feed": _generate_feed(rng, raw_lines),
        "order_pages": _generate_pages(rng),
        "fx_quotes": _generate_quotes(),
        "fx_responses": _generate_responses(rng),
        "refresh_steps": _generate_step_logs(rng),
        "rule_proposals": _generate_rule_proposals(rng),
    }


def _generate_line(rng: Random) -> Record:
    return {
        column: rng.choice(
            typical if rng.random() < 0.85 else [None, "", "  ", *edge_cases]
        )
        for column, (typical, edge_cases) in COLUMN_VALUES.items()
    }


def _mutate_row(rng: Random, row: Record) -> Record:
    column = rng.choice(list(COLUMN_VALUES))
    return row | {column: _generate_line(rng)[column]}


def _add_duplicates(rng: Random, rows: list[Record]) -> list[Record]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 20
    return rng.sample(rows, len(rows))


def _generate_raw_lines(rng: Random) -> list[Record]:
    lines = [_generate_line(rng) for _ in range(400)]
    versions = [_mutate_row(rng, row) for row in rng.choices(lines, k=100)]
    return _add_duplicates(rng, lines + versions + [dict.fromkeys(COLUMN_VALUES)] * 2)


def _generate_feed(rng: Random, raw_lines: list[Record]) -> list[Record]:
    payloads: list[Record] = []
    for _ in range(260):
        existing = rng.choice(
            payloads if payloads and rng.random() < 0.5 else raw_lines
        )
        new = _generate_line(rng) | {
            "order_id": f"A{rng.randrange(35, 80)}",
            "order_ts": f"2025-07-{rng.randrange(1, 6):02d}T06:00:00",
        }
        refund = existing | {"status": "refunded"}
        payloads.append(
            rng.choice([new, new, existing, refund, _mutate_row(rng, existing)])
        )
    messages = [
        {
            "feed_id": n,
            "arrived_at": datetime(2025, 7, 1) + _random_hour_offset(rng, 6, 80),
        }
        | payload
        for n, payload in enumerate(payloads)
    ]
    return _add_duplicates(rng, messages)


def _generate_pages(rng: Random) -> list[Record]:
    records = [_generate_line(rng) for _ in range(150)]
    for record in records:
        record |= rng.choice([{}, {"qty": 2}, {"qty": 2.0}, {"unit_price": 1250.5}])
        record |= rng.choice(
            [{}, {}, {"gift": True}, {"tags": [1]}, {"meta": {"qty": 9}}]
        )
        record.pop(rng.choice([*COLUMN_VALUES, *range(60)]), None)
    pages = []
    for page_id in range(60):
        valid = json.dumps(
            rng.choices(records, k=rng.randrange(20)), indent=page_id % 2
        )
        invalid = [
            None,
            "",
            valid[:-1],
            valid + "]",
            "[null]",
            "[{}, 1]",
            "{}",
            "<html>",
            "null",
        ]
        pages.append(
            make_page(
                page_id,
                rng.choice([valid, valid, valid, "[]", rng.choice(invalid)]),
                pull_id=rng.randrange(8),
                range_start=rng.choice([0, 0, 1000, 2000, 4000, 500]),
                fetched_at=datetime(2025, 9, 8) + _random_hour_offset(rng, 1, 3),
                http_status=rng.choice([200] * 6 + [503, None]),
                source_total=rng.choice([None, None, 0, 12, 1000, 2500]),
            )
        )
    return [
        *pages,
        make_page(60, None, pull_id=8),
        make_page(61, records[:2], pull_id=9, source_total=2),
    ]


def _generate_rule_proposals(rng: Random) -> list[Record]:
    operators = [
        "equals",
        "contains",
        "missing",
        "unreadable",
        "below",
        "above",
        "Equals",
        None,
    ]
    rules = []
    for rule_id in range(300):
        column = rng.choice([*COLUMN_VALUES, "QTY", "weight", None])
        operand = rng.choice(
            [None, "", " ", "%", "1", *sum(COLUMN_VALUES.get(column, ()), [])]
        )
        decision = rng.choice(["approved", "Approved", None, *["declined"] * 12])
        overrides = {"proposal_id": rule_id // 3, "decision": decision}
        rules.append(
            make_rule_proposal(rule_id, column, rng.choice(operators), operand)
            | overrides
        )
    return rules


def _generate_quotes() -> list[Record]:
    return [
        make_quote(1, "2025-01-31", 4.91),
        make_quote(2, "2025-02-28", 4.93),
        make_quote(3, "2025-03-04", 4.97),
        make_quote(4, "2025-03-04", 4.99),
        make_quote(5, "2025-03-04", float("nan"), "2025-03-05 09:00"),
        make_quote(6, "2025-02-28", 4.87, "2025-07-05 06:00"),
        make_quote(7, "2025-06-30", 5.03, "2025-07-01 06:00"),
        make_quote(8, "2025-07-01", 5.09),
        make_quote(9, "2025-07-02", None),
        make_quote(10, "2025-07-03", 5.11),
        make_quote(11, "2025-07-07", 0.0),
        make_quote(12, "2025-07-08", -5.0),
        make_quote(13, "2025-07-09", float("inf")),
        make_quote(14, "2025-03-03", 401.3, currency="HUF"),
        make_quote(15, "2025-07-20", 399.7, currency="HUF"),
        make_quote(16, "2025-03-03", 2.0, currency="EUR"),
    ]


def _generate_responses(rng: Random) -> list[Record]:
    rates = ["4.91", "4.97", "5", "5.03e0", "0", "-1", "null", '"4.9"', "[4.9]"]
    bodies = [f'{{"base":"EUR","rates":{{"RON":{rate}}}}}' for rate in rates]
    bodies += [None, "busy", '{"rates":{"ron":4.9}}', bodies[0][:-1], f"[{bodies[0]}]"]
    dates = [*COLUMN_VALUES["fx_reference_date"][0][:4], "2025-12-24"]
    return [
        {
            "response_id": n,
            "requested_date": date.fromisoformat(rng.choice(dates)),
            "fetched_at": datetime(2025, 9, 8) + _random_hour_offset(rng, 24, 3),
            "http_status": rng.choice([200] * 5 + [500, None]),
            "payload": rng.choice(bodies),
        }
        for n in range(90)
    ]


def _generate_step_logs(rng: Random) -> list[Record]:
    entries: list[Record] = []
    for run_id in range(70):
        workspace_id = rng.randrange(12)
        start = datetime(2025, 7, 22) + _random_hour_offset(rng, 6, 32)
        step_names = ["fx_rates"] * rng.randrange(3) + list(
            REFRESH_STEPS[: rng.randint(1, 12)]
        )
        for index, step_name in enumerate(step_names):
            error_counts = rng.choices([0, 3], weights=[6, 1], k=2)
            report = REPORT_FORMAT % (
                *error_counts,
                rng.choice([100, 110, 111]),
                rng.randint(2, 3),
            )
            entries.append(
                {
                    "log_id": len(entries),
                    "workspace_id": workspace_id,
                    "run_id": run_id % 50,
                    "step_name": step_name,
                    "attempt": step_names[: index + 1].count(step_name),
                    "started_at": start,
                    "ended_at": rng.choice(
                        [start] * 4 + [start + timedelta(seconds=1.5), None]
                    ),
                    "outcome": rng.choice(
                        ["Succeeded"] * 12 + ["Failed", "TimedOut", None]
                    ),
                    "exit_value": rng.choice(
                        [report] * 6 + [report + "\n", report[:40], None]
                    ),
                }
            )
    return _add_duplicates(rng, entries)


def _random_hour_offset(rng: Random, step_hours: int, num_steps: int) -> timedelta:
    return timedelta(hours=step_hours * rng.randrange(num_steps))
