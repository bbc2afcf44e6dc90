"""Factories for test input rows. All values, including email addresses, are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path
from typing import Any
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.sources.inputs import INPUT_SCHEMAS

Record = dict[str, Any]


def make_line(**overrides: Any) -> Record:
    """Build a raw order line. The defaults give a valid line worth EUR 10."""
    return {
        "order_id": "A1",
        "customer_id": "1",
        "customer_email": "one@shop.example",
        "order_ts": "2025-03-04T10:11:12",
        "status": "completed",
        "channel": "web",
        "sku": "P-1",
        "product_name": "Plain almanac",
        "category": "Books",
        "qty": "1",
        "unit_price": "10",
        "currency": "EUR",
        "country": "RO",
        "fx_reference_date": "2025-03-04",
    } | overrides


def message(feed_id: int, arrived_at: str, **overrides: Any) -> Record:
    return {
        "feed_id": feed_id,
        "arrived_at": datetime.fromisoformat(arrived_at),
    } | make_line(**overrides)


def make_quote(
    quote_id: int,
    quote_date: str,
    rate: float | None,
    published_at: str = "",
    currency: str = "RON",
) -> Record:
    return {
        "quote_id": quote_id,
        "quote_date": date.fromisoformat(quote_date),
        "currency": currency,
        "rate": rate,
        "published_at": datetime.fromisoformat(published_at or f"{quote_date} 16:00"),
    }


def make_page(
    page_id: int, body: list[Record] | str | None, **overrides: Any
) -> Record:
    return {
        "page_id": page_id,
        "pull_id": 1,
        "range_start": 0,
        "fetched_at": datetime(2025, 9, 8),
        "http_status": 200,
        "source_total": None,
        "payload": json.dumps(body) if isinstance(body, list) else body,
    } | overrides


def make_rule_proposal(
    rule_id: int, column: str | None, test_kind: str | None, operand: str | None
) -> Record:
    """Build an approved rule that is the only rule in its proposal."""
    return {
        "rule_id": rule_id,
        "proposal_id": rule_id,
        "column_name": column,
        "test_kind": test_kind,
        "operand": operand,
        "decision": "approved",
    }


def make_df(
    spark: SparkSession, rows: Iterable[Record | tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from rows. `schema` is a DDL string or the name of an input table."""
    spark_schema = StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    return spark.createDataFrame(_to_arrow_table(rows, spark_schema), spark_schema)


def add_input_file(data_dir: Path, name: str, rows: Iterable[Record]) -> None:
    """Append rows to an input table as a new Parquet file."""
    input_dir = data_dir / f"{name}.parquet"
    input_dir.mkdir(parents=True, exist_ok=True)
    table = _to_arrow_table(rows, StructType.fromDDL(INPUT_SCHEMAS[name]))
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    pq.write_table(table, input_dir / ".arriving")
    (input_dir / ".arriving").rename(input_dir / f"{uuid4().hex}.parquet")


def write_inputs(data_dir: Path, **inputs: list[Record]) -> str:
    """Write all input tables to `data_dir`. Omitted inputs are written as empty tables."""
    for name in INPUT_SCHEMAS:
        add_input_file(data_dir, name, inputs.get(name, []))
    return str(data_dir)


def _to_arrow_table(rows: Iterable[Record | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
