"""Land the order API's paginated responses as raw lines with string columns.

All columns stay strings because a single field can mix JSON integers, decimals and strings; casting
happens after cleaning. A response is usable if its status is 200 and its body is a complete JSON
array of objects. For each page, the most recently fetched usable response is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.payloads import infer_record_schemas, parse_string_records
from tillbook.operators.frames import latest_per_key, union_by_name
from tillbook.operators.ordered import next_value, scan_in_order
from tillbook.operators.skew import join_salted
from tillbook.schemas import ORDER_COLUMNS
from tillbook.sources.scratch import materialize

PAGE_KEY = ("pull_id", "range_start")
FETCH_ORDER = ("fetched_at", "page_id")

# The API sends this many records per page; a shorter page ends the pull.
PAGE_SIZE = 1000


def cast_to_strings(
    records: DataFrame, columns: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Cast records to all-string raw lines. Nulls are preserved and missing columns become null."""
    values = {
        name: F.col(name) if name in records.columns else F.lit(None)
        for name in columns
    }
    return records.select(
        *(value.cast("string").alias(name) for name, value in values.items())
    )


def read_responses(pages: DataFrame) -> DataFrame:
    """Parse each response payload into `records`, which is null for unusable responses."""
    records = F.when(
        F.col("http_status") == 200, parse_string_records("payload", ORDER_COLUMNS)
    )
    # The generator blocks filter pushdown, so using `records` never parses a payload again.
    return pages.withColumn("records", F.explode(F.array(records)))


def latest_usable_responses(
    responses: DataFrame, content_col: str = "records"
) -> DataFrame:
    """Return the latest usable response for each page, with only `content_col` as its content."""
    usable = responses.filter("records IS NOT NULL").select(
        *PAGE_KEY, *FETCH_ORDER, content_col
    )
    return latest_per_key(usable, PAGE_KEY, FETCH_ORDER)


def landed_lines(pages: DataFrame) -> DataFrame:
    """Explode each page's latest usable response into raw lines, keeping duplicate records."""
    return latest_usable_responses(read_responses(pages)).select(F.inline("records"))


def source_totals(pages: DataFrame) -> DataFrame:
    """Return the highest record count reported by the source per pull, without reading payloads."""
    return pages.groupBy("pull_id").agg(F.max("source_total").alias("source_total"))


def reconcile_pulls(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Reconcile each pull's fetched and landed counts against the total reported by the source."""
    per_page = (
        read_responses(pages)
        .withColumn("size", F.array_size("records"))
        .groupBy(*PAGE_KEY)
        .agg(
            F.count("*").alias("responses"),
            F.count("size").alias("usable"),
            F.max_by("size", F.when(F.isnotnull("size"), F.struct(*FETCH_ORDER))).alias(
                "size"
            ),
        )
    )
    is_expected = (
        f"range_start BETWEEN 0 AND source_total AND range_start % {page_size} = 0"
    )
    expected_pages = f"if(source_total < 0, 0, source_total DIV {page_size} + 1)"
    return (
        join_salted(per_page, source_totals(pages), ["pull_id"], probe=pages)
        .groupBy("pull_id", "source_total")
        .agg(
            F.sum("responses").alias("responses"),
            F.expr("sum(responses - usable) AS unusable_responses"),
            F.count("size").alias("landed_pages"),
            F.expr("coalesce(sum(size), 0) AS landed_rows"),
            F.expr(
                f"{expected_pages} - count_if(usable > 0 AND {is_expected}) AS missing_pages"
            ),
        )
        .selectExpr(
            "pull_id",
            "responses",
            "unusable_responses",
            "landed_pages",
            "landed_rows",
            "source_total",
            "missing_pages",
            "coalesce(landed_rows = source_total AND missing_pages = 0, false) AS reconciled",
        )
    )


def page_gaps(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return each contiguous range of a pull's expected pages that have no usable response.

    A pull ends at its first short page, regardless of the reported total. Until one has landed, the
    last gap is `open_ended`: it extends to the reported total, the highest requested page or the
    page after the last full one, and more pages may follow. Gaps are ranges, so a grossly inflated
    total produces one row rather than one per page.
    """
    is_aligned = f"range_start >= 0 AND range_start % {page_size} = 0"
    responses = read_responses(pages.filter(is_aligned)).withColumn(
        "size", F.array_size("records")
    )
    landed = materialize(
        latest_usable_responses(responses, "size").selectExpr(
            "pull_id",
            f"range_start DIV {page_size} AS page_no",
            f"size < {page_size} AS is_short",
        )
    )
    max_page_no = f"greatest(source_total, range_start, 0) DIV {page_size}"
    bounds = materialize(
        union_by_name(
            landed, pages.selectExpr("pull_id", f"{max_page_no} AS furthest_no")
        )
        .groupBy("pull_id")
        .agg(
            F.expr("min(if(is_short, page_no, NULL)) AS short_no"),
            F.expr("max(coalesce(page_no + 1, furthest_no)) AS open_no"),
        )
    )
    in_range = join_salted(landed, bounds, ["pull_id"]).filter(
        "short_no IS NULL OR page_no <= short_no"
    )
    sentinel_pages = "explode(array(-1L, coalesce(short_no, open_no) + 1)) AS page_no"
    with_next_page = scan_in_order(
        union_by_name(in_range, bounds.selectExpr("*", sentinel_pages)),
        ["pull_id"],
        ["page_no"],
        probe=landed,
        next_no=next_value(F.col("page_no")),
    )
    return with_next_page.filter("next_no > page_no + 1").selectExpr(
        "pull_id",
        f"(page_no + 1) * {page_size} AS first_range_start",
        f"(next_no - 1) * {page_size} AS last_range_start",
        "next_no - page_no - 1 AS pages",
        "short_no IS NULL AND next_no > open_no AS open_ended",
    )


def source_fields(
    pages: DataFrame, expected_fields: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Count landed records per field and JSON type, including expected fields that are missing.

    Records are grouped by schema first, so only the few distinct schemas are exploded.
    """
    schema_counts = (
        latest_usable_responses(read_responses(pages), "payload")
        .select(F.explode(infer_record_schemas("payload")).alias("shape"))
        .groupBy("shape")
        .agg(F.count("*").alias("records"))
        .withColumn("wanted", F.lit(list(expected_fields)))
    )
    # If a JSON object has duplicate keys, use the last value, as landing does.
    present = """filter(shape, (field, i) ->
        NOT array_contains(slice(shape.field_name, i + 2, size(shape)), field.field_name))"""
    absent = """transform(array_except(wanted, shape.field_name),
        name -> struct(name AS field_name, 'absent' AS json_kind))"""
    return (
        schema_counts.selectExpr(f"inline(concat({present}, {absent}))", "records")
        .groupBy("field_name", "json_kind")
        .agg(F.sum("records").alias("records"))
        .withColumn("expected", F.col("field_name").isin(*expected_fields))
    )
