"""Jobs that land, profile and clean order lines. Each overwrites its tables, so reruns are safe."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.functions.parsing import parse_timestamp
from tillbook.operators import changes, cleaning, landing, profiling, proposals
from tillbook.operators.frames import row_counts, combine_single_rows
from tillbook.plans.reporting import log_dataframe, log
from tillbook.policy import RULES, Rule
from tillbook.session import run_concurrently
from tillbook.sources.warehouse import Warehouse


class ReconciliationError(RuntimeError):
    """Raised when a stored table does not have the expected row count or schema."""


def land_pages(warehouse: Warehouse, pages: DataFrame) -> Row:
    """Load the API responses into the raw table; return `landed_rows` and `source_total`.

    Pages with no usable response leave rows missing, which is logged and does not fail the job.
    """
    warehouse.raw.replace(landing.landed_lines(pages))
    stored = warehouse.raw.read()
    expected = landing.source_totals(pages).selectExpr(
        "sum(source_total) AS source_total"
    )
    (totals,) = log_dataframe(
        "Landed rows", combine_single_rows(row_counts(landed_rows=stored), expected)
    )
    if totals.landed_rows != totals.source_total:
        log.warning("Landed %s rows, but the source claims %s", *totals)
    return totals


def source_lines(warehouse: Warehouse, snapshot: DataFrame | None = None) -> DataFrame:
    """Return `snapshot` (the raw table by default) with all merged messages applied."""
    snapshot = warehouse.raw.read() if snapshot is None else snapshot
    merged = warehouse.merged_messages
    return (
        changes.apply_change_feed(snapshot, merged.read())
        if merged.exists()
        else snapshot
    )


def store_profile(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Store a raw table's profile overview and value counts; return the overview."""
    overview = warehouse.table("profile_overview")
    value_counts = warehouse.table("profile_value_counts")
    run_concurrently(
        warehouse.spark,
        lambda: overview.replace(profiling.raw_profile(raw)),
        lambda: value_counts.replace(profiling.value_counts(raw)),
    )
    return overview.read()


def clean_orders(
    warehouse: Warehouse,
    raw: DataFrame,
    rules: Sequence[Rule] = RULES,
    by_date: bool = False,
) -> Row:
    """Write the clean and quarantine tables, and verify that no rows were lost or duplicated.

    Returns `raw_rows`, `clean_rows` and `quarantine_rows`. See `store_lines` for `by_date`.
    """
    validated = _with_approved_rules(warehouse, cleaning.validate_lines(raw, rules))
    valid = validated.filter("reject_reason IS NULL")
    pre_cast_metrics = Observation()
    accepted = cleaning.accepted(
        valid.observe(pre_cast_metrics, F.count("*").alias("rows"))
    )
    store_lines(
        warehouse, accepted, cleaning.build_quarantine(validated), rules, by_date
    )
    clean = warehouse.clean.read()
    quarantine = warehouse.quarantine.read()
    (counts,) = log_dataframe(
        "Cleaning",
        row_counts(raw_rows=raw, clean_rows=clean, quarantine_rows=quarantine),
    )
    if counts.clean_rows + counts.quarantine_rows != counts.raw_rows:
        raise ReconciliationError(f"Clean and quarantined rows don't add up: {counts}")
    # Observed metrics are missing for empty writes and inflated by stage retries; recount if so.
    is_confirmed = (
        counts.clean_rows > 0 and pre_cast_metrics.get["rows"] == counts.clean_rows
    )
    pre_cast_count = counts.clean_rows if is_confirmed else valid.count()
    counts = Row(**counts.asDict(), rows_before_typing=pre_cast_count)
    if counts.clean_rows != counts.rows_before_typing:
        raise ReconciliationError(f"Typing changed the number of rows: {counts}")
    require_schema(clean, schemas.ORDERS_CLEAN)
    require_schema(quarantine, schemas.ORDERS_QUARANTINE)
    return counts


def store_quarantine(
    warehouse: Warehouse, raw: DataFrame, rules: Sequence[Rule] = RULES
) -> None:
    """Write only the quarantine table, and log its row count per reject reason."""
    validated = _with_approved_rules(warehouse, cleaning.validate_lines(raw, rules))
    _replace_quarantine(
        warehouse,
        cleaning.build_quarantine(validated),
        is_partitioned_by_date(warehouse),
    )
    breakdown = cleaning.reason_breakdown(warehouse.quarantine.read())
    log_dataframe("Quarantined rows", breakdown, len(cleaning.reasons(rules)))


def store_lines(
    warehouse: Warehouse,
    clean: DataFrame,
    quarantine: DataFrame,
    rules: Sequence[Rule] = RULES,
    by_date: bool = False,
) -> None:
    """Overwrite the clean and quarantine tables.

    `by_date` partitions them by date, which merges require. Once partitioned, they remain so.
    """
    by_date = by_date or is_partitioned_by_date(warehouse)
    # Write the clean table last, so that an up-to-date one always has a matching quarantine.
    _replace_quarantine(warehouse, quarantine, by_date)
    revision = next_revision(warehouse)
    metadata = {
        "inputs": _inputs(warehouse, rules),
        "cleaned_in": revision,
        "edition": revision,
    }
    if by_date:
        with_merge_columns = clean.selectExpr(
            "*", "'kept' AS _merge_action", "bigint(NULL) AS _feed_id"
        )
        warehouse.clean.replace(
            with_order_date(with_merge_columns), "order_date", **metadata
        )
    else:
        warehouse.clean.replace(clean, **metadata)


def is_partitioned_by_date(warehouse: Warehouse) -> bool:
    """Return whether the clean table is partitioned, as merges require."""
    return bool(warehouse.clean.head().partition_by)


def current_revision(warehouse: Warehouse, rules: Sequence[Rule] = RULES) -> int:
    """Return the clean table's revision, which increases whenever its lines change.

    Returns 0 if the table was never written, or was built from different raw data or rules.
    """
    head = warehouse.clean.head()
    inputs = _inputs(warehouse, rules)
    is_current = head.notes.get("inputs", inputs) == inputs
    return head.notes.get("edition", head.version) if is_current else 0


def next_revision(warehouse: Warehouse) -> int:
    """Return the clean table's next revision. Retrying a failed write reuses the same number."""
    head = warehouse.clean.head()
    return head.notes.get("edition", head.version) + 1


def approve_rules(warehouse: Warehouse, rule_proposals: DataFrame) -> None:
    """Activate newly approved rules for all subsequent cleaning runs and merges."""
    table = warehouse.approved_rules
    approved = rule_proposals.filter("decision = 'approved'").drop("decision")
    new_rules = approved.withColumn("approval_no", F.lit(table.head().version + 1))
    active_rules = table.read() if table.exists() else new_rules.limit(0)
    new_rules = new_rules.join(active_rules.select("rule_id"), "rule_id", "left_anti")
    if not new_rules.isEmpty():
        table.replace(active_rules.unionByName(new_rules))


def with_reject_reason(
    warehouse: Warehouse, lines: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Add `reject_reason` to raw lines, applying `rules` and the warehouse's approved rules."""
    validated = lines.withColumn("reject_reason", cleaning.first_failed_rule(rules))
    return _with_approved_rules(warehouse, validated)


def with_order_date(clean: DataFrame) -> DataFrame:
    """Add `order_date`, the partition column of the clean table."""
    return clean.withColumn("order_date", F.expr("date(order_ts)"))


def with_order_month(quarantine: DataFrame) -> DataFrame:
    """Add `order_month`, the partition column of the much smaller quarantine table."""
    order_date = parse_timestamp("order_ts").cast("date")
    return quarantine.withColumn("order_month", F.trunc(order_date, "month"))


def require_schema(df: DataFrame, schema: str) -> None:
    """Raise `ReconciliationError` unless column names, types and order exactly match `schema`."""
    actual = df.schema.simpleString()
    expected = StructType.fromDDL(schema).simpleString()
    if actual != expected:
        raise ReconciliationError(f"Expected {expected}, found {actual}")


def _inputs(warehouse: Warehouse, rules: Sequence[Rule]) -> dict[str, Any]:
    return {
        "raw": warehouse.raw.head().version,
        "rules": [[rule.reason, rule.setting] for rule in rules],
        "approved_rules": warehouse.approved_rules.head().version,
    }


def _with_approved_rules(warehouse: Warehouse, validated: DataFrame) -> DataFrame:
    approved = warehouse.approved_rules
    return (
        proposals.reject_matching(validated, approved.read())
        if approved.exists()
        else validated
    )


def _replace_quarantine(
    warehouse: Warehouse, rejected: DataFrame, by_date: bool
) -> None:
    if by_date:
        warehouse.quarantine.replace(with_order_month(rejected), "order_month")
    else:
        warehouse.quarantine.replace(rejected)
