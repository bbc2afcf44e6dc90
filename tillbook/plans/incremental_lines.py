"""Merge the change feed into the clean and quarantine tables, rewriting only affected partitions.

A warehouse's source is its raw snapshot, with the latest merged message applied for each line key.
Every job here leaves both tables as a full cleaning of that source would, regardless of load order,
and is safe to rerun after a failure. The tables must be partitioned by date; see
`orders.clean_orders`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators import changes, cleaning
from tillbook.operators.frames import latest_per_key, union_by_name
from tillbook.operators.sieve import BloomFilter, SparseLookup
from tillbook.operators.skew import join_lookup
from tillbook.plans import orders
from tillbook.policy import RULES, Rule
from tillbook.schemas import LINE_KEY, ORDER_COLUMNS, AGGREGATION_COLUMNS, VERSION_ORDER
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Table, distinct_values
from tillbook.sources.warehouse import Warehouse


def merge_feed(
    warehouse: Warehouse, feed: DataFrame, rules: Sequence[Rule] = RULES
) -> None:
    """Insert, update or delete each line per its latest message; quarantine keyless messages."""
    _merge_messages(
        warehouse,
        changes.filter_keyed_rows(feed),
        rules,
        set_aside=changes.reject_missing_keys(feed),
    )


def mark(warehouse: Warehouse) -> datetime | None:
    """Return the watermark saved by `load_after_watermark`, or else the latest clean order time."""
    if stored_watermark := warehouse.clean.head().notes.get("mark"):
        return datetime.fromisoformat(stored_watermark)
    return changes.latest_order_time(warehouse.clean.read())


def load_after_watermark(
    warehouse: Warehouse, feed: DataFrame, rules: Sequence[Rule] = RULES
) -> None:
    """Load feed lines ordered after the watermark, upserting valid ones and quarantining the rest.

    This misses late-arriving lines and updates that leave the order time unchanged; see
    `changes.missed_by_watermark`.
    """
    # Persist the watermark first, so that a rerun after a failure selects the same messages.
    watermark = mark(warehouse) or datetime.min
    warehouse.clean.note(mark=watermark.isoformat())
    batch = changes.filter_keyed_rows(feed).filter(
        changes.is_after_watermark(watermark)
    )
    validated = materialize(orders.with_reject_reason(warehouse, batch, rules))
    valid = validated.filter("reject_reason IS NULL").drop("reject_reason")
    _merge_messages(
        warehouse, valid, rules, set_aside=validated.filter("reject_reason IS NOT NULL")
    )
    # Superseded versions also advance the watermark, or a rerun would treat them as new lines.
    if new_watermark := changes.latest_order_time(cleaning.cast_lines(valid)):
        warehouse.clean.note(mark=new_watermark.isoformat())


def release_quarantine(
    warehouse: Warehouse, feed: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Merge messages that correct quarantined lines, moving those lines to the clean table.

    Returns the pre-merge quarantine rows with their resolution, excluding redundant duplicates.
    """
    quarantine = warehouse.quarantine.read()
    # Few feed lines match a quarantined key, so filter out the rest before any wide shuffle.
    quarantined_keys = materialize(quarantine.select(*LINE_KEY).distinct())
    matched = materialize(join_lookup(feed, quarantined_keys, LINE_KEY, "left_semi"))
    latest = materialize(changes.get_latest_versions(matched))
    validated = orders.with_reject_reason(warehouse, latest, rules)
    resolved = materialize(changes.resolve_quarantine(quarantine, validated))
    corrections = (
        resolved.filter("resolution = 'released'").select("feed_id").distinct()
    )
    _merge_messages(warehouse, latest.join(corrections, "feed_id", "left_semi"), rules)
    return resolved.filter("resolution IS NOT NULL")


def _merge_messages(
    warehouse: Warehouse,
    messages: DataFrame,
    rules: Sequence[Rule],
    set_aside: DataFrame | None = None,
) -> None:
    merged = warehouse.merged_messages
    feed_quarantine = warehouse.rejected_messages
    new_messages = _filter_new_messages(merged, messages)
    updates = changes.get_latest_versions(new_messages.drop("arrival_date"))
    if merged.exists():
        existing = changes.LineKeys(new_messages).among(
            merged.read().select(*LINE_KEY, *VERSION_ORDER)
        )
        existing = latest_per_key(existing, LINE_KEY, VERSION_ORDER)
        updates = changes.filter_newer_rows(updates, existing, LINE_KEY, VERSION_ORDER)
    updates = materialize(orders.with_reject_reason(warehouse, updates, rules))
    keys = changes.LineKeys(updates)
    rejected = updates.filter("reject_reason IS NOT NULL")
    all_rejected = rejected if set_aside is None else rejected.unionByName(set_aside)
    run_concurrently(
        warehouse.spark,
        lambda: _update_clean(warehouse, keys, updates.filter("reject_reason IS NULL")),
        lambda: _update_quarantine(warehouse.quarantine, keys, rejected),
        lambda: _upsert_messages(
            feed_quarantine,
            materialize(_filter_new_messages(feed_quarantine, all_rejected)),
        ),
    )
    # Record the messages as merged last: until this commits, a rerun simply repeats the merge.
    _upsert_messages(merged, new_messages)


def _update_clean(
    warehouse: Warehouse, keys: changes.LineKeys, valid: DataFrame
) -> None:
    """Replace the lines matching `keys`, first recording signed deltas for the running totals."""
    clean = warehouse.clean
    merge_columns = (*LINE_KEY, "_feed_id", "_merge_action")
    stored = clean.read_stored().select(
        *merge_columns, "order_date", *AGGREGATION_COLUMNS
    )
    matched = materialize(keys.among(stored))
    merge_lookup = SparseLookup(matched.select(*merge_columns), LINE_KEY)
    action = """CASE WHEN _merge_action IS NULL THEN 'inserted'
                     WHEN _feed_id = feed_id THEN _merge_action
                     ELSE 'updated' END AS _merge_action"""
    with_action = merge_lookup.join(valid, "left").selectExpr(
        *ORDER_COLUMNS, action, "feed_id AS _feed_id"
    )
    incoming = materialize(orders.with_order_date(cleaning.cast_lines(with_action)))
    if dates := distinct_values(union_by_name(matched, incoming), "order_date"):
        deltas = union_by_name(
            matched.selectExpr(*AGGREGATION_COLUMNS, "-1 AS sign"),
            incoming.selectExpr(*AGGREGATION_COLUMNS, "1 AS sign"),
        )
        revision = orders.next_revision(warehouse)
        warehouse.line_changes.put_partition(deltas, "edition", revision)
        unchanged = changes.LineKeys(matched).others(
            clean.read_to_rewrite(dates), "order_date"
        )
        clean.replace_partitions(
            incoming, "order_date", dates, unchanged, edition=revision
        )


def _update_quarantine(
    quarantine: Table, keys: changes.LineKeys, rejected: DataFrame
) -> None:
    incoming = orders.with_order_month(rejected.select(*ORDER_COLUMNS, "reject_reason"))
    matched = keys.among(quarantine.read_stored())
    if months := distinct_values(union_by_name(matched, incoming), "order_month"):
        unchanged = keys.others(quarantine.read_to_rewrite(months), "order_month")
        quarantine.replace_partitions(incoming, "order_month", months, unchanged)


def _filter_new_messages(table: Table, messages: DataFrame) -> DataFrame:
    """Deduplicate messages and drop those already in the table (redeliveries and reruns).

    The result's lineage includes `messages` but not `table`, so it is safe to write to the table.
    """
    incoming = messages.select(
        *dict.fromkeys([*VERSION_ORDER, *ORDER_COLUMNS, *messages.columns])
    )
    incoming = incoming.withColumn("arrival_date", F.expr("date(arrived_at)"))
    ids = incoming.select("feed_id")
    existing_ids = ids.limit(0)
    if table.exists():
        existing_ids = table.read_stored(
            distinct_values(incoming, "arrival_date")
        ).select("feed_id")
    new, possible_duplicates = BloomFilter(
        union_by_name(ids, existing_ids), ["feed_id"], only_repeated=True
    ).split(incoming)
    return union_by_name(
        new,
        materialize(
            possible_duplicates.join(existing_ids, "feed_id", "left_anti").distinct()
        ),
    )


def _upsert_messages(table: Table, messages: DataFrame) -> None:
    if not (table.exists() and messages.isEmpty()):
        table.upsert(messages, ["feed_id"], "arrival_date")
