"""Streaming jobs that clean, version and match order lines from `order_feed`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import FINGERPRINT_COLUMNS, fingerprint
from tillbook.operators import changes, cleaning
from tillbook.operators.frames import union_by_name
from tillbook.policy import DUPLICATE_ROW, RULES, Rule
from tillbook.schemas import LINE_KEY, ORDER_COLUMNS, VERSION_ORDER
from tillbook.sources.scratch import cached, materialize
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.job import (
    PARTITION_COLUMN,
    StreamJob,
    is_batch_committed,
    select_version_per_key,
    deduplicate_keys,
    with_batch_hour,
)


class LineCleaningJob(StreamJob):
    """Appends each message once: typed rows to `clean`, rejects with a reason to `quarantine`.

    Redelivered messages are ignored. A new message with the same content as an earlier one is a
    duplicate row, no matter how much later it arrives. The state holds only fingerprints and ids,
    not full lines, and each batch is written to its own partition.
    """

    def __init__(self, warehouse: Warehouse, rules: Sequence[Rule] = RULES) -> None:
        super().__init__(warehouse, "line_cleaning")
        self._rules = rules
        self.clean = warehouse.table("live_orders_clean")
        self.quarantine = warehouse.table("live_orders_quarantine")

    def updates(self, stream: DataFrame) -> DataFrame:
        """Emit each fingerprint's payloads, its new message ids, and a marker when first seen."""
        lines = stream.withColumns(fingerprint(ORDER_COLUMNS))
        # Each row gets two deduplication keys: by message (with its id) and by content (null id).
        dedup_keys = lines.selectExpr(
            *FINGERPRINT_COLUMNS, "explode(array(feed_id, NULL)) AS feed_id"
        )
        payloads = lines.select(
            *FINGERPRINT_COLUMNS, F.struct(*ORDER_COLUMNS).alias("line")
        )
        return union_by_name(deduplicate_keys(dedup_keys, dedup_keys.columns), payloads)

    def store(self, updates: DataFrame, batch: int) -> None:
        reject_reason = F.when(
            F.col("is_new_text"), cleaning.first_failed_rule(self._rules)
        )
        new_messages = (
            updates.groupBy(*FINGERPRINT_COLUMNS)
            .agg(
                F.first("line", ignorenulls=True).alias("line"),
                F.count("feed_id").alias("copies"),
                F.expr("bool_or(line IS NULL AND feed_id IS NULL) AS is_new_text"),
            )
            .filter("copies > 0")
            .select("line.*", "copies", "is_new_text")
            .withColumn("reject_reason", reject_reason.otherwise(DUPLICATE_ROW))
        )
        with cached(new_messages, together=ORDER_COLUMNS) as validated:
            if not is_batch_committed(self.clean, validated, batch):
                self.clean.put_partition(
                    cleaning.accepted(validated), "batch", batch, batch=batch
                )
            if not is_batch_committed(self.quarantine, validated, batch):
                rejected = cleaning.build_quarantine(validated)
                self.quarantine.put_partition(rejected, "batch", batch, batch=batch)


class CurrentLinesJob(StreamJob):
    """Upserts the latest version of each line into `lines`. A rejected version deletes its line."""

    def __init__(self, warehouse: Warehouse, rules: Sequence[Rule] = RULES) -> None:
        super().__init__(warehouse, "current_lines")
        self._rules = rules
        self.lines = warehouse.table("live_orders_current")

    def updates(self, stream: DataFrame) -> DataFrame:
        """Return the latest version seen so far of each line in the batch."""
        value_columns = [name for name in stream.columns if name not in LINE_KEY]
        latest = select_version_per_key(
            changes.filter_keyed_rows(stream),
            LINE_KEY,
            VERSION_ORDER,
            value_columns,
            F.max_by,
        )
        latest = latest.select(
            *ORDER_COLUMNS, "feed_id", "arrived_at", PARTITION_COLUMN
        )
        return cleaning.cast_lines(
            latest.withColumn("rejected", ~cleaning.passes(self._rules))
        )

    def store(self, updates: DataFrame, batch: int) -> None:
        self.lines.upsert(
            materialize(updates), LINE_KEY, PARTITION_COLUMN, remove="rejected"
        )


class RefundMatchingJob(StreamJob):
    """Matches each refunded line to its sale in `matches`, regardless of arrival order.

    The snapshot's sales are materialized once at startup, sorted by key, for per-batch lookups.
    """

    def __init__(self, warehouse: Warehouse, snapshot: DataFrame) -> None:
        super().__init__(warehouse, "refund_matching")
        self._sold = materialize(changes.sold_lines(snapshot))
        self.matches = warehouse.table("live_refund_matches")

    def updates(self, stream: DataFrame) -> DataFrame:
        """Return the refunded lines whose sale or refund is in the batch."""
        return changes.refunded_lines(
            with_batch_hour(stream), F.min(PARTITION_COLUMN).alias(PARTITION_COLUMN)
        )

    def store(self, updates: DataFrame, batch: int) -> None:
        matched = changes.match_refunds(materialize(updates), self._sold)
        self.matches.upsert(materialize(matched), LINE_KEY, PARTITION_COLUMN)
