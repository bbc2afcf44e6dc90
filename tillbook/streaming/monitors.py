"""Streaming monitors that catch feed and refresh log issues without waiting for a daily check."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.times import timestamp_literal
from tillbook.operators import cleaning, monitoring, rates
from tillbook.operators.frames import union_by_name
from tillbook.operators.monitoring import MAX_SILENCE
from tillbook.operators.skew import join_lookup
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.sources.scratch import cached, materialize
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.job import StreamJob, is_batch_committed, deduplicate_keys


class QualityMonitor(StreamJob):
    """Counts rejected, missing-rate and late messages per arrival-time window in `windows`."""

    def __init__(
        self,
        warehouse: Warehouse,
        quotes: DataFrame,
        policy: Policy = DEFAULT_POLICY,
        length: str = "24 hours",
        slide: str = "6 hours",
        late_after: timedelta = timedelta(hours=24),
    ) -> None:
        super().__init__(warehouse, "quality_monitor")
        self._rules = policy.rules
        self._calendar = rates.build_quote_calendar(quotes, policy.currencies)
        self._window = F.window("arrived_at", length, slide)
        self._late_after = late_after
        self.windows = warehouse.table("live_quality_windows")

    def updates(self, stream: DataFrame) -> DataFrame:
        """Return each message's quality metric inputs, dropping redeliveries."""
        validated = cleaning.cast_lines(
            stream.withColumn("is_clean", cleaning.passes(self._rules))
        )
        metric_inputs = validated.select(
            "feed_id",
            "arrived_at",
            "is_clean",
            (F.expr("arrived_at - order_ts") > F.lit(self._late_after)).alias(
                "is_late"
            ),
            "currency",
            "fx_reference_date",
        )
        return deduplicate_keys(metric_inputs, metric_inputs.columns)

    def store(self, updates: DataFrame, batch: int) -> None:
        if is_batch_committed(self.windows, updates, batch):
            return
        counts = (
            self._calendar.with_rate(updates)
            .withColumn("window", self._window)
            .selectExpr(
                "window.start AS window_start",
                "1L AS messages",
                "bigint(NOT is_clean) AS rejected",
                "bigint(is_clean AND rate_to_eur IS NULL) AS missing_rates",
                "bigint(is_late IS TRUE) AS late_messages",
            )
        )
        if self.windows.exists():
            counts = counts.unionByName(self.windows.read().drop("reject_share"))
        metrics = counts.groupBy("window_start").agg(
            F.sum("messages").alias("messages"),
            F.sum("rejected").alias("rejected"),
            (F.sum("rejected") / F.sum("messages")).alias("reject_share"),
            F.sum("missing_rates").alias("missing_rates"),
            F.sum("late_messages").alias("late_messages"),
        )
        self.windows.replace(metrics, batch=batch)


class FreshnessMonitor(StreamJob):
    """Maintains `alerts` for periods over `max_silence` with no success in `refresh_steps`.

    The clock is the log's maximum event time, so entries from other workspaces reveal an inactive
    one. Only workspaces that appear in a batch, or whose deadline expires during it, are
    recomputed. This also lets a late-arriving success correct an alert.
    """

    def __init__(
        self, warehouse: Warehouse, max_silence: timedelta = MAX_SILENCE
    ) -> None:
        super().__init__(warehouse, "silence_watch")
        self._max_silence = max_silence
        self._signs = warehouse.buckets("live_refresh_signs", "workspace_id")
        self._deadlines = warehouse.buckets("live_refresh_deadlines", "workspace_id")
        self._alerts = warehouse.buckets("live_refresh_alerts", "workspace_id")
        self.alerts = self._alerts.table

    def updates(self, stream: DataFrame) -> DataFrame:
        """Return the heartbeats that the batch adds or updates."""
        return monitoring.heartbeats(stream)

    def store(self, updates: DataFrame, batch: int) -> None:
        # Alerts are committed last, with the clock, so a retry finds the same workspaces due.
        previous_clock = datetime.fromisoformat(
            self.alerts.head().notes.get("clock", str(datetime.min))
        )
        with cached(updates):
            clock = max(
                previous_clock,
                updates.agg(F.max("last_seen")).first()[0] or previous_clock,
            )
            self._signs.upsert(updates, ["workspace_id", "success_at"])
            workspaces = materialize(
                self._with_due(updates.select("workspace_id"), previous_clock, clock)
            )
        stored_heartbeats = self._signs.read_near(workspaces)
        heartbeats = join_lookup(
            stored_heartbeats, workspaces, ["workspace_id"], "left_semi"
        )
        intervals = materialize(
            monitoring.silence_intervals(heartbeats, self._max_silence)
        )
        deadlines = intervals.filter("recovered_at IS NULL").select(
            "alert_at", "workspace_id"
        )
        self._deadlines.upsert(deadlines, ["workspace_id"])
        tombstones = workspaces.withColumn("is_cleared", F.lit(True))
        alerts = union_by_name(monitoring.silence_alerts(intervals, clock), tombstones)
        self._alerts.upsert(
            alerts, ["workspace_id"], remove="is_cleared", clock=str(clock)
        )

    def _with_due(
        self, workspaces: DataFrame, previous_clock: datetime, clock: datetime
    ) -> DataFrame:
        if self._deadlines.table.exists():
            is_due = F.col("alert_at").between(
                timestamp_literal(previous_clock), timestamp_literal(clock)
            )
            due = self._deadlines.table.read().filter(is_due)
            workspaces = workspaces.union(due.select("workspace_id"))
        return workspaces.distinct()
