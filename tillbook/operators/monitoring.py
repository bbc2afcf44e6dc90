"""Monitor the daily refresh from its step log, including detection of silent failures."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.times import timestamp_literal
from tillbook.operators.ordered import previous_value, scan_in_order
from tillbook.operators.quality import REPORT_METRICS, REPORT_FORMAT
from tillbook.operators.skew import join_salted
from tillbook.sources.run_log import FAILED, SUCCEEDED, TIMED_OUT

# The steps of the daily refresh, in order.
REFRESH_STEPS = (
    "fx_rates",
    "customer_spend",
    "country_revenue",
    "data_quality_check",
    "send_report",
)

# A workspace is overdue once it has gone longer than this without a successful refresh.
MAX_SILENCE = timedelta(hours=24)


def success_time() -> Column:
    """Return the refresh completion time: `ended_at` for a successful `send_report`, else null."""
    return F.expr(
        f"if(step_name = 'send_report' AND outcome = '{SUCCEEDED}', ended_at, NULL)"
    )


def freshness(
    steps: DataFrame, check_time: datetime, max_silence: timedelta = MAX_SILENCE
) -> DataFrame:
    """Return each workspace's last successful refresh, its age, and whether it is overdue."""
    now = timestamp_literal(check_time)
    age = now - F.col("last_success_at")
    return (
        steps.groupBy("workspace_id")
        .agg(
            F.max(F.when(success_time() <= now, success_time())).alias(
                "last_success_at"
            )
        )
        .withColumns(
            {
                "age_seconds": age.cast("bigint"),
                "overdue": F.coalesce(age > F.lit(max_silence), F.lit(True)),
            }
        )
    )


def run_outcomes(
    steps: DataFrame, step_names: Sequence[str] = REFRESH_STEPS
) -> DataFrame:
    """Return one row per run with its status, first incomplete step and retry count."""
    progress_sql = ", ".join(
        f"""struct('{name}' AS step,
            count_if(step_name = '{name}' AND outcome = '{SUCCEEDED}') > 0 AS done,
            max_by(outcome, if(step_name = '{name}', struct(attempt, log_id), NULL)) AS outcome)"""
        for name in step_names
    )
    return (
        steps.groupBy("workspace_id", "run_id")
        .agg(
            F.expr(f"array({progress_sql}) AS progress"),
            F.expr("count(DISTINCT if(attempt > 1, log_id, NULL)) AS retries"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
        )
        .withColumn("stop", F.expr("get(filter(progress, step -> NOT step.done), 0)"))
        .selectExpr(
            "workspace_id",
            "run_id",
            f"""CASE WHEN stop IS NULL THEN 'succeeded'
                     WHEN stop.outcome IN ('{FAILED}', '{TIMED_OUT}') THEN 'failed'
                     ELSE 'unfinished' END AS run_status""",
            "stop.step AS stopped_step",
            "retries",
            "started_at",
            "ended_at",
        )
    )


def step_statistics(steps: DataFrame) -> DataFrame:
    """Aggregate outcomes and successful attempt durations by day and step, across workspaces."""
    entries = steps.select(
        "log_id", "step_name", "outcome", "started_at", "ended_at"
    ).distinct()
    outcome = F.col("outcome")
    duration_seconds = F.when(
        outcome == SUCCEEDED, F.expr("bigint(ended_at - started_at)")
    )
    return entries.groupBy(F.expr("date(started_at) AS run_date"), "step_name").agg(
        F.count("*").alias("attempts"),
        F.count_if(outcome == SUCCEEDED).alias("succeeded"),
        F.count_if(outcome == FAILED).alias("failed"),
        F.count_if(outcome == TIMED_OUT).alias("timed_out"),
        F.avg(duration_seconds).alias("mean_seconds"),
        F.max(duration_seconds).alias("max_seconds"),
    )


def report_drift(steps: DataFrame, tolerance_percent: int = 10) -> DataFrame:
    """Compare each daily report's metrics with the workspace's previous parseable report."""
    pattern = F.lit(rf"\A{re.escape(REPORT_FORMAT)}\z".replace("%s", r"(\d{1,18})"))
    metrics = (
        F.get(F.regexp_extract_all("exit_value", pattern, group), 0)
        .cast("bigint")
        .alias(name)
        for group, name in enumerate(REPORT_METRICS, 1)
    )
    checks = steps.filter(
        f"step_name = 'data_quality_check' AND outcome = '{SUCCEEDED}'"
    )
    reports = checks.select("log_id", "workspace_id", "started_at", *metrics)
    parsed_metrics = F.expr("if(customers IS NULL, NULL, struct(customers, countries))")
    return scan_in_order(
        reports.distinct(),
        ["workspace_id"],
        ["started_at", "log_id"],
        probe=reports,
        previous=previous_value(parsed_metrics),
    ).selectExpr(
        *reports.columns,
        "previous.customers AS previous_customers",
        "previous.countries AS previous_countries",
        f"""CASE WHEN customers IS NULL THEN 'unreadable'
                 WHEN missing_rates > 0 OR negatives > 0 THEN 'bad data'
                 WHEN countries != previous.countries
                   OR abs(customers - previous.customers) * 100BD
                      > previous.customers * {tolerance_percent}BD THEN 'drift'
                 ELSE 'ok' END AS verdict""",
    )


def heartbeats(steps: DataFrame) -> DataFrame:
    """Aggregate log entries by workspace and `success_at`. Supports streaming input.

    Rows hold `first_start` and `last_seen`. Entries without a success time are grouped under null.
    """
    return steps.groupBy("workspace_id", success_time().alias("success_at")).agg(
        F.min("started_at").alias("first_start"),
        F.max(F.greatest("started_at", "ended_at")).alias("last_seen"),
    )


def silence_intervals(
    heartbeats_df: DataFrame, max_silence: timedelta = MAX_SILENCE
) -> DataFrame:
    """Return each workspace's event gaps longer than `max_silence`, plus its final open interval.

    The events are the workspace's first start and its subsequent successes. A gap longer than
    `max_silence` cannot fit inside a tumbling window of that length, so only the first and last
    event of each window need to be sorted.
    """
    first_starts = heartbeats_df.groupBy("workspace_id").agg(
        F.min("first_start").alias("start")
    )
    window_bounds = (
        join_salted(heartbeats_df, first_starts, ["workspace_id"])
        .selectExpr(
            "workspace_id", "explode(array(start, greatest(start, success_at))) AS mark"
        )
        .groupBy(
            "workspace_id", F.window("mark", f"{max_silence.total_seconds():f} seconds")
        )
        .agg(F.min("mark").alias("first_mark"), F.max("mark").alias("silent_since"))
    )
    next_event = F.lead("first_mark").over(
        Window.partitionBy("workspace_id").orderBy("first_mark")
    )
    return window_bounds.select(
        "workspace_id",
        "silent_since",
        (F.col("silent_since") + F.lit(max_silence)).alias("alert_at"),
        next_event.alias("recovered_at"),
    ).filter("recovered_at IS NULL OR recovered_at > alert_at")


def silence_alerts(intervals: DataFrame, now: datetime) -> DataFrame:
    """Return the `silence_intervals` whose alert time is before `now`."""
    return intervals.filter(F.col("alert_at") < timestamp_literal(now))
