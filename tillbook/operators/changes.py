"""Change data capture (CDC) operators for the feed of new and updated lines.

A feed row is keyed if it has both an order id and a sku. The latest version of a key is the row
that arrived last, regardless of its order time. Ties are broken by the highest feed id.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.parsing import parse_timestamp
from tillbook.functions.text import fingerprint_struct, is_present
from tillbook.functions.times import timestamp_literal, start_of_week
from tillbook.operators import cleaning
from tillbook.operators.frames import latest_per_key, union_by_name
from tillbook.operators.ordered import (
    next_value,
    previous_value,
    running_sum,
    scan_in_order,
)
from tillbook.operators.sieve import BloomFilter, SparseLookup
from tillbook.operators.skew import join_lookup, row_bytes
from tillbook.policy import COMPLETED, DUPLICATE_ROW, REFUNDED, RULES, Rule
from tillbook.schemas import LINE_KEY, ORDER_COLUMNS, VERSION_ORDER
from tillbook.sources.scratch import materialize

MISSING_KEY = "missing line key"

# Default look-back windows to compare, from one hour to six months.
LOOK_BACK_HOURS = (1, 6, 24, 3 * 24, 7 * 24, 30 * 24, 183 * 24)

# Maximum number of order ids pushed down as an IN list; larger sets use a range predicate.
_LISTED_ORDERS = 500


class LineKeys:
    """A set of line keys, with statistics computed once for filtering several large tables."""

    def __init__(self, lines: DataFrame) -> None:
        """Collect key statistics. `lines` is scanned more than once and should be cheap to read."""
        row_size_expr = f"{row_bytes(2)}L + octet_length(order_id) + octet_length(sku)"
        row_count, size_bytes, min_order_id, max_order_id = lines.selectExpr(
            "count(*)",
            f"coalesce(sum({row_size_expr}), 0)",
            "min(order_id)",
            "max(order_id)",
        ).first()
        self._keys = SparseLookup(lines.select(*LINE_KEY), LINE_KEY, size_bytes)
        self._may_match = F.col("order_id").between(min_order_id, max_order_id)
        if 0 < row_count <= _LISTED_ORDERS:
            order_ids = {row.order_id for row in lines.select("order_id").collect()}
            self._may_match = F.col("order_id").isin(*order_ids)

    def among(self, stored: DataFrame) -> DataFrame:
        """Semi-join `stored` to these keys. The scan skips row groups with no matching order id."""
        return self._keys.join(stored.filter(self._may_match), "left_semi").select(
            *stored.columns
        )

    def others(self, stored: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Anti-join `stored` to these keys, keeping rows with a missing key.

        Rows of the same partition stay co-located.
        """
        return self._keys.join(stored, "left_anti", partition_by).select(
            *stored.columns
        )


def filter_keyed_rows(feed: DataFrame) -> DataFrame:
    """Return the rows with a complete line key."""
    return feed.filter(is_present(*LINE_KEY))


def reject_missing_keys(feed: DataFrame) -> DataFrame:
    """Return the messages with an incomplete line key, tagged with a `reject_reason`."""
    return feed.filter(~is_present(*LINE_KEY)).withColumn(
        "reject_reason", F.lit(MISSING_KEY)
    )


def get_latest_versions(feed: DataFrame) -> DataFrame:
    """Return the latest version of each line. The feed is scanned more than once."""
    unique, maybe_repeated = _split_by_key_uniqueness(filter_keyed_rows(feed))
    return unique.unionByName(latest_per_key(maybe_repeated, LINE_KEY, VERSION_ORDER))


def apply_change_feed(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the feed into the raw snapshot, replacing all of a key's rows with its latest version."""
    unchanged = LineKeys(filter_keyed_rows(feed)).others(snapshot)
    return unchanged.unionByName(get_latest_versions(feed).select(*ORDER_COLUMNS))


def weekly_deltas(feed: DataFrame, originals: DataFrame) -> DataFrame:
    """Return raw lines with the arrival `week` in which they are added (`sign` 1) or retracted (-1).

    `originals` holds the snapshot rows for the keys in the feed.
    """
    unique, maybe_repeated = _split_by_key_uniqueness(
        filter_keyed_rows(feed).withColumn("week", start_of_week("arrived_at"))
    )
    # The window processes one version per week, no matter how often a line was sent.
    window = Window.partitionBy(*LINE_KEY).orderBy("week")
    weekly_latest = latest_per_key(
        maybe_repeated, [*LINE_KEY, "week"], VERSION_ORDER
    ).withColumns(
        {"next_week": F.lead("week").over(window), "place": F.row_number().over(window)}
    )
    versions = union_by_name(weekly_latest, unique.withColumn("place", F.lit(1)))
    versions = materialize(
        versions.select(*ORDER_COLUMNS, "week", "next_week", "place")
    )
    first_weeks = versions.filter("place = 1").select(*LINE_KEY, "week")
    return union_by_name(
        versions.selectExpr(
            *ORDER_COLUMNS, "stack(2, week, 1, next_week, -1) AS (week, sign)"
        ),
        join_lookup(originals, first_weeks, LINE_KEY).withColumn("sign", F.lit(-1)),
    ).filter("week IS NOT NULL")


def latest_order_time(lines: DataFrame) -> datetime | None:
    """Return the high watermark of typed lines, or None if no line has an order time."""
    return lines.agg(F.max("order_ts")).first()[0]


def is_after_watermark(watermark: datetime | None) -> Column:
    """True for raw lines with a parseable order time strictly after the watermark; never null."""
    order_ts = parse_timestamp("order_ts")
    return (
        F.isnotnull(order_ts)
        if watermark is None
        else (order_ts > timestamp_literal(watermark)).eqNullSafe(True)
    )


def filter_newer_rows(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the incoming rows that have a new key or are newer than the existing row.

    Both inputs must have one row per key.
    """
    existing_versions = materialize(
        existing.select(*keys, F.struct(*order_by).alias("_held"))
    )
    return (
        SparseLookup(existing_versions, keys)
        .join(incoming, "left")
        .filter(F.isnull("_held") | (F.struct(*order_by) > F.col("_held")))
        .select(*incoming.columns)
    )


def match_to_snapshot(messages: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Flag whether the snapshot has each message's key (`key_known`) and exact content (`resent`).

    `messages` must include the `text` fingerprint and have at most one row per key. It is scanned
    more than once.
    """
    stored = snapshot.select(*LINE_KEY, _content_fingerprint().alias("stored_text"))
    matches = (
        join_lookup(stored, messages.select(*LINE_KEY, "feed_id", "text"), LINE_KEY)
        .groupBy("feed_id")
        .agg(F.expr("bool_or(stored_text = text) AS same"))
    )
    return messages.join(matches, "feed_id", "left").selectExpr(
        *messages.columns, "same IS NOT NULL AS key_known", "same IS TRUE AS resent"
    )


def change_history(feed: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Build each line's SCD Type 2 history, skipping rows identical to the previous version."""
    messages = _fingerprint_messages(filter_keyed_rows(feed), "status")
    with_previous = scan_in_order(
        messages.distinct(),
        LINE_KEY,
        VERSION_ORDER,
        probe=messages,
        before=previous_value(F.col("text")),
    )
    changed = materialize(
        with_previous.filter("NOT before <=> text").selectExpr(
            *messages.columns, "before IS NULL AS is_first"
        )
    )
    output_cols = ("feed_id", *LINE_KEY, "status", "arrived_at")
    first_versions = (
        match_to_snapshot(changed.filter("is_first"), snapshot)
        .filter("NOT resent")
        .selectExpr(*output_cols, "if(key_known, 'changed', 'new') AS change_kind")
    )
    updates = changed.filter("NOT is_first").selectExpr(
        *output_cols, "'changed' AS change_kind"
    )
    return scan_in_order(
        first_versions.unionByName(updates),
        LINE_KEY,
        VERSION_ORDER,
        probe=changed,
        version_no=running_sum(F.lit(1)),
        valid_to=next_value(F.col("arrived_at")),
    ).selectExpr(
        "feed_id",
        *LINE_KEY,
        "status",
        "int(version_no) AS version_no",
        "change_kind",
        "arrived_at AS valid_from",
        "valid_to",
    )


def missed_by_watermark(
    feed: DataFrame, raw: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return the changes that an incremental load by order time would skip, with the reason."""
    watermark = latest_order_time(cleaning.passing_lines(raw, rules))
    skipped = materialize(
        get_latest_versions(_fingerprint_messages(feed, "status", "order_ts")).filter(
            ~is_after_watermark(watermark)
        )
    )
    return (
        match_to_snapshot(skipped, raw)
        .filter("NOT resent")
        .withColumn("order_ts", parse_timestamp("order_ts"))
        .selectExpr(
            *LINE_KEY,
            "feed_id",
            "arrived_at",
            "status",
            "order_ts",
            """CASE WHEN order_ts IS NULL THEN 'no time'
                    WHEN key_known THEN 'changed'
                    ELSE 'late' END AS miss_kind""",
        )
    )


def delay_profile(
    feed: DataFrame, look_back_hours: Sequence[int] = LOOK_BACK_HOURS
) -> DataFrame:
    """Count the messages whose delay from order time to arrival is within each look-back window.

    An incremental load that starts this far before its order-time watermark would capture at least
    these messages.
    """
    delay = F.col("arrived_at") - parse_timestamp("order_ts")
    messages = (
        filter_keyed_rows(feed).select("feed_id", delay.alias("delay")).distinct()
    )
    look_backs = (
        F.struct(
            F.lit(hours).alias("look_back_hours"),
            F.count_if(F.col("delay") <= F.lit(timedelta(hours=hours))).alias("caught"),
        )
        for hours in look_back_hours
    )
    return (
        messages.agg(
            F.count("*").alias("messages"), F.array(*look_backs).alias("look_backs")
        )
        .select("messages", F.inline("look_backs"))
        .selectExpr(
            "look_back_hours",
            "caught AS caught_messages",
            "messages - caught AS missed_messages",
            "try_divide(caught, messages) AS caught_share",
        )
    )


def resolve_quarantine(quarantine: DataFrame, latest: DataFrame) -> DataFrame:
    """Resolve each quarantined row against its latest feed version and that version's `reject_reason`.

    `resolution` is 'released', 'rejected again' or 'waiting'. It is null for duplicate rows, since
    a correction cannot turn a duplicate into a separate line.
    """
    validated = cleaning.cast_lines(
        latest.withColumnRenamed("reject_reason", "new_reason")
    )
    corrections = validated.selectExpr(
        *LINE_KEY,
        "feed_id",
        "new_reason",
        "if(new_reason IS NULL, line_total, NULL) AS line_total",
    )
    return join_lookup(quarantine, corrections, LINE_KEY, "left").selectExpr(
        *quarantine.columns,
        "feed_id",
        "new_reason",
        f"""CASE WHEN reject_reason = '{DUPLICATE_ROW}' THEN NULL
                 WHEN feed_id IS NULL THEN 'waiting'
                 WHEN new_reason IS NULL THEN 'released'
                 ELSE 'rejected again' END AS resolution""",
        "line_total",
    )


def refunded_lines(feed: DataFrame, *aggregates: Column) -> DataFrame:
    """Return refunded lines with their first refund and sale arrival times. Supports streaming."""
    return (
        filter_keyed_rows(feed)
        .filter(F.col("status").isin(REFUNDED, COMPLETED))
        .groupBy(*LINE_KEY)
        .agg(
            F.expr(f"min(if(status = '{REFUNDED}', arrived_at, NULL)) AS refunded_at"),
            F.expr(f"min(if(status = '{COMPLETED}', arrived_at, NULL)) AS sold_at"),
            *aggregates,
        )
        .filter("refunded_at IS NOT NULL")
    )


def sold_lines(snapshot: DataFrame) -> DataFrame:
    """Return the sorted, distinct keys of completed raw lines."""
    sales = snapshot.filter(F.col("status") == COMPLETED)
    return sales.select(*LINE_KEY).distinct().orderBy(*LINE_KEY)


def match_refunds(refunds: DataFrame, sold_keys: DataFrame) -> DataFrame:
    """Annotate `refunded_lines` with the source of each sale and whether it came after the refund.

    `sold_keys` is the output of `sold_lines` for the snapshot.
    """
    snapshot_sales = (
        LineKeys(refunds).among(sold_keys).withColumn("in_snapshot", F.lit(True))
    )
    return (
        refunds.join(snapshot_sales, list(LINE_KEY), "left")
        .selectExpr(
            *refunds.columns,
            """CASE WHEN in_snapshot THEN 'snapshot'
                    WHEN sold_at IS NOT NULL THEN 'feed'
                    ELSE 'none' END AS sale_source""",
        )
        .selectExpr(
            "*", "sale_source = 'feed' AND sold_at > refunded_at AS out_of_order"
        )
    )


def _split_by_key_uniqueness(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into those whose key is definitely unique and those whose key may repeat."""
    return BloomFilter(messages, LINE_KEY, only_repeated=True).split(messages)


def _content_fingerprint() -> Column:
    return fingerprint_struct(ORDER_COLUMNS)


def _fingerprint_messages(feed: DataFrame, *keep_cols: str) -> DataFrame:
    """Select the version and key columns, `keep_cols` and a `text` fingerprint for comparisons."""
    return feed.select(
        *VERSION_ORDER, *LINE_KEY, *keep_cols, _content_fingerprint().alias("text")
    )
