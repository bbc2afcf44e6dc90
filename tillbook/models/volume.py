"""Detect anomalies in daily order line volume.

The expected count is a rolling median (the trend) times a weekday factor, with bounds based on the
median absolute deviation. Medians prevent promotion and outage days from widening their own bounds.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Number of days on either side of the current day in the rolling median window.
_TREND_DAYS = 7

# Scales the median absolute deviation to a standard deviation, assuming normal noise.
_MAD_TO_SIGMA = 1.4826


def volume_anomalies(
    clean_df: DataFrame, start_date: date, end_date: date, sigmas: float = 4
) -> DataFrame:
    """Return the line count, expected range and anomaly flag for each day in the date range.

    Days above twice the trend or below a third of it are always flagged, regardless of variance.
    """
    offsets_df = clean_df.sparkSession.range(
        (end_date - start_date).days + 1, numPartitions=1
    )
    date_spine_df = offsets_df.selectExpr(
        f"date '{start_date}' + int(id) AS order_date", "0L AS lines"
    )
    daily_counts_df = (
        clean_df.selectExpr("date(order_ts) AS order_date", "1L AS lines")
        .filter(F.col("order_date").between(start_date, end_date))
        .union(date_spine_df)
        .groupBy("order_date")
        .agg(F.sum("lines").alias("line_count"))
    )
    # There is now only one row per day, so unpartitioned windows are safe.
    trend_window = Window.orderBy("order_date").rowsBetween(-_TREND_DAYS, _TREND_DAYS)
    weekday_window = Window.partitionBy(F.weekday("order_date"))
    median_sql = "(around[(size(around) - 1) DIV 2] + around[size(around) DIV 2]) / 2"
    deviation = F.median(F.expr("abs(ln((line_count + 1) / (expected_lines + 1)))"))
    # Use Poisson noise as a floor, since daily counts vary even at a constant order rate.
    width_sql = f"exp({sigmas} * greatest({_MAD_TO_SIGMA} * deviation, 1 / sqrt(expected_lines + 1)))"
    return (
        daily_counts_df.withColumn(
            "around", F.sort_array(F.collect_list("line_count").over(trend_window))
        )
        .withColumn("trend", F.expr(median_sql))
        .withColumn(
            "factor", F.median(F.try_divide("line_count", "trend")).over(weekday_window)
        )
        .withColumn("factor", F.expr("least(2, greatest(0.5, coalesce(factor, 1)))"))
        .withColumn("expected_lines", F.expr("trend * factor"))
        .withColumn("deviation", deviation.over(Window.partitionBy()))
        .selectExpr(
            "order_date",
            "line_count",
            "expected_lines",
            f"greatest(trend / 3, (expected_lines + 1) / {width_sql} - 1) AS low_lines",
            f"least(trend * 2, (expected_lines + 1) * {width_sql} - 1) AS high_lines",
        )
        .selectExpr("*", "line_count NOT BETWEEN low_lines AND high_lines AS anomalous")
    )
