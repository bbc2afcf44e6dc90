"""Approximate data profiling with mergeable sketches. Only fixed-size sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.text import row_hash
from tillbook.operators.cleaning import with_status
from tillbook.policy import COMPLETED
from tillbook.schemas import LINE_KEY

# 2^14 registers give distinct counts a standard error of 0.8% in about 8 kB.
HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

HIGH_CARDINALITY = ("order_id", "customer_id", "customer_email", "sku", "unit_price")


def key_profile(raw_lines: DataFrame) -> DataFrame:
    """Estimate distinct counts for every column, the line key and whole rows in a single scan."""
    hashes = {
        name: F.when(F.isnotnull(name), F.xxhash64(name)) for name in raw_lines.columns
    }
    hashes["+".join(LINE_KEY)] = row_hash(LINE_KEY)
    hashes["all_columns"] = row_hash(raw_lines.columns)
    return (
        raw_lines.select(*(hash_expr.alias(name) for name, hash_expr in hashes.items()))
        .selectExpr(*(f"""struct(count(`{name}`) AS rows,
                    hll_sketch_estimate(hll_sketch_agg(`{name}`, {HLL_PRECISION})) AS estimate
                ) AS `{name}`""" for name in hashes))
        .unpivot([], None, "candidate", "found")
        .selectExpr(
            "candidate",
            "found.rows AS counted_rows",
            "least(found.estimate, found.rows) AS distinct_estimate",
        )
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str] = HIGH_CARDINALITY, share: float = 0.01
) -> DataFrame:
    """Find every non-null value that occurs in at least `share` of rows, and none below half that.

    The sketch error is under `share / 10`, so a cutoff at `0.75 * share` meets both guarantees.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(40 / share)
    return (
        df.selectExpr(
            "count(*) AS _rows",
            *(
                f"approx_top_k(`{name}`, {top_k}, {max_items_tracked}) AS `{name}`"
                for name in columns
            ),
        )
        .unpivot("_rows", None, "field", "leaders")
        .selectExpr("_rows", "field", "inline(leaders) AS (value, count_estimate)")
        .filter(f"value IS NOT NULL AND count_estimate >= {0.75 * share}D * _rows")
        .drop("_rows")
    )


def line_value_quantiles(
    priced_lines: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    statuses: Sequence[str] = (COMPLETED,),
) -> DataFrame:
    """Estimate percentiles of `amount_eur` per country and category for the given statuses."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        with_status(priced_lines, statuses)
        .filter("amount_eur IS NOT NULL")
        .groupBy("country", "category")
        .agg(
            F.count("*").alias("line_count"),
            F.percentile_approx("amount_eur", fractions, QUANTILE_ACCURACY).alias(
                "found"
            ),
        )
        .selectExpr(
            "country",
            "category",
            "line_count",
            *(
                f"found[{i}] AS p{percentile}_eur"
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def buyer_counts(
    clean_lines: DataFrame,
    trailing_days: int = 30,
    statuses: Sequence[str] = (COMPLETED,),
) -> DataFrame:
    """Estimate daily, trailing and cumulative distinct buyers per country.

    The windows merge one HLL sketch per country and day instead of scanning individual buyers.
    """
    daily_sketches = (
        with_status(clean_lines, statuses)
        .dropna(subset=["customer_id", "order_ts"])
        .groupBy("country", F.expr("date(order_ts) AS order_date"))
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("customer_id", HLL_PRECISION).alias("buyers"),
        )
    )
    window = Window.partitionBy("country").orderBy(F.unix_date("order_date"))

    def estimate_buyers_since(start_offset: int) -> Column:
        merged_sketch = F.hll_union_agg("buyers").over(
            window.rangeBetween(start_offset, 0)
        )
        return F.hll_sketch_estimate(merged_sketch)

    return daily_sketches.select(
        "country",
        "order_date",
        "line_count",
        F.hll_sketch_estimate("buyers").alias("buyers_day"),
        estimate_buyers_since(1 - trailing_days).alias(f"buyers_{trailing_days}d"),
        estimate_buyers_since(Window.unboundedPreceding).alias("buyers_to_date"),
    )
