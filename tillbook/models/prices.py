"""Estimating what lines with the placeholder price really cost.

The model is a median polish of log prices: a level per currency plus an effect per product, with
the product's own median in a currency wherever there is one. Medians shrug off the prices that
are a hundred times too high, and a product priced in one currency gets a price in all others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.text import row_hash
from tillbook.operators import cleaning
from tillbook.operators.skew import join_lookup, join_salted
from tillbook.policy import PLACEHOLDER, RULES, Rule
from tillbook.sources.scratch import materialize

_PRODUCT = ("sku", "currency")

# Prices are binned in log-scale steps of 0.1%. All doubles fit into 1.5 million bins, which bounds
# the number of rows sorted to compute a median, regardless of group size.
_STEPS_PER_LOG = 1000

# One in this many lines is held out for evaluation.
_HOLDOUT_MODULUS = 10


def price_histogram(clean_df: DataFrame) -> DataFrame:
    """Count `lines` with a positive price by SKU, currency, price `step` and `held_out` flag."""
    return (
        clean_df.groupBy(
            *_PRODUCT,
            F.expr(f"rint(ln(unit_price) * {_STEPS_PER_LOG}) AS step"),
            (F.pmod(row_hash(["order_id", "sku"]), _HOLDOUT_MODULUS) == 0).alias(
                "held_out"
            ),
        )
        .agg(F.count("*").alias("lines"))
        .filter("step IS NOT NULL")
    )


def placeholder_lines(raw_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The lines that are quarantined for their placeholder price."""
    return cleaning.lines_rejected_for(raw_df, PLACEHOLDER, rules).select(
        "order_id", *_PRODUCT
    )


class PriceModel:
    """A median price model fitted on the output of `price_histogram`."""

    def __init__(self, histogram_df: DataFrame) -> None:
        self._own = materialize(_median_steps(histogram_df, _PRODUCT))
        self._levels = materialize(_median_steps(self._own, ["currency"])).selectExpr(
            "currency", "step AS level", "lines AS currency_lines"
        )
        # Unseen currencies fall back to the level of the most frequent currency.
        self._usual_level = self._levels.selectExpr(
            "max_by(level, struct(currency_lines, level))"
        ).first()[0]
        residuals_df = join_lookup(self._own, self._levels, ["currency"]).withColumn(
            "step", F.expr("step - level")
        )
        self._effects = _median_steps(residuals_df, ["sku"]).selectExpr(
            "sku", "step AS effect"
        )

    def estimate(self, lines_df: DataFrame) -> DataFrame:
        """Add `history_lines` and `estimated_price`. The input is scanned more than once."""
        medians_df = self._own.selectExpr(
            *_PRODUCT, "step AS own_step", "lines AS history_lines"
        )
        joined_df = join_salted(lines_df, medians_df, _PRODUCT, "left")
        joined_df = join_salted(
            joined_df, self._effects, ["sku"], "left", probe=lines_df
        )
        joined_df = join_lookup(
            joined_df, self._levels, ["currency"], "left", probe=lines_df
        )
        step_sql = (
            "coalesce(own_step, coalesce(level, usual_level) + coalesce(effect, 0))"
        )
        return joined_df.withColumn(
            "usual_level", F.lit(self._usual_level).cast("double")
        ).selectExpr(
            *lines_df.columns,
            "coalesce(history_lines, 0) AS history_lines",
            f"exp({step_sql} / {_STEPS_PER_LOG}) AS estimated_price",
        )


def held_out_error(histogram_df: DataFrame) -> DataFrame:
    """Fit a model on the training split and return one row of holdout error metrics."""
    model = PriceModel(histogram_df.filter("NOT held_out"))
    return (
        model.estimate(histogram_df.filter("held_out"))
        .withColumn(
            "error", F.expr(f"abs(ln(estimated_price) - step / {_STEPS_PER_LOG})")
        )
        .selectExpr(
            "coalesce(sum(lines), 0) AS held_out_lines",
            "sum(lines * error) / sum(lines) AS mean_log_error",
            "sum(if(error <= ln(1.25), lines, 0)) / sum(lines) AS share_within_a_quarter",
        )
    )


def _median_steps(histogram_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's median `step`, weighted by `lines`, and its total `lines`."""
    group_window = Window.partitionBy(*group_cols)
    return (
        histogram_df.groupBy(*group_cols, "step")
        .agg(F.sum("lines").alias("lines"))
        .withColumn("up_to", F.sum("lines").over(group_window.orderBy("step")))
        .withColumn("size", F.sum("lines").over(group_window))
        .filter("2 * up_to >= size AND 2 * (up_to - lines) <= size")
        .groupBy(*group_cols)
        .agg(F.rint(F.avg("step")).alias("step"), F.max("size").alias("lines"))
    )
