"""Infer candidate quarantine rules from raw order lines for manual review.

Each detector profiles a column and suggests rules that match its outliers. A suggestion's
`predicate` is Spark SQL over the raw columns and can be copied into a policy file's `[rules]`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.parsing import ORDER_TIME_FORMATS, parse_number
from tillbook.operators import cleaning
from tillbook.operators.frames import unpivot_columns, union_by_name
from tillbook.operators.skew import join_salted
from tillbook.policy import RULES, Rule
from tillbook.schemas import ORDER_COLUMNS
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialize

LABEL_COLUMNS = ("status", "channel", "category", "currency", "country")
CODE_COLUMNS = ("order_id", "customer_id", "order_ts", "sku")
FORMAT_COLUMNS = (*CODE_COLUMNS, "qty", "unit_price", "fx_reference_date")
FREE_TEXT_COLUMNS = ("customer_email", "product_name")

# Formats and labels are considered rare below these fractions of the total row count.
RARE_FORMAT_SHARE = 0.02
RARE_LABEL_SHARE = 0.0002

# A price is an outlier if it differs from the product's modal price by more than this factor.
PRICE_FACTOR = 8

# Minimum number of products for a placeholder price, and of accounts for a shared email address.
MIN_PRODUCTS = 3
MIN_ACCOUNTS = 10

# A month is an outlier if it is more than this many IQRs outside the row-weighted quartiles.
OUTLIER_RANGE_FACTOR = 3

# SQL feature templates over a string column `{}`, shared by the detectors and their predicates.
_EXACT = "{}"
_BLANK = r"coalesce({} RLIKE r'^[\s\p{{Z}}]*$', true)"
_NORMALIZED_LABEL = r"upper(regexp_replace({}, r'^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', ''))"
_MONTH = "date_format(try_cast({} AS date), 'yyyy-MM')"
_ORDER_MONTH = "date_format(date(CASE {} END), 'yyyy-MM')".format(
    " ".join(
        f"WHEN {{0}} RLIKE r'^{time_format.shape.replace('{', '{{').replace('}', '}}')}$' "
        f"THEN {time_format.reader.format(text='{0}')}"
        for time_format in ORDER_TIME_FORMATS
    )
)
_TEXT_STYLE = (
    r"if({0} RLIKE r'[^\s\p{{Z}}]', concat_ws(', ', "
    r"CASE WHEN {0} NOT RLIKE r'\p{{Lu}}' THEN 'lower case' "
    r"WHEN {0} RLIKE r'\p{{Ll}}' THEN 'mixed case' ELSE 'upper case' END, "
    r"if({0} RLIKE r'^[\s\p{{Z}}]|[\s\p{{Z}}]$', 'padded', NULL), "
    r"if({0} RLIKE r'\p{{Cc}}', 'with a control character', NULL), "
    r"if(length({0}) > 500, 'very long', NULL)), 'blank')"
)
# Mask words as 'a' and numbers as '9', or as '#' if too long for an ID or epoch seconds.
_FORMAT_PATTERN = (
    r"regexp_replace(regexp_replace(regexp_replace("
    r"{}, r'\p{{L}}+', 'a'), r'\d{{13,}}', '#'), r'\d+', '9')"
)


def suggest_rules(raw: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return candidate rules with their `matching_rows` and `unflagged_rows` counts.

    `unflagged_rows` counts matching rows that pass the existing rules. Candidates already fully
    covered by those rules are excluded.
    """
    lines = raw.withColumn("passes", cleaning.passes(rules))
    row_count, value_counts_df, price_counts_df = run_concurrently(
        raw.sparkSession,
        raw.count,
        lambda: materialize(_count_value_classes(lines)),
        lambda: materialize(_count_by_group(lines, "sku", "currency", "unit_price")),
    )
    non_blank_df = value_counts_df.filter(f"NOT {_BLANK.format('value')}")
    return union_by_name(
        _detect_blank_values(value_counts_df),
        _detect_label_outliers(non_blank_df, row_count),
        _detect_format_outliers(non_blank_df, row_count),
        _detect_text_style_outliers(non_blank_df, row_count),
        _detect_date_outliers(non_blank_df, "fx_reference_date", _MONTH),
        _detect_date_outliers(non_blank_df, "order_ts", _ORDER_MONTH),
        _detect_placeholder_prices(price_counts_df),
        _detect_shared_emails(lines),
    ).filter("unflagged_rows > 0")


def _count_value_classes(lines: DataFrame) -> DataFrame:
    """Return value counts for every order column.

    In code and free-text columns, values the detectors treat as equivalent are counted as one
    class, represented by its minimum value.
    """

    def build_class_sql(name: str) -> str:
        if name in FREE_TEXT_COLUMNS:
            return _TEXT_STYLE.format(name)
        month_sql = _ORDER_MONTH.format(name) if name == "order_ts" else "NULL"
        return (
            f"concat_ws('|', translate({name}, '012345678', '999999999'), {month_sql})"
        )

    # min() on strings uses a sort-based aggregate, so reduce each column to distinct values first.
    def count_by_class(name: str) -> DataFrame:
        return (
            _count_by_group(lines, name)
            .groupBy(F.expr(build_class_sql(name)).alias("kind"))
            .agg(F.min(name).alias("value"), *_sum_aggregates())
            .select(F.lit(name).alias("column_name"), "value", "rows", "unflagged")
        )

    high_cardinality_cols = (*CODE_COLUMNS, *FREE_TEXT_COLUMNS)
    other_cols = [name for name in ORDER_COLUMNS if name not in high_cardinality_cols]
    value_counts_df = _count_by_group(
        unpivot_columns(lines, other_cols, "column_name", ["passes"]),
        "column_name",
        "value",
    )
    return union_by_name(value_counts_df, *map(count_by_class, high_cardinality_cols))


def _detect_blank_values(value_counts_df: DataFrame) -> DataFrame:
    blanks_df = _aggregate_by_feature(
        value_counts_df.filter(_BLANK.format("value")), "string(NULL)"
    )
    return _build_suggestions(
        blanks_df, "'blank value'", _BLANK, "'null, empty or only white space'"
    )


def _detect_label_outliers(value_counts_df: DataFrame, row_count: int) -> DataFrame:
    labels_df = value_counts_df.filter(
        F.col("column_name").isin(*LABEL_COLUMNS)
    ).withColumn("spelling", F.expr(_NORMALIZED_LABEL.format("value")))
    canonical_df = labels_df.groupBy("column_name", "spelling").agg(
        F.expr("min_by(value, struct(-rows, value)) AS usual")
    )
    outliers_df = join_salted(
        labels_df, canonical_df, ["column_name", "spelling"]
    ).filter(f"value != usual OR rows < {RARE_LABEL_SHARE * row_count}")
    return _build_suggestions(
        outliers_df.withColumn("example", F.col("value")),
        "if(value = usual, 'rare label', 'variant spelling')",
        _EXACT,
        "if(value = usual, 'hardly any line has this label', concat('usually written ', usual))",
    )


def _detect_format_outliers(value_counts_df: DataFrame, row_count: int) -> DataFrame:
    patterns_df = _aggregate_by_feature(
        value_counts_df.filter(F.col("column_name").isin(*FORMAT_COLUMNS)),
        _FORMAT_PATTERN,
    )
    outliers_df = patterns_df.filter(f"rows < {RARE_FORMAT_SHARE * row_count}")
    return _build_suggestions(
        outliers_df,
        "'odd format'",
        _FORMAT_PATTERN,
        "concat('few values have the shape ', value)",
    )


def _detect_text_style_outliers(
    value_counts_df: DataFrame, row_count: int
) -> DataFrame:
    styles_df = _aggregate_by_feature(
        value_counts_df.filter(F.col("column_name").isin(*FREE_TEXT_COLUMNS)),
        _TEXT_STYLE,
    )
    outliers_df = styles_df.filter(f"rows < {RARE_FORMAT_SHARE * row_count}")
    return _build_suggestions(
        outliers_df, "'odd writing'", _TEXT_STYLE, "concat('few values are ', value)"
    )


def _detect_date_outliers(
    value_counts_df: DataFrame, column_name: str, month_template: str
) -> DataFrame:
    months_df = _aggregate_by_feature(
        value_counts_df.filter(F.col("column_name") == column_name), month_template
    ).withColumn("day", F.expr("unix_date(try_cast(value AS date))"))
    # The window partition stays small: one row per calendar month.
    column_window = Window.partitionBy("column_name")
    cumulative_df = months_df.filter("day IS NOT NULL").withColumn(
        "reached",
        F.sum("rows").over(column_window.orderBy("day"))
        / F.sum("rows").over(column_window),
    )
    margin_sql = (
        f"{OUTLIER_RANGE_FACTOR} * greatest(upper_quartile - lower_quartile, 31)"
    )
    outliers_df = cumulative_df.withColumns(
        {
            "lower_quartile": F.min(F.expr("if(reached >= 0.25, day, NULL)")).over(
                column_window
            ),
            "upper_quartile": F.min(F.expr("if(reached >= 0.75, day, NULL)")).over(
                column_window
            ),
        }
    ).filter(
        f"day NOT BETWEEN lower_quartile - {margin_sql} AND upper_quartile + {margin_sql}"
    )
    return _build_suggestions(
        outliers_df,
        "'far-off date'",
        month_template,
        "'far from the months of most lines'",
    )


def _detect_placeholder_prices(price_counts_df: DataFrame) -> DataFrame:
    """Detect prices that recur across products and are far from those products' modal prices."""
    price_counts_df = price_counts_df.withColumn(
        "price", parse_number("unit_price")
    ).filter("price IS NOT NULL")
    modal_prices_df = price_counts_df.groupBy("sku", "currency").agg(
        F.expr("max_by(price, struct(rows, price)) AS typical")
    )
    outlier_sql = (
        f"price NOT BETWEEN typical / {PRICE_FACTOR} AND typical * {PRICE_FACTOR}"
    )
    placeholders_df = (
        join_salted(
            price_counts_df,
            modal_prices_df.filter("typical > 0"),
            ["sku", "currency"],
            "left",
        )
        .groupBy(F.col("unit_price").alias("value"))
        .agg(
            F.expr(f"count(DISTINCT if({outlier_sql}, sku, NULL)) AS products"),
            F.expr(f"sum(if({outlier_sql}, rows, 0)) AS suspect_rows"),
            *_sum_aggregates(),
        )
        .filter(f"products >= {MIN_PRODUCTS} AND 2 * suspect_rows > rows")
        .selectExpr("*", "'unit_price' AS column_name", "value AS example")
    )
    evidence_sql = "concat('far from the usual price of ', products, ' products')"
    return _build_suggestions(
        placeholders_df, "'placeholder price'", _EXACT, evidence_sql
    )


def _detect_shared_emails(lines: DataFrame) -> DataFrame:
    shared_emails_df = (
        _count_by_group(lines, "customer_email", "customer_id")
        .filter(f"NOT {_BLANK.format('customer_email')}")
        .groupBy(F.col("customer_email").alias("value"))
        .agg(
            F.expr("count(DISTINCT try_cast(customer_id AS bigint)) AS accounts"),
            *_sum_aggregates(),
        )
        .filter(f"accounts >= {MIN_ACCOUNTS}")
        .selectExpr("*", "'customer_email' AS column_name", "value AS example")
    )
    evidence_sql = "concat('used by ', accounts, ' accounts')"
    return _build_suggestions(
        shared_emails_df, "'shared address'", _EXACT, evidence_sql
    )


def _count_by_group(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Count each group's total `rows` and the `unflagged` rows that pass the existing rules."""
    return lines.groupBy(*group_cols).agg(*_count_aggregates())


def _count_aggregates() -> list[Column]:
    return [F.count("*").alias("rows"), F.count_if("passes").alias("unflagged")]


def _sum_aggregates() -> list[Column]:
    return [F.sum("rows").alias("rows"), F.sum("unflagged").alias("unflagged")]


def _aggregate_by_feature(
    value_counts_df: DataFrame, feature_template: str
) -> DataFrame:
    """Aggregate value counts by a derived feature, which replaces the `value` column."""
    return (
        value_counts_df.groupBy(
            "column_name", F.expr(feature_template.format("value")).alias("feature")
        )
        .agg(
            F.expr("max_by(value, struct(rows, value)) AS example"), *_sum_aggregates()
        )
        .withColumnRenamed("feature", "value")
    )


def _build_suggestions(
    findings_df: DataFrame, kind: str, feature_template: str, evidence_sql: str
) -> DataFrame:
    """Convert detector findings into rule suggestions.

    The predicate applies `feature_template` to the column and compares the result with `value`.
    If `value` is null, the feature expression itself is the predicate.
    """
    feature_sql = F.replace(
        F.lit(feature_template.format("\0")), F.lit("\0"), F.col("column_name")
    )
    escaped = F.regexp_replace("value", r"['\\{]", r"\\$0")
    comparison = F.concat(F.lit(" = '"), escaped, F.lit("'"))
    return findings_df.select(
        "column_name",
        F.expr(kind).alias("rule_kind"),
        F.concat_ws("", feature_sql, comparison).alias("predicate"),
        "example",
        F.col("rows").alias("matching_rows"),
        F.col("unflagged").alias("unflagged_rows"),
        F.expr(evidence_sql).alias("evidence"),
    )
