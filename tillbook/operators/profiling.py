"""Exact, read-only profiling of all-string tables, for inspecting data before cleaning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.parsing import (
    parse_date,
    parse_integer,
    parse_number,
    parse_timestamp,
    detect_time_format,
)
from tillbook.functions.text import is_missing, is_present, matches
from tillbook.operators.cleaning import validate_lines
from tillbook.operators.frames import (
    unpivot_columns,
    count_copies,
    combine_single_rows,
    union_by_name,
)
from tillbook.operators.sieve import distinct_rows
from tillbook.operators.skew import group_within_keys, join_lookup
from tillbook.policy import PLACEHOLDER_PRICE, RULES, Rule
from tillbook.schemas import LINE_KEY, ORDER_COLUMNS
from tillbook.sources.scratch import materialize, materialize_for_fanout

IDENTIFIERS = ("order_id", "sku", "customer_id", "customer_email")
LABELS = ("status", "category", "currency", "country")

# Required columns, mapped to the name of the metric that counts their missing values.
REQUIRED = {
    "order_id": "null_order_id",
    "customer_id": "null_customer_id",
    "customer_email": "null_email",
    "order_ts": "null_order_ts",
    "status": "null_status",
    "category": "null_category",
    "qty": "null_qty",
    "unit_price": "null_unit_price",
    "currency": "null_currency",
    "country": "null_country",
    "fx_reference_date": "null_fx_date",
}

# SQL templates that map each type one-to-one to bigint, independent of the session time zone.
_AS_BIGINT = {
    "int": "bigint(`{}`)",
    "date": "bigint(unix_date(`{}`))",
    "timestamp_ntz": "(`{}` - timestamp_ntz '1970-01-01') div interval '0.000001' second",
}


def duplicate_profile(df: DataFrame) -> DataFrame:
    """Return one row of total, distinct and duplicate row counts. Nulls compare as equal."""
    return (
        count_copies(df)
        .selectExpr("coalesce(sum(copies), 0) AS total_rows", "count(*) AS unique_rows")
        .selectExpr("*", "total_rows - unique_rows AS duplicate_rows")
    )


def null_count_metrics(columns: Mapping[str, str] = REQUIRED) -> list[Column]:
    """Return a missing-value count for each column, aliased to its mapped metric name."""
    return [
        F.count_if(is_missing(name)).alias(metric) for name, metric in columns.items()
    ]


def quantity_metrics(name: str = "qty") -> list[Column]:
    """Return aggregates for a quantity column's range and invalid value counts."""
    quantity = parse_integer(name)
    return [
        F.min(quantity).alias("min_qty"),
        F.max(quantity).alias("max_qty"),
        F.count_if(quantity <= 0).alias("zero_or_negative"),
        _count_unless(matches(name, r"-?\d+")).alias("not_a_whole_number"),
    ]


def price_metrics(
    name: str = "unit_price", placeholder: int = PLACEHOLDER_PRICE
) -> list[Column]:
    """Return aggregates for a price column's range and zero, placeholder and malformed counts."""
    price = parse_number(name)
    return [
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.count_if(price == 0).alias("zero_price"),
        F.count_if(price == placeholder).alias(f"placeholder_{placeholder}"),
        _count_unless(matches(name, r"\d+(?:\.\d+)?")).alias("not_a_number"),
    ]


def date_metrics(name: str = "fx_reference_date") -> list[Column]:
    """Return aggregates for a reference date column's range and invalid value count."""
    parsed_date = parse_date(name)
    return [
        F.min(parsed_date).alias("earliest_fx_date"),
        F.max(parsed_date).alias("latest_fx_date"),
        F.count_if(F.isnull(parsed_date)).alias("invalid_dates"),
    ]


def value_profile(raw: DataFrame) -> DataFrame:
    """Compute one row of missing-value, quantity, price and date metrics in a single scan."""
    return raw.agg(
        *null_count_metrics(), *quantity_metrics(), *price_metrics(), *date_metrics()
    )


def distinct_counts(df: DataFrame, columns: Sequence[str] = IDENTIFIERS) -> DataFrame:
    """Return one row with the exact number of distinct non-null values in each column."""
    return df.selectExpr(
        *(f"count(DISTINCT `{name}`) AS `distinct_{name}`" for name in columns)
    )


def raw_profile(raw: DataFrame) -> DataFrame:
    """Return a one-row profile of duplicates, missing values, ranges and identifier cardinality."""
    return combine_single_rows(
        duplicate_profile(raw), value_profile(raw), distinct_counts(raw)
    )


def value_counts(df: DataFrame, columns: Sequence[str] = LABELS) -> DataFrame:
    """Count rows per `field` and `value` as `how_many` in a single scan, including nulls."""
    return (
        unpivot_columns(df, columns, "field")
        .groupBy("field", "value")
        .agg(F.count("*").alias("how_many"))
    )


def label_drift(
    snapshot: DataFrame,
    feed: DataFrame,
    columns: Sequence[str] = LABELS,
    factor: float = 2,
) -> DataFrame:
    """Compare each label's share of feed messages with its share of snapshot rows.

    `change` is 'new' or 'gone' for a label on one side only, 'up' or 'down' if its share changed
    by more than `factor`, and 'steady' otherwise.
    """
    messages = feed.select("feed_id", *columns).distinct()
    counts = materialize(
        union_by_name(
            value_counts(snapshot, columns).withColumnRenamed(
                "how_many", "snapshot_rows"
            ),
            value_counts(messages, columns).withColumnRenamed("how_many", "feed_rows"),
        )
        .groupBy("field", "value")
        .agg(
            F.sum("snapshot_rows").alias("snapshot_rows"),
            F.sum("feed_rows").alias("feed_rows"),
        )
        .fillna(0)
    )
    totals = counts.groupBy("field").agg(
        F.sum("snapshot_rows").alias("snapshot_size"),
        F.sum("feed_rows").alias("feed_size"),
    )
    # `totals` has one row per column, so it is safe to broadcast.
    shares = counts.join(F.broadcast(totals), "field").selectExpr(
        *counts.columns,
        "try_divide(snapshot_rows, snapshot_size) AS snapshot_share",
        "try_divide(feed_rows, feed_size) AS feed_share",
    )
    return shares.selectExpr(
        "*",
        f"""CASE WHEN snapshot_rows = 0 THEN 'new'
                 WHEN feed_rows = 0 THEN 'gone'
                 WHEN feed_share > snapshot_share * {factor} THEN 'up'
                 WHEN snapshot_share > feed_share * {factor} THEN 'down'
                 ELSE 'steady' END AS change""",
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column's nulls, blanks, padding, cardinality, lengths and mode."""
    counts = union_by_name(
        value_counts(df, df.columns), _build_names_df(df, "field", df.columns)
    )

    def build_count_sql(condition: str, alias: str) -> str:
        return f"coalesce(sum(how_many) FILTER (WHERE {condition}), 0) AS {alias}"

    metrics = (
        build_count_sql("value IS NULL", "null_values"),
        build_count_sql("missing AND value IS NOT NULL", "blank_values"),
        build_count_sql("missing", "missing_values"),
        build_count_sql("NOT missing AND value != trim(value)", "padded_values"),
        "count(value) AS distinct_values",
        "min(length(value)) AS min_length",
        "max(length(value)) AS max_length",
        "min_by(value, struct(-how_many, value)) FILTER (WHERE NOT missing) AS top_value",
        "max(how_many) FILTER (WHERE NOT missing) AS top_count",
    )
    return (
        counts.withColumn("missing", is_missing("value"))
        .groupBy(F.col("field").alias("column_name"))
        .agg(*map(F.expr, metrics))
    )


def timestamp_formats(raw: DataFrame) -> DataFrame:
    """Return the line count, parse failures and time range per channel and `order_ts` format."""
    return (
        raw.select(
            "channel",
            detect_time_format("order_ts").alias("ts_format"),
            parse_timestamp("order_ts").alias("ts"),
        )
        .groupBy("channel", "ts_format")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.isnull("ts")).alias("unreadable"),
            F.min("ts").alias("earliest"),
            F.max("ts").alias("latest"),
        )
    )


def key_candidates(df: DataFrame, columns: Sequence[str] = IDENTIFIERS) -> DataFrame:
    """Count uniqueness violations for each combination of `columns` over deduplicated rows."""
    subsets = [
        s for size in range(len(columns)) for s in combinations(columns, size + 1)
    ]
    deduplicated = materialize(count_copies(df, *columns).select(*columns))

    # Candidate keys with the same leading column share one shuffle.
    def count_keys_with_prefix(first_col: str) -> DataFrame:
        candidates = [subset for subset in subsets if subset[0] == first_col]
        return group_within_keys(
            deduplicated, [first_col], lambda part: _key_sizes(part, candidates)
        )

    key_counts = union_by_name(*map(count_keys_with_prefix, columns))
    return (
        union_by_name(
            key_counts,
            _build_names_df(
                df, "key_columns", ["+".join(subset) for subset in subsets]
            ),
        )
        .groupBy("key_columns")
        .agg(
            F.count("size").alias("distinct_keys"),
            F.expr("count_if(size > 1) AS violating_keys"),
            F.expr("sum(if(size > 1, size, 0)) AS violating_rows"),
            F.expr("coalesce(max(size), 0) AS largest_group"),
            F.expr("sum(if(has_null, size, 0)) AS null_key_rows"),
        )
        .selectExpr("*", "violating_keys = 0 AS is_unique")
    )


def functional_dependencies(
    df: DataFrame, determinants: Sequence[str] = IDENTIFIERS
) -> DataFrame:
    """Measure how well each determinant determines every other column over deduplicated rows.

    `minority_rows` is the minimum number of rows to remove for the dependency to hold. Rows
    missing either value are excluded.
    """
    pairs = [
        (left, right) for left in determinants for right in df.columns if right != left
    ]
    escaped = distinct_rows(df).select(*map(_escape_delimiter, df.columns))
    materialized = materialize_for_fanout(escaped, len(determinants))
    dependents = (
        F.when(
            F.col("_left") == i,
            _concat_escaped([name for name in df.columns if name != left]),
        )
        for i, left in enumerate(determinants)
    )
    exploded = (
        materialized.select(
            "*", F.posexplode(F.array(*determinants)).alias("_left", "_cause")
        )
        .filter(is_present("_cause"))
        .select(
            F.col("_left") * (len(df.columns) - 1), "_cause", F.coalesce(*dependents)
        )
        .toDF("first_pair", "cause", "effects")
    )
    per_value = group_within_keys(
        exploded, ["cause"], _majority_counts, tasks_per_core=len(determinants)
    )
    all_pairs = df.sparkSession.range(0, len(pairs), 1, 1).selectExpr("int(id) AS pair")
    per_pair = (
        union_by_name(all_pairs, per_value)
        .groupBy("pair")
        .agg(
            F.sum("size").alias("checked_rows"),
            F.count("size").alias("determinant_values"),
            F.expr("count_if(majority < size) AS conflicting_values"),
            F.expr("sum(size - majority) AS minority_rows"),
        )
    )
    return per_pair.select(
        F.get(F.lit([left for left, _ in pairs]), "pair").alias("determinant"),
        F.get(F.lit([right for _, right in pairs]), "pair").alias("dependent"),
        *per_pair.columns[1:],
    ).fillna(0)


def key_conflicts(raw: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return line keys with conflicting versions and the columns in which they differ."""
    # Duplicate keys are rare. Find them on the key columns first to avoid shuffling all full rows.
    duplicate_keys = materialize(
        raw.filter(is_present(*LINE_KEY))
        .groupBy(*LINE_KEY)
        .count()
        .filter("count > 1")
        .drop("count")
    )
    diff_sql = ", ".join(
        f"if(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in ORDER_COLUMNS
        if name not in LINE_KEY
    )
    return (
        validate_lines(
            join_lookup(raw, duplicate_keys, LINE_KEY, "left_semi"), rules, sift=False
        )
        .groupBy(*LINE_KEY)
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.count("*").alias("versions"),
            F.expr("count_if(reject_reason IS NULL) AS clean_versions"),
            F.expr(f"concat_ws(',', {diff_sql}) AS differing_columns"),
        )
        .filter("versions > 1")
    )


def control_metrics(table_name: str, df: DataFrame) -> DataFrame:
    """Return each column's type, row and null counts, and sum (if double) or distinct count."""

    def build_metrics_sql(index: int, name: str, dtype: str) -> str:
        sum_sql = f"sum(`{name}`)" if dtype == "double" else "NULL"
        return f"""struct({index} AS place, '{name}' AS column_name, '{dtype}' AS data_type,
            count(*) AS table_rows, count(*) - count(`{name}`) AS null_rows,
            double({sum_sql}) AS value_sum)"""

    # Each type needs a scan, so convert integers, dates and timestamps to bigint. Strings stay
    # separate because each task holds the distinct values of its input split.
    as_bigint = {
        name: _AS_BIGINT[dtype] for name, dtype in df.dtypes if dtype in _AS_BIGINT
    }
    normalized = df.withColumns(
        {name: F.expr(sql.format(name)) for name, sql in as_bigint.items()}
    )

    # Multiple distinct counts in one aggregation would shuffle a full-width row for every value.
    def count_distinct_for_type(target_type: str) -> DataFrame:
        args = [
            f"{i}, `{name}`"
            for i, (name, dtype) in enumerate(normalized.dtypes)
            if dtype == target_type
        ]
        values = normalized.selectExpr(
            f"stack({len(args)}, {', '.join(args)}) AS (place, value)"
        )
        return values.filter("value IS NOT NULL").distinct().groupBy("place").count()

    metrics_sql = ", ".join(
        build_metrics_sql(i, *column) for i, column in enumerate(df.dtypes)
    )
    metrics = df.selectExpr(f"array({metrics_sql}) AS columns").select(
        F.inline("columns")
    )
    types_to_count = sorted({dtype for _, dtype in normalized.dtypes} - {"double"})
    return (
        union_by_name(
            metrics.withColumn("count", F.expr("0L")),
            *map(count_distinct_for_type, types_to_count),
        )
        .groupBy("place")
        .agg(*(F.max(name).alias(name) for name in (*metrics.columns[1:], "count")))
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "data_type",
            "table_rows",
            "null_rows",
            F.expr("if(data_type = 'double', NULL, count) AS distinct_values"),
            "value_sum",
        )
    )


def _key_sizes(rows: DataFrame, subsets: Sequence[Sequence[str]]) -> DataFrame:
    """Count rows per key value for each column subset. Subsets must share their first column."""
    first_col, *other_cols = dict.fromkeys(
        name for subset in subsets for name in subset
    )
    stack_args = ", ".join(
        ", ".join(
            [
                str(i),
                *(f"`{name}`" if name in subset else "NULL" for name in other_cols),
            ]
        )
        for i, subset in enumerate(subsets)
    )
    non_null_count = " + ".join(
        f"int(`{name}` IS NOT NULL)" for name in (first_col, *other_cols)
    )
    return (
        rows.selectExpr(f"`{first_col}`", f"stack({len(subsets)}, {stack_args})")
        .toDF(first_col, "_subset", *other_cols)
        .groupBy(first_col, "_subset", *other_cols)
        .agg(F.count("*").alias("_size"))
        .select(
            F.get(F.lit(["+".join(s) for s in subsets]), "_subset").alias(
                "key_columns"
            ),
            (
                F.expr(non_null_count)
                < F.get(F.lit([len(s) for s in subsets]), "_subset")
            ).alias("has_null"),
            F.col("_size").alias("size"),
        )
    )


def _escape_delimiter(name: str) -> Column:
    """Escape `;` while keeping distinct values distinct. Missing values become empty strings."""
    escaped = F.expr(f"replace(replace(`{name}`, '%', '%25'), ';', '%3B')")
    return F.when(is_present(name), escaped).otherwise("").alias(name)


def _concat_escaped(names: Sequence[str]) -> Column:
    """Concatenate `_escape_delimiter` output with `;` to shuffle far fewer bytes than columns."""
    return F.concat_ws(";", *(f"`{name}`" for name in names))


def _majority_counts(rows: DataFrame) -> DataFrame:
    """Count all dependent values and the most frequent one per determinant (`cause`) and `pair`.

    The delimited `effects` column holds one dependent value per pair, indexed from `first_pair`.
    """
    return (
        rows.selectExpr("*", "posexplode(split(effects, ';')) AS (place, effect)")
        .filter("effect != ''")
        .selectExpr("cause", "first_pair + place AS pair", "effect")
        .groupBy("cause", "pair", "effect")
        .agg(F.count("*").alias("size"))
        .groupBy("cause", "pair")
        .agg(F.sum("size").alias("size"), F.max("size").alias("majority"))
    )


def _count_unless(condition: Column) -> Column:
    return F.count("*") - F.count_if(condition)


def _build_names_df(df: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """Build one row per name so that a profile lists every name even for an empty table."""
    return df.sparkSession.range(1).select(F.explode(F.lit(list(names))).alias(column))
