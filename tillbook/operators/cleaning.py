"""Split raw lines into clean and quarantined sets. Every raw row ends up in exactly one.

A row gets the first reject reason that applies: exact duplicate first, then the rules in order.
Duplicates are detected by counting, in tasks of bounded size. Frequent rows are partially
aggregated before the shuffle, so a row repeated a billion times costs one shuffled row per task.

Full lines are compared on their raw string values, and validation shuffles them only if their hash
repeats. Reports that need only a few columns use `clean_columns` or `validate_and_select`, which
shuffle a fingerprint instead of the remaining columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import cents_to_amount
from tillbook.functions.parsing import (
    parse_date,
    parse_integer,
    parse_number,
    parse_timestamp,
)
from tillbook.functions.text import FINGERPRINT_COLUMNS, fingerprint
from tillbook.operators import skew
from tillbook.operators.frames import count_copies, union_by_name
from tillbook.operators.sieve import BloomFilter
from tillbook.policy import COMPLETED, DUPLICATE_ROW, RULES, Rule
from tillbook.schemas import LINE_KEY, ORDER_COLUMNS
from tillbook.session import get_shuffle_partitions
from tillbook.sources.scratch import materialize

# Raw columns needed to determine whether a line counts as revenue and to compute its euro amount.
PRICING_COLUMNS = ("status", "qty", "unit_price", "currency", "fx_reference_date")

# Rows with more than FEW_COPIES copies are exploded in chunks distributed across all tasks.
FEW_COPIES = 16
COPIES_PER_RUN = 20_000


def cast_expressions() -> dict[str, Column]:
    """Return the cast expression for each raw column with a non-string target type."""
    return {
        "customer_id": parse_integer("customer_id", "bigint"),
        "order_ts": parse_timestamp("order_ts"),
        "qty": parse_integer("qty"),
        "unit_price": parse_number("unit_price"),
        "fx_reference_date": parse_date("fx_reference_date"),
    }


def cast_lines(lines: DataFrame) -> DataFrame:
    """Cast raw lines to their target types and add `line_total`, keeping all rows and columns."""
    output_cols = [f"`{name}`" for name in lines.columns]
    output_cols.insert(lines.columns.index("unit_price") + 1, "line_total")
    return (
        lines.withColumns(
            {n: value for n, value in cast_expressions().items() if n in lines.columns}
        )
        .withColumn("line_total", F.expr("qty * unit_price * 100"))
        .withColumn("line_total", cents_to_amount(F.col("line_total")))
        .selectExpr(*output_cols)
    )


def first_failed_rule(rules: Sequence[Rule] = RULES) -> Column:
    """Return the reject reason of the first rule a raw line fails, or null if it passes all."""
    failure_reasons = (F.when(rule.broken(), rule.reason) for rule in rules)
    return F.coalesce(*failure_reasons, F.expr("string(NULL)"))


def passes(rules: Sequence[Rule] = RULES) -> Column:
    """True for raw lines that pass every rule; never null."""
    return F.isnull(first_failed_rule(rules))


def reasons(rules: Sequence[Rule] = RULES) -> list[str]:
    """Return all reject reasons in order of precedence."""
    return [DUPLICATE_ROW, *(rule.reason for rule in rules)]


def deduplicate_lines(raw: DataFrame) -> DataFrame:
    """Drop exact duplicates from raw lines, treating nulls as equal."""
    return raw.selectExpr(*ORDER_COLUMNS).distinct()


def clean_lines(raw: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return one typed row per distinct raw line that passes every rule."""
    return cast_lines(deduplicate_lines(raw.filter(passes(rules))))


def clean_columns(
    raw: DataFrame, columns: Sequence[str], rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return only the given columns of `clean_lines`, with a much smaller shuffle."""
    lines = passing_lines(raw.withColumns(fingerprint(ORDER_COLUMNS)), rules)
    string_cols = [
        name for name, dtype in lines.select(*columns).dtypes if dtype == "string"
    ]
    # Duplicates match in every column. String columns are grouping keys, so filters on them are
    # still pushed down to the scan. Typed columns are aggregated, which blocks filter pushdown
    # and avoids parsing the strings again.
    aggs = {name: "max" for name in columns if name not in string_cols}
    deduplicated = lines.groupBy(*FINGERPRINT_COLUMNS, *string_cols).agg(aggs)
    return deduplicated.withColumnsRenamed(
        {f"max({name})": name for name in aggs}
    ).select(*columns)


def passing_lines(raw: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the typed lines that pass every rule, without deduplicating.

    This needs no shuffle and allows column pruning, so it is the cheaper input for results that
    duplicates cannot affect, such as distinct values, minimums and maximums.
    """
    return cast_lines(raw.filter(passes(rules)))


def with_status(lines: DataFrame, statuses: Sequence[str] = (COMPLETED,)) -> DataFrame:
    """Return the raw or typed lines whose status exactly matches one of `statuses`."""
    return lines.filter(F.col("status").isin(*statuses))


def lines_rejected_for(
    raw: DataFrame, reason: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return the lines quarantined by one rule. Only these few rows are shuffled."""
    return deduplicate_lines(raw.filter(first_failed_rule(rules) == reason))


def validate_lines(
    raw: DataFrame, rules: Sequence[Rule] = RULES, sift: bool = True
) -> DataFrame:
    """Return each distinct raw line with its `copies` count and its first copy's `reject_reason`.

    With `sift`, a Bloom filter lets unique lines skip the shuffle, at the cost of two eager scans.
    The second materializes all rejected rows, so only reading the accepted rows needs another scan.
    Without `sift`, full lines are read once, after a scan of their keys to size the tasks.
    """

    def count_occurrences(lines: DataFrame) -> DataFrame:
        return lines.groupBy(*ORDER_COLUMNS).agg(F.count("*").alias("copies"))

    def add_reject_reason(lines: DataFrame) -> DataFrame:
        return lines.withColumn("reject_reason", first_failed_rule(rules))

    lines = raw.select(*ORDER_COLUMNS)
    if not sift:
        return add_reject_reason(
            skew.group_within_keys(lines, LINE_KEY, count_occurrences)
        )
    flagged = BloomFilter(lines, ORDER_COLUMNS, only_repeated=True).mark(
        lines, "may_repeat"
    )
    is_unique_and_valid = ~F.col("may_repeat") & passes(rules)
    reject_candidates = materialize(
        add_reject_reason(flagged.filter(~is_unique_and_valid))
    )
    # If a batch is delivered twice, every line is duplicated and no task can hold its input split.
    maybe_repeated = reject_candidates.filter("may_repeat")
    fits_one_task = maybe_repeated.count() <= skew.ROWS_PER_TASK
    counted = (
        count_occurrences(maybe_repeated)
        if fits_one_task
        else skew.group_within_keys(maybe_repeated, ORDER_COLUMNS, count_occurrences)
    )
    counted = materialize(add_reject_reason(counted))
    unique = union_by_name(
        flagged.filter(is_unique_and_valid), reject_candidates.filter("NOT may_repeat")
    )
    return unique.selectExpr(
        *ORDER_COLUMNS, "1L AS copies", "reject_reason"
    ).unionByName(counted)


def validate_and_select(
    raw: DataFrame, columns: Sequence[Column | str], rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Like `validate_lines`, but select only the given raw columns or expressions over them."""
    reject_reason = first_failed_rule(rules).alias("reject_reason")
    return count_copies(raw.selectExpr(*ORDER_COLUMNS), *columns, reject_reason)


def accepted(judged: DataFrame) -> DataFrame:
    """Build the clean table from validated lines."""
    return cast_lines(judged.filter("reject_reason IS NULL").selectExpr(*ORDER_COLUMNS))


def rejected_copies(judged: DataFrame) -> DataFrame:
    """Return one row per rejected raw row, with its `copy_number` and `reject_reason`."""
    chunks = judged.filter("copies > 1 OR reject_reason IS NOT NULL").selectExpr(
        "*",
        f"explode(sequence(if(reject_reason IS NULL, 2, 1), copies, {COPIES_PER_RUN})) AS start",
    )
    # Set the partition count explicitly, since Spark sees the chunks as tiny until they are exploded.
    # A partition's rows with few copies stay together, so a small quarantine produces few files.
    num_partitions = get_shuffle_partitions(judged.sparkSession)
    chunk_hash = F.when(F.col("copies") > FEW_COPIES, F.hash("start", *ORDER_COLUMNS))
    partition_id = F.pmod(chunk_hash.otherwise(F.spark_partition_id()), num_partitions)
    repartitioned = chunks.withColumn("task", partition_id).repartitionById(
        num_partitions, "task"
    )
    return repartitioned.selectExpr(
        *ORDER_COLUMNS,
        f"explode(sequence(start, least(start + {COPIES_PER_RUN - 1}, copies))) AS copy_number",
        "reject_reason",
    ).withColumn(
        "reject_reason",
        F.expr(f"if(copy_number > 1, '{DUPLICATE_ROW}', reject_reason)"),
    )


def build_quarantine(judged: DataFrame) -> DataFrame:
    """Build the quarantine from validated lines: each rejected raw row, unchanged, with its reason."""
    return rejected_copies(judged).drop("copy_number")


def tag_raw_rows(judged: DataFrame) -> DataFrame:
    """Return every raw row with its `copy_number` and `reject_reason` (null for clean rows)."""
    # Both branches use `copies` and neither filters on the raw columns, so they share one shuffle.
    first_copies = judged.selectExpr(
        *ORDER_COLUMNS, "least(copies, 1) AS copy_number", "reject_reason"
    )
    duplicates = rejected_copies(
        judged.withColumn("reject_reason", F.expr("string(NULL)"))
    )
    return first_copies.unionByName(duplicates)


def validation_counts(judged: DataFrame) -> DataFrame:
    """Like `tag_raw_rows`, but count `rows` per line and `reject_reason` instead of exploding."""
    return judged.selectExpr(
        *(name for name in judged.columns if name not in ("copies", "reject_reason")),
        f"stack(2, reject_reason, 1L, '{DUPLICATE_ROW}', copies - 1) AS (reject_reason, rows)",
    ).filter("rows > 0")


def reason_breakdown(quarantine: DataFrame) -> DataFrame:
    """Count quarantined rows per reject reason as `how_many`, in descending order."""
    return _sort_by_count_desc(
        quarantine.groupBy("reject_reason").agg(F.count("*").alias("how_many"))
    )


def validated_reason_breakdown(judged: DataFrame) -> DataFrame:
    """Compute `reason_breakdown` from validated lines without building the quarantine."""
    rejected = validation_counts(judged).filter("reject_reason IS NOT NULL")
    return _sort_by_count_desc(
        rejected.groupBy("reject_reason").agg(F.sum("rows").alias("how_many"))
    )


def _sort_by_count_desc(breakdown: DataFrame) -> DataFrame:
    return breakdown.orderBy(F.desc("how_many"), "reject_reason")
