"""Match data-driven cleaning rules against lines and preview the impact of approving them.

A rule has a `column_name`, a `test_kind` and an `operand`, and tests that column's raw string:

- `equals`, `contains`: literal match, sensitive to case and whitespace.
- `missing`: null, empty or only spaces.
- `unreadable`: a non-null string that becomes null when cast to the column's type.
- `below`, `above`: strict comparison, with both value and operand cast to the column's type.

Unknown columns or tests, typed tests on string columns, and null comparisons never match.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import to_euro_cents, cents_to_amount, sum_money
from tillbook.functions.text import FINGERPRINT_COLUMNS, fingerprint
from tillbook.operators import cleaning, revenue
from tillbook.operators.balances import BALANCE_METRICS, balance_cents, entries, net
from tillbook.operators.frames import union_by_name
from tillbook.operators.sieve import SparseLookup
from tillbook.operators.skew import join_lookup
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.schemas import ORDER_COLUMNS
from tillbook.sources.scratch import materialize

# Comparison type for each typed column. Its value fills that type's field; the others are null.
_COLUMN_TYPES = {
    "customer_id": "bigint",
    "qty": "bigint",
    "unit_price": "double",
    "order_ts": "timestamp_ntz",
    "fx_reference_date": "timestamp_ntz",
}
_TYPED_FIELDS = {f"as_{dtype}": dtype for dtype in _COLUMN_TYPES.values()}

_OTHER_TESTS = f"""CASE test_kind
    WHEN 'contains' THEN contains(text, operand)
    WHEN 'missing' THEN text IS NULL OR trim(text) = ''
    WHEN 'unreadable' THEN is_typed AND text IS NOT NULL
        AND {" AND ".join(f"{name} IS NULL" for name in _TYPED_FIELDS)}
    WHEN 'below' THEN coalesce({", ".join(f"{name} < limit_{name}" for name in _TYPED_FIELDS)})
    WHEN 'above' THEN coalesce({", ".join(f"{name} > limit_{name}" for name in _TYPED_FIELDS)})
    END"""


def matches(
    lines: DataFrame, rules: DataFrame, output_cols: Sequence[str]
) -> DataFrame:
    """Return `output_cols` and the `rule` struct for each matching pair of raw line and rule.

    Equality rules, such as long account or product lists, use an equi-join on the value. Only the
    remaining rules are evaluated against every line.
    """
    casts = {
        f"_typed_{name}": value for name, value in cleaning.cast_expressions().items()
    }
    operand_cols = {name: F.col("operand") for name in _COLUMN_TYPES}
    limits = {
        f"limit_{field}": F.coalesce(
            *(
                F.when(F.col("column_name") == name, _typed_cell(name)[field])
                for name in _COLUMN_TYPES
            )
        )
        for field in _TYPED_FIELDS
    }
    prepared_rules = rules.withColumn("rule", F.struct(*rules.columns)).withColumns(
        operand_cols
    )
    prepared_rules = materialize(
        prepared_rules.withColumns(casts).withColumns(limits).drop(*casts)
    )
    equality_rules = prepared_rules.filter("test_kind = 'equals'").selectExpr(
        "column_name", "operand AS text", "rule"
    )
    other_rules = prepared_rules.filter("test_kind != 'equals'").select(
        "column_name", "test_kind", "operand", *limits, "rule"
    )
    text_cells = lines.select(
        *output_cols, _explode_tested_cells(equality_rules, _text_cell)
    )
    typed_cells = lines.withColumns(casts).select(
        *output_cols, _explode_tested_cells(other_rules, _typed_cell)
    )
    return union_by_name(
        join_lookup(text_cells, equality_rules, ["column_name", "text"]).select(
            *output_cols, "rule"
        ),
        join_lookup(typed_cells, other_rules, ["column_name"])
        .filter(_OTHER_TESTS)
        .select(*output_cols, "rule"),
    )


def reject_matching(validated_lines: DataFrame, approved_rules: DataFrame) -> DataFrame:
    """Fill a raw line's null `reject_reason` with 'rule N', where N is the first matching rule.

    Rules are ordered by `approval_no`, then `rule_id`, so later approvals keep earlier reasons.
    """
    lines = validated_lines.withColumns(fingerprint(ORDER_COLUMNS))
    first_matches = materialize(
        matches(
            lines.filter("reject_reason IS NULL"), approved_rules, FINGERPRINT_COLUMNS
        )
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(
            F.expr("min(struct(rule.approval_no, rule.rule_id)).rule_id AS first_rule")
        )
    )
    return (
        SparseLookup(first_matches, FINGERPRINT_COLUMNS)
        .join(lines, "left")
        .withColumn(
            "reject_reason", F.expr("coalesce(reject_reason, 'rule ' || first_rule)")
        )
        .select(*validated_lines.columns)
    )


def preview_impact(
    valid_lines: DataFrame,
    proposals: DataFrame,
    convert_to_eur: Callable[[DataFrame], DataFrame],
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the lines and revenue each proposal would remove from raw `valid_lines`, by country."""
    columns = [*FINGERPRINT_COLUMNS, "country", "category", *cleaning.PRICING_COLUMNS]
    lines = valid_lines.withColumns(fingerprint(ORDER_COLUMNS))
    group_by = ["proposal_id", "country"]
    matched = (
        matches(lines, proposals, columns)
        .select(*columns, "rule.proposal_id")
        .distinct()
    )
    removed = materialize(cleaning.cast_lines(matched))
    removed_sales = convert_to_eur(cleaning.with_status(removed, policy.statuses))
    losses = union_by_name(
        removed.groupBy(*group_by).agg(F.count("*").alias("removed_lines")),
        removed_sales.groupBy(*group_by).agg(
            sum_money(to_euro_cents()).alias("removed_eur")
        ),
        entries(revenue.revenue_lines(removed_sales, policy), group_by),
    )

    revenue_lines = cleaning.cast_lines(
        revenue.revenue_lines(lines, policy).select(*columns).distinct()
    )
    baseline = net(
        entries(convert_to_eur(revenue_lines), ["country"]), ["country"]
    ).select(
        F.col("country").alias("market"),
        F.struct(*BALANCE_METRICS).alias("standing"),
        balance_cents().alias("before"),
    )
    remaining = {
        name: F.col(f"standing.{name}") - F.coalesce(name, F.lit(0))
        for name in BALANCE_METRICS
    }
    totals = {"before": F.col("before"), "after": balance_cents()}
    return (
        net(losses, group_by)
        .join(baseline, F.expr("country <=> market"), "left")
        .withColumns(remaining)
        .select(
            *group_by,
            "removed_lines",
            "removed_eur",
            *(
                cents_to_amount(cents).alias(f"revenue_{phase}_eur")
                for phase, cents in totals.items()
            ),
            *(
                revenue.qualifies(cents, policy).alias(f"qualifies_{phase}")
                for phase, cents in totals.items()
            ),
        )
        .fillna(0.0, ["removed_eur", "revenue_before_eur", "revenue_after_eur"])
    )


def _explode_tested_cells(
    rules: DataFrame, build_cell: Callable[[str], dict[str, Column]]
) -> Column:
    """Unpivot each column referenced by `rules` into a row with the fields from `build_cell`."""
    tested_cols = (
        rules.filter(F.col("column_name").isin(*ORDER_COLUMNS))
        .select("column_name")
        .distinct()
    )
    cells = [
        build_cell(name)
        for name in [name for (name,) in tested_cols.collect()] or ORDER_COLUMNS[:1]
    ]
    values = (value for fields in cells for value in fields.values())
    return F.stack(F.lit(len(cells)), *values).alias(*cells[0])


def _text_cell(column: str) -> dict[str, Column]:
    return {"column_name": F.lit(column), "text": F.col(column)}


def _typed_cell(column: str) -> dict[str, Column]:
    """Return a column's raw string and typed value in a schema shared by all columns."""
    column_type = _COLUMN_TYPES.get(column)
    typed_values = {
        name: (F.col(f"_typed_{column}") if dtype == column_type else F.lit(None)).cast(
            dtype
        )
        for name, dtype in _TYPED_FIELDS.items()
    }
    return (
        _text_cell(column) | {"is_typed": F.lit(column_type is not None)} | typed_values
    )
