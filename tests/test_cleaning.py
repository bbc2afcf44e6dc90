"""Tests for the cleaning rules, the clean and quarantine tables, and review sampling."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.awkward import generate_edge_case_inputs
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.rows import make_df, make_line
from tillbook import schemas
from tillbook.operators import audit, cleaning
from tillbook.plans import orders
from tillbook.policy import RULES, Policy
from tillbook.sources.inputs import read_input
from tillbook.sources.warehouse import Warehouse


def get_reject_reasons_by_sku(spark, lines, rules=RULES):
    tagged_df = cleaning.tag_raw_rows(
        cleaning.validate_lines(make_df(spark, lines, "orders_raw"), rules)
    )
    return collect_sorted_rows(tagged_df, "sku", "copy_number", "reject_reason")


def test_assigns_first_matching_reject_reason(spark):
    invalid_values = {
        "status": "test",
        "category": " ",
        "customer_id": None,
        "qty": "0",
    }
    invalid_values |= {"unit_price": "999999.0"}
    lines = [
        make_line(sku=str(n), **dict(list(invalid_values.items())[n:]))
        for n in range(6)
    ]
    assert get_reject_reasons_by_sku(spark, [*lines, lines[0]]) == [
        ("0", 1, "test order"),
        ("0", 2, "duplicate row"),
        ("1", 1, "missing category"),
        ("2", 1, "missing customer id"),
        ("3", 1, "invalid quantity"),
        ("4", 1, "placeholder price"),
        ("5", 1, None),
    ]


def test_keeps_unusual_but_plausible_lines(spark):
    valid_lines = [
        *(make_line(status=status) for status in ("refunded", "Test", None)),
        *(make_line(unit_price=price) for price in ("0", "-5", "n/a", None)),
        *(make_line(qty=qty) for qty in ("-1.0", "", None)),
        *(
            make_line(category="\t"),
            make_line(customer_id="guest"),
            make_line(),
            make_line(unit_price="10.0"),
        ),
    ]
    assert cleaning.clean_lines(
        make_df(spark, valid_lines, "orders_raw")
    ).count() == len(valid_lines)


def test_single_pass_validation_matches_sequential_filtering(spark, awkward_dir):
    raw_df = read_input(spark, awkward_dir, "orders_raw")
    remaining_df = raw_df.distinct()
    expected = [
        (*row, "duplicate row")
        for row in collect_sorted_rows(raw_df.exceptAll(remaining_df))
    ]
    for rule in RULES:
        violates_rule = rule.broken().eqNullSafe(True)
        expected += [
            (*row, rule.reason)
            for row in collect_sorted_rows(remaining_df.filter(violates_rule))
        ]
        remaining_df = remaining_df.filter(~violates_rule)
    validated_df = cleaning.validate_lines(raw_df)
    assert_same_rows(
        collect_sorted_rows(cleaning.build_quarantine(validated_df)), expected
    )
    assert collect_sorted_rows(cleaning.accepted(validated_df)) == collect_sorted_rows(
        cleaning.cast_lines(remaining_df)
    )


def test_clean_columns_matches_projection_of_clean_lines(spark, awkward_dir):
    raw_df = read_input(spark, awkward_dir, "orders_raw")
    columns = ["status", "line_total"]
    clean_df = cleaning.clean_lines(raw_df)
    assert collect_sorted_rows(
        cleaning.clean_columns(raw_df, columns)
    ) == collect_sorted_rows(clean_df, *columns)


def test_duplicates_of_one_row_are_spread_across_partitions(spark):
    n_copies = 30 * cleaning.COPIES_PER_RUN + 1
    select_exprs = [f"'{value}' AS {name}" for name, value in make_line().items()]
    rejected_df = cleaning.rejected_copies(
        cleaning.validate_lines(spark.range(n_copies).selectExpr(select_exprs))
    )
    partition_ids_df = rejected_df.selectExpr(
        "spark_partition_id() AS task", "copy_number"
    )
    partition_stats = (
        partition_ids_df.groupBy("task")
        .agg({"*": "count", "copy_number": "sum"})
        .collect()
    )
    assert sum(row["sum(copy_number)"] for row in partition_stats) == sum(
        range(2, n_copies + 1)
    )
    assert max(row["count(1)"] for row in partition_stats) < n_copies * 0.6


def test_small_input_writes_few_files_despite_many_shuffle_partitions(
    spark, awkward_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "64")
    warehouse = Warehouse(session)
    orders.clean_orders(warehouse, read_input(session, awkward_dir, "orders_raw"))
    assert len(warehouse.clean.read().inputFiles()) <= 3
    assert len(warehouse.quarantine.read().inputFiles()) <= 3


def test_empty_quarantine_table_preserves_schema(spark, warehouse):
    orders.clean_orders(
        warehouse, make_df(spark, [make_line(), make_line()], "orders_raw")
    )
    counts = orders.clean_orders(warehouse, make_df(spark, [make_line()], "orders_raw"))
    assert (counts.raw_rows, counts.clean_rows, counts.quarantine_rows) == (1, 1, 0)
    quarantine_df = spark.read.parquet(warehouse.quarantine.path)
    orders.require_schema(quarantine_df, schemas.ORDERS_QUARANTINE)


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [(lambda df: df.limit(1), "don't add up"), (lambda df: df.drop("qty"), "Expected")],
)
def test_cleaning_raises_on_row_count_or_schema_mismatch(
    spark, warehouse, monkeypatch, damage, complaint
):
    original_accepted = cleaning.accepted
    monkeypatch.setattr(
        cleaning,
        "accepted",
        lambda validated_df: damage(original_accepted(validated_df)),
    )
    with pytest.raises(orders.ReconciliationError, match=complaint):
        orders.clean_orders(
            warehouse, make_df(spark, [make_line(), make_line(sku="P-2")], "orders_raw")
        )


def test_policy_file_rules_apply_after_built_in_rules(spark, tmp_path):
    path = tmp_path / "policy.toml"
    path.write_text("""
        placeholder_price = 9999
        categories = "Toys"
        [rules]
        "not paid yet" = "status = 'pending'"
    """)
    policy = Policy.from_file(str(path))
    lines = [
        make_line(sku="a", status="pending"),
        make_line(sku="b", status="pending", unit_price="9999"),
        make_line(sku="c", unit_price="999999"),
    ]
    assert policy.categories == ("Toys",)
    assert get_reject_reasons_by_sku(spark, lines, policy.rules) == [
        ("a", 1, "not paid yet"),
        ("b", 1, "placeholder price"),
        ("c", 1, None),
    ]


@pytest.mark.parametrize(
    "content",
    ["treshold = 1", 'currencies = ["EUR"]', '[rules]\n"test order" = "true"'],
)
def test_invalid_policy_file_raises(tmp_path, content):
    (tmp_path / "policy.toml").write_text(content)
    with pytest.raises(ValueError):
        Policy.from_file(str(tmp_path / "policy.toml"))


def test_review_sample_is_quarantine_subset_independent_of_row_order(spark):
    lines = generate_edge_case_inputs()["orders_raw"]
    raw_df = make_df(spark, lines, "orders_raw")
    quarantine = Counter(
        collect_sorted_rows(cleaning.build_quarantine(cleaning.validate_lines(raw_df)))
    )
    reason_counts = Counter(row[-1] for row in quarantine.elements())
    sample = collect_sorted_rows(audit.review_sample(raw_df, per_reason=20))
    assert min(reason_counts.values()) < 20 < max(reason_counts.values())
    assert Counter(row[-2:] for row in sample) == {
        (reason, n): min(n, 20) for reason, n in reason_counts.items()
    }
    assert Counter(row[:-1] for row in sample) <= quarantine
    reordered_df = make_df(spark, lines[::-1], "orders_raw").repartition(5)
    assert (
        collect_sorted_rows(audit.review_sample(reordered_df, per_reason=20)) == sample
    )


def test_review_sample_weights_rows_by_duplicate_count(spark):
    duplicate_pairs = [
        make_line(sku=str(n), channel="marketplace") for n in range(1000)
    ] * 2
    sample_df = audit.review_sample(
        make_df(spark, duplicate_pairs + [make_line()] * 1001, "orders_raw")
    )
    assert 35 <= sample_df.filter("channel = 'web'").count() <= 65
