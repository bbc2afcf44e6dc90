"""Scalability tests: data skew handling, large-input fallbacks and physical plans."""

from __future__ import annotations

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from random import Random
from statistics import median

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import assert_matches_spec, assert_same_rows, collect_sorted_rows
from tests.rows import make_df
from tillbook.operators import ordered, skew
from tillbook.operators.components import connected_components
from tillbook.operators.medians import exact_medians
from tillbook.queries.catalog import all_queries

# Queries that select an execution strategy based on input size.
SIZE_DEPENDENT_QUERIES = (
    "country_revenue_by_run_day",
    "customer_spend_ranking",
    "data_quality_check",
    "incremental_country_revenue",
    "incremental_customer_spend",
    "incremental_load",
    "line_change_history",
    "line_key_conflicts",
    "lines_missed_by_mark",
    "linked_customer_accounts",
    "merge_changed_lines",
    "order_lines_eur",
    "pages_to_refetch",
    "price_outliers",
    "reconcile_ingest",
    "recover_missing_category",
    "recover_missing_customer",
    "release_quarantined_lines",
    "report_drift",
    "stream_refresh_silence",
    "stream_refund_matches",
)


@pytest.fixture(params=["plain", "as_if_huge"])
def either_way(request):
    if request.param != "plain":
        request.getfixturevalue(request.param)


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def test_large_input_strategies_match_spec(spark, awkward_dir, as_if_huge):
    def check_query(name: str) -> None:
        assert_matches_spec(all_queries()[name](spark, awkward_dir), name, awkward_dir)

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(check_query, SIZE_DEPENDENT_QUERIES))


def test_salted_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    facts_df = session.range(90_000, numPartitions=24).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = session.range(90_000).selectExpr("id AS key")
    joined_df = skew.join_salted(facts_df, lookup_df, ["key"]).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        size for _, size in collect_sorted_rows(joined_df.groupBy("task").count())
    ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 90_000 / 8


def test_lookup_is_broadcast_only_within_size_threshold(spark, as_if_huge, monkeypatch):
    facts_df = spark.range(100)
    lookup_df = spark.range(10).selectExpr("id", "repeat('x', 1000) AS text")
    for threshold_bytes, is_broadcast in [(11_000, True), (10_000, False)]:
        monkeypatch.setattr(skew, "BROADCAST_BYTES", threshold_bytes)
        plan = get_final_plan(skew.join_lookup(facts_df, lookup_df, ["id"]))
        assert ("BroadcastHashJoin" in plan) == is_broadcast


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, how):
    facts_df = spark.range(200, numPartitions=5).selectExpr(
        "nullif(id % 7, 3) AS key", "id"
    )
    lookup_df = make_df(
        spark, [(0, "a"), (1, None), (None, "b"), (9, "c")], "key bigint, text string"
    )
    expected = collect_sorted_rows(facts_df.join(lookup_df, "key", how))
    assert (
        collect_sorted_rows(skew.join_salted(facts_df, lookup_df, ["key"], how))
        == expected
    )


def test_salted_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        skew.join_salted(
            spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"]
        )


@pytest.mark.parametrize("limit", [2, 1500])
def test_top_n_per_group(spark, limit):
    df = spark.range(8000, numPartitions=2).selectExpr(
        "nullif(id % 2, 0) AS part", "id"
    )
    top_df = skew.top_per_group(df, ["part"], ["id"], limit, "place")
    assert_same_rows(
        collect_sorted_rows(top_df),
        [(n % 2 or None, n, n // 2 + 1) for n in range(2 * limit)],
    )


def test_ordered_scan_matches_sequential_reference(spark, either_way):
    rng = Random(3)
    groups = rng.choices(["hot", None, "a", "z"], weights=[20, 2, 1, 1], k=300)
    rows = [(group, n, rng.choice([None] * 9 + [n])) for n, group in enumerate(groups)]
    expected = []
    for group, position, value in rows:
        preceding = [
            v for g, n, v in rows if g == group and n < position and v is not None
        ]
        following = [
            v for g, n, v in rows if g == group and n > position and v is not None
        ]
        running_sum = sum(preceding) + (value or 0)
        expected.append(
            (
                group,
                position,
                value,
                running_sum,
                [None, *preceding][-1],
                [*following, None][0],
            )
        )
    result_df = ordered.scan_in_order(
        make_df(spark, rows, "name string, position int, value int"),
        ["name"],
        ["position"],
        so_far=ordered.running_sum(F.expr("coalesce(value, 0)")),
        before=ordered.previous_value(F.col("value")),
        after=ordered.next_value(F.col("value")),
    )
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_medians_are_exact(spark, either_way):
    rng = Random(4)
    groups = {
        size: [rng.randrange(40) / 4 for _ in range(size)] for size in (1, 2, 3, 6, 400)
    }
    rows = [(size, value) for size, values in groups.items() for value in values]
    medians_df = exact_medians(
        make_df(spark, rows, "name int, value double"), ["name"], "value"
    )
    assert collect_sorted_rows(medians_df) == [
        (size, median(values), size) for size, values in groups.items()
    ]


def test_connected_components_of_long_chain_star_and_clique(spark):
    nodes = Random(5).sample(range(-(10**12), 10**12), 3010)
    chain = nodes[:2000]
    star = nodes[2000:3000]
    clique = nodes[3000:]
    edges = [*pairwise(chain), *((star[0], leaf) for leaf in star)]
    edges += [(a, b) for a in clique for b in clique]
    components = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(make_df(spark, edges, "a bigint, b bigint"))
    ):
        components[component].append(node)
    assert sorted(components.values()) == sorted(map(sorted, [chain, star, clique]))
    assert all(component in members for component, members in components.items())


def test_revenue_filters_are_pushed_down_and_wide_columns_are_not_shuffled(
    spark, sample_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = get_final_plan(
        all_queries()["countries_below_threshold"](session, sample_dir)
    )
    assert "EqualTo(status,completed)" in plan
    assert "In(category, [Books,Electronics])" in plan
    assert "BroadcastHashJoin" in plan
    assert not re.search(
        r"Exchange hashpartitioning.*(product_name|customer_email)", plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "tag_order_lines",
        "cleaning_step_counts",
        "profile_columns",
        "approx_key_profile",
    ],
)
def test_raw_lines_are_scanned_once(spark, awkward_dir, name):
    assert (
        get_final_plan(all_queries()[name](spark, awkward_dir)).count(
            "FileScan parquet"
        )
        == 1
    )
