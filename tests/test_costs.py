"""Cost tests: jobs shuffle, sort and cache no more rows than necessary."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Observation

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.costs import (
    FEED,
    LINES,
    hashes_counted_per_task,
    lines_counted_by_task,
    rows_sorted_by_task,
    scans_of,
    get_shuffle_steps,
    steps,
    whole_lines_shuffled,
)
from tests.rows import make_df, message, make_rule_proposal, write_inputs
from tillbook.models import rule_suggestions
from tillbook.operators import (
    audit,
    changes,
    cleaning,
    profiling,
    proposals,
    sieve,
    skew,
)
from tillbook.plans import incremental_lines, orders
from tillbook.queries.catalog import all_queries
from tillbook.sources import scratch, tables
from tillbook.sources.inputs import read_input
from tillbook.sources.warehouse import Warehouse


def test_dependencies_shuffle_each_line_once_per_determinant(spark):
    dependencies_df = profiling.functional_dependencies(
        make_df(spark, LINES, "orders_raw")
    )
    assert sum(step.rows for step in get_shuffle_steps(dependencies_df)) < 5 * len(
        LINES
    )


@pytest.mark.parametrize("hot_from", [3, 100])
def test_dependencies_distinguish_strings_containing_separators(
    spark, monkeypatch, hot_from
):
    monkeypatch.setattr(skew, "hot_row_count", lambda *_: hot_from)
    rows = [("a", ";", "x"), ("a", "%3B", "x"), ("a", "%3B", " "), ("b", None, "y;z")]
    df = make_df(spark, [*rows, rows[0]], "id string, first string, second string")
    assert collect_sorted_rows(profiling.functional_dependencies(df, ["id"])) == [
        ("id", "first", 3, 1, 1, 1),
        ("id", "second", 3, 2, 0, 0),
    ]


@pytest.mark.parametrize("hot_from", [100, 10_000])
def test_dependencies_scan_count_is_independent_of_determinants(
    spark, tmp_path, monkeypatch, hot_from
):
    monkeypatch.setattr(skew, "hot_row_count", lambda *_: hot_from)
    raw_df = read_input(
        spark, write_inputs(tmp_path, orders_raw=[*LINES, LINES[0]]), "orders_raw"
    )
    for determinants in (["sku"], profiling.IDENTIFIERS):
        with scans_of("orders_raw") as scans:
            profiling.functional_dependencies(raw_df, determinants).collect()
        assert len(scans) == 4


@pytest.mark.parametrize("hot_from", [3, 100])
def test_dependencies_distinguish_equal_values_across_determinants(
    spark, monkeypatch, hot_from
):
    monkeypatch.setattr(skew, "hot_row_count", lambda *_: hot_from)
    rows = [
        ("1", "1"),
        ("1", "1"),
        ("1", "2"),
        ("2", "2"),
        (None, "2"),
        ("3", " "),
        (None, None),
    ]
    df = make_df(spark, rows, "a string, b string").selectExpr("*", "'' AS c")
    assert collect_sorted_rows(profiling.functional_dependencies(df, ["a", "b"])) == [
        ("a", "b", 3, 2, 1, 1),
        ("a", "c", 0, 0, 0, 0),
        ("b", "a", 3, 2, 1, 1),
        ("b", "c", 0, 0, 0, 0),
    ]
    empty_input_result = profiling.functional_dependencies(df.limit(0), ["a"])
    assert collect_sorted_rows(empty_input_result) == [
        ("a", "b", 0, 0, 0, 0),
        ("a", "c", 0, 0, 0, 0),
    ]


def test_materialize_for_fanout_reads_small_splits(spark, monkeypatch):
    monkeypatch.setattr(scratch, "MULTIPLIED_BYTES", 2**18)
    df = spark.range(20_000, numPartitions=1).selectExpr("md5(string(id)) AS text")
    materialized_df = scratch.materialize_for_fanout(df, 4)
    partition_sizes = (
        materialized_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    max_rows, total_rows = partition_sizes.selectExpr(
        "max(count)", "sum(count)"
    ).first()
    assert max_rows < 5000
    assert total_rows == 20_000


@pytest.mark.parametrize("words", [1, 2**20])
def test_duplicate_counts_are_exact_at_any_bloom_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    rows = [(str(n % 150), None) for n in range(200)] + [
        (None, "1"),
        (None, None),
        (None, None),
    ]
    counts_df = sieve.distinct_rows(make_df(spark, rows, "a string, b string"))
    assert_same_rows(
        collect_sorted_rows(counts_df), [(*row, rows.count(row)) for row in set(rows)]
    )


def test_control_metrics_shuffle_narrow_rows(spark):
    metrics_df = profiling.control_metrics("lines", make_df(spark, LINES, "orders_raw"))
    assert sum(
        step.rows * len(step.columns) for step in get_shuffle_steps(metrics_df)
    ) < 8 * len(LINES)


def test_control_metrics_count_numeric_and_temporal_columns_in_one_scan(
    spark, warehouse
):
    warehouse.clean.replace(cleaning.clean_lines(make_df(spark, LINES, "orders_raw")))
    with scans_of("orders_clean") as scans:
        profiling.control_metrics("lines", warehouse.clean.read()).collect()
    assert [scan.rows for scan in scans] == 3 * [len(LINES)]


def test_control_metrics_distinguish_close_values_and_skip_nulls(spark):
    df = make_df(spark, [(0,), (1,), (1,), (None,)], "n int").selectExpr(
        "n",
        "9223372036854775806 + n AS id",
        "repeat(' ', n) AS text",
        "date '1582-10-04' + n AS day",
        # In the session time zone, the first hour is a DST gap and the second a DST overlap.
        "timestamp_ntz '2025-03-30 03:30:00' + make_dt_interval(0, n) AS skipped",
        "timestamp_seconds(1761438600 + 3600 * n) AS repeated",
        "timestamp_ntz '2025-01-01 00:00:00' + n * interval '0.000001' second AS close",
    )
    metric_columns = (
        "column_name",
        "data_type",
        "table_rows",
        "null_rows",
        "distinct_values",
    )
    for input_df, expected_metrics in [(df, (4, 1, 2)), (df.limit(0), (0, 0, 0))]:
        actual = collect_sorted_rows(
            profiling.control_metrics("odd", input_df), *metric_columns
        )
        assert_same_rows(actual, [(*column, *expected_metrics) for column in df.dtypes])


def test_publishing_shuffles_only_duplicate_or_updated_lines(
    spark, warehouse, as_if_huge
):
    raw_df = make_df(spark, [*LINES, LINES[5]], "orders_raw")
    feed_df = make_df(spark, FEED, "order_feed")
    with whole_lines_shuffled() as shuffle_sizes:
        warehouse.raw.replace(changes.apply_change_feed(raw_df, feed_df))
        counts = orders.clean_orders(warehouse, warehouse.raw.read())
    assert (counts.clean_rows, counts.quarantine_rows) == (1500, 1)
    assert sum(shuffle_sizes) < 50


def test_weekly_deltas_shuffle_only_lines_with_multiple_versions(spark):
    feed_df = make_df(spark, FEED, "order_feed")
    originals_df = make_df(spark, LINES[:2], "orders_raw")
    with whole_lines_shuffled() as shuffle_sizes:
        deltas_df = changes.weekly_deltas(feed_df, originals_df)
    assert collect_sorted_rows(deltas_df.groupBy("sign").count()) == [
        (-1, 3),
        (1, len(FEED)),
    ]
    assert sum(shuffle_sizes) < 50


def test_key_candidates_shuffle_each_line_once_per_column(spark):
    candidates_df = profiling.key_candidates(make_df(spark, LINES, "orders_raw"))
    assert sum(step.rows for step in get_shuffle_steps(candidates_df)) < 5 * len(LINES)


def test_filter_newer_rows_shuffles_only_lines_with_existing_version(spark, as_if_huge):
    incoming_df = make_df(spark, [*FEED[:500], FEED[502]], "order_feed")
    existing_df = make_df(spark, [FEED[0], FEED[500]], "order_feed")
    newer_df = changes.filter_newer_rows(
        incoming_df, existing_df, ["order_id", "sku"], ["arrived_at", "feed_id"]
    )
    assert collect_sorted_rows(newer_df, "feed_id") == [
        (n,) for n in (*range(1, 500), 502)
    ]
    assert sum(step.rows for step in get_shuffle_steps(newer_df)) < 50


@pytest.mark.parametrize("codec", [None, "snappy"])
def test_tables_use_zstd_unless_session_sets_codec(spark, tmp_path, codec):
    session = spark.newSession()
    if codec:
        session.conf.set("spark.sql.parquet.compression.codec", codec)
    table = Warehouse(session, str(tmp_path)).table("numbers")
    table.replace(session.range(3))
    assert {path.split(".")[-2] for path in table.read().inputFiles()} == {
        codec or "zstd"
    }


def test_large_merge_keeps_unmatched_rows_in_one_partition(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(sieve, "WORDS", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys = changes.LineKeys(make_df(session, FEED, "order_feed"))
    unmatched_df = keys.others(
        make_df(session, LINES, "orders_raw"), "fx_reference_date"
    )
    assert [size for size in unmatched_df.rdd.glom().map(len).collect() if size] == [
        len(LINES) - 2
    ]


@pytest.mark.parametrize("name", ["reprice_running_totals", "incremental_load"])
def test_large_merge_shuffles_history_only_on_write(spark, tmp_path, as_if_huge, name):
    date_update = message(503, "2025-07-09", **LINES[2] | {"order_ts": "1751000000"})
    data_dir = write_inputs(
        tmp_path, orders_raw=LINES, order_feed=[*FEED[490:], date_update]
    )
    with whole_lines_shuffled() as shuffle_sizes:
        all_queries()[name](spark, data_dir)
    assert sum(shuffle_sizes) < len(LINES) + 100


def test_rule_suggestions_do_not_sort_every_cell(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        rule_suggestions, "materialize", lambda df: materialized_dfs.append(df) or df
    )
    monkeypatch.setattr(skew, "hot_keys", lambda *_: [])
    rule_suggestions.suggest_rules(make_df(spark, LINES, "orders_raw"))
    (value_counts_df,) = (df for df in materialized_dfs if "column_name" in df.columns)
    plan = value_counts_df._jdf.queryExecution().sparkPlan().toString()
    assert not re.search(r"SortAggregate.*partial_count", plan)
    assert value_counts_df.groupBy().sum("rows").first()[0] == 14 * len(LINES)


def test_new_line_is_shuffled_once_per_target_table(spark, warehouse, as_if_huge):
    orders.clean_orders(warehouse, make_df(spark, LINES, "orders_raw"), by_date=True)
    with whole_lines_shuffled() as shuffle_sizes:
        incremental_lines.merge_feed(warehouse, make_df(spark, FEED, "order_feed"))
    action_counts_df = warehouse.clean.read_stored().groupBy("_merge_action").count()
    assert collect_sorted_rows(action_counts_df) == [
        ("inserted", 500),
        ("kept", 998),
        ("updated", 2),
    ]
    assert sum(shuffle_sizes) < 2 * len(FEED) + 50


@pytest.mark.parametrize(
    "name",
    [
        "clean_orders",
        "daily_refresh",
        "daily_refresh_restart",
        "quarantine_orders",
        "quarantine_review_sample",
        "gated_refresh",
    ],
)
def test_cleaning_shuffles_only_duplicates_and_does_not_cache(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(
        type(spark.range(0)), "persist", lambda *_: pytest.fail("rows are cached")
    )
    data_dir = write_inputs(tmp_path, orders_raw=[*LINES, LINES[0]])
    with whole_lines_shuffled() as shuffle_sizes:
        all_queries()[name](spark, data_dir)
    assert 0 < sum(shuffle_sizes) < 50


def test_tag_order_lines_bounds_partition_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50, raising=False)
    tagged_df = all_queries()["tag_order_lines"](
        spark, write_inputs(tmp_path, orders_raw=LINES)
    )
    partition_sizes = (
        tagged_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    max_rows, total_rows = partition_sizes.selectExpr(
        "max(count)", "sum(count)"
    ).first()
    assert max_rows < 100
    assert total_rows == len(LINES)


def test_rules_evaluate_only_referenced_columns(spark):
    rules = [
        make_rule_proposal(1, "sku", "equals", "P-7"),
        make_rule_proposal(2, "customer_id", "below", "1"),
    ]
    matches_df = proposals.matches(
        make_df(spark, LINES, "orders_raw"),
        make_df(spark, rules, "rule_proposals"),
        ["order_id"],
    )
    assert collect_sorted_rows(matches_df, "order_id", "rule.rule_id") == [
        ("A0", 2),
        ("A7", 1),
    ]
    assert sum(step.rows for step in steps(matches_df, "Generate")) == 2 * len(LINES)


def test_cleaning_scans_full_raw_lines_three_times(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, orders_raw=[*LINES, LINES[0], LINES[1] | {"qty": "0"}]
    )
    with scans_of("orders_raw") as scans:
        clean_df = all_queries()["clean_orders"](spark, data_dir)
    assert clean_df.count() == len(LINES)
    assert sum("product_name" in scan.columns for scan in scans) == 3


def test_rows_double_counted_by_stage_retry_are_recounted(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(Observation, "get", {"rows": 4})
    counts = orders.clean_orders(warehouse, make_df(spark, LINES[:2], "orders_raw"))
    assert (counts.clean_rows, counts.rows_before_typing) == (2, 2)


def test_merge_scans_history_once_to_match_and_once_to_rewrite(spark, warehouse):
    orders.clean_orders(warehouse, make_df(spark, LINES, "orders_raw"), by_date=True)
    with scans_of("orders_clean") as scans:
        incremental_lines.merge_feed(warehouse, make_df(spark, FEED, "order_feed"))
    assert collect_sorted_rows(
        warehouse.line_changes.read().groupBy("sign").count()
    ) == [(-1, 2), (1, 502)]
    assert len(scans) == 2


@pytest.mark.parametrize(
    ("status", "partition_by"), [("completed", "order_date"), ("test", "order_month")]
)
def test_merge_sorts_unchanged_rows_in_small_tasks(
    spark, tmp_path, monkeypatch, status, partition_by
):
    monkeypatch.setattr(tables, "REWRITE_SPLIT_BYTES", 16_000, raising=False)
    session = spark.newSession()
    # Simulate a table too large for Spark to shrink its splits to one per core.
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    warehouse = Warehouse(session, str(tmp_path))
    original_conf = session.conf.getAll
    lines = [
        line | {"status": status, "order_ts": f"2025-{n % 10 + 1:02d}-04T10:11:12"}
        for n, line in enumerate(LINES)
    ]
    messages = [message(n, "2025-11-01", **lines[n] | {"qty": "2"}) for n in range(10)]
    orders.clean_orders(warehouse, make_df(session, lines, "orders_raw"), by_date=True)
    with rows_sorted_by_task(partition_by) as task_sizes:
        incremental_lines.merge_feed(
            warehouse, make_df(session, messages, "order_feed")
        )
    assert sum(task_sizes) == len(lines)
    assert max(task_sizes) <= 300
    assert session.conf.getAll == original_conf


def test_merge_in_small_tasks_preserves_malformed_rows(
    spark, warehouse, monkeypatch, as_if_huge
):
    monkeypatch.setattr(tables, "REWRITE_SPLIT_BYTES", 2000, raising=False)
    # Synthetic, deliberately corrupted values.
    overrides = [
        {"order_id": None},
        {"sku": ""},
        {"order_ts": "never"},
        {"qty": "0"},
        {},
        {},
    ]
    lines = [
        LINES[0],
        dict.fromkeys(LINES[0]),
        *(LINES[1] | override for override in overrides),
    ]
    null_ts_message = message(1, "2025-07-01", order_id="B", order_ts=None)
    feed = [
        FEED[500],
        FEED[500],
        null_ts_message,
        message(2, "2025-07-01", order_id="C", qty="0"),
    ]
    raw_df = make_df(spark, lines, "orders_raw")
    feed = make_df(spark, feed, "order_feed")
    orders.clean_orders(warehouse, raw_df, by_date=True)
    incremental_lines.merge_feed(warehouse, feed)
    validated_df = cleaning.validate_lines(changes.apply_change_feed(raw_df, feed))
    assert_same_rows(
        collect_sorted_rows(warehouse.clean.read()),
        collect_sorted_rows(cleaning.accepted(validated_df)),
    )
    assert_same_rows(
        collect_sorted_rows(warehouse.quarantine.read()),
        collect_sorted_rows(cleaning.build_quarantine(validated_df)),
    )


def test_bloom_filter_has_few_false_positives_at_25_keys_per_word(spark, monkeypatch):
    monkeypatch.setattr(sieve, "WORDS", 64)
    _, candidates_df = sieve.BloomFilter(spark.range(1600), ["id"]).split(
        spark.range(11_600)
    )
    assert candidates_df.filter("id < 1600").count() == 1600
    assert candidates_df.count() < 1600 + 600


def test_watermark_load_scans_and_validates_feed_once(spark, tmp_path):
    invalid_message = message(
        503, "2025-07-09", order_id="C", order_ts="1751000000", qty="0"
    )
    data_dir = write_inputs(
        tmp_path, orders_raw=LINES, order_feed=[*FEED, FEED[0], invalid_message]
    )
    with scans_of("order_feed") as scans:
        loaded_df = all_queries()["incremental_load"](spark, data_dir)
    assert collect_sorted_rows(loaded_df.groupBy("merge_action").count()) == [
        ("inserted", 500),
        ("kept", 1000),
    ]
    assert len(scans) == 1


@pytest.mark.parametrize(
    "name",
    [
        "daily_refresh",
        "daily_refresh_restart",
        "quarantine_orders",
        "quarantine_review_sample",
        "gated_refresh",
    ],
)
def test_fully_duplicated_table_is_cleaned_in_small_tasks(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200)
    data_dir = write_inputs(tmp_path, orders_raw=2 * LINES)
    with lines_counted_by_task() as task_sizes_by_write:
        all_queries()[name](spark, data_dir)
    assert sum(task_sizes_by_write[0]) == len(LINES)
    assert max(size for task_sizes in task_sizes_by_write for size in task_sizes) < 200


@pytest.mark.parametrize(
    "name",
    [
        "quarantine_orders",
        "quarantine_review_sample",
        "daily_refresh_restart",
        "gated_refresh",
    ],
)
def test_duplicate_detection_runs_in_small_tasks(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    data_dir = write_inputs(tmp_path, orders_raw=[*LINES, LINES[0]])
    with hashes_counted_per_task() as task_sizes:
        all_queries()[name](spark, data_dir)
    assert 0 < max(task_sizes) <= 100


def test_hot_row_is_preaggregated_before_hashes_are_shuffled(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 5000)
    df = spark.range(30_000).selectExpr("if(id < 30, id % 20, NULL) AS value")
    with hashes_counted_per_task() as task_sizes:
        counts_df = sieve.distinct_rows(df)
    expected = [(None, 29_970), *((n, 2 if n < 10 else 1) for n in range(20))]
    assert_same_rows(collect_sorted_rows(counts_df), expected)
    assert max(task_sizes) < 30


def test_review_sample_does_not_sort_entire_quarantine(spark, monkeypatch):
    ranking_inputs = []
    monkeypatch.setattr(
        audit,
        "top_per_group",
        lambda df, *args: ranking_inputs.append(df) or skew.top_per_group(df, *args),
    )
    raw_df = make_df(spark, [line | {"status": "test"} for line in LINES], "orders_raw")
    sample_df = audit.review_sample(raw_df, per_reason=10)
    assert collect_sorted_rows(sample_df, "reject_reason", "reason_rows") == 10 * [
        ("test order", len(LINES))
    ]
    assert 10 <= sum(df.count() for df in ranking_inputs) < 100


def test_review_sample_is_independent_of_prefilter_size(spark, monkeypatch):
    rejected_lines = [
        *(line | {"status": "test"} for line in LINES[:200]),
        LINES[0] | {"qty": "0"},
    ]
    raw_df = make_df(spark, [*rejected_lines, *50 * [LINES[1]]], "orders_raw")
    monkeypatch.setattr(audit, "PLACES_PER_DRAW", len(LINES))
    baseline_sample = collect_sorted_rows(audit.review_sample(raw_df, per_reason=10))
    monkeypatch.setattr(audit, "PLACES_PER_DRAW", 0.1)
    assert (
        collect_sorted_rows(audit.review_sample(raw_df, per_reason=10))
        == baseline_sample
    )
    assert len(baseline_sample) == 21
