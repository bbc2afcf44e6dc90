"""Tests for warehouse tables and scratch storage."""

from __future__ import annotations

import csv
from datetime import date
from pathlib import Path
from random import Random
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.rows import make_df
from tillbook.sources import scratch
from tillbook.sources.files import Folder

KEY_VALUE_SCHEMA = "key int, value string"


def test_reading_missing_table_raises(warehouse):
    assert not warehouse.clean.exists()
    with pytest.raises(FileNotFoundError, match="orders_clean"):
        warehouse.clean.read()


def test_replace_from_same_table_retains_superseded_data(spark, warehouse):
    table = warehouse.table("pairs")
    table.replace(make_df(spark, [(1, "a"), (1, "a")], KEY_VALUE_SCHEMA))
    table.replace(table.read().distinct())
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.read.parquet(table.path))
        == [(1, "a")]
    )
    assert spark.read.parquet(*warehouse.superseded()).count() == 2


def test_interrupted_partition_swap_is_completed_on_next_read(
    spark, warehouse, monkeypatch
):
    table = warehouse.table("pairs")
    table.replace(
        make_df(spark, [(1, "old"), (2, "old"), (3, "old")], KEY_VALUE_SCHEMA), "key"
    )
    move_funcs = iter([*3 * [Folder.move], Mock(side_effect=OSError("made-up outage"))])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(Folder, "move", lambda *args: next(move_funcs)(*args))
        table.replace_partitions(
            make_df(spark, [(1, "new"), (2, "new")], KEY_VALUE_SCHEMA), "key", [1, 2]
        )
    assert collect_sorted_rows(table.read_stored()) == [
        (1, "new"),
        (2, "new"),
        (3, "old"),
    ]


def test_replace_does_not_overwrite_unmanaged_directory(spark, warehouse):
    spark.range(2).write.parquet(warehouse.path("numbers"))
    with pytest.raises(FileExistsError):
        warehouse.table("numbers").replace(spark.range(5))
    assert spark.read.parquet(warehouse.path("numbers")).count() == 2


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(3))
    failing_df = spark.range(100, numPartitions=4).filter(
        "id < 99 OR raise_error('disk full') IS NULL"
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]


def test_stale_concurrent_write_is_rejected(spark, warehouse, monkeypatch):
    slow_writer = warehouse.table("numbers")
    fast_writer = warehouse.table("numbers")
    monkeypatch.setattr(slow_writer, "head", Mock(return_value=slow_writer.head()))
    fast_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        slow_writer.replace(spark.range(5))
    assert fast_writer.read().count() == 1


def test_put_partition_matches_columns_by_name_and_is_idempotent(spark, warehouse):
    table = warehouse.table("texts")
    table.put_partition(
        make_df(spark, [("a1", "b1")], "a string, b string"), "batch", 0, first=True
    )
    for _ in range(2):
        table.put_partition(
            make_df(spark, [("b2", "a2")], "b string, a string"), "batch", 1
        )
    with pytest.raises(ValueError, match="Expected"):
        table.put_partition(make_df(spark, [("a3", 3)], "a string, b int"), "batch", 2)
    assert collect_sorted_rows(table.read_stored([1])) == [("a2", "b2", 1)]
    assert collect_sorted_rows(table.read()) == [("a1", "b1"), ("a2", "b2")]
    assert (table.head().entering, table.head().notes) == (["batch=1"], {"first": True})


def test_replace_partitions_does_not_rewrite_other_partitions(spark, warehouse):
    day1, day2, day3 = (date(2025, 7, day) for day in (1, 2, 3))
    table = warehouse.table("daily")
    schema = "day date, value string"
    table.replace(
        make_df(spark, [(day1, "stays"), (day2, "goes"), (None, "old")], schema), "day"
    )
    old_files = table.read().inputFiles()
    updates_df = make_df(spark, [(day3, "in"), (None, "new")], schema)
    with pytest.raises(ValueError, match="outside"):
        table.replace_partitions(updates_df, "day", [day3])
    table.replace_partitions(updates_df, "day", [day2, day3, None])
    assert collect_sorted_rows(table.read_stored()) == [
        (None, "new"),
        (day1, "stays"),
        (day3, "in"),
    ]
    assert collect_sorted_rows(table.read_stored([None, day2])) == [(None, "new")]
    unchanged_partitions = [
        Path(file).parent.name
        for file in table.read().inputFiles()
        if file in old_files
    ]
    assert unchanged_partitions == ["day=2025-07-01"]


@pytest.mark.parametrize("in_buckets", [False, True])
def test_upsert_matches_dict_reference_model(spark, warehouse, in_buckets):
    rng, table, expected = Random(6), warehouse.table("pairs"), {}
    target = warehouse.buckets("pairs", "key") if in_buckets else table
    for batch_id in range(8):
        row_counts = {
            key: rng.randrange(3) for key in rng.sample([None, 1, 2, 3, 4], k=3)
        }
        rows = [
            (key, f"v{batch_id}", not n)
            for key, n in row_counts.items()
            for _ in range(max(n, 1))
        ]
        target.upsert(
            make_df(spark, rows, f"{KEY_VALUE_SCHEMA}, gone boolean"),
            ["key"],
            remove="gone",
        )
        expected |= {key: [(key, f"v{batch_id}")] * n for key, n in row_counts.items()}
        assert_same_rows(
            collect_sorted_rows(table.read()),
            (r for rows in expected.values() for r in rows),
        )


def test_csv_export_round_trips_with_spark_and_stdlib_readers(spark, warehouse):
    texts = [
        None,
        "",
        " ",
        " RO ",
        'a,"b"',
        '""',
        "x\ny",
        "x\r\ny",
        "x\r",
        "#1",
        "\\",
        "Ő",
        "null",
    ]
    rows = [(text, date(2025, 1, n + 1), 10**n / 7) for n, text in enumerate(texts)]
    rows.append((None, None, None))
    export = warehouse.csv("odd")
    export.replace(
        make_df(spark, rows, "text string, day date, amount double").coalesce(1)
    )
    assert_same_rows(collect_sorted_rows(export.read()), rows)
    (csv_path,) = Path(export.path).glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert [record["text"] for record in csv.DictReader(csv_file)] == [
            r[0] or "" for r in rows
        ]


def test_empty_csv_export_includes_header(spark, warehouse):
    export = warehouse.csv("none")
    export.replace(make_df(spark, [], KEY_VALUE_SCHEMA).orderBy("key"))
    assert [file.read_text() for file in Path(export.path).glob("*.csv")] == [
        "key,value\n"
    ]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cleanup_removes_only_short_lived_tables(spark, tmp_path):
    long_lived_df = scratch.materialize(spark.range(3))
    with scratch.short_lived_tables():
        temp_file = Path(
            urlparse(scratch.materialize(long_lived_df).inputFiles()[0]).path
        )
        assert temp_file.exists()
    Folder(spark, str(tmp_path)).remove_if_temporary()
    assert not temp_file.exists() and tmp_path.exists() and long_lived_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_folder(cluster_session)
