"""Test the reports and pipeline on sample, synthetic edge-case and empty tables."""

from __future__ import annotations

import random

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_in_doc_order, table
from tillbook.llm import (
    bpe,
    decontamination,
    jaccard_join,
    licenses,
    quality,
    queries,
    sharding,
    substring_dedup,
    suffix_dedup,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that could collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = [
    "doc",
    "digest",
    "node",
    "words",
    "_0",
    "_fields",
    "a.b",
    "KEPT",
    "n_words",
    "class_id",
]

OPERATORS = {
    "quality": (quality.judge_quality, {"KEPT", "n_words"}),
    "suffix_dedup": (suffix_dedup.remove_repeated_bytes, {"KEPT"}),
    "sharding": (lambda docs: sharding.assign_shards(docs, ["lang", "a.b"], 3), set()),
    "licenses": (licenses.scan_licenses, {"n_words"}),
    "bpe": (lambda docs: bpe.encode(docs, queries.read_vocabulary()), set()),
    "decontamination": (
        lambda docs: decontamination.mark_contamination(
            docs, docs.selectExpr("1 item_id", "text")
        ),
        {"n_words"},
    ),
    "jaccard_join": (jaccard_join.jaccard_join, {"class_id"}),
    "substring_dedup": (substring_dedup.remove_repeated_passages, {"n_words"}),
}


@pytest.fixture(scope="module")
def odd_cases(spark, start_cases):
    doc_ids = [None, 1, 1, 2]
    rows = [
        (doc_id, text, None, None, None)
        for doc_id in doc_ids
        for text in EDGE_CASE_TEXTS
    ]

    def check_operator(name: str, n_rows: int) -> None:
        operator, overwritten_columns = OPERATORS[name]
        extra_columns = [F.lit(column).alias(column) for column in CONFLICTING_COLUMNS]
        actual = operator(
            table(spark, rows[:n_rows], DOCUMENTS_SCHEMA).select("*", *extra_columns)
        ).collect()
        assert_same_rows(
            [row[:1] for row in actual], [row[:1] for row in rows[:n_rows]]
        )
        assert all(
            row[column] == column
            for row in actual
            for column in set(CONFLICTING_COLUMNS) - overwritten_columns
        )

    return start_cases(
        test_odd_rows_and_empty_tables_come_back_with_their_other_columns,
        check_operator,
    )


@pytest.mark.parametrize("n_rows", [0, 28])
@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables_come_back_with_their_other_columns(
    odd_cases, request, name, n_rows
):
    odd_cases[request.node.name].result()


@pytest.mark.parametrize(
    "report", [queries.repeated_passages, queries.benchmark_overlap]
)
def test_report_matches_sql_spec(spark, sample_dir, report):
    with duckdb.connect(config={"threads": 2}) as conn:
        for name in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
        expected = conn.sql(queries.get_spec_sql(report.__name__))
        actual = report(spark, sample_dir)
        assert actual.columns == list(expected.columns)
        assert_same_rows(map(tuple, actual.collect()), expected.fetchall())


def test_pipeline_handles_injected_defects_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_text, unique_prefix, unique_suffix, shared_passage, benchmark_text = (
        " ".join(corpus.generate_words(rng, count)) + "."
        for count in (150, 90, 70, 60, 12)
    )
    texts = [
        f"Home | News | About\n{clean_text}",
        "$$$ WIN!! ### " * 9,
        clean_text,
        clean_text + " Updated.",
        f"{unique_prefix} {shared_passage}",
        f"{shared_passage} {unique_suffix}",
        f"A leak follows. {benchmark_text}",
        None,
        shared_passage,
    ]
    rows = [(doc_id, text, "xx", None, 0) for doc_id, text in enumerate(texts)]
    long_text = " ".join(corpus.generate_words(rng, 150_000))
    rows += [rows[0], (None, long_text, None, None, None)]
    docs = table(spark, rows, DOCUMENTS_SCHEMA).withColumn("kept", F.lit("extra"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = table(spark, [(0, benchmark_text)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    tokenized_df = corpus_pipeline.run(spark, str(tmp_path)).filter("n_tokens > 0")
    assert collect_in_doc_order(tokenized_df, "doc_id", "text", "n_chars", "kept") == [
        (doc_id, text, len(text), "extra")
        for doc_id, text in [
            (None, long_text),
            (0, clean_text),
            (4, texts[4]),
            (5, unique_suffix),
        ]
    ]


def test_every_stage_handles_empty_input(spark, sample_dir):
    docs = table(spark, [], DOCUMENTS_SCHEMA)
    results = [stage(spark, docs, sample_dir) for _, stage in corpus_pipeline.STAGES]
    assert [result.collect() for result in results] == 5 * [[]]
    assert [result.dtypes for result in results[:-1]] == 4 * [docs.dtypes]
