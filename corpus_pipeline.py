"""Turn raw documents into training tokens: clean, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but
the last preserve the input schema and keep `n_chars` in sync with the text. See each stage's
operator for how it handles nulls, duplicate rows and extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import (
    bpe,
    decontamination,
    frames,
    jaccard_join,
    quality,
    substring_dedup,
)
from tillbook.llm.queries import read_table, read_vocabulary


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop documents that fail the quality rules."""
    return _replace_text(
        docs, quality.filter_by_quality(frames.stash_columns(docs, "text"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents that this leaves empty."""
    deduped = substring_dedup.remove_repeated_passages(
        frames.stash_columns(docs, "doc_id", "text")
    )
    return _replace_text(docs, deduped.filter("n_removed = 0 OR n_removed < n_words"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that share a passage with the benchmark."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids` and `n_tokens`, and replace `text` with the decoded tokens."""
    decoded = bpe.round_trip(docs, read_vocabulary())
    return decoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("quality_rules", clean_lines),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing to Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = frames.store(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def _replace_text(docs: DataFrame, updated: DataFrame) -> DataFrame:
    """Restore the `docs` columns stashed in `updated`, using the new text and its length."""
    with_length = updated.withColumn("n_chars", F.length("text").cast("bigint"))
    return frames.restore_columns(
        with_length, docs, *{"text", "n_chars"}.intersection(docs.columns)
    )
