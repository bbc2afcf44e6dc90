"""Reports that each apply one corpus operator to a full table in a data directory.

The directory contains `documents`, `pages`, `benchmark` and `labels` as `<name>.parquet`. Reports
return per-row metrics and digests; the operators themselves return the texts, ranges and tokens.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import (
    bpe,
    decontamination,
    jaccard_join,
    licenses,
    quality,
    sharding,
    substring_dedup,
    suffix_dedup,
    url_filter,
    warc,
)
from tillbook.llm.url_filter import ListedRule
from tillbook.operators.frames import union_by_name
from tillbook.operators.skew import join_lookup
from tillbook.sources.scratch import new_scratch_folder

LISTED_RULES = (
    ListedRule("allow", "com", "/"),
    ListedRule("block", "example.com", "/en/"),
    ListedRule("allow", "www.example.com", "/en/"),
    ListedRule("block", "net", "/es/"),
    ListedRule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_vocabulary(path: str | None = None) -> bpe.Vocabulary:
    """A tokenizer file; by default `byte_bpe_50k.json` in the folder that TOKENIZER_DIR names."""
    return bpe.Vocabulary.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def get_spec_sql(name: str) -> str:
    """Return the DuckDB SQL that specifies a report's result, over views named after the tables."""
    return (files("tillbook.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, removed line counts and pass/fail result."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    quality_df = quality.judge_quality(docs).drop("text", "clean_text")
    leading_columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"
    return quality_df.select(
        *dict.fromkeys([*leading_columns.split(), *quality_df.columns])
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by previously seen 100-byte substrings."""
    deduplicated_df = suffix_dedup.remove_repeated_bytes(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _count("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, in scratch space by default, and list their records."""
    output_dir = output_dir or f"{new_scratch_folder(spark)}/archives"
    warc.archive_pages(read_table(spark, data_dir, "pages"), output_dir)

    def read_records(record_type: str, content_column: str) -> DataFrame:
        columns = "record_type", "payload_digest", "headers", content_column
        return warc.read_archives(
            spark, output_dir, columns, verify_digests=True
        ).filter(F.col("record_type") == record_type)

    content_length = F.col("http_headers")["content-length"].cast("bigint")
    return union_by_name(
        read_records("response", "payload").withColumn(
            "payload_bytes", F.length("payload")
        ),
        read_records("revisit", "http_headers").withColumn(
            "payload_bytes", content_length
        ),
    ).selectExpr(
        "bigint(headers['page-id']) AS page_id",
        "payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type",
        "bigint(headers['refers-to-page-id']) AS refers_to",
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    listed_rules: Sequence[ListedRule] = LISTED_RULES,
) -> DataFrame:
    """Allow or block each page using the listed rules, falling back to rules mined from the labels.

    The first number in a page's URL path is the `doc_id` of its document. The page is unwanted if
    that document is labelled toxic or low quality.
    """
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels_df = (
        read_table(spark, data_dir, "labels")
        .groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
        .agg(F.expr("bool_or(quality = 0 OR toxic = 1) AS unwanted"))
    )
    doc_id = F.regexp_extract(url_filter.url_path("url"), "[0-9]+", 0).try_cast(
        "bigint"
    )
    labelled_df = join_lookup(
        pages_df.withColumn("doc_id", doc_id), labels_df, ["doc_id"]
    )
    return url_filter.classify_urls(
        pages_df, url_filter.mine_rules(labelled_df), listed_rules
    ).drop("url")


def document_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Assign documents to shards with equal row counts, clustered by source, language and size."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        "lang",
        (F.length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return sharding.assign_shards(
        metadata_df, ["source", "lang", "size"], n_shards
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence mention positions and detected licences."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _count("mentions").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Report each document's BPE token count, with digests of the token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, read_vocabulary(tokenizer_path)).select(
        "doc_id",
        _count("token_ids").alias("n_tokens"),
        _list_digest(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document match benchmark 10-grams, and from which items."""
    docs, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.mark_contamination(docs, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        _list_digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate class and its number of similar documents."""
    joined_df = jaccard_join.jaccard_join(read_table(spark, data_dir, "documents"))
    return joined_df.select("doc_id", "class_id", "n_links")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document belong to 50-word passages of an earlier document."""
    deduplicated_df = substring_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " "
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized_text), 256).alias("kept_sha256"),
    )


def _count(column_name: str) -> Column:
    return F.size(column_name).cast("bigint")


def _list_digest(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)
