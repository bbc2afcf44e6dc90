"""Shared DataFrame helpers for the corpus operators: columns, keys, materialization and UDFs."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.arrays import CHUNK_BYTES, iter_text_chunks
from tillbook.operators.skew import join_lookup
from tillbook.session import defaulting_to
from tillbook.sources.scratch import materialize

# Zero-based, half-open ranges of bytes or words within one text.
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stash_columns(df: DataFrame, *input_cols: str) -> DataFrame:
    """Rename all columns by position to avoid collisions, and add `input_cols` back by name."""
    stashed_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    return stashed_df.withColumns(
        {name: F.col(f"_{df.columns.index(name)}") for name in input_cols}
    )


def restore_columns(
    df: DataFrame, original_df: DataFrame, *output_cols: str
) -> DataFrame:
    """Undo `stash_columns` and append `output_cols`, replacing same-named columns in place."""
    outputs_by_name = {name.lower(): name for name in output_cols}
    original_names = {name.lower() for name in original_df.columns}
    return df.select(
        *(
            outputs_by_name.get(name.lower(), F.col(f"_{index}").alias(name))
            for index, name in enumerate(original_df.columns)
        ),
        *(name for name in output_cols if name.lower() not in original_names),
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    packed = df.withColumn("_fields", struct)
    names = packed.schema["_fields"].dataType.names
    return packed.withColumns({name: F.col("_fields")[name] for name in names}).drop(
        "_fields"
    )


def assign_doc_keys(docs: DataFrame) -> DataFrame:
    """Stash the columns, keep `text` and add a numeric `doc` key to identify and order documents.

    The key is `doc_id` if that column is unique and non-null. Otherwise a surrogate key is
    generated: rows with the same id and text share a key, different texts with the same id are
    ordered by digest, and null ids sort last.
    """
    df = stash_columns(docs, "doc_id", "text")
    if df.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").count() == 0:
        return df.withColumn("doc", F.col("doc_id").cast("bigint")).drop("doc_id")
    identity = F.struct(
        F.isnull("doc_id").alias("last"), "doc_id", digest("text").alias("digest")
    )
    df = df.withColumn("identity", identity)
    sorted_identities = df.select("identity").distinct().orderBy("identity")
    surrogate_keys = store(
        sorted_identities.withColumn("doc", F.monotonically_increasing_id())
    )
    return join_lookup(df, surrogate_keys, ["identity"]).drop("identity", "doc_id")


def digest(col_name: str) -> Column:
    """Return a 128-bit hash of a text column, treating null as an empty string."""
    return F.substring(F.unhex(F.sha2(F.coalesce(col_name, F.lit("")), 256)), 1, 16)


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def nested_literal(value: Any, data_type: str) -> Column:
    """Convert nested lists and dicts to an expression that Spark constant-folds into one literal."""
    return F.parse_json(F.lit(json.dumps(value))).cast(data_type)


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to a shared scratch table and clean up its shuffle files."""
    with defaulting_to(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def collect_per_document(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Collect `value_col` into a list per `doc`. A document must not have more values than bytes."""
    # Repartition first: a document's rows are spread across partitions, so map-side aggregation
    # would only build tiny lists.
    return (
        df.repartition("doc")
        .groupBy("doc")
        .agg(F.collect_list(value_col).alias(output_col))
    )


def apply_to_texts(
    df: DataFrame,
    func: Callable[..., pa.StructArray],
    fields: str,
    *extra_cols: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to chunks of `text` (as bytes) and `extra_cols`, and add its output fields."""

    def apply(texts, *columns):
        return pa.concat_arrays(
            [
                func(chunk, *(column[row_slice] for column in columns))
                for row_slice, chunk in iter_text_chunks(texts, chunk_bytes)
            ]
        )

    limit_batch_size(df.sparkSession)
    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    text_udf = F.arrow_udf(apply, f"struct<{fields}>").asNondeterministic()
    return with_struct_fields(df, text_udf("text", *extra_cols))


def map_batches(
    df: DataFrame, func: Callable[..., Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Run `mapInArrow` with a limited batch size."""
    limit_batch_size(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)


def limit_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at 8 MB, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, "8m")
