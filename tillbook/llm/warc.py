"""Read WARC archives, and write web pages to WARC files with deduplicated payloads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import frames, warc_source
from tillbook.operators.skew import join_lookup
from tillbook.sources.files import Folder

# The standard WARC profile for revisit records with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# The base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def read_archives(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(warc_source.COLUMNS),
    verify_digests: bool = False,
) -> DataFrame:
    """Read `columns` from the WARC records under `path`, pushing down filters on header columns.

    Call this separately for each differently filtered use within a query: Spark 4.1 keeps only the
    filters last pushed down to a loaded Python data source. A directory without archives returns no
    records, and a corrupt file fails the read with an error naming the file.
    """
    warc_source.register(spark)
    read_cols = dict.fromkeys([*columns, "offset"])
    return (
        spark.read.format("warc")
        .schema(", ".join(f"{name} {warc_source.COLUMNS[name]}" for name in read_cols))
        .option("min_partitions", spark.sparkContext.defaultParallelism)
        .option("verify_digests", verify_digests)
        .load(Folder(spark, path).uri)
        # Always push down a filter, or a query would inherit those of the DataFrame's last query.
        .filter(F.col("offset") >= 0)
        .select(*columns)
    )


def archive_pages(
    pages_df: DataFrame, path: str, captured_at: datetime | None = None
) -> None:
    """Append one WARC record per page (`page_id`, `url`, `html`) to the directory at `path`.

    `captured_at` defaults to the current time. The payload is the UTF-8 encoded HTML. Among pages
    with identical payloads, the one with the largest ID is written as a `response`; the others
    become `revisit` records that refer to it and contain only HTTP headers. The IDs are stored in
    the `Page-ID` and `Refers-To-Page-ID` headers.

    Null HTML becomes an empty payload, a null URL or ID omits its header, and null IDs sort first.
    Rows that tie for the largest ID are all written as responses. Other columns are ignored, and
    empty input produces a directory with no files.
    """
    hashed_df = pages_df.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    ).withColumn("sha1", F.sha1("payload"))
    originals_df = (
        hashed_df.groupBy("sha1")
        .agg(F.count("*").alias("copies"), F.max("page_id").alias("original"))
        .filter("copies > 1")
        .drop("copies")
    )
    joined_df = join_lookup(hashed_df, frames.store(originals_df), ["sha1"], "left")
    records_df = _build_records(
        joined_df, (captured_at or datetime.now(UTC)).astimezone(UTC)
    )
    warc_source.register(pages_df.sparkSession)
    frames.limit_batch_size(pages_df.sparkSession)
    records_df.write.format("warc").mode("append").save(
        Folder(pages_df.sparkSession, path).uri
    )


def _build_records(pages_df: DataFrame, captured_at: datetime) -> DataFrame:
    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
        F.col("page_id")
    )
    return pages_df.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id", captured_at).alias("record_id"),
        F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.col("url").alias("target_uri"),
        F.when(is_revisit, _record_id("original", captured_at)).alias("refers_to"),
        F.concat(F.lit("sha1:"), _hex_to_base32("sha1")).alias("payload_digest"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        _build_header_map(
            {
                "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
                "Page-ID": F.col("page_id"),
                "Refers-To-Page-ID": F.when(is_revisit, F.col("original")),
            }
        ).alias("headers"),
        F.lit(200).alias("http_status"),
        _build_header_map(
            {
                "Content-Type": F.lit("text/html; charset=utf-8"),
                "Content-Length": F.length("payload"),
            }
        ).alias("http_headers"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def _build_header_map(headers: dict[str, Column]) -> Column:
    string_values = F.array(*(value.cast("string") for value in headers.values()))
    return F.map_from_arrays(F.lit(list(headers)), string_values)


def _record_id(page_id_col: str, captured_at: datetime) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's record ID without a join."""
    parts = (
        F.lit(captured_at.isoformat()),
        F.col("sha1"),
        F.col(page_id_col).cast("string"),
    )
    digest = F.md5(F.concat_ws(" ", *parts))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1_col: str) -> Column:
    """Convert a 40-digit hex digest to base32, encoding every 10 hex digits as 8 characters."""
    groups = (
        F.lpad(F.conv(F.substring(sha1_col, pos, 10), 16, 32), 8, "0")
        for pos in range(1, 40, 10)
    )
    return F.translate(F.concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)
