"""Batch and streaming access to the raw inputs, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.sources.files import Folder

INPUT_SCHEMAS = {
    "orders_raw": schemas.ORDERS_RAW,
    "order_feed": schemas.ORDER_FEED,
    "order_pages": schemas.ORDER_PAGES,
    "fx_quotes": schemas.FX_QUOTES,
    "fx_responses": schemas.FX_RESPONSES,
    "refresh_steps": schemas.REFRESH_STEPS,
    "rule_proposals": schemas.RULE_PROPOSALS,
}

# Approximate micro-batch size when a stream processes a backlog.
BATCH_BYTES = 64 * 2**30


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a folder of files."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def append_to_input(df: DataFrame, data_dir: str, name: str) -> None:
    """Append rows to an input stored as a folder, dropping columns that are not in its schema."""
    columns = StructType.fromDDL(INPUT_SCHEMAS[name]).names
    df.select(*columns).write.mode("append").parquet(f"{data_dir}/{name}.parquet")


def stream_input(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` as a streaming file source."""
    relative_path = f"{name}.parquet"
    if Folder(spark, data_dir).has_file(relative_path):
        # The file source requires a folder or a glob, so express a single file as a glob.
        relative_path = f"{{{relative_path}}}"
    return (
        spark.readStream.schema(INPUT_SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(f"{data_dir}/{relative_path}")
    )


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read API pages from `<path>/<pull_id>/<range_start>.json` into the `order_pages` schema."""
    file_path = F.col("_metadata.file_path")
    path_pattern = r"/(\d+)/(\d+)\.json$"
    return (
        spark.read.text(
            path, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
        )
        .filter(file_path.rlike(path_pattern))
        .select(
            F.xxhash64(file_path).alias("page_id"),
            F.regexp_extract(file_path, path_pattern, 1)
            .cast("bigint")
            .alias("pull_id"),
            F.regexp_extract(file_path, path_pattern, 2)
            .cast("bigint")
            .alias("range_start"),
            F.expr(
                "timestampadd(MICROSECOND, unix_micros(_metadata.file_modification_time), "
                "timestamp_ntz '1970-01-01 00:00:00')"
            ).alias("fetched_at"),
            F.lit(200).alias("http_status"),
            F.lit(None).cast("bigint").alias("source_total"),
            F.col("value").alias("payload"),
        )
    )
