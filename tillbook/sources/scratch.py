"""Materialization and caching of reused intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.session import (
    defaulting_to,
    is_local_mode,
    get_max_split_bytes,
    with_max_split_bytes,
)
from tillbook.sources.files import Folder

# Maximum size of a task's split after row fan-out, in on-disk bytes.
MULTIPLIED_BYTES = 16 * 2**20

# Without this, a small cached result keeps every shuffle partition and writes one file for each.
_COALESCE_PARTITIONS_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

# Folders created by this thread within its innermost `short_lived_tables` block.
_SCOPED_SCRATCH_FOLDERS: ContextVar[list[Folder] | None] = ContextVar(
    "short_lived", default=None
)


def new_scratch_folder(spark: SparkSession) -> str:
    """A new folder for this application inside the shared `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir).new_temporary_folder("tillbook")


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, truncating its lineage.

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size statistics.
    """
    scratch_path = new_scratch_folder(df.sparkSession)
    if (scoped_folders := _SCOPED_SCRATCH_FOLDERS.get()) is not None:
        scoped_folders.append(Folder(df.sparkSession, scratch_path))
    df.write.parquet(f"{scratch_path}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{scratch_path}/rows")


def materialize_for_fanout(df: DataFrame, fanout_factor: int) -> DataFrame:
    """Materialize the input of a step that shuffles each row `fanout_factor` times.

    A task may buffer all of its shuffle output, so the split size is reduced by at least that
    factor. The scratch table is never deleted by `short_lived_tables`.
    """
    spark = df.sparkSession
    path = f"{new_scratch_folder(spark)}/rows"
    split_bytes = min(get_max_split_bytes(spark), MULTIPLIED_BYTES) // fanout_factor
    # Row groups are not splittable, so limit them to the split size.
    df.write.option("parquet.block.size", split_bytes).parquet(path, compression="zstd")
    return with_max_split_bytes(spark, split_bytes).read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Delete tables created by `materialize` in this block on block exit, not application exit."""
    scoped_folders: list[Folder] = []
    token = _SCOPED_SCRATCH_FOLDERS.set(scoped_folders)
    try:
        yield
    finally:
        _SCOPED_SCRATCH_FOLDERS.reset(token)
        for folder in scoped_folders:
            folder.remove_if_temporary()


@contextmanager
def cached(df: DataFrame, together: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Cache the DataFrame within a `with` block. Lost partitions are recomputed from lineage.

    `together` lists columns that are always read together, which are cached as one struct. This
    avoids per-column encoding, which for a dozen string columns costs more than one reuse saves.
    """
    cache_df = (
        df.withColumn("_together", F.struct(*together)).drop(*together)
        if together
        else df
    )
    with defaulting_to(df.sparkSession, _COALESCE_PARTITIONS_SETTINGS):
        cache_df.persist()
    try:
        yield (
            cache_df.select("*", "_together.*").select(*df.columns)
            if together
            else cache_df
        )
    finally:
        cache_df.unpersist()
