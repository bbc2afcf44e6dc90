"""Spark session setup and parallelism helpers. The library works with any session."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Prevents threads that share a session from unsetting each other's temporary settings.
_SETTINGS_LOCK = Lock()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Cluster sizing is left to `spark-submit` and its defaults."""
    builder = SparkSession.builder.appName("tillbook").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            **(settings or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_default_settings(spark, get_local_mode_settings(spark))
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_local_mode_settings(spark: SparkSession) -> dict[str, str]:
    """Return local mode overrides for Spark's cluster-oriented defaults; empty on a cluster."""
    if not is_local_mode(spark):
        return {}
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        # Local files are cheap to open, so even small ones are worth splitting.
        "spark.sql.files.openCostInBytes": "1m",
    }


@contextmanager
def defaulting_to(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any settings not already set, just long enough for a block to copy them."""
    with _SETTINGS_LOCK:
        applied_keys = _apply_default_settings(spark, settings)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_split_bytes(spark: SparkSession) -> int:
    """Return the session's maximum split size for file scans, in bytes."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def with_max_split_bytes(spark: SparkSession, split_bytes: int) -> SparkSession:
    """Return a session, cloned if needed, whose file scans read at most `split_bytes` per task.

    A scan uses the split size of the session that created it, so other scans and threads are
    unaffected.
    """
    conf = spark._jsparkSession.sessionState().conf()
    ratio = split_bytes / conf.filesMaxPartitionBytes()
    if ratio >= 1:
        return spark
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    # Scale the open cost by the same ratio to keep the number of small files per task unchanged.
    session.conf.set(
        "spark.sql.files.openCostInBytes", int(ratio * conf.filesOpenCostInBytes())
    )
    return session


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by a unique key if it has too few partitions to use half of the cores.

    Useful before expensive transformations on highly compressed input. Large inputs are unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if 2 * df.rdd.getNumPartitions() < cores else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This avoids waiting on another action's straggler tasks. Errors are raised only after all
    actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
