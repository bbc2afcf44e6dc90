"""Base class and helpers for streaming jobs that apply each micro-batch to tables exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.session import defaulting_to, get_local_mode_settings
from tillbook.sources.files import Folder
from tillbook.sources.scratch import short_lived_tables
from tillbook.sources.tables import Table, create_empty_df
from tillbook.sources.warehouse import Warehouse

# Without a watermark, state outgrows the heap, so use RocksDB with changelog checkpointing.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A key's partition is fixed to the hour in which the job first saw it. Most updates affect recent
# order lines, so a batch rewrites a few recent partitions rather than the full history.
PARTITION_COLUMN = "first_seen_hour"


class StreamJob(ABC):
    """Transforms a stream with `updates` and writes each micro-batch with `store`.

    The checkpoint is stored in the warehouse alongside the tables, so a job restarted on the same
    warehouse resumes where it stopped.
    """

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.spark = warehouse.spark
        self.checkpoint = warehouse.path(f"checkpoints/{name}")

    def updates(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operations."""
        return stream_df

    @abstractmethod
    def store(self, updates_df: DataFrame, batch: int) -> None:
        """Write one micro-batch to the tables. Spark may replay the last batch after a restart."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query in the background.

        With a trigger `interval` such as '1 minute', the query keeps polling for new files.
        Without one, it processes all available files and then stops.
        """
        writer = (
            self.updates(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(short_lived_tables()(self.store))
            .option("checkpointLocation", self.checkpoint)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        # Each shuffle partition gets a state store, and adaptive execution cannot coalesce them.
        with defaulting_to(
            self.spark, _STATE_STORE_SETTINGS | get_local_mode_settings(self.spark)
        ):
            return writer.start()

    def run(self, stream_df: DataFrame, interval: str | None = None) -> None:
        """Start the query and await termination. Tables are created even if no file arrived."""
        self.start(stream_df, interval).awaitTermination()
        if not Folder(self.spark, f"{self.checkpoint}/commits").names():
            self.store(
                self.updates(create_empty_df(self.spark, stream_df.schema)), batch=-1
            )


def is_batch_committed(table: Table, updates_df: DataFrame, batch: int) -> bool:
    """Return whether the batch was already written, based on the table's last committed batch ID.

    A replayed batch is still evaluated, because Spark only commits streaming state when the batch
    is consumed.
    """
    last_batch = table.head().notes.get("batch")
    is_committed = last_batch is not None and last_batch >= batch
    if is_committed:
        updates_df.count()
    return is_committed


def with_batch_hour(df: DataFrame) -> DataFrame:
    """Add the batch hour as `PARTITION_COLUMN`. Its minimum per key is that key's partition.

    A replayed batch keeps its original timestamp.
    """
    return df.withColumn(
        PARTITION_COLUMN, F.expr("unix_seconds(current_timestamp()) DIV 3600")
    )


def select_version_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return each key's `PARTITION_COLUMN` and the `columns` of the row selected by `agg_func`.

    `agg_func` is `max_by` or `min_by`, applied over the `order_by` columns.
    """
    selected_row = agg_func(F.struct(*columns), F.struct(*order_by)).alias("chosen")
    per_key_df = (
        with_batch_hour(df)
        .groupBy(*keys)
        .agg(selected_row, F.min(PARTITION_COLUMN).alias(PARTITION_COLUMN))
    )
    return per_key_df.select(*keys, "chosen.*", PARTITION_COLUMN)


def deduplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct key once, in the micro-batch where it first appears.

    `dropDuplicates` would shuffle every duplicate of a key to one task, whereas an aggregation
    combines them before the shuffle. A key is new if all its rows have the same batch timestamp.
    """
    return (
        df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )
