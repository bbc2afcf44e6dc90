"""Output tables: plain Parquet folders at fixed paths, overwritten in full or by partition.

Spark's built-in overwrite deletes a table before writing the new data, so an interrupted job leaves
a partial table and a job cannot overwrite a table that it reads. Here Spark writes to a staging
folder, a small commit file records the change, and renames then swap the new data in:

    orders_clean/order_date=2025-07-01/part-*.parquet
    _work/orders_clean/commits/000000000002.json
    _work/orders_clean/write=000002-9f1c03aa/old/order_date=2025-07-01/

An interrupted swap is completed the next time the table is opened. Nothing is deleted; `superseded`
lists the folders that a retention job may remove. A table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.session import with_max_split_bytes
from tillbook.sources.files import Folder

# Rewrite tasks sort their rows, which take 10 to 20 times their on-disk size in memory.
REWRITE_SPLIT_BYTES = 8 * 2**20

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_UNPARTITIONED_FOLDER = ""


@dataclass(frozen=True)
class Commit:
    """A commit log entry: the folders removed and added, and their staging location.

    `notes` holds metadata committed atomically with the data, such as a high-water mark or input
    versions.
    """

    version: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    partition_by: str | None = None
    write: str = ""
    leaving: list[str] = field(default_factory=list)
    entering: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


class Table:
    """A Parquet table, optionally partitioned by a single date or integer column."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        parent, _, self.name = path.rpartition("/")
        self._work = Folder(spark, f"{parent}/_work/{self.name}")
        self._commits = self._work.subfolder("commits")
        self._folder = Folder(spark, path)
        self._listed: dict[int, DataFrame] = {}

    def head(self) -> Commit:
        """Return the latest commit (version 0 if there is none), completing any pending swap."""
        # Versions are contiguous, so exponential search needs few probes even when a long-running
        # stream has made many commits.
        version, stride = 0, 1
        while stride:
            if self._commits.has_file(_commit_file_name(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        head = (
            Commit(**self._commits.read_json(_commit_file_name(version)))
            if version
            else Commit()
        )
        self._swap(head)
        return head

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._commits.has_file(_commit_file_name(1))

    def read(self) -> DataFrame:
        """Read the current rows, excluding the partition column and columns prefixed with `_`.

        As with any Parquet folder, the DataFrame is only valid until the next write to the table.
        """
        df = self.read_stored()
        partition_by = self.head().partition_by
        return df.drop(
            *(name for name in df.columns if name == partition_by or name[0] == "_")
        )

    def read_stored(self, partitions: Collection[Any] | None = None) -> DataFrame:
        """Read all stored columns. If `partitions` is given, only those are listed and read."""
        head = self.head()
        if not head.version:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        if partitions is not None:
            return self._scan(head, self._existing(head, partitions))
        # Listing a table with many partitions triggers a Spark job, so do it once per version.
        if head.version not in self._listed:
            self._listed = {head.version: self._scan(head, [_UNPARTITIONED_FOLDER])}
        return self._listed[head.version]

    def read_to_rewrite(self, partitions: Collection[Any]) -> DataFrame:
        """Read partitions for use as `retained_df`, in splits small enough to sort in memory."""
        session = with_max_split_bytes(self.spark, REWRITE_SPLIT_BYTES)
        return type(self)(session, self.path).read_stored(partitions)

    def replace(
        self, rows: DataFrame, partition_by: str | None = None, **notes: Any
    ) -> None:
        """Overwrite the whole table with `rows`, which may be derived from the table itself."""
        head = self.head()
        write_dir = self._write(
            head, _repartition_for_write(rows, partition_by), partition_by
        )
        removed = [_UNPARTITIONED_FOLDER] if head.version else []
        schema = rows.schema.jsonValue()
        added = [_UNPARTITIONED_FOLDER]
        self._commit(
            Commit(head.version, schema, partition_by, write_dir, removed, added, notes)
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        partition_by: str,
        partitions: Collection[Any],
        retained_df: DataFrame | None = None,
        **notes: Any,
    ) -> None:
        """Overwrite the given partitions with `rows`, including partitions that end up empty.

        `retained_df` holds existing rows to keep in those partitions. They are already grouped by
        partition and are not shuffled.
        """
        head = self.head()
        if not head.version:
            self.replace(rows, partition_by, **notes)
            return
        rows = _repartition_for_write(
            _conform_to_schema(rows, head, partition_by), partition_by
        )
        rows = rows if retained_df is None else rows.unionByName(retained_df)
        write_dir = self._write(head, rows, partition_by)
        added = self._work.subfolder(f"{write_dir}/new").names()
        if extra := set(added) - {
            _partition_folder_name(head, value) for value in partitions
        }:
            raise ValueError(
                f"Rows lie outside the partitions that they replace: {sorted(extra)}"
            )
        swap = {
            "write": write_dir,
            "leaving": self._existing(head, partitions),
            "entering": added,
        }
        self._commit(replace(head, **swap, notes=head.notes | notes))

    def put_partition(
        self, rows: DataFrame, partition_by: str, value: Any, **notes: Any
    ) -> None:
        """Idempotently write `rows`, such as a micro-batch, as a single partition."""
        partition_df = rows.withColumn(partition_by, F.lit(value))
        self.replace_partitions(partition_df, partition_by, [value], **notes)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        partition_by: str | None = None,
        remove: str | None = None,
        **notes: Any,
    ) -> None:
        """Upsert `rows`, replacing all existing rows with matching keys. Matching is null-safe.

        Only partitions present in `rows` are read and rewritten, so a key must never change
        partition. `remove` names an extra boolean column; where true, the row only deletes its key.
        `rows` is evaluated several times and should be cheap to read.
        """
        upserts_df = (
            rows.filter(f"{remove} IS NOT TRUE").drop(remove) if remove else rows
        )
        if not self.exists():
            self.replace(upserts_df, partition_by, **notes)
            return
        partitions = distinct_values(rows, partition_by) if partition_by else None
        retained_df = filter_by_keys(
            self.read_stored(partitions), rows, keys, "left_anti"
        )
        if partition_by:
            self.replace_partitions(
                upserts_df, partition_by, partitions, retained_df, **notes
            )
        else:
            self.replace(
                retained_df.unionByName(upserts_df), **self.head().notes | notes
            )

    def note(self, **notes: Any) -> None:
        """Write a metadata-only commit if the notes have changed."""
        head = self.head()
        if (merged_notes := head.notes | notes) != head.notes:
            self._commit(
                Commit(head.version, head.schema, head.partition_by, notes=merged_notes)
            )

    def superseded(self) -> list[str]:
        """List folders that hold replaced data or were orphaned by interrupted writes."""
        head = self.head()
        writes = (name for name in self._work.names() if name.startswith("write="))
        past_writes = (
            name for name in writes if int(name[6:].partition("-")[0]) <= head.version
        )
        folders = (
            f"{name}/{subfolder}"
            for name in past_writes
            for subfolder in ("new", "old")
        )
        return [
            f"{self._work.path}/{folder}"
            for folder in folders
            if self._work.has(folder)
        ]

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("parquet")

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        # Replaced data stays on disk until a retention job runs, so compression savings add up.
        codec = (
            self.spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"
        )
        return rows.write.format("parquet").option("compression", codec)

    def _scan(self, head: Commit, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(head.schema)
        if not folders:
            return create_empty_df(self.spark, schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        return (
            self._reader()
            .schema(schema)
            .load(paths, basePath=self.path)
            .select(*schema.names)
        )

    def _existing(self, head: Commit, partitions: Collection[Any]) -> list[str]:
        return sorted(
            filter(
                self._folder.has,
                {_partition_folder_name(head, value) for value in partitions},
            )
        )

    def _write(self, head: Commit, rows: DataFrame, partition_by: str | None) -> str:
        if not head.version and self._folder.has(_UNPARTITIONED_FOLDER):
            raise FileExistsError(
                f"{self.path} exists, but this job has no record of writing it"
            )
        write_dir = f"write={head.version + 1:06d}-{uuid4().hex[:8]}"
        if partition_by:
            # Sorting by the leading key lets lookups skip most row groups.
            rows = rows.sortWithinPartitions(partition_by, rows.columns[0])
        self._writer(rows).save(
            f"{self._work.path}/{write_dir}/new", partitionBy=partition_by
        )
        return write_dir

    def _commit(self, change: Commit) -> None:
        commit = replace(change, version=change.version + 1)
        self._commits.add_json(_commit_file_name(commit.version), asdict(commit))
        self._swap(commit)

    def _swap(self, commit: Commit) -> None:
        """Apply a commit's pending folder renames."""
        staging_folder = self._work.subfolder(commit.write)
        if not commit.write or staging_folder.has_file("swapped.json"):
            return
        old = staging_folder.subfolder("old")
        new = staging_folder.subfolder("new")
        for folder in commit.leaving:
            if not old.has(folder):
                self._folder.move(folder, old)
        for folder in filter(new.has, commit.entering):
            new.move(folder, self._folder)
        with suppress(FileExistsError):
            staging_folder.add_json("swapped.json", {})


class CsvTable(Table):
    """A CSV table with a header that round-trips: null is an empty field, empty string is `""`."""

    def _reader(self) -> DataFrameReader:
        # Empty fields are null regardless of `nullValue`. The default would also read `""` as null.
        return self.spark.read.format("csv").options(
            **_CSV_DIALECT, multiLine=True, enforceSchema=False, nullValue=uuid4().hex
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format("csv").options(**_CSV_DIALECT)


class BucketedTable:
    """A hash-partitioned table for keys without a date, created with one bucket per core."""

    def __init__(self, table: Table, bucket_columns: Sequence[str]) -> None:
        self.table = table
        self._hashed = bucket_columns
        cores = table.spark.sparkContext.defaultParallelism
        self._count = table.head().notes.get("buckets", cores)

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read only the buckets that the keys in `rows` hash to."""
        return self.table.read_stored(
            distinct_values(self._placed(rows), "bucket")
        ).drop("bucket")

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """See `Table.replace`."""
        self.table.replace(self._placed(rows), "bucket", buckets=self._count, **notes)

    def upsert(self, rows: DataFrame, keys: Sequence[str], **options: Any) -> None:
        """See `Table.upsert`."""
        self.table.upsert(
            self._placed(rows), keys, "bucket", buckets=self._count, **options
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "bucket", F.pmod(F.xxhash64(*self._hashed), F.lit(self._count))
        )


def filter_by_keys(
    df: DataFrame, rows: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Filter `df` with a null-safe semi or anti join against the keys in `rows`."""
    keys_df = rows.select(*(F.col(key).alias(f"_wanted_{key}") for key in keys))
    join_conditions = [F.col(key).eqNullSafe(F.col(f"_wanted_{key}")) for key in keys]
    return df.join(keys_df, join_conditions, how)


def distinct_values(rows: DataFrame, partition_by: str) -> list[Any]:
    """Collect the distinct values of the partition column."""
    return [value for (value,) in rows.select(partition_by).distinct().collect()]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the schema's column names and types."""
    null_columns = (
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    )
    return spark.range(0).select(*null_columns).filter("false")


def _repartition_for_write(rows: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance rows to write few files per partition while splitting skewed partitions."""
    return rows.hint("rebalance", partition_by) if partition_by else rows


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"


def _partition_folder_name(head: Commit, value: Any) -> str:
    return f"{head.partition_by}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def _conform_to_schema(rows: DataFrame, head: Commit, partition_by: str) -> DataFrame:
    """Reorder columns to match the table schema. Raise if names, types or partitioning differ."""
    schema = StructType.fromJson(head.schema)
    if partition_by != head.partition_by:
        raise ValueError(
            f"Expected partitions by {head.partition_by}, got {partition_by}"
        )
    if dict(rows.dtypes) != {
        column.name: column.dataType.simpleString() for column in schema
    }:
        raise ValueError(
            f"Expected {schema.simpleString()}, got {rows.schema.simpleString()}"
        )
    return rows.select(*schema.names)
