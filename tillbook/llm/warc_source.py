"""The `warc` Spark data source, which reads and writes web archives with one row per record.

    register(spark)
    spark.read.format("warc").load(path).where("record_type = 'response'")
    records_df.write.format("warc").mode("append").save(path)

Filters on header columns are pushed down and evaluated before the payload is read. Spark does not
support column pruning for Python sources, so pass a schema without `payload` to skip all payloads.
Paths are opened with PyArrow filesystems: local, HDFS, S3, GCS or Azure.

Spark 4.1 reuses a loaded DataFrame's last pushed filters when a later query on it has none.
`warc.read_archives` works around this; otherwise, reload the DataFrame for each query.
"""

from __future__ import annotations

import base64
import hashlib
import io
import operator
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import chain
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm import warc_records
from tillbook.llm.warc_records import WarcRecord

# WARC headers exposed as top-level columns.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}

# Column names and types, in the order they become available while parsing a record.
COLUMNS = {
    "file": "string",
    "offset": "bigint",
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "content_length": "bigint",
    "headers": "map<string, string>",
    "http_status": "int",
    "http_headers": "map<string, string>",
    "payload": "binary",
}

_BATCH_BYTES = 4 * 2**20
_FILE_BYTES = 128 * 2**20

_COMPARISONS: dict[type, Callable[[Any, Any], bool]] = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, allowed: value in allowed,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def register(spark: SparkSession) -> None:
    """Register the `warc` format and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


class WarcSource(ds.DataSource):
    """Reads `.warc` and `.warc.gz` files under a path, and appends `.warc.gz` files to a directory.

    Read options: `partition_bytes` and `min_partitions` control partition size, and
    `verify_digests` validates each payload that is read.
    Write options: `file_bytes` and `compression_level`.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {data_type}" for name, data_type in COLUMNS.items())

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "Archives are only added to: use mode('append') or a new folder"
            )
        return WarcWriter(self.options)


@dataclass
class FileGroup(ds.InputPartition, ds.WriterCommitMessage):
    """The files read or written by a single task."""

    paths: list[str] = field(default_factory=list)


class WarcReader(ds.DataSourceReader):
    """Assigns whole files to partitions and reads only the required parts of each record."""

    def __init__(self, schema: StructType, options: Mapping[str, str]) -> None:
        if unknown_columns := set(schema.names) - set(COLUMNS):
            raise ValueError(f"WARC records have no columns {sorted(unknown_columns)}")
        self._schema = to_arrow_schema(schema)
        self._uri = options["path"]
        self._partition_bytes = int(options.get("partition_bytes", _FILE_BYTES))
        self._min_partitions = int(options.get("min_partitions", 1))
        self._verify = options.get("verify_digests", "false").lower() == "true"
        self._filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self._filters = sorted(
            filter(_can_push_down, filters),
            key=lambda test: list(COLUMNS).index(_get_filter_column(test)),
        )
        return [test for test in filters if not _can_push_down(test)]

    def partitions(self) -> list[FileGroup]:
        filesystem, path = fs.FileSystem.from_uri(self._uri)
        file_infos = [filesystem.get_file_info(path)]
        if not file_infos[0].is_file:
            file_infos = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            file_infos = sorted(
                filter(_is_archive, file_infos), key=lambda info: info.path
            )
        total_bytes = sum(info.size for info in file_infos)
        target_bytes = min(self._partition_bytes, total_bytes / self._min_partitions)
        partitions, current_bytes = [FileGroup()], 0
        for info in file_infos:
            if current_bytes and current_bytes + info.size > target_bytes:
                partitions.append(FileGroup())
                current_bytes = 0
            partitions[-1].paths.append(info.path)
            current_bytes += info.size
        return partitions

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        rows, estimated_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.paths)):
            rows.append(row)
            estimated_bytes += 1000 + len(row.get("payload", b""))
            if estimated_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, estimated_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, path: str) -> Iterator[dict[str, Any]]:
        filesystem, _ = fs.FileSystem.from_uri(self._uri)
        columns = self._schema.names
        with io.BufferedReader(filesystem.open_input_file(path), 2**16) as file:
            try:
                for record in warc_records.read_records(file):
                    if all(
                        _matches_filter(test, record, path) for test in self._filters
                    ):
                        if self._verify and "payload" in columns:
                            _verify_digest(record)
                        yield {
                            name: _get_column_value(name, record, path)
                            for name in columns
                        }
            except (ValueError, KeyError, zlib.error) as error:
                raise ValueError(
                    f"{path} is damaged near byte {file.tell()}: {error}"
                ) from error


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes one WARC record per row.

    Output is staged in hidden files until the job commits, so task retries create no duplicates.
    """

    def __init__(self, options: Mapping[str, str]) -> None:
        self._uri = options["path"]
        self._file_bytes = int(options.get("file_bytes", _FILE_BYTES))
        self._level = int(options.get("compression_level", 3))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> FileGroup:
        filesystem, output_dir = fs.FileSystem.from_uri(self._uri)
        filesystem.create_dir(output_dir)
        rows = (row for batch in iterator for row in batch.to_pylist())
        members = (
            warc_records.gzip_member(_format_row(row), self._level) for row in rows
        )
        staged = FileGroup()
        for first_member in members:
            staged.paths.append(f"{output_dir}/.part-{uuid4().hex}.warc.gz")
            with filesystem.open_output_stream(
                staged.paths[-1], None, buffer_size=2**20
            ) as file:
                bytes_written = file.write(first_member)
                while bytes_written < self._file_bytes and (
                    member := next(members, None)
                ):
                    bytes_written += file.write(member)
        return staged

    def commit(self, messages: list[FileGroup | None]) -> None:
        filesystem, output_dir = fs.FileSystem.from_uri(self._uri)
        filesystem.create_dir(output_dir)
        for staged_path in _get_staged_paths(messages):
            filesystem.move(
                staged_path, f"{output_dir}/{staged_path.rpartition('/.')[2]}"
            )

    def abort(self, messages: list[FileGroup | None]) -> None:
        filesystem, _ = fs.FileSystem.from_uri(self._uri)
        for staged_path in _get_staged_paths(messages):
            filesystem.delete_file(staged_path)


def _get_staged_paths(messages: list[FileGroup | None]) -> list[str]:
    return [path for message in messages if message for path in message.paths]


def _is_archive(info: fs.FileInfo) -> bool:
    name = info.base_name
    return info.is_file and name.endswith((".warc", ".warc.gz")) and name[0] not in "._"


def _get_column_value(column: str, record: WarcRecord, path: str) -> Any:
    match column:
        case "file":
            return path
        case "offset" | "headers" | "payload":
            return getattr(record, column)
        case "content_length":
            return int(record.headers["content-length"])
        case "http_status":
            return record.http[0]
        case "http_headers":
            return record.http[1]
    return record.headers.get(HEADER_COLUMNS[column].lower())


def _unwrap_not(test: ds.Filter) -> ds.Filter:
    return test.child if isinstance(test, ds.Not) else test


def _get_filter_column(test: ds.Filter) -> str:
    return _unwrap_not(test).attribute[0]


def _can_push_down(test: ds.Filter) -> bool:
    predicate = _unwrap_not(test)
    return (
        type(predicate) in (*_COMPARISONS, ds.IsNull, ds.IsNotNull)
        and COLUMNS[_get_filter_column(predicate)] in ("string", "bigint", "int")
        and not (isinstance(predicate, ds.In) and None in predicate.value)
    )


def _matches_filter(test: ds.Filter, record: WarcRecord, path: str) -> bool:
    """Evaluate a filter on a record. As in SQL, comparisons with null never match, even negated."""
    predicate = _unwrap_not(test)
    value = _get_column_value(_get_filter_column(test), record, path)
    expected = predicate is test
    if isinstance(predicate, ds.IsNull | ds.IsNotNull):
        return ((value is None) == isinstance(predicate, ds.IsNull)) == expected
    return (
        value is not None
        and _COMPARISONS[type(predicate)](value, predicate.value) == expected
    )


def _verify_digest(record: WarcRecord) -> None:
    """Verify the SHA-1 payload digest. Skip revisit records, whose payload is stored elsewhere."""
    algorithm, _, expected = record.headers.get("warc-payload-digest", "").partition(
        ":"
    )
    if algorithm == "sha1" and record.headers.get("warc-type") != "revisit":
        actual = hashlib.sha1(record.payload).digest()
        if expected.upper() not in (
            base64.b32encode(actual).decode(),
            actual.hex().upper(),
        ):
            raise ValueError("a payload does not match its digest")


def _format_row(row: dict[str, Any]) -> bytes:
    """Serialize a row as a WARC record. Header columns override matching entries in `headers`."""
    headers = {
        header: row[name] for name, header in HEADER_COLUMNS.items() if name in row
    }
    reserved_names = {"content-length", *map(str.lower, headers)}
    extra_headers = row.get("headers") or ()
    headers |= {
        name: value
        for name, value in extra_headers
        if name.lower() not in reserved_names
    }
    block = row.get("payload") or b""
    if row.get("http_status") is not None:
        http_headers = dict(row.get("http_headers") or ())
        block = (
            warc_records.format_headers(f"HTTP/1.1 {row['http_status']} ", http_headers)
            + block
        )
    return warc_records.format_record(headers, block)
