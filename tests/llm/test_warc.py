"""Tests for writing and reading WARC archives. All pages and records are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import os

import pyarrow as pa
import pytest
from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType

from tests.compare import collect_sorted_rows
from tests.llm.corpus import table
from tillbook.llm import queries, warc, warc_records
from tillbook.llm.warc_source import WarcReader, WarcWriter

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_record(
    record_type: str, uri: str | None, block: bytes, content_type: str = "text/plain"
) -> bytes:
    headers = {
        "WARC-Type": record_type,
        "WARC-Target-URI": uri,
        "Content-Type": content_type,
    }
    return warc_records.format_record(headers, block)


NOT_FOUND_RESPONSE = b"HTTP/1.1 404 No\r\nA: b\r\n c\r\n\r\nx"
RECORDS = [
    make_record("warcinfo", None, b"software: test"),
    make_record("response", "http://a.test/", NOT_FOUND_RESPONSE, "application/http"),
    make_record("resource", "http://b.test/", b"WARC/1.1\r\n\r\n" + b"y" * 5000),
]


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 50_000
    rows = [
        (1, "http://a.test/", "same"),
        (4, "http://b.test/\r\nWARC-Type: revisit", "same"),
        (None, "http://c.test/", "same"),
        (2, None, None),
        (3, "", ""),
        (5, "http://ü.test/", warc_like_html),
        (5, "http://ü.test/", warc_like_html),
    ]
    table(spark, rows, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")

    def make_expected_row(page_id, html, refers_to=None):
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        record_type = "revisit" if refers_to else "response"
        return page_id, len(html.encode()), digest, record_type, refers_to

    archive_dir = tmp_path / "an archive"
    assert collect_sorted_rows(
        queries.archived_pages(spark, str(tmp_path), str(archive_dir))
    ) == [
        make_expected_row(None, "same", 4),
        make_expected_row(1, "same", 4),
        make_expected_row(2, "", 3),
        make_expected_row(3, ""),
        make_expected_row(4, "same"),
        *2 * [make_expected_row(5, warc_like_html)],
    ]
    references = warc.read_archives(
        spark, str(archive_dir), ["record_id", "refers_to"]
    ).collect()
    assert {row.refers_to for row in references} - {None} < {
        row.record_id for row in references
    }
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.iterdir()
    )
    assert decompressed.count(b"\r\n\r\nsame\r\n\r\n") == 1


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.archive_pages(
        table(spark, [], f"{PAGES_SCHEMA}, payload int"), f"{tmp_path}/new"
    )
    assert warc.read_archives(spark, f"{tmp_path}/new").count() == 0


def test_reads_third_party_archives_with_filter_pushdown(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(RECORDS))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, RECORDS)))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(RECORDS)))
    predicate = (
        "record_type IN ('response', 'warcinfo') AND target_uri NOT LIKE 'http://b%'"
    )
    records_df = warc.read_archives(spark, str(tmp_path))
    filtered_df = records_df.filter(predicate).select(
        "http_status", "http_headers.a", "payload"
    )
    assert collect_sorted_rows(filtered_df) == 3 * [(404, "b c", b"x")]
    assert "Filter (" not in filtered_df._jdf.queryExecution().executedPlan().toString()
    assert records_df.count() == 9


def read_directly(
    path, schema_ddl: str, *filters: ds.Filter, **options: str
) -> list[dict]:
    reader = WarcReader(StructType.fromDDL(schema_ddl), {"path": str(path), **options})
    assert not reader.pushFilters(list(filters))
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


def test_skipped_payloads_are_not_decompressed(spark, tmp_path):
    # The end of the first record is deliberately corrupted.
    corrupted = warc_records.gzip_member(
        make_record("resource", None, os.urandom(50_000)), 1
    )
    corrupted = corrupted[:-10_000] + bytes(10_000)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupted + warc_records.gzip_member(RECORDS[1], 1)
    )
    is_response = ds.EqualTo(("record_type",), "response")
    assert read_directly(tmp_path, "payload binary", is_response) == [{"payload": b"x"}]
    assert len(read_directly(tmp_path, "record_type string")) == 2
    with pytest.raises(ValueError, match="a.warc.gz is damaged"):
        read_directly(tmp_path, "payload binary")


@pytest.mark.parametrize(
    "pack", [bytes, gzip.compress, lambda r: warc_records.gzip_member(r, 0)]
)
def test_truncated_file_raises_even_when_payloads_are_skipped(pack):
    with pytest.raises(ValueError, match="cut off"):
        list(
            warc_records.read_records(
                io.BufferedReader(io.BytesIO(pack(RECORDS[2])[:-20]))
            )
        )


def test_digest_mismatch_raises(spark, tmp_path):
    invalid_record = warc_records.format_record(
        {"WARC-Payload-Digest": "sha1:AAAA"}, b"text"
    )
    (tmp_path / "a.warc").write_bytes(invalid_record)
    with pytest.raises(ValueError, match="digest"):
        read_directly(tmp_path, "payload binary", verify_digests="true")


def test_reads_only_committed_files_and_balances_partitions(spark, tmp_path):
    writer = WarcWriter({"path": str(tmp_path), "file_bytes": "1"})
    batch = pa.record_batch({"record_type": 6 * ["resource"]})
    writer.write(iter([batch]))
    writer.commit([writer.write(iter([batch]))])
    assert len(read_directly(tmp_path, "record_type string")) == 6
    reader = WarcReader(StructType(), {"path": str(tmp_path), "min_partitions": "3"})
    assert [len(partition.paths) for partition in reader.partitions()] == [2, 2, 2]
