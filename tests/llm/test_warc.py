"""Tests for the WARC data source and page archiving. All pages and records are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import re

import pytest
from pyspark.sql import datasource as api
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwheel.llm.warc import archive_pages, list_archived_pages, read_warc, write_warc
from cartwheel.llm.warc_records import CorruptArchiveError, Record, encode_record
from cartwheel.llm.warc_source import WarcReader
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    prose,
    make_dataframe,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
EXTERNAL_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n"
    b"Note: one\r\n two\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: request\r\nWARC-Target-URI: http://a.example/\r\n"
    b"Content-Type: application/http\r\nContent-Length: 18\r\n\r\nGET / HTTP/1.1\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a.example/\r\n"
    b"Content-Type: application/http; msgtype=response\r\nContent-Length: 30\r\n\r\n"
    b"HTTP/1.1 404 Not Found\r\n\r\ngone\r\n\r\n",
]


def compute_length_and_digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_partitions(
    path,
    columns: str,
    *filters: api.Filter,
    partition_bytes: int = 2**20,
    search: bool = False,
):
    """Read the path directly with WarcReader and return one list of rows per partition."""
    reader = WarcReader(str(path), StructType.fromDDL(columns), partition_bytes, search)
    assert reader.pushFilters(list(filters)) == []
    return [
        [
            tuple(row.values())
            for batch in reader.read(partition)
            for row in batch.to_pylist()
        ]
        for partition in reader.partitions()
    ]


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_pages_round_trip_with_revisit_records(spark, tmp_path, min_revisit_bytes):
    distinct_html = [
        *EDGE_CASE_TEXTS[2:],
        prose(1, 300_000),
        b"".join(EXTERNAL_RECORDS).decode(),
    ]
    pages = [
        (100 + i, "http://a.example/\r\nWARC-Type: x", html)
        for i, html in enumerate(distinct_html)
    ]
    pages += [
        (1, None, "same"),
        (None, "u", "same"),
        (7, "u", "same"),
        (7, "u", "same"),
    ]
    pages += [(2, "u", None), (3, "v", "")]
    pages_df = with_conflicting_columns(
        make_dataframe(spark, PAGES_SCHEMA, pages),
        "payload",
        "sha1",
        "original",
        "record_type",
    )
    archive_pages(pages_df, str(tmp_path / "a b"), min_revisit_bytes)
    expected = [
        (100 + i, *compute_length_and_digest(html), "response", None)
        for i, html in enumerate(distinct_html)
    ]
    expected += [
        (page_id, *compute_length_and_digest("same"), "revisit", 7)
        for page_id in (1, None)
    ]
    expected += [(7, *compute_length_and_digest("same"), "response", None)] * 2
    expected += [(3, *compute_length_and_digest(""), "response", None)]
    expected += [
        (
            2,
            *compute_length_and_digest(""),
            *(("response", None) if min_revisit_bytes else ("revisit", 3)),
        )
    ]
    assert_rows_equal(list_archived_pages(spark, str(tmp_path / "a b")), expected)


def test_empty_input_archives_no_pages(spark, tmp_path):
    archive_pages(make_dataframe(spark, PAGES_SCHEMA, []), str(tmp_path / "none"))
    assert_rows_equal(list_archived_pages(spark, str(tmp_path / "none")), [])


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_files_are_split_at_record_boundaries(spark, tmp_path, compression):
    payloads = [os.urandom(size) + EXTERNAL_RECORDS[0] for size in range(0, 3_000, 100)]
    records_df = make_dataframe(
        spark, "record_type string, payload binary", [("resource", p) for p in payloads]
    )
    write_warc(
        records_df.coalesce(1), str(tmp_path), compression=compression, fileBytes=30_000
    )
    assert len(list(tmp_path.glob("*.offsets"))) == 2
    (tmp_path / "lost-task.warc.draft").write_bytes(EXTERNAL_RECORDS[0])
    partitions = read_partitions(tmp_path, "payload binary", partition_bytes=2_000)
    assert sum(map(bool, partitions)) > 10
    assert sum(partitions, []) == [(payload,) for payload in payloads]
    assert len(read_partitions(tmp_path, "payload binary")) == 1


def test_reads_external_archives(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(EXTERNAL_RECORDS))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, EXTERNAL_RECORDS))
    )
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(EXTERNAL_RECORDS)))
    (tmp_path / "empty.warc").touch()
    [rows] = read_partitions(
        tmp_path, "record_type string, note string, http_status int, payload binary"
    )
    assert rows == 3 * [
        ("warcinfo", "one two", None, b"info"),
        ("request", None, None, b""),
        ("response", None, 404, b"gone"),
    ]


def write_external_archive(path, payloads: list[bytes]) -> None:
    """Write an archive with no offset index. Gzip level 0 exposes payloads to boundary search."""
    records = [
        encode_record([("WARC-Type", "resource")], payload) for payload in payloads
    ]
    if path.suffix == ".gz":
        records = [gzip.compress(record, compresslevel=0) for record in records]
    path.write_bytes(b"".join(records))


@pytest.mark.parametrize("name", ["a.warc", "a.warc.gz"])
@pytest.mark.parametrize("partition_bytes", [1, 97, 1_000])
def test_boundary_search_splits_external_archives(
    spark, tmp_path, name, partition_bytes
):
    payloads = [
        b"",
        *(os.urandom(size) + b"\x1f\x8b\x08 WARC/1.0\r\n" for size in range(40)),
    ]
    write_external_archive(tmp_path / name, payloads)
    partitions = read_partitions(
        tmp_path, "payload binary", partition_bytes=partition_bytes, search=True
    )
    assert sum(map(bool, partitions)) > 2
    assert sum(partitions, []) == [(payload,) for payload in payloads]


def test_boundary_search_handles_large_records_and_single_member_gzip(spark, tmp_path):
    payloads = [b"first", os.urandom(3 * 2**20), b"last"]
    write_external_archive(tmp_path / "a.warc", payloads)
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress((tmp_path / "a.warc").read_bytes())
    )
    records_df = read_warc(
        spark, str(tmp_path), partition_bytes=2**20, search_records=True
    )
    assert records_df.rdd.getNumPartitions() > 4
    assert_rows_equal(
        records_df.select("payload"), 2 * [(payload,) for payload in payloads]
    )


@pytest.mark.parametrize("name", ["a.warc", "a.warc.gz"])
def test_read_raises_on_split_inside_nested_archive(spark, tmp_path, name):
    write_external_archive(tmp_path / name, [b"inner"] * 20)
    nested_archive = (tmp_path / name).read_bytes()
    write_external_archive(tmp_path / name, [nested_archive])
    assert read_partitions(tmp_path, "payload binary", partition_bytes=500) == [
        [(nested_archive,)]
    ]
    with pytest.raises(CorruptArchiveError, match="without searching"):
        read_partitions(
            tmp_path, "record_type string", partition_bytes=500, search=True
        )


@pytest.mark.parametrize(
    ("condition", "kinds"),
    [
        (api.EqualTo(("record_type",), "request"), ["request"]),
        (api.In(("record_type",), ("warcinfo", "response")), ["warcinfo", "response"]),
        (api.Not(api.In(("record_type",), ("warcinfo", None))), []),
        (
            api.Not(api.StringStartsWith(("target_uri",), "ftp")),
            ["request", "response"],
        ),
        (api.IsNull(("target_uri",)), ["warcinfo"]),
        (api.StringContains(("note",), "two"), ["warcinfo"]),
        (api.GreaterThan(("content_length",), 18), ["response"]),
        (api.EqualNullSafe(("http_status",), 404), ["response"]),
    ],
)
def test_filter_pushdown_and_column_pruning_skip_payload_reads(
    spark, tmp_path, monkeypatch, condition, kinds
):
    (tmp_path / "a.warc").write_bytes(b"".join(EXTERNAL_RECORDS))
    decoded_types = []
    monkeypatch.setattr(
        Record,
        "read_rest",
        lambda record: decoded_types.append(record.headers["warc-type"]) or b"",
    )
    [rows] = read_partitions(tmp_path, "record_type string, note string", condition)
    assert ([row[0] for row in rows], decoded_types) == (kinds, [])
    read_partitions(tmp_path, "note string, payload binary", condition)
    assert decoded_types == kinds


def test_where_filter_is_pushed_down_to_reader(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(EXTERNAL_RECORDS))
    records_df = read_warc(spark, str(tmp_path), where="record_type != 'request'")
    assert not re.search("Condition.*record_type", get_physical_plan(records_df))
    assert collect_sorted_tuples(
        records_df.filter(F.col("record_type") == "response"), "payload"
    ) == [(b"gone",)]
    assert collect_sorted_tuples(records_df, "payload") == [(b"gone",), (b"info",)]


def test_filter_does_not_leak_when_dataframe_is_reused(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(EXTERNAL_RECORDS))
    records_df = read_warc(spark, str(tmp_path))
    requests_df, responses_df = (
        records_df.filter(F.col("record_type") == record_type)
        for record_type in ("request", "response")
    )
    assert collect_sorted_tuples(requests_df.union(responses_df), "record_type") == [
        ("request",),
        ("response",),
    ]
    assert records_df.count() == 3


# These archives are intentionally corrupt.
@pytest.mark.parametrize(
    "content", [EXTERNAL_RECORDS[2][:-7], b"not a record", b"WARC/1.0\r\n\r\n"]
)
@pytest.mark.parametrize("columns", ["payload binary", "record_type string"])
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, content, columns):
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(CorruptArchiveError, match="bad.warc"):
        read_partitions(tmp_path, columns)
