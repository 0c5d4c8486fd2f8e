"""The ``warc`` data source: reads directories of ``.warc`` and ``.warc.gz`` files as record tables.

Records are parsed lazily. Filters on header columns are evaluated first, then filters on the HTTP
status. The payload is read only for matching records, and only if the schema includes that column.
A string column that is not in `RECORD_SCHEMA` is populated from the corresponding header
(``page_id`` from ``Page-ID``), so any header can be filtered on. Spark retains pushed filters on
the loaded source, so load it once per filter condition, as `warc.read_warc` does.

The writer stores a sidecar index of record offsets for each file. The index makes the file
splittable and lets the reader skip unwanted records, even when compressed. A file without an index
is read by a single task, unless ``searchRecords`` is set. Each task then reads from the first
candidate record boundary in its range to the first one after it. Since the start of the file is a
true boundary and each split must end with a complete record, a successful read validates all split
boundaries. A boundary inside an archive nested in a payload fails the read.

Options: ``partitionBytes`` (read, default 128 MB), ``searchRecords`` (read, default false),
``fileBytes`` (write, default 1 GB) and ``compression`` (write, ``gzip`` or ``none``).
"""

from __future__ import annotations

import io
import operator
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from http.client import responses
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartwheel.llm.arrays import portions
from cartwheel.llm.warc_records import (
    CorruptArchiveError,
    Record,
    find_record_offset,
    encode_header_block,
    inflating,
    encode_record,
)
from cartwheel.llm.workers import resolve_file_system

RECORD_SCHEMA = {
    "file": "string",
    "record_type": "string",
    "record_id": "string",
    "date": "string",
    "target_uri": "string",
    "payload_digest": "string",
    "refers_to": "string",
    "content_type": "string",
    "content_length": "long",
    "headers": "map<string, string>",
    "http_status": "int",
    "http_headers": "map<string, string>",
    "payload": "binary",
}
_COLUMN_TO_HEADER = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
    api.In: lambda value, options: value in options
    or (None if None in options else False),
}
_OFFSETS_SUFFIX = ".offsets"
_BATCH_ROWS, _BATCH_BYTES = 2**12, 2**23


class WarcDataSource(api.DataSource):
    """Register with ``spark.dataSource.register``, or use the functions in `cartwheel.llm.warc`."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in RECORD_SCHEMA.items()
        )

    def reader(self, schema: StructType) -> WarcReader:
        partition_bytes = int(self.options.get("partitionBytes", 2**27))
        search = self.options.get("searchRecords", "false").lower() == "true"
        return WarcReader(self.options["path"], schema, partition_bytes, search)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        location = self.options["path"]
        compression = self.options.get("compression", "gzip")
        if compression not in ("gzip", "none"):
            raise ValueError(f"Unknown compression {compression}")
        fs, path = resolve_file_system(location)
        fs.create_dir(path)
        if overwrite and _list_archives(fs, path):
            raise FileExistsError(
                f"Archives are never overwritten, and {location} holds some"
            )
        file_bytes = int(self.options.get("fileBytes", 2**30))
        return WarcWriter(location, compression == "gzip", file_bytes)


def _list_archives(fs: FileSystem, path: str) -> list[tuple[FileInfo, bool]]:
    """List the archives at or under ``path``, and whether each has an offset index."""
    root_info = fs.get_file_info(path)
    if root_info.type == FileType.File:
        listing = [root_info, fs.get_file_info(path + _OFFSETS_SUFFIX)]
    else:
        listing = fs.get_file_info(FileSelector(path, recursive=True))
    files_by_path = {file.path: file for file in listing if file.type == FileType.File}
    return [
        (file, file_path + _OFFSETS_SUFFIX in files_by_path)
        for file_path, file in sorted(files_by_path.items())
        if file_path.endswith((".warc", ".warc.gz"))
    ]


def _get_filter_column(condition: api.Filter) -> str | None:
    """Return the top-level column a filter references, if `_evaluate_filter` supports it."""
    if isinstance(condition, api.Not):
        return _get_filter_column(condition.child)
    supported = isinstance(
        condition, (*_COMPARISONS, api.IsNull, api.IsNotNull, api.EqualNullSafe)
    )
    return (
        condition.attribute[0] if supported and len(condition.attribute) == 1 else None
    )


def _evaluate_filter(condition: api.Filter, value: object) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, api.Not):
        child_result = _evaluate_filter(condition.child, value)
        return None if child_result is None else not child_result
    if isinstance(condition, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(condition, api.IsNull)
    if isinstance(condition, api.EqualNullSafe):
        return value == condition.value
    if value is None or condition.value is None:
        return None
    return _COMPARISONS[type(condition)](value, condition.value)


@dataclass(frozen=True)
class FileRange:
    """A file split containing the records that start within a byte range."""

    path: str
    start: int
    end: int
    file_bytes: int
    has_offsets: bool

    @property
    def compressed(self) -> bool:
        return self.path.endswith(".gz")

    @property
    def is_searched(self) -> bool:
        return not self.has_offsets and self.end - self.start < self.file_bytes

    def stretch(self, source: BinaryIO) -> tuple[int, int]:
        """Return the split's offset and length, aligned to candidate record boundaries."""
        offset = (
            find_record_offset(source, self.start, self.end, self.compressed)
            if self.start
            else 0
        )
        if offset == self.end:
            return offset, 0
        return (
            offset,
            find_record_offset(source, self.end, self.file_bytes, self.compressed)
            - offset,
        )


class WarcReader(api.DataSourceReader):
    def __init__(
        self, location: str, schema: StructType, partition_bytes: int, search: bool
    ):
        self._location = location
        self._partition_bytes = partition_bytes
        self._search = search
        self._schema = to_arrow_schema(schema)
        extra = {
            name: name.replace("_", "-")
            for name in schema.names
            if name not in RECORD_SCHEMA
        }
        self._headers = {
            name: header.lower()
            for name, header in {**_COLUMN_TO_HEADER, **extra}.items()
        }
        self._conditions: list[tuple[str, api.Filter]] = []

    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        """Push down filters that can be evaluated before reading the payload; return the rest."""
        pushable = {*self._headers, "file", "content_length", "http_status"}
        self._conditions = [
            (_get_filter_column(f), f)
            for f in filters
            if _get_filter_column(f) in pushable
        ]
        return [
            condition
            for condition in filters
            if _get_filter_column(condition) not in pushable
        ]

    def partitions(self) -> list[api.InputPartition]:
        """Split large files and pack small ones into partitions of roughly equal size."""
        splits = []
        for file, has_offsets in _list_archives(*resolve_file_system(self._location)):
            if self._passes({"file": file.path}):
                step = (
                    self._partition_bytes
                    if has_offsets or self._search
                    else max(file.size, 1)
                )
                splits += [
                    FileRange(
                        file.path,
                        start,
                        min(start + step, file.size),
                        file.size,
                        has_offsets,
                    )
                    for start in range(0, file.size, step)
                ]
        groups = portions(
            [split.end - split.start for split in splits], self._partition_bytes
        )
        return [api.InputPartition(splits[group]) for group in groups] or [
            api.InputPartition([])
        ]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, payload_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            payload_bytes += len(row.get("payload", b""))
            if len(rows) == _BATCH_ROWS or payload_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, payload_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, split: FileRange) -> Iterator[dict]:
        try:
            for record in self._records(split):
                row = {
                    name: record.headers.get(header)
                    for name, header in self._headers.items()
                }
                row |= {
                    "file": split.path,
                    "content_length": int(record.headers["content-length"]),
                }
                if not self._passes(row):
                    continue
                row["http_status"], row["http_headers"] = record.read_http_head()
                if not self._passes({"http_status": row["http_status"]}):
                    continue
                if "payload" in self._schema.names:
                    row["payload"] = record.read_rest()
                yield {**row, "headers": record.headers}
        except (CorruptArchiveError, zlib.error) as error:
            hint = "; if a payload holds an archive, read without searching for records"
            raise CorruptArchiveError(
                f"{split.path}: {error}{hint * split.is_searched}"
            ) from error

    def _passes(self, row: dict) -> bool:
        return all(
            _evaluate_filter(condition, row[name])
            for name, condition in self._conditions
            if name in row
        )

    def _records(self, split: FileRange) -> Iterator[Record]:
        fs, _ = resolve_file_system(self._location)
        decompress = inflating if split.compressed else lambda stream: stream
        with io.BufferedReader(fs.open_input_file(split.path), 2**20) as source:
            if split.has_offsets:
                with fs.open_input_file(split.path + _OFFSETS_SUFFIX) as index_file:
                    offsets = np.frombuffer(index_file.read(), "<i8")
                for offset in offsets[
                    (offsets >= split.start) & (offsets < split.end)
                ].tolist():
                    source.seek(offset)
                    if (record := Record.next_in(decompress(source))) is None:
                        raise CorruptArchiveError(
                            f"There is no record at byte {offset}"
                        )
                    yield record
                if offsets.max(initial=-1) >= split.file_bytes:
                    raise CorruptArchiveError("The file ends before its last record")
            else:
                reader = source
                if split.is_searched:
                    reader = io.BufferedReader(
                        source.raw.get_stream(*split.stretch(source)), 2**20
                    )
                stream = decompress(reader)
                while record := Record.next_in(stream):
                    yield record
                    record.skip_rest()


@dataclass
class WarcCommitMessage(api.WriterCommitMessage):
    """The final paths of the files that a task has staged under temporary names."""

    paths: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes rows with the columns of `RECORD_SCHEMA`, of which only ``record_type`` is required.

    Files are renamed to their final paths on job commit, so output from failed or duplicate task
    attempts is never read.
    """

    def __init__(self, location: str, compressed: bool, file_bytes: int):
        self._location = location
        self._compressed = compressed
        self._file_bytes = file_bytes
        self._now = f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        fs, output_dir = resolve_file_system(self._location)
        slices = (
            batch[i : i + 256] for batch in iterator for i in range(0, len(batch), 256)
        )
        records = (self._encode(row) for rows in slices for row in rows.to_pylist())
        stem = f"{output_dir}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}"
        paths: list[str] = []
        for first_record in records:
            paths.append(f"{stem}-{len(paths):03d}.warc{'.gz' * self._compressed}")
            offsets = []
            with fs.open_output_stream(
                f"{paths[-1]}.draft", buffer_size=2**20
            ) as stream:
                for record in chain([first_record], records):
                    offsets.append(stream.tell())
                    if offsets[-1] + stream.write(record) >= self._file_bytes:
                        break
            with fs.open_output_stream(paths[-1] + _OFFSETS_SUFFIX) as stream:
                stream.write(np.array(offsets, "<i8").tobytes())
        return WarcCommitMessage(paths)

    def commit(self, messages: Sequence[WarcCommitMessage]) -> None:
        fs, _ = resolve_file_system(self._location)
        for path in chain.from_iterable(message.paths for message in messages):
            fs.move(f"{path}.draft", path)

    def abort(self, messages: Sequence[WarcCommitMessage | None]) -> None:
        fs, _ = resolve_file_system(self._location)
        for path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            fs.delete_file(f"{path}.draft")
            fs.delete_file(path + _OFFSETS_SUFFIX)

    def _encode(self, row: dict) -> bytes:
        if not row.get("record_type"):
            raise ValueError("Every WARC record needs a record_type")
        row["record_id"] = row.get("record_id") or f"<{uuid.uuid4().urn}>"
        row["date"] = row.get("date") or self._now
        block = row.get("payload") or b""
        if (status := row.get("http_status")) is not None:
            status_line = f"HTTP/1.1 {status} {responses.get(status, '')}"
            block = (
                encode_header_block(status_line, row.get("http_headers") or []) + block
            )
            row["content_type"] = "application/http; msgtype=response"
        elif (row.get("content_type") or "").lower().startswith("application/http"):
            raise ValueError("An HTTP record can only be written with its http_status")
        headers = {header: row.get(name) for name, header in _COLUMN_TO_HEADER.items()}
        reserved = {"content-length", *map(str.lower, headers)}
        extra_headers = [
            pair for pair in row.get("headers") or [] if pair[0].lower() not in reserved
        ]
        record = encode_record([*headers.items(), *extra_headers], block)
        return zlib.compress(record, level=3, wbits=31) if self._compressed else record
