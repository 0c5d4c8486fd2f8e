"""Helpers for running NumPy code on bounded-size chunks in the executors' Python workers."""

from __future__ import annotations

import io
import os
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from threading import Lock
from typing import Any
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import cartwheel
from cartwheel.llm.arrays import portions, mark_run_starts
from cartwheel.llm.corpus import text_or_empty
from cartwheel.sources.files import Files
from cartwheel.workspace import shared_folder

_shipped_to: set[str] = set()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so executors can import it without having it installed."""
    sc = spark.sparkContext
    package_dir = cartwheel.__path__[0]
    with _ship_lock:
        # A package imported from an archive was already submitted with the application.
        if sc.applicationId in _shipped_to or not os.path.isdir(package_dir):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in Path(package_dir).rglob("*.py"):
                archive.writestr(
                    f"cartwheel/{module.relative_to(package_dir)}", module.read_bytes()
                )
        path = f"{shared_folder(spark)}/cartwheel-{uuid.uuid4().hex}.zip"
        Files(spark, path).write_bytes(path, buffer.getvalue())
        sc.addPyFile(Files(spark, path).qualified(path))
        _shipped_to.add(sc.applicationId)


def map_texts(
    spark: SparkSession,
    func: Callable[[list[bytes]], Mapping[str, Any]],
    schema_ddl: str,
    chunk_bytes: int = 2**19,
) -> Column:
    """Map the ``text`` column to a struct matching ``schema_ddl``, treating null as empty.

    ``func`` receives about ``chunk_bytes`` of complete UTF-8 texts per call and returns a sequence
    for each field. Its memory use is therefore bounded by the chunk size or the longest text.
    """
    ship_package(spark)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_schema(schema))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_chunks(batch, chunk_bytes):
                values = func(texts)
                columns = [
                    pa.array(values[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return F.arrow_udf(apply, schema).asNondeterministic()(
        text_or_empty().cast("binary")
    )


def iter_text_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[list[bytes]]:
    """Yield the values of a null-free binary array in chunks of about ``chunk_bytes``."""
    for chunk in portions(pc.binary_length(texts).to_numpy(), chunk_bytes):
        yield texts[chunk].to_pylist()


def rebatch_by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by a numeric ``key`` so that no group spans multiple tables."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = np.flatnonzero(mark_run_starts(batch[key].to_numpy()))[-1]
        if last_group_start or (pending and pending[-1][key][0] != batch[key][0]):
            yield pa.Table.from_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to a PyArrow file system usable on workers and a path within it."""
    scheme = urlparse(location).scheme
    if scheme in ("", "file"):
        path = location.removeprefix("file://").removeprefix("file:")
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
