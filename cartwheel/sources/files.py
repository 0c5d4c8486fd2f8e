"""File operations that DataFrame writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

_SPARK_SCHEMA = "org.apache.spark.sql.parquet.row.metadata"


class Files:
    """Wrapper around the Hadoop FileSystem for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._gateway = spark.sparkContext._gateway
        self._path = self._hadoop("fs.Path")
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(location).getFileSystem(self._settings)

    def _hadoop(self, class_name: str):
        return getattr(self._jvm, f"org.apache.hadoop.{class_name}")

    def _glob(self, folder: str, pattern: str) -> Iterable:
        escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
        return self._fs.globStatus(self._path(f"{escaped_folder}/{pattern}")) or []

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths under ``folder`` that match a glob pattern."""
        return sorted(
            status.getPath().toString() for status in self._glob(folder, pattern)
        )

    def has_match(self, folder: str, pattern: str) -> bool:
        """Return whether any path under ``folder`` matches a glob pattern."""
        return bool(self._glob(folder, pattern))

    def qualified(self, path: str) -> str:
        """Return the absolute path with its scheme, so it resolves the same way on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        if not self._fs.exists(self._path(path)):
            raise FileNotFoundError(f"{path} does not exist")
        return self._fs.getContentSummary(self._path(path)).getLength()

    def empty_files(self, folder: str, pattern: str) -> dict[str, int]:
        """Map zero-byte files matching a glob pattern to their modification times in ms."""
        statuses = self._glob(folder, pattern)
        empty = (
            status for status in statuses if not status.getLen() and status.isFile()
        )
        return {
            status.getPath().toString(): status.getModificationTime()
            for status in empty
        }

    def any_file(self, folder: str) -> str | None:
        """Return the first non-hidden file under ``folder``, without a full recursive listing."""
        entries = self.is_folder(folder) and self._fs.listStatusIterator(
            self._path(folder)
        )
        while entries and entries.hasNext():
            entry = entries.next()
            path = entry.getPath().toString()
            if not path.rpartition("/")[2].startswith(("_", ".")):
                if data_file := path if entry.isFile() else self.any_file(path):
                    return data_file
        return None

    def parquet_schema(self, path: str) -> StructType:
        """Read the schema from a Spark-written Parquet file's footer, without running a job."""
        parquet = self._jvm.org.apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromPath(
            self._path(path), self._settings
        )
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            metadata = reader.getFileMetaData().getKeyValueMetaData()
            return StructType.fromJson(json.loads(metadata[_SPARK_SCHEMA]))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a small binary file."""
        temp_path = f"{path}.draft"
        with closing(self._fs.create(self._path(temp_path), False)) as stream:
            stream.write(content)
        self.move(temp_path, path)

    def replace_text(self, path: str, text: str) -> None:
        """Atomically overwrite a small UTF-8 file."""
        with self.draft(path) as temp_dir:
            self.concatenate(text, [], f"{temp_dir}/text")
            self.publish(f"{temp_dir}/text", path)

    def concatenate(self, header: str, sources: Iterable[str], target: str) -> None:
        """Write ``header`` followed by the source files to ``target``, streaming in the JVM."""
        with closing(self._fs.create(self._path(target), False)) as output:
            output.write(header.encode())
            for source in sources:
                with closing(self._fs.open(self._path(source))) as input_stream:
                    self._hadoop("io.IOUtils").copyBytes(input_stream, output, 1 << 20)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. ``target`` must not exist."""
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def publish(self, source: str, target: str) -> None:
        """Atomically rename the file ``source`` to ``target``, overwriting any existing file."""
        if self.is_folder(target):
            raise IsADirectoryError(
                f"Cannot publish a file as {target}, which is a folder"
            )
        fs = self._fs
        if is_instance_of(self._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"):
            # Use the raw file system so Hadoop's hidden checksum file is not published too.
            fs = fs.getRawFileSystem()
        if fs.rename(self._path(source), self._path(target)):
            return
        # HDFS and object stores need the OVERWRITE option to rename onto an existing file.
        rename = self._hadoop("fs.Options$Rename")
        options = self._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        context = self._hadoop("fs.FileContext").getFileContext(
            self._fs.getUri(), self._settings
        )
        context.rename(self._path(source), self._path(target), options)

    @contextmanager
    def draft(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named temporary folder for staging output.

        The folder is deleted on exit. No other path is ever deleted.
        """
        temp_dir = f"{prefix}-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._fs.delete(self._path(temp_dir), True)
