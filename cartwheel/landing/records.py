"""Split CSV files into records and validate their structure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from cartwheel.functions.csv_text import has_valid_quoting, split_fields, split_records
from cartwheel.skew.joins import lookup
from cartwheel.sources.csv_records import fingerprint_files, read_records
from cartwheel.sources.files import Files
from cartwheel.sources.schemas import LANDING_FILES
from cartwheel.sources.tables import empty_dataframe
from cartwheel.workspace import materialize

OK = "ok"
BROKEN_FILE = "broken_file"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"


def read_landing_folder(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read ``<folder>/<source_name>/*.csv``, one row per file, via ``spark.read`` or ``readStream``.

    Spark skips zero-byte files.
    """
    files = reader.text(f"{folder}/*/*.csv", wholetext=True)
    return files.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.element_at(F.split("_metadata.file_path", "/"), -2).alias("source_name"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("arrived_at"),
        F.col("value").alias("csv_text"),
    )


def read_delivery_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_landing_folder`, but return ``first_line`` and ``digest`` instead of the text.

    Supports files of any size, including empty ones. Byte-identical files have the same digest.
    """
    path = f"{folder}/*/*.csv"
    non_empty_files = (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.unix_millis("modificationTime").alias("modified"),
            "length",
        )
    )
    empty_files = Files(spark, folder).empty_files(folder, "*/*.csv")
    empty_files = spark.createDataFrame(
        list(empty_files.items()), "file string, modified long"
    )
    files = non_empty_files.unionByName(empty_files, allowMissingColumns=True)
    return files.join(fingerprint_files(spark, path), "file", "left").select(
        F.element_at(F.split("file", "/"), -1).alias("file_name"),
        F.element_at(F.split("file", "/"), -2).alias("source_name"),
        F.timestamp_millis("modified").cast("timestamp_ntz").alias("arrived_at"),
        "first_line",
        # Include the length, as a line-based digest misses a byte order mark or trailing newline.
        F.concat_ws("-", "length", "digest").alias("digest"),
    )


def _validation_status() -> Column:
    return (
        F.when(~F.col("sound"), BROKEN_FILE)
        .when(F.size("fields") != F.size("header"), FIELD_COUNT)
        .otherwise(OK)
    )


def split_large_files(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Like `split_files`, but read a file or folder of any size in parallel.

    The row for a malformed file contains one malformed record or the header, not the full text.
    """
    records = materialize(read_records(spark, path), "records")
    text = F.col("text")
    is_well_formed = F.col("sound")
    files = records.groupBy("file").agg(
        F.bool_and("well_quoted").alias("sound"),
        split_fields(F.max(F.when(F.col("is_header"), text))).alias("header"),
        F.min(F.when(~F.col("well_quoted"), text)).alias("text"),
    )
    files = materialize(files, "files")
    data_rows = lookup(
        records.filter(~F.col("is_header")), files.drop("text"), "file"
    ).filter(is_well_formed)
    return (
        data_rows.unionByName(files.filter(~is_well_formed), allowMissingColumns=True)
        .withColumn("fields", F.when(is_well_formed, split_fields(text)))
        .select(
            F.element_at(F.split("file", "/"), -1).alias("file_name"),
            F.lit(source).alias("source_name"),
            "header",
            text.alias("raw_text"),
            "fields",
            _validation_status().alias("verdict"),
        )
    )


def split_delivery_files(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Run `split_large_files` on ``<folder>/<source>/*.csv``; return no rows if no files match."""
    if not Files(spark, folder).has_match(f"{folder}/{source}", "*.csv"):
        return split_files(empty_dataframe(spark, LANDING_FILES))
    return split_large_files(spark, f"{folder}/{source}/*.csv", source)


def split_files(files: DataFrame) -> DataFrame:
    """Return one row per record, with its ``raw_text``, its ``fields`` and the file's ``header``.

    ``verdict`` is 'field_count' if the record has more or fewer fields than the header. A file
    with an unclosed or misplaced quote has no reliable record boundaries, so it produces a single
    'broken_file' row containing its full text. All other records are 'ok'.
    """
    is_well_formed = F.col("sound")
    text = F.col("csv_text")
    records = F.col("records")
    body = F.when(is_well_formed, F.slice(records, 2, F.size(records))).otherwise(
        F.array(text)
    )
    return (
        files.withColumn("sound", has_valid_quoting(text))
        .withColumn("records", F.when(is_well_formed, split_records(text)))
        .withColumn("header", split_fields(F.get(records, 0)))
        .select(
            "file_name",
            "source_name",
            "sound",
            "header",
            F.explode(body).alias("raw_text"),
        )
        .withColumn("fields", F.when(is_well_formed, split_fields(F.col("raw_text"))))
        .withColumn("verdict", _validation_status())
        .drop("sound")
    )


def get_field(name: str) -> Column:
    """Return the field under the first header matching ``name``, or null if missing or empty."""
    position = F.array_position("header", name).cast("int") - 1
    return F.nullif(F.get("fields", position), F.lit(""))


def is_accepted() -> Column:
    """Return whether a record passed validation."""
    return F.col("verdict") == OK


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the records that failed validation, in the quarantine table schema."""
    return records.filter(~is_accepted()).select(
        "source_name", "file_name", "raw_text", F.col("verdict").alias("reason")
    )
