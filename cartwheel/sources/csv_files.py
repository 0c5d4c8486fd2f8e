"""Lossless readers and writers for well-formed CSV."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cartwheel.functions.csv_text import split_fields
from cartwheel.sources.csv_records import read_records
from cartwheel.sources.files import Files

# RFC 4180: quotes inside a field are escaped by doubling, and backslashes are literal.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {**_DIALECT, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

# Candidate types for schema inference, narrowest first, with the regex their values must match.
_INFERRED_TYPES = {
    IntegerType(): r"[+-]?\d+",
    LongType(): r"[+-]?\d+",
    DoubleType(): r"[+-]?(?:\d{1,18}(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d{1,3})?",
    BooleanType(): r"(?i:true|false)",
    DateType(): r"\d{4}-\d\d-\d\d",
    TimestampNTZType(): r"\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?",
}


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read an RFC 4180 file with a header, or a directory of them. Empty fields become null.

    Files of any size are read in parallel with the same parsing rules: LF and CRLF may be mixed,
    and quoted line breaks are preserved. To prevent data loss, the read fails on malformed quoting,
    a header mismatch, a wrong field count or a value that its type cannot represent exactly.
    Without a ``schema``, types are inferred in an extra pass, which drops leading zeros from codes.
    """
    records = read_records(spark, path)
    if schema is None:
        header = records.filter("is_header").select(split_fields(F.col("text"))).first()
        if header is None:
            raise ValueError(f"{path} has no header to take the column names from")
        schema = _infer_types(_parse_text_columns(records, header[0]), header[0])
    text_df = _parse_text_columns(records, schema.names)
    return text_df.select(
        *(_cast_text(text_df[i], field) for i, field in enumerate(schema))
    )


def _parse_text_columns(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse `read_records` output into positional string columns, validated against ``names``."""
    fields = F.col("fields")
    is_header = F.col("is_header")
    expected = F.lit(",".join(names))
    actual = F.left("text", F.lit(200))
    error_msg = F.format_string(
        "Expected %s in %s, but found: %s", expected, "file", actual
    )
    is_valid = F.when(is_header, fields == F.lit(list(names))).otherwise(
        F.size(fields) == len(names)
    )
    is_data = F.when(F.col("well_quoted") & is_valid, ~is_header).otherwise(
        F.raise_error(error_msg)
    )
    # Wrapping the split in explode evaluates it once for both the filter and the projection.
    parsed_df = records.withColumn(
        "fields", F.explode(F.array(split_fields(F.col("text"))))
    )
    values = (
        F.nullif(fields[i], F.lit("")).alias(f"field_{i}") for i in range(len(names))
    )
    return parsed_df.filter(is_data).select(*values)


def _infer_types(text_df: DataFrame, names: Sequence[str]) -> StructType:
    """Infer each column's type: the first of `_INFERRED_TYPES` matching all values, else string."""

    def all_match_type(text: Column, dtype: DataType) -> Column:
        matches = (
            text.rlike(rf"\A{_INFERRED_TYPES[dtype]}\z")
            & text.try_cast(dtype).isNotNull()
        )
        return F.bool_and(F.when(text.isNotNull(), matches))

    columns = map(F.col, text_df.columns)
    checks = (
        F.array(*(all_match_type(text, dtype) for dtype in _INFERRED_TYPES))
        for text in columns
    )
    schema = StructType()
    for name, results in zip(names, text_df.agg(*checks).first()):
        matching_types = (
            dtype for dtype, matches in zip(_INFERRED_TYPES, results) if matches
        )
        schema.add(name, next(matching_types, StringType()))
    return schema


def _cast_text(text: Column, field: StructField) -> Column:
    """Strictly cast a string column. Spark's CSV reader parses 12,50 as 1250 and rounds 1.505."""
    if isinstance(field.dataType, StringType):
        return text.alias(field.name)
    value = text.try_cast(field.dataType)
    if isinstance(field.dataType, DecimalType):
        value = F.when(
            text.rlike(rf"\A[+-]?\d*(?:\.\d{{0,{field.dataType.scale}}}0*)?\z"), value
        )
    error_msg = F.concat(
        F.lit(f"{field.name} is not {field.dataType.simpleString()}: "), text
    )
    return F.when(text.isNotNull(), F.coalesce(value, F.raise_error(error_msg))).alias(
        field.name
    )


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write ``df`` in parallel to a new directory of CSV files, each with a header.

    `read_csv` can also read files written with a ``compression`` such as 'gzip', one task per file.
    """
    df.write.options(**_WRITE_OPTIONS, header=True, compression=compression).csv(path)


def export_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Export ``df`` as CSV to the fixed location ``path``, overwriting the previous export.

    Rows are always serialized in parallel, with nulls as empty fields and empty strings as ``""``.
    With ``single_file``, the part files are then concatenated and published atomically. Otherwise
    ``path`` is a directory of part files, each with a header, and is complete once ``_SUCCESS``
    exists. A single-file export never overwrites a directory; the caller must remove it first.
    """
    writer = df.write.options(**_WRITE_OPTIONS)
    files = Files(df.sparkSession, path)
    if not single_file:
        if set(files.find(path, "*")) - set(files.find(path, "{part-,_}*")):
            raise FileExistsError(f"{path} holds other files than those of an export")
        writer.csv(path, header=True, mode="overwrite")
        return
    if files.is_folder(path):
        raise IsADirectoryError(
            f"{path} is a folder; remove it to export a single file there"
        )
    parent_dir, _, name = path.rpartition("/")
    with files.draft(f"{parent_dir or '.'}/_{name}") as staging_dir:
        writer.csv(f"{staging_dir}/parts")
        header = ",".join(map(_quote_if_needed, df.columns))
        files.concatenate(
            f"{header}\n",
            files.find(f"{staging_dir}/parts", "part-*"),
            f"{staging_dir}/whole",
        )
        files.publish(f"{staging_dir}/whole", path)


def _quote_if_needed(name: str) -> str:
    return (
        name
        if set(name).isdisjoint('",\r\n')
        else '"{}"'.format(name.replace('"', '""'))
    )


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `export_csv` output from ``path``, distinguishing nulls from empty strings."""
    # Spark reads empty fields as null, and "" too unless nullValue is set to something else.
    reader = spark.read.options(**_DIALECT, multiLine=True, nullValue=uuid.uuid4().hex)
    return reader.csv(path, schema=schema, header=True, mode="FAILFAST")
