"""Archive web pages as WARC files with deduplicated payloads, and read them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.corpus import text_or_empty
from cartwheel.llm.warc_source import RECORD_SCHEMA, WarcDataSource
from cartwheel.llm.workers import ship_package
from cartwheel.skew.joins import lookup
from cartwheel.sources.files import Files
from cartwheel.workspace import materialize

# The standard WARC profile for a revisit whose payload is identical to the referenced record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base32 alphabets used by Spark's conv and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` data source in the session and enable filter pushdown."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    # Spark resolves formats against the calling thread's active session.
    spark._jsparkSession.setActiveSession(spark._jsparkSession)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(RECORD_SCHEMA),
    where: Column | str = "true",
    partition_bytes: int = 2**25,
    search_records: bool = False,
) -> DataFrame:
    """Read the given ``columns`` of the records matching ``where`` from a WARC file or folder.

    The predicate is pushed down to the reader, and payloads are decoded only if selected. Missing
    headers are null, and a folder with no archives returns no rows. A corrupt archive fails the
    read with an error naming the file.

    With ``search_records``, archives written by other tools are also split across tasks. The read
    then fails if a split boundary falls inside an archive nested in a payload.
    """
    register_warc(spark)
    schema = ", ".join(
        f"`{name}` {RECORD_SCHEMA.get(name, 'string')}" for name in columns
    )
    reader = spark.read.format("warc").schema(schema)
    reader = reader.options(
        partitionBytes=partition_bytes, searchRecords=search_records
    )
    records_df = reader.load(Files(spark, path).qualified(path)).filter(where)
    # Spark 4.1 applies the filters last pushed down to a Python source to every use of it. This
    # predicate is always true but treated as nondeterministic, so it blocks later filter pushdown.
    return records_df.filter(F.spark_partition_id() >= 0)


def write_warc(records: DataFrame, folder: str, **options: object) -> None:
    """Append records as new WARC files in ``folder``, which must be accessible to all executors."""
    spark = records.sparkSession
    register_warc(spark)
    writer = records.write.format("warc").options(**options).mode("append")
    writer.save(Files(spark, folder).qualified(folder))


def _base32(sha1: Column | str) -> Column:
    """Convert a hexadecimal SHA-1 digest to base32, 40 bits at a time."""
    chunks = (
        F.lpad(F.conv(F.substring(sha1, pos, 10), 16, 32), 8, "0")
        for pos in (1, 11, 21, 31)
    )
    return F.translate(F.concat(*chunks), _CONV_DIGITS, _BASE32_DIGITS)


def _make_record_id(*columns: str) -> Column:
    """Derive a deterministic UUID from ``columns``, so that task retries produce the same id."""
    digest = F.md5(F.to_json(F.struct(*columns)))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def archive_pages(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Write a WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``).

    The payload is the UTF-8 encoded HTML, with no size limit; null HTML gives an empty payload.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a response, and the others as revisits that refer to it. Null ids sort lowest,
    and ties are broken by record id. Rows that match on all three columns produce identical
    records. A null URL becomes ``about:blank``, empty input writes no files, and other columns are
    ignored.

    Grouping is by digest rather than by payload, so any number of pages can share a payload.
    """
    pages_df = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    pages_df = pages_df.withColumn("sha1", F.sha1("payload"))
    pages_df = pages_df.withColumn(
        "record_id", _make_record_id("page_id", "url", "sha1")
    )
    duplicates_df = (
        pages_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(
            F.count("*").alias("pages"),
            F.max(F.struct("page_id", "record_id")).alias("last"),
        )
        .filter(F.col("pages") > 1)
        .select("sha1", F.col("last.record_id").alias("original"))
    )
    is_revisit = F.coalesce(F.col("original") != F.col("record_id"), F.lit(False))
    headers = {
        "Page-ID": F.col("page_id").cast("string"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
    }
    http_headers = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length("payload").cast("string"),
    }
    records_df = lookup(
        pages_df, materialize(duplicates_df, "repeated-payloads"), "sha1"
    ).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        F.coalesce("url", F.lit("about:blank")).alias("target_uri"),
        F.concat(F.lit("sha1:"), _base32("sha1")).alias("payload_digest"),
        F.when(is_revisit, F.col("original")).alias("refers_to"),
        _as_map(headers).alias("headers"),
        F.lit(200).alias("http_status"),
        _as_map(http_headers).alias("http_headers"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    write_warc(records_df, folder)


def _as_map(values: dict[str, Column]) -> Column:
    return F.map_from_arrays(F.lit(list(values)), F.array(*values.values()))


def list_archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `archive_pages`, returning one row per record.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are computed from the stored payload.
    A revisit takes both from the referenced response, whose ``page_id`` is in ``refers_to``.
    """

    def read_records(record_type: str, *columns: str) -> DataFrame:
        type_filter = F.col("record_type") == record_type
        df = read_warc(spark, folder, ["page_id", "record_type", *columns], type_filter)
        return df.withColumn("page_id", F.col("page_id").cast("long"))

    responses_df = read_records("response", "record_id", "payload").withColumns(
        {"payload_bytes": F.length("payload").cast("long"), "sha1": F.sha1("payload")}
    )
    responses_df = materialize(responses_df.drop("payload"), "responses")
    originals_df = responses_df.select(
        "record_id", "payload_bytes", "sha1", F.col("page_id").alias("refers_to")
    ).distinct()
    revisits_df = read_records("revisit", "refers_to").withColumnRenamed(
        "refers_to", "record_id"
    )
    revisits_df = lookup(revisits_df, originals_df, "record_id")
    return revisits_df.unionByName(responses_df, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        _base32("sha1").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
