"""Parallel record boundary detection for CSV files of any size.

Quoted fields may contain line breaks, so Spark reads a multiline CSV file in a single task.
However, a line break is inside a field if and only if an odd number of quotes precedes it. The
first pass counts quotes per block; in the second, each task merges its block's lines into records.
A record that spans blocks is assigned to the block where it starts. The driver collects one summary
row and at most one record per block, which is comparable in size to Spark's own list of splits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.csv_text import first_line, has_valid_quoting
from cartwheel.sources.tables import empty_dataframe
from cartwheel.workspace import materialize

# monotonically_increasing_id stores the partition id above this many low-order bits.
_LINE_BITS = 33


@dataclass
class _Layout:
    """File layout detected by the first pass. Line ids are unique across the whole scan.

    ``overhangs`` are ranges of continuation lines at the start of a block. Each holds the ids of
    its first line, its last line and the line in an earlier block that it continues (its parent).
    """

    headers: list[int] = field(default_factory=list)
    overhangs: list[tuple[int, int, int]] = field(default_factory=list)
    broken_files: list[str] = field(default_factory=list)
    has_line_breaks: bool = False


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all records at ``path`` as ``file``, ``text``, ``is_header`` and ``well_quoted``.

    ``path`` may be a file or directory. Records end with LF or CRLF, and empty lines are skipped.
    If a file has an unclosed or misplaced quote, ``well_quoted`` is false for at least one of its
    records and the rest are unreliable.
    """
    lines, text = _lines(spark, path), F.col("text")
    layout = _find_layout(lines)
    is_header = F.expr(f"line IN ({', '.join(map(str, [-1, *layout.headers]))})")
    is_malformed = F.col("file").isin(layout.broken_files)
    records = lines.filter(~is_malformed)
    if layout.has_line_breaks:
        records = _join_lines(records, layout.overhangs)
    stripped_text = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    records = records.union(lines.filter(is_malformed & is_header)).withColumn(
        "text", stripped_text
    )
    well_quoted = ~is_malformed & (~text.contains('"') | has_valid_quoting(text))
    return records.select(
        "file", "text", is_header.alias("is_header"), well_quoted.alias("well_quoted")
    ).filter(text != "")


def fingerprint_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``first_line`` (skipping empty lines) and ``digest`` of each non-empty ``file``.

    Each line is hashed with its offset within its block, so no task needs a whole file. Identical
    files are split identically within one call, so digests are only comparable within that call.
    """
    lines = _lines(spark, path)
    text = F.col("text")
    seeds = range(2)
    non_empty_line = F.when(~text.isin("", "\r"), F.struct("block", "line", text))
    blocks = lines.groupBy("file", "block").agg(
        F.min("line").alias("first"), F.min(non_empty_line).alias("filled")
    )
    blocks = materialize(blocks, "blocks")
    header = first_line(F.concat(F.min("filled")["text"], F.lit("\n"))).alias(
        "first_line"
    )

    hashed_df = lines.withColumn(
        "text", F.array(*(F.xxhash64(F.lit(seed), text) for seed in seeds))
    )
    offset = F.col("line") - F.col("first")
    digest_parts = (
        F.hex(F.bit_xor(F.xxhash64(text[seed], "block", offset))) for seed in seeds
    )
    joined_df = hashed_df.join(blocks.drop("filled"), ["file", "block"])
    digests = joined_df.groupBy("file").agg(
        F.concat_ws("-", *digest_parts).alias("digest")
    )
    return blocks.groupBy("file").agg(header).join(digests, "file")


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines in file order. ``flips`` is 1 if a line has an odd number of quotes."""
    text = F.col("value")
    quote_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))
    lines = _with_fixed_splits(spark).read.text(path, lineSep="\n")
    lines = lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        text.alias("text"),
        (quote_count % 2).alias("flips"),
    )
    return empty_dataframe(spark, lines.schema).union(lines)


def _with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Clone the session so file splits stay stable across passes, even if the cluster resizes."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    conf_key = "spark.sql.files.minPartitionNum"
    session.conf.set(
        conf_key,
        spark.conf.get(conf_key, None) or spark.sparkContext.defaultParallelism,
    )
    return session


def _find_layout(lines: DataFrame) -> _Layout:
    line = F.col("line")
    text = F.col("text")
    has_odd_quotes = F.col("flips") == 1
    quote = F.lit('"')
    # Encoded as 2 * line id, plus 1 if the line does not validly close (or open) a quoted field.
    closing = 2 * line + (~has_valid_quoting(F.concat(quote, text, F.lit("\n")))).cast(
        "int"
    )
    opening = 2 * line + (~has_valid_quoting(F.concat(text, quote))).cast("int")
    blocks = lines.groupBy("file", "block").agg(
        F.sum("flips").alias("flips"),
        F.min(line).alias("first"),
        F.max(line).alias("last"),
        F.min(F.when(~text.isin("", "\r"), line)).alias("first_filled"),
        F.min(F.when(has_odd_quotes, closing)).alias("closing"),
        F.max(F.when(has_odd_quotes, opening)).alias("opening"),
    )
    layout = _Layout()
    for file, group in groupby(sorted(blocks.collect()), lambda block: block.file):
        file_blocks = list(group)
        layout.headers += [
            b.first_filled for b in file_blocks if b.first_filled is not None
        ][:1]
        if (overhangs := _find_overhangs(file_blocks)) is None:
            layout.broken_files.append(file)
        else:
            layout.overhangs += overhangs
            layout.has_line_breaks |= any(block.flips for block in file_blocks)
    return layout


def _find_overhangs(blocks: list[Row]) -> list[tuple[int, int, int]] | None:
    """Return a file's continuation ranges, or None if bad quoting would merge unrelated lines."""
    overhangs, parent_id = [], None
    for block in blocks:
        in_quotes = parent_id is not None
        if in_quotes:
            end_id, is_malformed = (
                divmod(block.closing, 2) if block.flips else (block.last, False)
            )
            if is_malformed:
                return None
            overhangs.append((block.first, end_id, parent_id))
        if block.flips:
            parent_id = block.last if (in_quotes + block.flips) % 2 else None
            if parent_id is not None and block.opening % 2:
                return None
    return overhangs if parent_id is None else None


def _join_lines(lines: DataFrame, overhangs: list[tuple[int, int, int]]) -> DataFrame:
    """Merge lines into one row per record, taking the other columns from its first line."""
    start_ids, end_ids, parent_ids = np.array([(-1, -1, -1), *sorted(overhangs)]).T

    def find_parent_ids(batch: pa.RecordBatch) -> np.ndarray:
        """Return the parent line id for each line in a continuation range, and -1 for the rest."""
        line_ids = batch["line"].to_numpy()
        range_indices = np.searchsorted(start_ids, line_ids, "right") - 1
        return np.where(
            line_ids <= end_ids[range_indices], parent_ids[range_indices], -1
        )

    def extract_continuations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield the partition's continuation lines, and stop reading after the last one."""
        last_id = end_ids[end_ids >> _LINE_BITS == TaskContext.get().partitionId()].max(
            initial=-1
        )
        for batch in batches:
            parents = find_parent_ids(batch)
            yield batch.select(["line", "text"]).append_column(
                "earlier", parents
            ).filter(parents >= 0)
            if batch["line"][-1].as_py() >= last_id:
                return

    continuations: dict[int, list[str]] = defaultdict(list)
    if overhangs:
        continuation_df = lines.mapInArrow(
            extract_continuations, "line long, text string, earlier long"
        )
        for row in sorted(continuation_df.collect()):
            continuations[row.earlier].append(row.text)

    def assemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches(
                [*pending, batch.filter(find_parent_ids(batch) < 0)]
            )
            line_ids, texts = batch["line"].to_numpy(), batch["text"]
            is_parent = np.isin(line_ids, parent_ids)
            merged_texts = [
                "\n".join([texts[i].as_py(), *continuations[line_ids[i]]])
                for i in np.flatnonzero(is_parent)
            ]
            if merged_texts:
                texts = pc.replace_with_mask(
                    texts, is_parent, pa.array(merged_texts, texts.type)
                )
            in_quotes = (batch["flips"].to_numpy() + is_parent).cumsum() % 2
            offsets = np.append(0, np.flatnonzero(in_quotes == 0) + 1)
            record_lines = pa.LargeListArray.from_arrays(offsets, texts)
            records = pc.binary_join(record_lines, pa.scalar("\n", texts.type))
            text_index = batch.schema.get_field_index("text")
            yield batch.take(offsets[:-1]).set_column(text_index, "text", records)
            pending = [batch.slice(offsets[-1])]

    return lines.mapInArrow(assemble_records, lines.schema)
