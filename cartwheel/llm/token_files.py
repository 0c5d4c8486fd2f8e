"""Read and write a tokenised corpus as compact binary files, ordered by document id.

Each token id is replaced by its frequency rank in the corpus, so the most frequent tokens take one
byte in `varbyte` encoding. The output folder contains:

``ranks.bin``
    The token id for each rank, as 32-bit integers.
``tokens-*.bin``
    Frames of complete documents. A frame consists of a header, the document table
    (`_DOCUMENT_DTYPE`), the control bytes and the data bytes. All numbers are little-endian.
``index``
    Parquet, one row per frame: ``file``, ``offset``, ``size`` and ``start`` (the frame's global
    token offset). The index is written last, and only the frames it lists are read. A failed or
    duplicate task attempt therefore leaves at most an orphan file.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwheel.llm import varbyte
from cartwheel.llm.arrays import counts_to_offsets, portions
from cartwheel.llm.corpus import compact_partitions, text_or_empty
from cartwheel.llm.piece_cache import PieceCache, pack_ids
from cartwheel.llm.workers import resolve_file_system, ship_package
from cartwheel.skew.running import with_window_measures, running_sum
from cartwheel.sources.files import Files
from cartwheel.workspace import materialize

_MAGIC = b"CWT1"
# Magic bytes, document count, control byte count, and a CRC-32 of the frame body.
_HEADER = struct.Struct("<4sIII")
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<u4")]
)

_FRAME_TEXT_BYTES = 2**23
_TOKENIZER_BATCH_BYTES = 2**16
_SORT_PREFIX_BYTES = 64
_WORDS_PER_LINE = 64
_WORD_SEPARATOR = b" \x01 "
_WORD_PROBE = "Don't  stop:\t12 naïve,\r\n\v\fwords ! "


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a ``tokenizers`` JSON file and the end-of-document token id."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def load(cls, path: str, end_id: int) -> TokenizerFile:
        """Load a local tokenizer file. The file does not need to exist on the executors."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)


@lru_cache(maxsize=1)
def _get_text_encoder(definition: str) -> Callable[[list[bytes]], pa.ListArray]:
    """Return a function that encodes texts as token ids, cached across tasks.

    A tokenizer that uses an end-of-word suffix and drops whitespace encodes each word
    independently, so it is called only for words missing from this worker's cache.
    """
    # Disable tokenizer parallelism because Spark allocates one core to this task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[bytes]) -> list[list[int]]:
        strings = [text.decode(errors="replace") for text in texts]
        return [
            encoding.ids
            for batch_slice in portions(
                [len(text) for text in texts], _TOKENIZER_BATCH_BYTES
            )
            for encoding in tokenizer.encode_batch_fast(
                strings[batch_slice], add_special_tokens=False
            )
        ]

    def encode_words(words: list[bytes]) -> pa.ListArray | list[list[int]]:
        """Encode words in separator-delimited lines, at half the cost of encoding each alone."""
        lines = (
            words[i : i + _WORDS_PER_LINE]
            for i in range(0, len(words), _WORDS_PER_LINE)
        )
        encoded = encode([_WORD_SEPARATOR.join([*line, b""]) for line in lines])
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        sep_positions = np.flatnonzero(ids == sep_ids[0])
        if len(sep_positions) != len(words):
            return encode(words)
        offsets = np.append(0, sep_positions - np.arange(len(sep_positions)))
        return pa.ListArray.from_arrays(offsets, np.delete(ids, sep_positions))

    def encode_with_word_cache(texts: list[bytes]) -> pa.ListArray:
        words = pc.ascii_split_whitespace(
            [text.decode(errors="replace") for text in texts]
        )
        return cache.encode(words.values.cast(pa.binary()), words.offsets.to_numpy())

    cache, probe, [sep_ids] = (
        PieceCache(encode_words),
        _WORD_PROBE.encode(),
        encode([_WORD_SEPARATOR]),
    )
    drops_whitespace = encode([probe]) == [
        list(chain.from_iterable(encode(probe.split())))
    ]
    end_of_word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if end_of_word_suffix and drops_whitespace and len(sep_ids) == 1:
        return encode_with_word_cache
    return lambda texts: pa.array(encode(texts), pa.list_(pa.int32()))


def _range_partition_and_sort(documents: DataFrame) -> DataFrame:
    """Range-partition and sort ``doc_id`` and binary ``text``; one id may span several partitions.

    Range boundaries hold only a prefix and a hash of the text. Rows that tie on id, prefix and hash
    have no defined order, and their source partition id is the tiebreaker for partitioning.
    """
    df = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    sort_keys = [
        F.col("doc_id"),
        F.substring("text", 1, _SORT_PREFIX_BYTES),
        F.xxhash64("text"),
    ]
    partitioned_df = df.withColumn("origin", F.spark_partition_id()).repartitionByRange(
        *sort_keys, "origin"
    )
    return partitioned_df.drop("origin").sortWithinPartitions(*sort_keys)


def _tokenise(tokenizer: TokenizerFile, batches: Iterator[pa.RecordBatch]):
    """Tokenise a sorted partition into one row per frame: document table, token ids and counts."""
    encode = _get_text_encoder(tokenizer.definition)
    partition_id = TaskContext.get().partitionId()
    frame_batches = (
        batch[frame_slice]
        for batch in batches
        for frame_slice in portions(
            pc.binary_length(batch["text"]).to_numpy(), _FRAME_TEXT_BYTES
        )
    )
    for frame_number, rows in enumerate(frame_batches):
        tokens = encode(rows["text"].to_pylist())
        offsets = tokens.offsets.to_numpy()
        ids = np.insert(tokens.values.to_numpy(), offsets[1:], tokenizer.end_id)
        documents = np.empty(len(rows), _DOCUMENT_DTYPE)
        documents["doc_id"] = rows["doc_id"].fill_null(0)
        documents["id_is_null"] = rows["doc_id"].is_null()
        documents["n_tokens"] = np.diff(offsets) + 1
        counts = np.bincount(ids)
        frame = {
            "part": partition_id,
            "number": frame_number,
            "documents": documents.tobytes(),
            "ids": zstandard.compress(ids.astype("<u4").tobytes(), 1),
            "used": np.flatnonzero(counts),
            "counts": counts[counts > 0],
        }
        yield pa.RecordBatch.from_pylist([frame])


def _ids_by_frequency(frames_df: DataFrame) -> np.ndarray:
    """Collect distinct token ids, most frequent first. The vocabulary size bounds the result."""
    totals = frames_df.select(F.inline(F.arrays_zip("used", "counts"))).groupBy("used")
    totals = totals.agg(F.sum("counts").alias("count")).toArrow()
    return totals.sort_by([("count", "descending"), ("used", "ascending")])[
        "used"
    ].to_numpy()


def _write_frames(
    folder: str, ranked_ids: np.ndarray, batches: Iterator[pa.RecordBatch]
):
    """Write a task's frames to a uniquely named file and yield index entries after closing it."""
    frames = (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    if (first_frame := next(frames, None)) is None:
        return
    ranks = np.zeros(ranked_ids.max() + 1, np.uint32)
    ranks[ranked_ids] = np.arange(len(ranked_ids))
    fs, path = resolve_file_system(folder)
    filename = f"tokens-{first_frame['part']:06d}-{uuid.uuid4().hex}.bin"
    entries = []
    with fs.open_output_stream(f"{path}/{filename}") as stream:
        for frame in chain([first_frame], frames):
            ids = np.frombuffer(zstandard.decompress(frame.pop("ids")), "<u4")
            documents, (control, data) = frame.pop("documents"), varbyte.encode(
                ranks.take(ids)
            )
            body = b"".join([documents, control, data])
            doc_count, offset = (
                len(documents) // _DOCUMENT_DTYPE.itemsize,
                stream.tell(),
            )
            size = stream.write(
                _HEADER.pack(_MAGIC, doc_count, len(control), zlib.crc32(body)) + body
            )
            entries.append(
                {
                    **frame,
                    "file": filename,
                    "offset": offset,
                    "size": size,
                    "ids": len(ids),
                }
            )
    yield pa.RecordBatch.from_pylist(entries)


def write_tokens(documents: DataFrame, tokenizer: TokenizerFile, folder: str) -> None:
    """Tokenise each ``text`` without truncation, append ``end_id``, and write to a new ``folder``.

    The folder must be accessible to all executors. Documents are stored in ascending ``doc_id``
    order, nulls first. Ties are broken by the first 64 bytes of the text, then by a hash of the
    full text. Duplicate rows are kept, and other columns are ignored.

    Null or empty text is stored as just ``end_id``, and a long text gets its own frame. Empty input
    produces an empty index. Token ids with equal frequency are ranked by value.
    """
    spark = documents.sparkSession
    ship_package(spark)
    files = Files(spark, folder)
    if files.find(folder, "*"):
        raise FileExistsError(f"{folder} is not empty")
    frames_df = _range_partition_and_sort(documents).mapInArrow(
        partial(_tokenise, tokenizer),
        """part long, number long, documents binary, ids binary,
        used array<long>, counts array<long>""",
    )
    # Ranks depend on the whole corpus, so materialize the token ids to avoid tokenising twice.
    frames_df = materialize(frames_df, "token-frames")
    ranked_ids = _ids_by_frequency(frames_df)
    files.write_bytes(f"{folder}/ranks.bin", ranked_ids.astype("<u4").tobytes())
    entries_df = frames_df.drop("used", "counts").mapInArrow(
        partial(_write_frames, files.qualified(folder), ranked_ids),
        "part long, number long, file string, offset long, size long, ids long",
    )
    entries_df = materialize(compact_partitions(entries_df), "token-files")
    index_df = with_window_measures(
        entries_df, [], ["part", "number"], end=running_sum(F.col("ids"))
    )
    start = (F.col("end") - F.col("ids")).alias("start")
    index_df.select("file", "offset", "size", start).write.parquet(f"{folder}/index")


def _decode_frame(frame: bytes, start: int, ranked_ids: np.ndarray) -> pa.RecordBatch:
    magic, doc_count, control_size, checksum = _HEADER.unpack_from(frame)
    body = np.frombuffer(frame, np.uint8, offset=_HEADER.size)
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        raise ValueError(f"The frame that starts at id {start} is damaged")
    doc_table, control, data = np.split(
        body, np.cumsum([doc_count * _DOCUMENT_DTYPE.itemsize, control_size])
    )
    documents = doc_table.view(_DOCUMENT_DTYPE)
    offsets = counts_to_offsets(documents["n_tokens"])
    ids = ranked_ids.take(varbyte.decode(control, data, offsets[-1]))
    return pa.record_batch(
        {
            "doc_id": pa.array(
                documents["doc_id"].copy(), mask=documents["id_is_null"].copy()
            ),
            "start": start + offsets[:-1],
            "token_ids": pa.ListArray.from_arrays(offsets, ids),
        }
    )


def _read_frames(folder: str, packed: bool, batches: Iterator[pa.RecordBatch]):
    fs, path = resolve_file_system(folder)
    with fs.open_input_file(f"{path}/ranks.bin") as stream:
        ranked_ids = np.frombuffer(stream.read(), "<i4")
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{path}/{entry['file']}") as stream:
            frame = stream.read_at(entry["size"], entry["offset"])
        rows = _decode_frame(frame, entry["start"], ranked_ids)
        yield (
            rows.set_column(2, "token_ids", pack_ids(rows["token_ids"]))
            if packed
            else rows
        )


def read_tokens(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its global token offset) and ``token_ids``.

    ``token_ids`` is an array, or a binary column of little-endian 32-bit integers if ``packed`` is
    set. Frames are distributed across all tasks, and a corrupt frame fails the read.
    """
    ship_package(spark)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index_df = spark.read.parquet(f"{folder}/index").repartition(num_partitions)
    return index_df.mapInArrow(
        partial(_read_frames, Files(spark, folder).qualified(folder), packed),
        f"doc_id long, start long, token_ids {'binary' if packed else 'array<int>'}",
    )
