"""Exact substring deduplication across documents, using run-length indexes.

A corpus is too large for one index, so it is partitioned by content. A *window* is a substring of
the minimum length to remove, and its *anchor* is the hash of a content-defined substring within it.
Equal windows have equal anchors, and consecutive windows that share an anchor form a short *piece*.

1. Documents are partitioned into blocks, and anchors are counted to find those that documents share.
2. Pieces with a shared anchor are shuffled to that anchor's shard.
3. Each shard builds run-length indexes of the pieces from earlier documents, queries them with the
   later pieces, and flags the windows whose matching statistics reach the full window length.
4. The matches are shuffled back to their blocks, which remove the matched bytes.

Blocks and shards exchange compressed arrays rather than a row per anchor. Both have bounded size:
a block sends at most two copies of a piece, and the windows of a hot (very common) anchor are
distributed over all shards by a hash of the whole window to avoid skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cartwheel.llm.arrays import (
    counts_to_offsets,
    hash_ngrams,
    last_marked_indices,
    portions,
    ragged_indices,
    mark_run_starts,
    sliding_window_argmin,
)
from cartwheel.llm.corpus import row_key, text_or_empty, without
from cartwheel.llm.run_length_index import RunLengthIndex
from cartwheel.llm.workers import ship_package
from cartwheel.skew.expansion import explode_range
from cartwheel.workspace import materialize_with_metrics

_MESSAGE_SCHEMA = pa.schema(
    {
        "to": pa.int32(),
        "sender": pa.int64(),
        "is_copies": pa.bool_(),
        "content": pa.binary(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
        "times": pa.int64(),
    }
)
_ANCHOR_DTYPE = np.dtype([("tag", "<u4"), ("pieces", "<u4"), ("in_several", "?")])
_ANCHOR_STATUS_DTYPE = np.dtype([("tag", "<u4"), ("common", "?")])
# Maps an unsent duplicate piece to the identical piece in the same block whose matches it reuses.
_COPY_DTYPE = np.dtype(
    [("offset", "<u4"), ("original", "<u4"), ("windows", "<u2"), ("whole", "?")]
)

_SEED_BYTES = 7
_BATCH_BYTES = 2**16
_PIECE_BATCH_SIZE = 2**12


def _pack_messages(
    records: np.ndarray, recipients: np.ndarray, sender: int
) -> pa.Table:
    """Serialize records into one compressed, columnar message per recipient."""
    order = np.argsort(recipients, kind="stable")
    starts = np.flatnonzero(mark_run_starts(recipients[order]))
    compress = zstandard.ZstdCompressor(1).compress
    groups = (records[rows] for rows in np.split(order, starts)[1:])
    payloads = [
        compress(b"".join(group[f].tobytes() for f in group.dtype.names))
        for group in groups
    ]
    metadata = [sender] * len(starts), [records.dtype == _COPY_DTYPE] * len(starts)
    return pa.table(
        [recipients[order[starts]], *metadata, payloads], schema=_MESSAGE_SCHEMA
    )


def _unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the records of type ``dtype`` and return them with each record's sender."""
    messages = messages.filter(
        messages["is_copies"].to_numpy() == (dtype == _COPY_DTYPE)
    )
    payloads = messages["content"].to_pylist()
    decompress = zstandard.ZstdDecompressor().decompress
    counts = [
        zstandard.frame_content_size(payload) // dtype.itemsize for payload in payloads
    ]
    records = np.empty(sum(counts), dtype)
    for payload, start, count in zip(payloads, counts_to_offsets(counts), counts):
        buffer = decompress(payload)
        for name, (field_dtype, offset) in dtype.fields.items():
            records[name][start : start + count] = np.frombuffer(
                buffer, field_dtype, count, offset * count
            )
    return records, np.repeat(messages["sender"].to_numpy(), counts)


class _DocumentBlock:
    """A block's documents, sorted and concatenated with a separator byte after each."""

    def __init__(self, rows: pa.Table, padding: int):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = rows["text"].to_pylist()
        self.number = rows["block"][0].as_py()
        self.doc_ids = rows["doc_id"].combine_chunks()
        self.times = rows["times"].combine_chunks()
        self.bounds = counts_to_offsets([len(text) + 1 for text in texts])
        self.data = np.frombuffer(b"\0".join([*texts, bytes(padding)]), np.uint8)

    def row_at(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, offsets, "right") - 1

    def id_at(self, offsets: np.ndarray) -> np.ndarray:
        return self.doc_ids.fill_null(0).to_numpy()[self.row_at(offsets)]


@dataclass(frozen=True)
class _RepeatedSpanSearch:
    """The alternating block-side and shard-side stages of the search."""

    window: int
    shards: int
    common_from: int

    @property
    def reach(self) -> int:
        """The number of anchor positions per window, and the maximum windows per piece."""
        return max((self.window - _SEED_BYTES + 1) // 2, 1)

    @property
    def piece_bytes(self) -> int:
        return self.window + self.reach - 1

    @property
    def piece_type(self) -> np.dtype:
        fields = [
            ("tag", "<u4"),
            ("doc_id", "<i8"),
            ("offset", "<u4"),
            ("windows", "<u2"),
        ]
        return np.dtype([*fields, ("bytes", "u1", (self.piece_bytes,))])

    @property
    def mark_type(self) -> np.dtype:
        return np.dtype(
            [("offset", "<u4"), ("bits", "u1", (math.ceil(self.reach / 8),))]
        )

    def _address(self, hashes: np.ndarray) -> np.ndarray:
        """Pack a shard id (high 32 bits) and a tag identifying the hash in that shard (low 32)."""
        return ((hashes >> 32) % self.shards << 32 | hashes & 0xFFFFFFFF).view(np.int64)

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Compute each window's anchor as a mod-minimizer (Groot Koerkamp and Pibiri, 2024).

        The anchor starts at the offset of the window's minimum-hash seed, modulo `reach`. It is
        longer than a standard minimizer spanning as many windows, which reduces chance matches.
        """
        seed_length = max(self.window - 2 * self.reach + 1, 1)
        min_offsets = sliding_window_argmin(
            hash_ngrams(data, seed_length), self.window - seed_length + 1
        )
        needs_wrap = min_offsets - np.arange(len(min_offsets)) >= self.reach
        return hash_ngrams(data, self.window - self.reach + 1)[
            min_offsets - self.reach * needs_wrap
        ]

    def _locate_pieces(
        self, block: _DocumentBlock
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the offset, window count and anchor address of each piece in a block."""
        batches, size = [], block.bounds[-1]
        last_window = np.where(
            block.doc_ids.is_valid(), block.bounds[1:] - 1 - self.window, -1
        )
        for start in range(0, size, _BATCH_BYTES):
            stop = min(start + _BATCH_BYTES, size)
            anchors = self._anchors(block.data[start : stop + self.window - 1])
            is_run_start = mark_run_starts(anchors)
            is_run_start[
                block.bounds[slice(*np.searchsorted(block.bounds, [start, stop]))]
                - start
            ] = True
            run_starts = start + np.flatnonzero(is_run_start)
            run_ends = np.minimum(
                np.append(run_starts[1:], stop),
                last_window[block.row_at(run_starts)] + 1,
            )
            # Periodic text produces long runs of one anchor, so split those into several pieces.
            run_idx, piece_idx = ragged_indices(
                -(np.minimum(run_starts - run_ends, 0) // self.reach)
            )
            offsets = run_starts[run_idx] + piece_idx * self.reach
            window_counts = np.minimum(run_ends[run_idx] - offsets, self.reach)
            batches.append(
                (offsets, window_counts, self._address(anchors[offsets - start]))
            )
        return tuple(np.concatenate(column) for column in zip(*batches))

    def report_anchors(self, rows: pa.Table) -> pa.Table:
        """Block to shards: emit each distinct anchor with its count and a multi-document flag."""
        block = _DocumentBlock(rows, self.piece_bytes)
        offsets, _, addresses = self._locate_pieces(block)
        order = np.argsort(addresses)
        addresses = addresses[order]
        doc_ids = block.id_at(offsets)[order]
        starts = np.flatnonzero(mark_run_starts(addresses))
        anchors = np.empty(len(starts), _ANCHOR_DTYPE)
        anchors["tag"], anchors["pieces"] = addresses[starts], np.diff(
            starts, append=len(order)
        )
        anchors["in_several"] = (
            np.add.reduceat(mark_run_starts(addresses, doc_ids), starts) > 1
        )
        return _pack_messages(anchors, addresses[starts] >> 32, block.number)

    def judge_anchors(self, messages: pa.Table) -> pa.Table:
        """Shard to blocks: report which of their anchors are shared, and flag the hot ones."""
        anchors, senders = _unpack_messages(messages, _ANCHOR_DTYPE)
        _, anchor_idx, block_counts = np.unique(
            anchors["tag"], return_inverse=True, return_counts=True
        )
        is_shared = (block_counts[anchor_idx] > 1) | anchors["in_several"]
        statuses = np.empty(np.count_nonzero(is_shared), _ANCHOR_STATUS_DTYPE)
        statuses["tag"] = anchors["tag"][is_shared]
        piece_counts = np.bincount(anchor_idx, anchors["pieces"])
        statuses["common"] = piece_counts[anchor_idx[is_shared]] >= self.common_from
        return _pack_messages(statuses, senders[is_shared], messages["to"][0].as_py())

    def send_pieces(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        """Block to shards: emit pieces with a shared anchor, split into windows if it is hot."""
        block = _DocumentBlock(rows, self.piece_bytes)
        statuses, shard_ids = _unpack_messages(messages, _ANCHOR_STATUS_DTYPE)
        if not len(statuses):
            return _MESSAGE_SCHEMA.empty_table()
        offsets, window_counts, addresses = self._locate_pieces(block)
        shared_addresses = shard_ids << 32 | statuses["tag"]
        order = np.argsort(shared_addresses)
        status_idx = order[
            np.minimum(
                np.searchsorted(shared_addresses[order], addresses), len(order) - 1
            )
        ]
        is_shared = shared_addresses[status_idx] == addresses
        addresses = addresses[is_shared]
        is_hot = statuses["common"][status_idx[is_shared]]
        pieces = self._cut(block, offsets[is_shared], window_counts[is_shared])
        pieces["tag"] = addresses
        is_representative, copies = self._hold_back_copies(block, pieces, whole=True)
        send_whole = is_representative & ~is_hot
        outgoing = [
            copies,
            _pack_messages(
                pieces[send_whole], addresses[send_whole] >> 32, block.number
            ),
        ]
        return pa.concat_tables(
            [
                *outgoing,
                *self._scatter_windows(block, pieces[is_representative & is_hot]),
            ]
        )

    def _cut(
        self, block: _DocumentBlock, offsets: np.ndarray, window_counts: np.ndarray
    ) -> np.ndarray:
        pieces = np.zeros(len(offsets), self.piece_type)
        pieces["doc_id"] = block.id_at(offsets)
        pieces["offset"], pieces["windows"] = offsets, window_counts
        byte_masks = (
            np.arange(self.piece_bytes)
            < np.arange(self.reach + 1)[:, None] + self.window - 1
        )
        pieces["bytes"] = sliding_window_view(block.data, self.piece_bytes)[offsets]
        pieces["bytes"] *= byte_masks[window_counts]
        return pieces

    def _scatter_windows(
        self, block: _DocumentBlock, pieces: np.ndarray
    ) -> Iterator[pa.Table]:
        pieces = pieces[np.argsort(pieces["tag"], kind="stable")]
        for batch in portions(pieces["windows"], 2**16):
            piece_idx, window_idx = ragged_indices(pieces["windows"][batch])
            windows = self._cut(
                block,
                pieces["offset"][batch][piece_idx] + window_idx,
                np.ones_like(window_idx),
            )
            multipliers = hash_ngrams(np.arange(1, self.window + 1), 1) | 1
            addresses = self._address(
                hash_ngrams(windows["bytes"][:, : self.window] @ multipliers, 1)
            )
            windows["tag"] = addresses
            is_representative, copies = self._hold_back_copies(
                block, windows, whole=False
            )
            yield copies
            yield _pack_messages(
                windows[is_representative],
                addresses[is_representative] >> 32,
                block.number,
            )

    def _hold_back_copies(
        self, block: _DocumentBlock, pieces: np.ndarray, whole: bool
    ) -> tuple[np.ndarray, pa.Table]:
        """Deduplicate pieces into a representative mask and copy records for a shard to return."""
        representatives = _find_representatives(pieces)
        is_copy = representatives != np.arange(len(pieces))
        copies = np.empty(np.count_nonzero(is_copy), _COPY_DTYPE)
        copies["offset"], copies["windows"] = (
            pieces["offset"][is_copy],
            pieces["windows"][is_copy],
        )
        copies["original"], copies["whole"] = (
            pieces["offset"][representatives[is_copy]],
            whole,
        )
        return ~is_copy, _pack_messages(
            copies, np.full(len(copies), block.number), block.number
        )

    def match_pieces(self, messages: pa.Table) -> pa.Table:
        """Shard to blocks: emit a bitmask of each piece's windows found in an earlier document."""
        pieces, senders = _unpack_messages(messages, self.piece_type)
        representatives, inverse = np.unique(
            _find_representatives(pieces), return_inverse=True
        )
        bitmasks = np.packbits(self._repeated_windows(pieces[representatives]), axis=1)[
            inverse
        ]
        has_match = bitmasks.any(axis=1)
        matches = np.empty(np.count_nonzero(has_match), self.mark_type)
        matches["offset"], matches["bits"] = (
            pieces["offset"][has_match],
            bitmasks[has_match],
        )
        copies = messages.filter(messages["is_copies"])
        copy_messages = pa.table(
            [copies["sender"], *copies.columns[1:]], schema=_MESSAGE_SCHEMA
        )
        match_messages = _pack_messages(
            matches, senders[has_match], messages["to"][0].as_py()
        )
        return pa.concat_tables([copy_messages, match_messages])

    def _repeated_windows(self, pieces: np.ndarray) -> np.ndarray:
        """Flag each piece's windows that also occur in a piece with a smaller ``doc_id``."""
        is_repeated = np.zeros((len(pieces), self.reach), bool)
        texts = pieces["bytes"]
        lengths = pieces["windows"].astype(np.int64) + self.window - 1
        for rows, collections, is_later in _iter_comparison_batches(pieces):
            earlier, later = rows[~is_later], rows[is_later]
            index = RunLengthIndex(
                texts[earlier], lengths[earlier], collections[~is_later]
            )
            match_lengths = index.matching_statistics(
                texts[later], lengths[later], collections[is_later]
            )
            is_repeated[later] |= match_lengths[:, : self.reach] >= self.window
        return is_repeated

    def cut_documents(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        """Merge a block's matched windows into spans and remove them from its documents."""
        block = _DocumentBlock(rows, self.piece_bytes)
        starts, ends = self._spans(block, messages)
        segment_lengths = np.diff(
            np.ravel([starts, ends], "F"), prepend=0, append=len(block.data)
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        keep_mask[block.bounds[1:] - 1] = False
        span_rows = block.row_at(starts)
        sizes = np.diff(block.bounds) - 1
        first_span = np.searchsorted(span_rows, np.arange(len(rows) + 1))
        output_offsets = (
            counts_to_offsets(sizes) - counts_to_offsets(ends - starts)[first_span]
        ).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(output_offsets),
            pa.py_buffer(block.data[keep_mask]),
        ]
        output_texts = pa.Array.from_buffers(pa.binary(), len(rows), buffers)
        doc_starts = block.bounds[span_rows]
        span_structs = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        spans = pa.ListArray.from_arrays(first_span, span_structs)
        return pa.table(
            [block.doc_ids, sizes, spans, output_texts, block.times],
            schema=_RESULT_SCHEMA,
        )

    def _spans(
        self, block: _DocumentBlock, messages: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of the maximal byte ranges covered by repeated windows."""
        is_repeated = np.zeros(len(block.data), bool)
        matches, copies = (
            _unpack_messages(messages, dtype)[0]
            for dtype in (self.mark_type, _COPY_DTYPE)
        )
        for window_idx, is_set in enumerate(
            np.unpackbits(matches["bits"], axis=1).view(bool).T
        ):
            is_repeated[matches["offset"][is_set] + window_idx] = True
        # Resolve single windows first: a whole piece may copy one whose windows are also copies.
        for group in (copies[~copies["whole"]], copies[copies["whole"]]):
            for window_idx in range(self.reach):
                group = group[group["windows"] > window_idx]
                is_repeated[group["offset"] + window_idx] = is_repeated[
                    group["original"] + window_idx
                ]
        boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False))
        starts = boundaries[0::2]
        ends = boundaries[1::2] - 1 + self.window
        is_span_start = starts > np.append(-1, ends)[:-1]
        return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def _find_representatives(pieces: np.ndarray) -> np.ndarray:
    """Map each piece to the index of an identical piece guaranteed to have the same matches.

    Identical pieces need at most two representatives, one from each of their first two documents.
    """
    content = np.column_stack(
        [pieces["bytes"], pieces["windows"][:, None].copy().view(np.uint8)]
    )
    buffers = [None, pa.py_buffer(np.ascontiguousarray(content))]
    values = pa.Array.from_buffers(pa.binary(content.shape[1]), len(pieces), buffers)
    content_ids = values.dictionary_encode().indices.to_numpy()
    order = np.lexsort([pieces["doc_id"], content_ids])
    is_group_start = mark_run_starts(content_ids[order])
    is_doc_start = mark_run_starts(content_ids[order], pieces["doc_id"][order])
    representatives = np.empty(len(pieces), np.int64)
    representatives[order] = order[
        last_marked_indices(is_doc_start & (_ranks(is_group_start, is_doc_start) < 2))
    ]
    return representatives


def _ranks(is_group_start: np.ndarray, is_doc_start: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each row's document within its group."""
    doc_counts = np.cumsum(is_doc_start)
    return doc_counts - doc_counts[last_marked_indices(is_group_start)]


def _iter_comparison_batches(
    pieces: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of row indices, collection ids and a mask of rows to query rather than index.

    Documents that share an anchor are recursively bisected, and each later half is matched against
    its earlier half. This compares a piece with every earlier one in O(log n) collections.
    """
    order = np.lexsort([pieces["doc_id"], pieces["tag"]])
    tags = pieces["tag"][order]
    ranks = _ranks(
        mark_run_starts(tags), mark_run_starts(tags, pieces["doc_id"][order])
    )
    for level in range(int(ranks.max(initial=0)).bit_length()):
        is_later = (ranks >> level) & 1 == 1
        collections = np.cumsum(mark_run_starts(tags, ranks >> (level + 1)))
        rows = np.flatnonzero(np.bincount(collections, is_later)[collections])
        starts = np.append(
            np.flatnonzero(mark_run_starts(collections[rows])), len(rows)
        )
        for batch in portions(np.diff(starts), _PIECE_BATCH_SIZE):
            batch_rows = rows[starts[batch.start] : starts[batch.stop]]
            yield order[batch_rows], np.cumsum(
                mark_run_starts(collections[batch_rows])
            ), is_later[batch_rows]


def _deduplicate_with_counts(
    documents: DataFrame, padding: int
) -> tuple[DataFrame, int, bool]:
    """Deduplicate on ``doc_id`` and ``text``, recording the occurrence count in ``times``.

    Returns the distinct rows, their total padded size in bytes, and whether any had duplicates.
    Rows are counted by hash first, so only duplicated rows are grouped by their full text.
    """
    rows = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    count_expr = F.count(F.lit(1)).alias("times")
    size_expr = F.max(F.length("text") + padding).alias("size")
    key_counts, metrics = materialize_with_metrics(
        rows.groupBy(row_key()).agg(count_expr, size_expr),
        "rows",
        size=F.sum("size"),
        most=F.max("times"),
    )
    if metrics["most"] in (None, 1):
        return rows.withColumn("times", F.lit(1)), metrics["size"] or 0, False
    duplicate_keys = key_counts.where(F.col("times") > 1)
    duplicate_rows = rows.join(
        duplicate_keys, row_key() == duplicate_keys["row_key"], "left_semi"
    )
    unique_rows = without(rows, duplicate_keys).withColumn("times", F.lit(1))
    return (
        unique_rows.union(duplicate_rows.groupBy("doc_id", "text").agg(count_expr)),
        metrics["size"],
        True,
    )


def remove_repeated_spans(
    documents: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 2**22,
    common_from: int = 1_024,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that occur in a document with a smaller id.

    Texts are compared as UTF-8 bytes. Matches are computed on the original input and never cross
    document boundaries. Returns one row per input row: ``doc_id``, ``n_bytes``, the removed
    ``spans`` (``start`` and exclusive ``end``) and the ``kept`` bytes, which may be invalid UTF-8
    if a span boundary splits a character.

    Null text is treated as empty. Texts may have any length; task memory scales with
    ``block_bytes`` or the longest text. Rows that share a ``doc_id`` are not matched against each
    other, and rows with a null id are excluded from matching. Any number of rows with the same id
    and text are searched once and get the same result. Other columns are ignored.

    An anchor with at least ``common_from`` pieces is treated as a hot key. Neither that threshold
    nor ``block_bytes`` affects the result. The text is shuffled once, and three stages read that
    shuffle.
    """
    if not 1 <= min_bytes < 2**16:
        raise ValueError("min_bytes must be between 1 and 65,535")
    spark = documents.sparkSession
    ship_package(spark)
    rows, total_bytes, has_duplicates = _deduplicate_with_counts(documents, min_bytes)
    num_blocks = max(
        math.ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )
    search = _RepeatedSpanSearch(min_bytes, num_blocks, common_from)
    blocks = rows.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), num_blocks).cast("int")
    )
    num_partitions = min(
        num_blocks, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )

    def group_by_id(df: DataFrame, id_col: str) -> GroupedData:
        """Assign groups to partitions round-robin, since hashing so few keys would cause skew."""
        return (
            df.repartitionById(num_partitions, id_col).toDF(*df.columns).groupBy(id_col)
        )

    def map_shards(
        func: Callable[[pa.Table], pa.Table], messages_df: DataFrame
    ) -> DataFrame:
        return group_by_id(messages_df, "to").applyInArrow(
            lambda messages: func(messages), messages_df.schema
        )

    def map_blocks(
        func: Callable[..., pa.Table], messages_df: DataFrame, schema: pa.Schema
    ) -> DataFrame:
        cogrouped = group_by_id(blocks, "block").cogroup(group_by_id(messages_df, "to"))
        return cogrouped.applyInArrow(
            lambda block, messages: func(block, messages), from_arrow_schema(schema)
        )

    anchors = group_by_id(blocks, "block").applyInArrow(
        lambda block: search.report_anchors(block), from_arrow_schema(_MESSAGE_SCHEMA)
    )
    pieces = map_blocks(
        search.send_pieces, map_shards(search.judge_anchors, anchors), _MESSAGE_SCHEMA
    )
    results = map_blocks(
        search.cut_documents, map_shards(search.match_pieces, pieces), _RESULT_SCHEMA
    )
    if has_duplicates:
        results = results.union(
            explode_range(results, F.col("times") - 1, "repeat").drop("repeat")
        )
    return results.drop("times")
