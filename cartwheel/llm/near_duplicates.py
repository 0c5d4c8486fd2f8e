"""Near-duplicate document clustering using MinHash LSH with sequential Bayesian verification.

Documents with identical shingle sets are first collapsed into one node. Nodes that match in a band
share a bucket. Every pair in a bucket is a candidate, but the pairs are never materialized:

1. Each node is compared with the most central node, the *pivot*, of each of its buckets. This
   connects most of a duplicate cluster, however large, at a cost linear in its size.
2. If the nodes sharing a pivot still span several components, all cross-component pairs are
   compared, so no edge that could merge two components is skipped.

Both passes split their work into tiles of bounded size. Each tile is filtered on signatures alone,
and text is fetched for the exact comparison only for nodes in a pair that survives pruning.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.arrays import (
    counts_to_offsets,
    portions,
    ragged_indices,
    mark_run_starts,
)
from cartwheel.llm.corpus import (
    row_key,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
)
from cartwheel.llm.minhash import SIGNATURE_DTYPE, MinHash
from cartwheel.llm.workers import map_texts, rebatch_by_key
from cartwheel.skew.joins import lookup
from cartwheel.solvers.components import connected_components
from cartwheel.workspace import materialize, materialize_with_metrics

# A tile compares its left rows with its right rows, or the rows of one slice with each other.
_LEFT, _RIGHT, _BOTH = range(3)
# A node's weight is its shingle count plus this overhead, which bounds a slice's bytes and rows.
_NODE_WEIGHT = 1_024
_PAIR_BATCH_SIZE = 2**14
_TEXT_BATCH_BYTES = 2**20


def _with_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Add the size, 128-bit digest and signature of each text's shingle set."""

    def compute_sketches(texts: list[bytes]) -> dict:
        shingle_sets = minhash.shingle_sets(texts)
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [xxhash.xxh128_digest(shingles) for shingles in shingle_sets],
            "signature": [
                minhash.signature(shingles).tobytes() for shingles in shingle_sets
            ],
        }

    schema = "n_shingles long, digest binary, signature binary"
    return with_struct_fields(
        texts, map_texts(texts.sparkSession, compute_sketches, schema)
    )


def _assign_lsh_buckets(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return one row per node and bucket, with the bucket ``size``, excluding singleton buckets."""
    n_bands, rows_per_band = minhash.banding
    band_bytes = rows_per_band * SIGNATURE_DTYPE.itemsize
    buckets = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(n_bands)
    ]
    banded = nodes.select(
        "node",
        (F.col("n_shingles") + _NODE_WEIGHT).alias("weight"),
        F.explode(F.array(*buckets)).alias("bucket"),
    )
    bucket_sizes = banded.groupBy("bucket").agg(F.count("*").alias("size"))
    return lookup(banded, bucket_sizes.filter(F.col("size") > 1), "bucket", "inner")


def _meetings(bucket_members: DataFrame) -> DataFrame:
    """Merge buckets that share a pivot into blocks, returning one row per block and node.

    The blocking key ``meeting`` is the pivot: the node in a bucket with the largest total bucket
    size over all bands. In a cluster of edited copies, this is the node closest to the original,
    so the cluster is compared once instead of once per band.
    """
    centrality = bucket_members.groupBy("node").agg(F.sum("size").alias("company"))
    pivot = F.max(F.struct("company", "node"))["node"].alias("meeting")
    pivots = bucket_members.join(centrality, "node").groupBy("bucket").agg(pivot)
    block_members = lookup(bucket_members, pivots, "bucket").groupBy(
        "meeting", "node", "weight"
    )
    return block_members.agg(F.max("size").alias("largest_bucket"))


def _tiles(df: DataFrame, slice_weight: int) -> DataFrame:
    """Assign nodes to tiles so each cross-``party`` pair in a block (``meeting``) shares one tile.

    The heaviest ``party`` in a block and the remaining nodes are sliced separately. Heavy slices
    are not paired with each other, so a large cluster with a few outliers stays cheap.
    """
    party_weights = df.groupBy("meeting", "party").agg(F.sum("weight").alias("weight"))
    block_stats = party_weights.groupBy("meeting").agg(
        F.max(F.struct("weight", "party"))["party"].alias("heaviest"),
        F.ceil(F.max("weight") / slice_weight).alias("heavy_slices"),
        F.ceil((F.sum("weight") - F.max("weight")) / slice_weight).alias(
            "light_slices"
        ),
    )
    n_heavy = F.col("heavy_slices")
    n_light = F.col("light_slices")
    df = lookup(df, block_stats.filter(n_light > 0), "meeting", "inner")
    is_heavy = F.col("party") == F.col("heaviest")
    node_hash = F.xxhash64("node")
    node_slice = F.when(is_heavy, n_light + F.pmod(node_hash, n_heavy)).otherwise(
        F.pmod(node_hash, n_light)
    )
    n_paired_slices = F.when(is_heavy, n_light).otherwise(n_light + n_heavy)
    other_slice = F.col("other")
    return df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_paired_slices - 1))
    ).select(
        F.xxhash64(
            "meeting",
            F.least(node_slice, other_slice),
            F.greatest(node_slice, other_slice),
        ).alias("tile"),
        F.when(node_slice < other_slice, _LEFT)
        .when(node_slice > other_slice, _RIGHT)
        .otherwise(_BOTH)
        .alias("side"),
        "node",
        "party",
        "component",
    )


def _generate_candidate_pairs(
    tiles: pa.Table, minhash: MinHash
) -> Iterator[np.ndarray]:
    """Yield row index pairs that pass the Bayesian test. Each tile must be sorted by side."""
    side = tiles["side"].to_numpy()
    party = tiles["party"].to_numpy()
    signatures = np.frombuffer(
        b"".join(tiles["signature"].to_pylist()), SIGNATURE_DTYPE
    )
    signatures = signatures.reshape(len(tiles), -1)
    tile_key = 3 * np.cumsum(mark_run_starts(tiles["tile"].to_numpy()))
    right_starts, stops = np.searchsorted(
        tile_key + side, [tile_key + _RIGHT, tile_key + 3]
    )
    starts = np.choose(side, [right_starts, stops, np.arange(len(tiles)) + 1])
    for chunk in portions(stops - starts, _PAIR_BATCH_SIZE):
        row, offset = ragged_indices(stops[chunk] - starts[chunk])
        pairs = np.column_stack([chunk.start + row, starts[chunk][row] + offset])
        yield minhash.survivors(
            signatures, pairs[party[pairs[:, 0]] != party[pairs[:, 1]]]
        )


def _filter_candidates(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of each tile that belong to a pair that survives pruning."""
    for tiles in rebatch_by_key(batches, "tile"):
        is_candidate = np.zeros(len(tiles), bool)
        for pairs in _generate_candidate_pairs(tiles, minhash):
            is_candidate[pairs] = True
        yield from tiles.filter(is_candidate).to_batches()


def _verify_candidates(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges between components, verified by exact Jaccard similarity."""
    for tiles in rebatch_by_key(batches, "tile"):
        starts = np.append(
            np.flatnonzero(mark_run_starts(tiles["tile"].to_numpy())), len(tiles)
        )
        tile_bytes = np.diff(
            counts_to_offsets(pc.binary_length(tiles["text"]).to_numpy())[starts]
        )
        for chunk in portions(tile_bytes, _TEXT_BATCH_BYTES):
            edges = _find_spanning_edges(
                tiles[starts[chunk.start] : starts[chunk.stop]], minhash
            )
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
            )


def _find_spanning_edges(tiles: pa.Table, minhash: MinHash) -> list[tuple[int, int]]:
    """Return at most one edge per component, using union-find to skip already connected pairs."""
    shingle_sets = minhash.shingle_sets(tiles["text"].to_pylist())
    components = tiles["component"].to_pylist()
    parents = dict(zip(components, components))

    def find_root(component: int) -> int:
        while parents[component] != component:
            parents[component] = component = parents[parents[component]]
        return component

    for pairs in _generate_candidate_pairs(tiles, minhash):
        for left, right in pairs.tolist():
            low, high = sorted(
                (find_root(components[left]), find_root(components[right]))
            )
            if low != high and minhash.are_alike(
                shingle_sets[left], shingle_sets[right]
            ):
                parents[high] = low
    return [
        (find_root(component), component)
        for component in parents
        if find_root(component) != component
    ]


def _find_duplicate_edges(
    tiles: DataFrame, contents: DataFrame, minhash: MinHash
) -> DataFrame:
    def join_and_repartition(df: DataFrame, content_col: str) -> DataFrame:
        df = df.join(contents.select("node", content_col), "node")
        return df.repartition("tile").sortWithinPartitions("tile", "side")

    with_signatures = join_and_repartition(tiles, "signature")
    candidates = with_signatures.mapInArrow(
        partial(_filter_candidates, minhash), with_signatures.schema
    )
    return join_and_repartition(candidates, "text").mapInArrow(
        partial(_verify_candidates, minhash), "a long, b long"
    )


def _relabel_components(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each row's ``component`` with the component it was merged into."""
    merged = lookup(df, labels.toDF("component", "merged"), "component")
    return merged.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def _find_components(
    texts: DataFrame, nodes: DataFrame, minhash: MinHash, slice_weight: int
) -> DataFrame:
    """Map each shingle set's ``digest`` to its connected ``component``."""
    bucket_members = materialize(_assign_lsh_buckets(nodes, minhash), "buckets")
    blocks = materialize(_meetings(bucket_members), "meetings").withColumn(
        "component", F.col("node")
    )
    candidates = nodes.join(blocks.select("node").distinct(), "node")
    contents = lookup(
        texts, candidates.select("row_key", "node"), "row_key", "inner"
    ).drop("row_key")
    contents = materialize(
        _with_sketches(contents.dropDuplicates(["node"]), minhash), "candidates"
    )

    is_pivot = F.col("node") == F.col("meeting")
    with_pivots = blocks.withColumn("party", is_pivot.cast("long"))
    first_pass = connected_components(
        _find_duplicate_edges(_tiles(with_pivots, slice_weight), contents, minhash)
    )

    non_pivots = _relabel_components(
        blocks.filter(~is_pivot & (F.col("largest_bucket") > 2)), first_pass
    )
    non_pivots = non_pivots.withColumn("party", F.col("component"))
    second_pass = connected_components(
        _find_duplicate_edges(_tiles(non_pivots, slice_weight), contents, minhash)
    )
    singletons = nodes.select("digest", F.col("node").alias("component"))
    return _relabel_components(_relabel_components(singletons, first_pass), second_pass)


def find_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), slice_weight: int = 2**17
) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Text is split on ASCII whitespace, and A-Z is lowercased. Returns one row per input row with
    ``doc_id``, ``row_key``, ``n_shingles``, a ``group`` label, ``component_id`` (the smallest id
    in the group) and ``kept`` (whether ``component_id`` equals the row's ``doc_id``).

    A text shorter than a shingle counts as one shingle. A null or blank text has no shingles and no
    group, and is its own component. Texts may have any length. Rows that share a ``doc_id`` are
    grouped by text alone, so duplicate rows get the same result. A row with a null id is kept only
    if all ids in its group are null. Other columns are ignored.

    ``slice_weight`` is the approximate shingle count per tile side; it does not affect the results.
    """
    texts = documents.select(row_key(), text_or_empty().cast("binary").alias("text"))
    sketches = materialize(_with_sketches(texts, minhash).drop("text"), "sketches")
    non_empty = sketches.filter(F.col("n_shingles") > 0)
    nodes = non_empty.dropDuplicates(["digest"]).withColumn(
        "node", F.monotonically_increasing_id()
    )
    nodes = materialize(nodes, "sets")
    components = materialize(
        _find_components(texts, nodes, minhash, slice_weight), "components"
    )
    clustered = lookup(
        sketches.withColumn("doc_id", F.col("row_key.doc_id")), components, "digest"
    )
    min_doc_ids = clustered.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    component_id = F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(
        F.col("doc_id")
    )
    return lookup(clustered, min_doc_ids, "component").select(
        "doc_id",
        "row_key",
        "n_shingles",
        F.col("component").alias("group"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _select_canonical_rows(groups: DataFrame) -> DataFrame:
    """Return each group's canonical ``row_key`` and the number of ``copies`` with that key."""
    key_counts = (
        groups.filter("kept")
        .groupBy("group", "row_key")
        .agg(F.count("*").alias("copies"))
    )
    blank_row_key = F.when(F.isnull("group"), F.col("row_key"))
    canonical = F.min(F.struct("row_key", "copies")).alias("first")
    return key_counts.groupBy("group", blank_row_key).agg(canonical).select("first.*")


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group, with its columns unchanged.

    Ties are broken by the smaller text hash. Rows with the same id and text are deduplicated.
    Only these exact duplicates are grouped by key, after map-side deduplication, so they can make
    up any fraction of the table.
    """
    key_col = temp_column_name()
    copies = F.col("copies")
    canonical = _select_canonical_rows(find_near_duplicates(documents, minhash))
    canonical, metrics = materialize_with_metrics(
        canonical, "winners", repeated=F.count_if(copies > 1)
    )
    keyed = documents.withColumn(key_col, row_key())

    def select_documents(condition: Column) -> DataFrame:
        keys = canonical.filter(condition).select(F.col("row_key").alias(key_col))
        return lookup(keyed, keys, key_col, "left_semi")

    deduplicated = select_documents(copies == 1)
    if metrics["repeated"]:
        deduplicated = deduplicated.union(
            select_documents(copies > 1).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col)
