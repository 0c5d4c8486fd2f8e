"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.skew.joins import lookup
from cartwheel.workspace import materialize, materialize_with_metrics

_PASSES_BY_ID = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for every ``node`` that has an edge to another node.

    ``edges`` has two columns of node ids. Each pass contracts every node into its lowest-ranked
    neighbour. The initial passes rank by id, which is enough for stars and cliques. Later passes
    rank by a newly seeded hash, which removes a constant fraction of the nodes on average, so even
    a long chain needs only a logarithmic number of passes, each smaller than the last. The
    neighbours of a high-degree node are only aggregated, never collected into a list.
    """
    edges = edges.toDF("a", "b")
    labels = edges.select(
        F.col("a").alias("node"), F.col("a").alias("component")
    ).limit(0)
    contractions = []
    while True:
        unique_edges = edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        unique_edges = unique_edges.filter(F.col("a") != F.col("b")).distinct()
        edges, metrics = materialize_with_metrics(
            unique_edges, "links", count=F.count(F.lit(1))
        )
        if not metrics["count"]:
            break
        contractions.append(_choose_representatives(edges, seed=len(contractions)))
        for endpoint in ("a", "b"):
            representatives = contractions[-1].withColumnRenamed("node", endpoint)
            edges = (
                lookup(edges, representatives, endpoint)
                .withColumn(endpoint, F.col("host"))
                .drop("host")
            )
    for representatives in reversed(contractions):
        joined_df = lookup(
            representatives, labels.withColumnRenamed("node", "host"), "host"
        )
        labels = joined_df.select(
            "node", F.coalesce("component", "host").alias("component")
        )
    return labels


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked of itself and its neighbours; ``seed`` sets the ranks."""
    ranks = [
        F.lit(0) if seed < _PASSES_BY_ID else F.xxhash64(F.lit(seed), endpoint)
        for endpoint in "ab"
    ]
    sort_keys = [
        F.struct(rank, F.col(endpoint).alias("id"))
        for rank, endpoint in zip(ranks, "ab")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*sort_keys).alias("first")
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("first")["id"].alias("host")), "hosts"
    )


def build_spanning_forests(edges: DataFrame) -> DataFrame:
    """Reduce each partition to at most one edge per node, preserving connectivity (no shuffle)."""

    def build_star_forest(edge_table: pa.Table) -> pa.Table:
        """Return an edge from each non-root node to the root of its component."""
        endpoints = pa.chunked_array(
            [*edge_table[0].chunks, *edge_table[1].chunks], edge_table[0].type
        )
        encoded = endpoints.combine_chunks().dictionary_encode()
        pairs = encoded.indices.to_numpy().reshape(2, -1)
        nodes = np.arange(len(encoded.dictionary))
        roots = nodes.copy()
        while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
            np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            pairs = roots[pairs]
        columns = [
            encoded.dictionary.take(indices[roots != nodes])
            for indices in (nodes, roots)
        ]
        return pa.table(columns, schema=edge_table.schema)

    def sparsify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, forest_size, buffer_size = [], 0, 0
        for batch in batches:
            buffer.append(pa.Table.from_batches([batch]))
            if (buffer_size := buffer_size + len(batch)) > 2 * forest_size:
                buffer = [build_star_forest(pa.concat_tables(buffer))]
                buffer_size = forest_size = len(buffer[0])
        if buffer:
            yield from build_star_forest(pa.concat_tables(buffer)).to_batches()

    return edges.mapInArrow(sparsify_partition, edges.schema)
