"""Connected components of a graph whose nodes are 64-bit integers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import lookup_join
from tallyworks.sources.workspace import materialize

EDGE_SCHEMA = "a bigint, b bigint"
EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign a connected component ``label`` to each ``node`` in ``edges`` (columns ``a`` and ``b``).

    Uses randomised contraction: each iteration draws a new random ordering and merges every node into the minimum
    of itself and its neighbours. This shrinks any graph by a constant factor in expectation
    (Bögeholz, Brand and Todor, 2020), using aggregations and joins that distribute the work of high-degree nodes.
    Once at most ``edges_per_task`` edges remain, they are resolved in a single task.
    """
    edges, contractions = materialize(edges), []
    while edges.count() > edges_per_task:
        contractions.append(materialize(_select_leaders(edges, seed=len(contractions))))
        for endpoint in ("a", "b"):
            edges = (
                lookup_join(
                    edges, contractions[-1].toDF(endpoint, "leader"), [endpoint]
                )
                .withColumn(endpoint, F.col("leader"))
                .drop("leader")
            )
        canonical_edges = edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = materialize(canonical_edges.filter(F.col("a") != F.col("b")).distinct())

    labels = (
        edges.repartition(1)
        .mapInArrow(_resolve_components_locally, EDGE_SCHEMA)
        .toDF("node", "label")
    )
    for leaders in reversed(contractions):
        joined_df = lookup_join(leaders, labels.toDF("leader", "label"), ["leader"])
        labels = materialize(
            joined_df.select("node", F.coalesce("label", "leader").alias("label"))
        )
    return labels


def to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Convert a ``(2, n)`` edge array to one edge from each node to the smallest node id in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[roots]])


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("draw"),
            F.col(endpoint).alias("leader"),
        )

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(sort_key("a"), sort_key("b")).alias("first"),
    )
    return candidates.groupBy("node").agg(F.min("first")["leader"].alias("leader"))


def _resolve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_chunks = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if edge_chunks:
        yield pa.record_batch(list(to_star_edges(np.hstack(edge_chunks))), ["a", "b"])
