"""Connected components for graphs too large to fit in a single task.

Implements the alternating large-star and small-star algorithm of Kiveris et al. (2014), which
converges in few iterations even on long chains. Between passes, each task also runs union-find on
its local edges. Neighbours are aggregated rather than collected, so high-degree nodes are safe.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import record
from tallymill.llm.workers import Batches, map_batches
from tallymill.operators.skew import skew_join
from tallymill.plans.scratch import materialize

_LINKS_PER_MERGE = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with the smallest node in its component as `root`.

    `edges` has two non-null long columns. Direction, duplicates and self-loops are ignored.
    """
    edges = _merged(edges.toDF("high", "low"))
    while True:
        nodes = materialize(_summarize_neighbourhoods(edges), "nodes")
        if nodes.filter(~F.col("in_star")).isEmpty():
            return nodes.select("node", "root")
        edges = _merged(_small_star(_merged(_large_star(edges, nodes))))


def _summarize_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return the minimum of each node and its neighbours, and flag star centres and leaves."""
    directed_edges = F.array(
        record(node="high", other="low"), record(node="low", other="high")
    )
    min_neighbour = F.min("other")
    max_neighbour = F.max("other")
    return (
        edges.select(F.inline(directed_edges))
        .groupBy("node")
        .agg(
            F.least("node", min_neighbour).alias("root"),
            ((min_neighbour > F.col("node")) | (min_neighbour == max_neighbour)).alias(
                "in_star"
            ),
        )
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    roots = nodes.select(F.col("node").alias("low"), "root")
    return skew_join(edges, roots, ["low"]).select("high", F.col("root").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = materialize(
        edges.groupBy("high").agg(F.min("low").alias("least")), "least"
    )
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        skew_join(edges, min_neighbours, ["high"])
        .select(new_high, "least")
        .toDF("high", "low")
        .distinct()
    )


def _merged(edges: DataFrame) -> DataFrame:
    """Run union-find within each partition and return edges directed from `high` to `low`.

    Components are preserved and the edge count never increases.
    """
    return materialize(
        map_batches(edges, _merge_batches, "high long, low long"), "links"
    )


def _merge_batches(batches: Batches) -> Batches:
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(
            np.column_stack([batch["high"].to_numpy(), batch["low"].to_numpy()])
        )
        if sum(map(len, buffer)) >= _LINKS_PER_MERGE:
            yield _union_find(np.concatenate(buffer))
            buffer = []
    if buffer:
        yield _union_find(np.concatenate(buffer))


def _union_find(edges: np.ndarray) -> pa.RecordBatch:
    """Run vectorised union-find: link roots to smaller roots and compress paths until converged."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    leaves = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.record_batch({"high": nodes[leaves], "low": nodes[parent[leaves]]})
