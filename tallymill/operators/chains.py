"""Graph reachability over chains of nodes using pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.reshape import merge_summaries
from tallymill.operators.skew import skew_join
from tallymill.plans.scratch import materialize


def find_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Return every `node` that is reachable from a start node.

    `edges` has one row per `node`, with its `target` (null at the end of a chain) and a `start`
    flag. Each iteration doubles the distance an edge spans, so if every reachable node is within
    n hops of a start node, the search converges in about log2(n) iterations.
    """
    nodes = edges.select("node", "target", F.col("start").alias("reached"))
    while True:
        hops = skew_join(
            nodes, nodes.toDF("target", "beyond", "target_reached"), ["target"]
        )
        if hops.filter(F.col("reached") & ~F.col("target_reached")).isEmpty():
            return nodes.filter("reached").select("node")
        nodes = materialize(_jump_pointers(hops), "chains")


def _jump_pointers(hops: DataFrame) -> DataFrame:
    """Propagate `reached` to target nodes and point every node at its target's target."""
    reached = F.col("reached")
    next_edges = hops.select(
        "node", F.col("beyond").alias("target"), reached, reached.alias("needed")
    )
    target_updates = hops.filter(F.col("target").isNotNull()).select(
        F.col("target").alias("node"), reached, F.lit(True).alias("needed")
    )
    # Prune unreached nodes with no incoming edges, since they can never be reached.
    return (
        merge_summaries(next_edges, target_updates, on=["node"])
        .filter("needed")
        .drop("needed")
    )
