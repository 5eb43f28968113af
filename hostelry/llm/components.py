"""Connected components by alternating large-star and small-star steps.

Both steps only ever replace an edge by one to a smaller node of the same
component, so the edges shrink to one star around each component's smallest
node.  A node with very many neighbours is never gathered: its smallest
neighbour comes from a grouped minimum, which is combined before the shuffle,
and is joined back to the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostelry.llm.common import materialize


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """``pairs`` (node, other) with ``low``: the smallest of the node and its others."""
    low = materialize(pairs.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("low")))
    return pairs.join(low, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the smallest node near it."""
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
    linked = _with_smallest(both).where("other > node")
    return linked.select(F.col("other").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    linked = _with_smallest(down)
    own = linked.select(F.col("node").alias("a"), F.col("low").alias("b"))
    rest = linked.select(F.col("other").alias("a"), F.col("low").alias("b"))
    return own.unionByName(rest).where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: long); component = its smallest node.

    Edges with a null end and loops are left out, repeated edges count once;
    without edges the result is empty.  Runs until the edges stay the same,
    which takes about log(nodes) steps.
    """
    now = materialize(edges.select("a", "b").where("a <> b").distinct())
    before = None
    while True:
        now = materialize(_small_star(_large_star(now)))
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(state) == before:
            break
        before = tuple(state)
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
