"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcorpus.llm.tables import discard, staged


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edge table ``(a, b)``; a
    component is named by its smallest node.

    Each round hangs all neighbours of a node under the smallest of them, first
    the larger ones and then the smaller ones, until nothing changes: a number
    of rounds that grows with the logarithm of the graph.  Edges stay tables in
    the checkpoint folder; none pass through the driver.
    """
    edges = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "edges")
    before = _fingerprint(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = staged(both.groupBy("a").agg(F.min("b").alias("low")), "lowest-neighbours")
        larger = staged(both.join(lowest, "a").where("b > a")
                        .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct(), "larger-neighbours")
        discard(edges, lowest)
        lowest = staged(larger.groupBy("a").agg(F.min("b").alias("low")), "lowest-neighbours")
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = staged(smaller.unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "edges")
        discard(larger, lowest)
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
