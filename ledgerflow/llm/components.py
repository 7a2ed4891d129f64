"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; root is the component's smallest node.

    Large-star and small-star steps take turns: every node hands its larger, then its smaller
    neighbours over to the smallest node it knows. Rounds grow with the logarithm of the
    longest path, every round leaves at most as many edges as before, and a node with very
    many neighbours only costs a minimum (aggregated before the shuffle) and a join. Each
    round is stored in the shared work folder. Self-loops and repeated edges are harmless.
    """
    def distinct_links(rows: DataFrame) -> DataFrame:
        return rows.filter("a > b").distinct()

    links = stored(distinct_links(edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            "a", F.least("a", "m").alias("m"))
        large = distinct_links(both.join(least, "a").filter("b > a")
                               .select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        links = stored(distinct_links(
            small.select("a", F.col("m").alias("b")).union(
                small.select(F.col("b").alias("a"), F.col("m").alias("b")))), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            roots = links.select(F.col("b").alias("node")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                roots.select("node", F.col("node").alias("root")))
        before = now
