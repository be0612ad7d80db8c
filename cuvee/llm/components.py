"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node connected to each node: columns ``node`` and ``root``.

    ``edges`` has the long columns a and b. Every round links the neighbours of a
    node to the smallest of them, first the larger neighbours, then the smaller
    ones, until all nodes point straight at their root. Nodes without an edge to
    another node are absent.
    """
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "edges")
    before = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if mark == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select("b", "b").distinct())
        before = mark
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        now = stored(small.select("a", F.col("m").alias("b")).union(
            small.where("b <> m").select("b", "m")).distinct(), "edges")
