"""Connected components of a graph that is a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.llm.shared import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for all nodes with an edge; a component's id is its least node.

    ``edges`` has two long columns, a and b. Each round links every node to the least
    node in its neighbourhood, first from its larger neighbours, then from its smaller
    ones, which ends in one star per component after about log(n) rounds.
    """
    pairs = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "edges")
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = both.join(least, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "m").alias("b"))
        larger = stored(larger.distinct(), "edges")
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), "m").union(
            least.select("a", "m")).toDF("a", "b")
        pairs = stored(smaller.distinct(), "edges")
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if state == before:
            stars = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return stars.union(stars.select("component", "component").distinct())
        before = state
