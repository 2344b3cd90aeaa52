"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echofleet.llm.storage import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """Each node's lowest neighbour or itself."""
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one edge downwards, to a node that has none."""
    ends = edges.select("a", F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(
        edges.select(F.col("b").alias("a"), F.lit(0).alias("down"), F.lit(1).alias("up")))
    sides = ends.groupBy("a").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return sides.filter("down > 1 or (down = 1 and up = 1)").count() == 0


def components(edges: DataFrame) -> DataFrame:
    """The root (lowest node) of every node in ``edges`` (a, b): columns node, root.

    Large-star and small-star steps alternate until only stars are left: every
    node's neighbours are re-linked to its lowest one, first those above the
    node, then those below. Minima are combined before each shuffle; the edges
    of one node still meet in one task when they are joined with its minimum.
    Needs about log(n) rounds. No edges give an empty result.
    """
    now = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "edges")
    while not _settled(now):
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_lowest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = stored(large, "edges")
        low = _lowest(large)
        small = (
            large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(low.select("a", F.col("low").alias("b"))).filter("a != b").distinct()
        )
        now = stored(small, "edges")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
