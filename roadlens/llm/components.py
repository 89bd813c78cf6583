"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def _to_least(links: DataFrame) -> DataFrame:
    """Connect every node and its neighbours to the least of them; links point downwards."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = both.join(least, "a")
    up = joined.where(F.col("b") > F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.where(F.col("a") > F.col("least")).select("a", F.col("least").alias("b"))
    return up.unionAll(own).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``node``, ``root`` for every node of the links ``a``, ``b``; the root is the least node.

    In each pass all neighbours of a node are tied to the least node among them, which
    roughly squares the distance that a link covers. It ends when every node points
    straight at a root. Each pass is stored, so that a lost executor costs no more than
    the pass it worked on.
    """
    links = stored(links.where("a <> b").distinct(), "links")
    while True:
        after = stored(_to_least(links), "links")
        # Finished when no node has two targets and no target points further.
        targets = after.groupBy("a").agg(F.count("*").alias("n"))
        moving = targets.where("n > 1").select("a").unionAll(after.select(F.col("b").alias("a")).distinct().join(targets.select("a"), "a", "left_semi"))
        links = after
        if moving.isEmpty():
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
