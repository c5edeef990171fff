"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.llm.storage import written


def _star(links: DataFrame, small: bool) -> DataFrame:
    """Point the neighbours of every node at the least node among them and itself.

    The large star moves larger neighbours, the small star the smaller ones
    and the node itself.
    """
    if not small:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = links.join(least, "a")
    if small:
        moved = moved.select("b", "least").unionByName(least.select(F.col("a").alias("b"), "least"))
    else:
        moved = moved.filter("b > a").select("b", "least")
    return moved.filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, root) of every node with a link in (a, b); the root is its least node.

    The work per step follows the number of links, and the number of steps the
    logarithm of the longest chain.  Links of a node to itself and null ends
    are ignored.
    """
    links = (links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links, before = written(spark, links, "links"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        links = written(spark, _star(_star(links, small=False), small=True), "links")
