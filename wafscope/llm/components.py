"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafscope.llm.shared import settled


def _towards_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node to the least of them instead.

    With ``both_ways`` the greater neighbours of a node move (large star),
    else the node and its smaller neighbours (small star).  The least
    neighbour is found by an aggregate, so a node with very many links is
    folded in each task before the shuffle.
    """
    ends = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if both_ways:
        ends = ends.union(links.select("b", "a"))
    least = ends.groupBy(F.col("u").alias("w")).agg(F.min("v").alias("m"))
    joined = ends.join(least, ends["u"] == least["w"])
    if both_ways:
        return (joined.where("v > u").select(F.col("v").alias("a"), F.least("u", "m").alias("b"))
                .distinct())
    own = least.select(F.col("w").alias("a"), F.col("m").alias("b"))
    return joined.where("v > m").select(F.col("v").alias("a"), F.col("m").alias("b")).union(own).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(a, b)`` for every linked node ``a`` that is not the least of its component ``b``.

    ``links`` has the columns ``a`` and ``b``; links with a null end or equal
    ends are ignored.  Alternates large and small stars, which takes about
    log2 of the longest path in steps, and writes each step to the shared
    folder.
    """
    links = settled(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                 F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        now = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if now == before:
            return links
        before = now
        links = settled(_towards_least(_towards_least(links, True), False))
